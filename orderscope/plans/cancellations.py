"""Cancellation analyses: per-buyer cancel rates and weekday success rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import iso_weekday, ntz, ratio_half_up
from orderscope.operators.orders import distinct_by, order_sizes
from orderscope.operators.totals import attach_totals
from orderscope.plans.sql_common import ORDERS_CTE, SIZE, half_up, with_
from orderscope.sources.schemas import CANCEL, CREATE


def user_cancel_rates(user_actions: DataFrame) -> DataFrame:
    """Per buyer id of the log: distinct orders, distinct cancelled orders and the rate.

    Reduced first to one row per (buyer, order), with map-side partial aggregation, so a
    buyer holding a large share of all orders does not load one task with raw rows.
    """
    per = user_actions.groupBy("user_id", "order_id").agg(
        F.max(F.col("action") == CANCEL).alias("c")
    )
    agg = per.groupBy("user_id").agg(
        F.count_if("c").alias("cancel_orders"), F.count(F.lit(1)).alias("orders_count")
    )
    return agg.select(
        "user_id", "cancel_orders", "orders_count",
        ratio_half_up("cancel_orders", "orders_count", 2).alias("cancel_rate"),
    )


_USER_RATES_CTE = f"""ur AS (
  SELECT user_id, count(DISTINCT order_id) FILTER (WHERE action = 'cancel_order') AS cancel_orders,
         count(DISTINCT order_id) AS orders_count
  FROM user_actions GROUP BY user_id)"""

USER_CANCEL_RATES_SQL = with_(_USER_RATES_CTE) + f"""
SELECT user_id, cancel_orders, orders_count, {half_up('cancel_orders', 'orders_count', 2)} AS cancel_rate FROM ur
"""


def cancel_count_report(user_actions: DataFrame) -> DataFrame:
    """Buyers grouped by how many orders they cancelled.

    ``avg_cancel_rate`` averages the already rounded per-buyer rates; the overall rate is
    all cancels over all orders.  Both are rounded half up to two places.
    """
    rates = user_cancel_rates(user_actions)
    grouped = rates.groupBy("cancel_orders").agg(
        F.sum("orders_count").alias("sum_orders_count"),
        F.count(F.lit(1)).alias("users"),
        F.sum((F.col("cancel_rate") * 100).cast("long")).alias("rate_units"),
    )
    out = attach_totals(
        grouped,
        F.sum("cancel_orders").alias("all_cancels"),
        F.sum("orders_count").alias("all_orders"),
        source=rates,
    )
    return out.select(
        "cancel_orders", "sum_orders_count", "users",
        ratio_half_up("rate_units", "users", 2, num_scale=2).alias("avg_cancel_rate"),
        ratio_half_up("all_cancels", "all_orders", 2).alias("avg_cancel_rate_total"),
    ).orderBy("cancel_orders")


CANCEL_COUNT_REPORT_SQL = with_(_USER_RATES_CTE) + f"""
, r AS (SELECT *, {half_up('cancel_orders', 'orders_count', 2)} AS rate FROM ur),
t AS (SELECT sum(cancel_orders) AS c, sum(orders_count) AS o FROM r)
SELECT cancel_orders, CAST(sum(orders_count) AS BIGINT) AS sum_orders_count, count(*) AS users,
       {half_up('CAST(sum(rate * 100) AS BIGINT)', 'count(*) * 100', 2)} AS avg_cancel_rate,
       any_value({half_up('t.c', 't.o', 2)}) AS avg_cancel_rate_total
FROM r, t GROUP BY cancel_orders ORDER BY cancel_orders
"""


def weekday_success_report(
    user_actions: DataFrame, orders: DataFrame,
    start: str = "2022-08-24 00:00:00", end: str = "2022-09-07 00:00:00",
) -> DataFrame:
    """Creates and cancels by ISO weekday of the event in ``[start, end)``.

    Each event counts on its own weekday, so a cancel the day after its create moves the
    two apart and a rate can fall below zero.  Only events of orders present in the
    orders table count; their basket sizes give the two mean sizes.
    """
    events = user_actions.filter((F.col("time") >= ntz(start)) & (F.col("time") < ntz(end)))
    events = distinct_by(events, "order_id").join(order_sizes(orders), "order_id")
    is_create = F.col("action") == CREATE
    is_cancel = F.col("action") == CANCEL
    agg = events.groupBy(
        iso_weekday("time").alias("weekday_number"), F.dayname("time").alias("weekday")
    ).agg(
        F.count_if(is_create).alias("created_orders"),
        F.count_if(is_cancel).alias("canceled_orders"),
        F.avg(F.when(is_create, F.col("order_size"))).alias("avg_order_size"),
        F.avg(F.when(is_cancel, F.col("order_size"))).alias("avg_cancelled_order_size"),
    )
    actual = F.col("created_orders") - F.col("canceled_orders")
    return agg.select(
        "weekday_number", "weekday", "created_orders", "canceled_orders",
        actual.alias("actual_orders"),
        ratio_half_up(actual, "created_orders", 3).alias("success_rate"),
        "avg_order_size", "avg_cancelled_order_size",
    ).orderBy("weekday_number")


WEEKDAY_SUCCESS_REPORT_SQL = with_(ORDERS_CTE) + f"""
, ev AS (SELECT DISTINCT * FROM user_actions
         WHERE time >= TIMESTAMP '2022-08-24 00:00:00' AND time < TIMESTAMP '2022-09-07 00:00:00'),
j AS (SELECT ev.*, {SIZE} AS s FROM ev JOIN ord USING (order_id)),
g AS (SELECT CAST(isodow(time) AS INTEGER) AS weekday_number, strftime(time, '%a') AS weekday,
             count(*) FILTER (WHERE action = 'create_order') AS created_orders,
             count(*) FILTER (WHERE action = 'cancel_order') AS canceled_orders,
             avg(s) FILTER (WHERE action = 'create_order') AS avg_order_size,
             avg(s) FILTER (WHERE action = 'cancel_order') AS avg_cancelled_order_size
      FROM j GROUP BY 1, 2)
SELECT weekday_number, weekday, created_orders, canceled_orders, created_orders - canceled_orders AS actual_orders,
       {half_up('created_orders - canceled_orders', 'created_orders', 3)} AS success_rate,
       avg_order_size, avg_cancelled_order_size
FROM g ORDER BY weekday_number
"""
