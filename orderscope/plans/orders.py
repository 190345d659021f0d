"""Order status and basket-size analyses.

Order status is derived: an order is cancelled when the buyer log holds a
``cancel_order`` action for it, and *live* otherwise.  A basket is a multiset of product
ids; its size counts repeats, and an empty or missing basket has no size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import (
    basket_size, is_weekend, iso_weekday, mean_half_up, ratio_half_up, share_percent,
)
from orderscope.operators.orders import (
    distinct_by, distinct_order_columns, live_order_columns, with_cancel_flag,
)
from orderscope.operators.totals import attach_totals
from orderscope.plans.sql_common import (
    CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, SIZE, half_up, with_,
)
from orderscope.sources.schemas import CANCEL


def order_status_summary(user_actions: DataFrame) -> DataFrame:
    """One row: all orders in the buyer log, uncancelled and cancelled ones, and the share.

    ``uncancelled_orders`` counts the distinct action rows of orders that were never
    cancelled (normally one create row each); ``cancelled_orders`` is the difference.
    """
    per_order = distinct_by(user_actions, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("action") == CANCEL).alias("cancelled"),
    )
    s = per_order.agg(
        F.coalesce(F.sum(F.when(~F.col("cancelled"), F.col("rows"))), F.lit(0)).alias("u"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    return s.select(
        F.col("u").cast("long").alias("uncancelled_orders"),
        (F.col("all_orders") - F.col("u")).cast("long").alias("cancelled_orders"),
        F.col("all_orders").cast("long"),
        share_percent("u", "all_orders").alias("percantage_of_uncancelled"),
    )


ORDER_STATUS_SUMMARY_SQL = """
WITH ua AS (SELECT DISTINCT * FROM user_actions),
per AS (SELECT order_id, count(*) AS n, bool_or(action = 'cancel_order') AS c FROM ua GROUP BY order_id),
s AS (SELECT coalesce(sum(CASE WHEN NOT c THEN n END), 0) AS u, count(*) AS a FROM per)
SELECT CAST(u AS BIGINT) AS uncancelled_orders, CAST(a - u AS BIGINT) AS cancelled_orders,
       CAST(a AS BIGINT) AS all_orders,
       CASE WHEN a > 0 THEN CAST(u * 100 AS DOUBLE) / a END AS percantage_of_uncancelled
FROM s
"""


def order_size_range(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Smallest and largest live basket (an outlier check); NULLs when there is none."""
    sizes = live_order_columns(orders, user_actions, basket_size().alias("s"))
    return sizes.agg(F.min("s").alias("min_order_size"), F.max("s").alias("max_order_size"))


ORDER_SIZE_RANGE_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + f"""
SELECT CAST(min({SIZE}) AS BIGINT) AS min_order_size, CAST(max({SIZE}) AS BIGINT) AS max_order_size FROM live
"""


def basket_size_report(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Histogram of live basket sizes with shares, the total, the 75th percentile and mean.

    The histogram has one row per distinct size, so the percentile and mean are taken over
    it (weighted by the counts) instead of over every order.
    """
    hist = (
        live_order_columns(orders, user_actions, basket_size().alias("order_size"))
        .filter(F.col("order_size").isNotNull())
        .groupBy("order_size")
        .agg(F.count(F.lit(1)).alias("count_orders"))
    )
    out = attach_totals(
        hist,
        F.sum("count_orders").alias("all_orders"),
        F.percentile("order_size", 0.75, F.col("count_orders")).alias("perc_75"),
        F.sum(F.col("order_size") * F.col("count_orders")).alias("size_sum"),
    )
    return out.select(
        "order_size",
        "count_orders",
        share_percent("count_orders", "all_orders").alias("quantity_percent"),
        "all_orders",
        F.col("perc_75").cast("double"),
        ratio_half_up("size_sum", "all_orders", 2).alias("avg_order_size"),
    ).orderBy("order_size")


BASKET_SIZE_REPORT_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, f"sz AS (SELECT {SIZE} AS s FROM live WHERE {SIZE} IS NOT NULL)") + f"""
, t AS (SELECT count(*) AS n, quantile_cont(s, 0.75) AS p75, sum(s) AS total FROM sz)
SELECT CAST(s AS BIGINT) AS order_size, count(*) AS count_orders,
       CAST(count(*) * 100 AS DOUBLE) / any_value(t.n) AS quantity_percent,
       CAST(any_value(t.n) AS BIGINT) AS all_orders, CAST(any_value(t.p75) AS DOUBLE) AS perc_75,
       any_value({half_up('t.total', 't.n', 2)}) AS avg_order_size
FROM sz, t GROUP BY s ORDER BY s
"""


def order_size_by_week_part(orders: DataFrame) -> DataFrame:
    """Mean basket size of orders placed at weekends and on weekdays, cancelled included."""
    d = distinct_order_columns(
        orders,
        F.when(is_weekend("creation_time"), "weekend").otherwise("weekdays").alias("week_part"),
        basket_size().alias("s"),
    )
    return d.groupBy("week_part").agg(mean_half_up("s", 2).alias("avg_order_size")).orderBy(
        F.col("avg_order_size").asc_nulls_last()
    )


ORDER_SIZE_BY_WEEK_PART_SQL = with_(ORDERS_CTE) + f"""
SELECT CASE WHEN isodow(creation_time) >= 6 THEN 'weekend' ELSE 'weekdays' END AS week_part,
       {half_up(f'sum({SIZE})', f'count({SIZE})', 2)} AS avg_order_size
FROM ord GROUP BY 1 ORDER BY 2
"""


def cancel_rate_by_basket_size(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Share of orders cancelled per basket size (empty and missing baskets form one row)."""
    d = with_cancel_flag(distinct_order_columns(orders, basket_size().alias("order_size")), user_actions)
    return d.groupBy("order_size").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_cancelled").alias("cancelled_orders")
    ).select(
        "order_size", "orders", "cancelled_orders",
        ratio_half_up("cancelled_orders", "orders", 3).alias("cancel_rate"),
    ).orderBy(F.col("order_size").asc_nulls_last())


CANCEL_RATE_BY_BASKET_SIZE_SQL = with_(ORDERS_CTE, CANCELLED_CTE) + f"""
, x AS (SELECT CAST({SIZE} AS BIGINT) AS order_size, order_id IN (SELECT order_id FROM canc) AS c FROM ord)
SELECT order_size, count(*) AS orders, count(*) FILTER (WHERE c) AS cancelled_orders,
       {half_up('count(*) FILTER (WHERE c)', 'count(*)', 3)} AS cancel_rate
FROM x GROUP BY order_size ORDER BY order_size NULLS LAST
"""


def hourly_demand_profile(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders and cancellations per ISO weekday and hour of creation, for staffing.

    Aggregated first per (weekday, hour, date) so that the distinct-day count needs no
    row-multiplying distinct aggregation.
    """
    d = with_cancel_flag(distinct_order_columns(
        orders,
        iso_weekday("creation_time").alias("weekday_number"),
        F.hour("creation_time").alias("hour"),
        F.to_date("creation_time").alias("d"),
        basket_size().alias("s"),
    ), user_actions)
    per_day = d.groupBy("weekday_number", "hour", "d").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_cancelled").alias("c"),
        F.sum("s").alias("ss"), F.count("s").alias("sn"),
    )
    return per_day.groupBy("weekday_number", "hour").agg(
        F.sum("n").alias("orders"),
        F.sum("c").alias("cancelled_orders"),
        F.try_divide(F.sum("ss").cast("double"), F.sum("sn").cast("double")).alias("avg_order_size"),
        F.count(F.lit(1)).alias("days"),
    ).select(
        "weekday_number", "hour", "orders", "cancelled_orders", "avg_order_size", "days",
        (F.col("orders") / F.col("days")).alias("orders_per_day"),
    ).orderBy("weekday_number", "hour")


HOURLY_DEMAND_PROFILE_SQL = with_(ORDERS_CTE, CANCELLED_CTE) + f"""
SELECT CAST(isodow(creation_time) AS INTEGER) AS weekday_number, CAST(hour(creation_time) AS INTEGER) AS hour,
       count(*) AS orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM canc)) AS cancelled_orders,
       CAST(sum({SIZE}) AS DOUBLE) / count({SIZE}) AS avg_order_size,
       count(DISTINCT CAST(creation_time AS DATE)) AS days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(creation_time AS DATE)) AS orders_per_day
FROM ord GROUP BY 1, 2 ORDER BY 1, 2
"""


LIVE_ORDERS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + "SELECT * FROM live"
