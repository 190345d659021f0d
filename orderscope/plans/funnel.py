"""What became of each day's orders, from creation to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import wall_micros
from orderscope.operators.quantiles import exact_percentile
from orderscope.sources.schemas import ACCEPT, CANCEL, CREATE, DELIVER


def _first(action: str) -> Column:
    return F.min(F.when(F.col("action") == action, F.col("time")))


def order_funnel_daily(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per day of creation: orders created, accepted, delivered, cancelled and open, and the median wait.

    The wait for a courier lasts from the order's first creation to its first acceptance.
    Both logs are grouped by order before they meet, so the join moves one narrow row per order.
    """
    placed = user_actions.groupBy("order_id").agg(_first(CREATE).alias("created"), _first(CANCEL).alias("cancelled"))
    carried = courier_actions.groupBy("order_id").agg(_first(ACCEPT).alias("accepted"), _first(DELIVER).alias("delivered"))
    steps = placed.filter("created IS NOT NULL").join(carried, "order_id", "left").select(
        F.to_date("created").alias("created_date"), "cancelled", "accepted", "delivered",
        (wall_micros("accepted") - wall_micros("created")).alias("wait"))
    days = steps.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("created"), F.count("accepted").alias("accepted"), F.count("delivered").alias("delivered"),
        F.count("cancelled").alias("cancelled"),
        F.count_if(F.col("cancelled") > F.col("accepted")).alias("cancelled_after_accept"),
        F.count_if(F.col("delivered").isNull() & F.col("cancelled").isNull()).alias("open_orders"))
    waits = exact_percentile(steps, "wait", 0.5, by=["created_date"]).select(
        "created_date", (F.col("value") / 60_000_000).alias("median_wait_minutes"))
    return days.join(waits, "created_date", "left").orderBy("created_date")


ORDER_FUNNEL_DAILY_SQL = """
WITH u AS (SELECT order_id, min(time) FILTER (WHERE action = 'create_order') AS c,
                  min(time) FILTER (WHERE action = 'cancel_order') AS x FROM user_actions GROUP BY 1),
k AS (SELECT order_id, min(time) FILTER (WHERE action = 'accept_order') AS a,
             min(time) FILTER (WHERE action = 'deliver_order') AS d FROM courier_actions GROUP BY 1)
SELECT CAST(c AS DATE) AS created_date, count(*) AS created, count(a) AS accepted, count(d) AS delivered,
       count(x) AS cancelled, count(*) FILTER (WHERE x > a) AS cancelled_after_accept,
       count(*) FILTER (WHERE d IS NULL AND x IS NULL) AS open_orders,
       quantile_cont(CAST(epoch_us(a) - epoch_us(c) AS DOUBLE), 0.5) / 60000000 AS median_wait_minutes
FROM u LEFT JOIN k USING (order_id) WHERE c IS NOT NULL GROUP BY 1 ORDER BY 1
"""
