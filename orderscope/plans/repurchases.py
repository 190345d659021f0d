"""Which products buyers come back for, and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import DAY_MICROS, wall_micros
from orderscope.operators.orders import live_order_columns, order_buyers
from orderscope.plans.sql_common import CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, with_


def product_repurchase_rates(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per product in live orders: its buyers, those who bought it again, and the mean days between purchases.

    The gaps between a buyer's successive purchases of a product add up to the time from the first
    to the last, so counts and extremes per buyer are enough and no history is sorted.
    """
    baskets = live_order_columns(
        orders, user_actions, wall_micros("creation_time").alias("at"),
        F.array_distinct(F.array_compact("product_ids")).alias("products"))
    bought = baskets.join(order_buyers(user_actions), "order_id").select("user_id", "at", F.explode("products").alias("product_id"))
    buyers = bought.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("times"), (F.max("at") - F.min("at")).cast("decimal(38,0)").alias("span"))
    sums = buyers.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("times") > 1).alias("repeat_buyers"),
        F.sum("span").alias("span"), F.sum(F.col("times") - 1).alias("gaps"))
    return sums.select(
        "product_id", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repurchase_rate"),
        F.when(F.col("gaps") > 0, F.col("span").cast("double") / DAY_MICROS / F.col("gaps")).alias("avg_gap_days"))


PRODUCT_REPURCHASE_RATES_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + """
, it AS (SELECT DISTINCT b.user_id, l.order_id, l.creation_time, l.product_id
  FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id FROM live) l
  JOIN user_actions b USING (order_id) WHERE l.product_id IS NOT NULL),
g AS (SELECT *, epoch_us(creation_time) - epoch_us(lag(creation_time) OVER (
        PARTITION BY product_id, user_id ORDER BY creation_time, order_id)) AS gap FROM it),
u AS (SELECT product_id, user_id, count(*) AS n FROM it GROUP BY 1, 2)
SELECT product_id, buyers, repeat_buyers, repeat_buyers / buyers AS repurchase_rate, avg_gap_days
FROM (SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers FROM u GROUP BY 1)
JOIN (SELECT product_id, avg(gap) / 86400000000 AS avg_gap_days FROM g GROUP BY 1) USING (product_id)
"""
