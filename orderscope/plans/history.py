"""What was known when each order was placed: its buyer's history and the service's load.

The table is meant for prediction models.  Whatever is dated at or after an order's creation never
changes its row, so a model that learns from it sees nothing of the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.columns import DAY_MICROS, HOUR_MICROS, basket_size, wall_micros
from orderscope.operators.orders import distinct_order_columns
from orderscope.operators.running import totals_before
from orderscope.plans.sql_common import ORDERS_CTE, SIZE, with_
from orderscope.sources.publish import checkpoint_root
from orderscope.sources.schemas import CANCEL, CREATE, DELIVER


def _buyer_history(placed: DataFrame) -> DataFrame:
    """``user_id, at`` and the buyer's earlier orders, their cancels known by then, sizes and latest time."""
    none = F.lit(0).cast("long")
    order = F.struct(
        F.col("at"), F.lit(1).cast("long").alias("earlier_orders"), none.alias("earlier_cancels"),
        F.coalesce("size", none).alias("sizes"), F.col("size").isNotNull().cast("long").alias("sized"), F.col("at").alias("last"))
    # A cancel counts from when both the order and its cancellation lie in the past.
    cancel = F.when(F.col("cancelled").isNotNull(), F.struct(
        F.greatest("at", "cancelled").alias("at"), none.alias("earlier_orders"), F.lit(1).cast("long").alias("earlier_cancels"),
        none.alias("sizes"), none.alias("sized"), F.lit(None).cast("long").alias("last")))
    events = placed.filter("user_id IS NOT NULL").select("user_id", F.explode(F.array(order, cancel)).alias("e")).filter(
        "e IS NOT NULL").select("user_id", "e.*")
    return totals_before(events, ["earlier_orders", "earlier_cancels", "sizes", "sized"], ["last"], by=["user_id"], size=HOUR_MICROS)


def _load(placed: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """``at`` and how many orders were created, and how many delivered, in the hour before it."""
    delivered = courier_actions.filter(F.col("action") == DELIVER).select("order_id", wall_micros("time").alias("at")).distinct()
    # An order delivered twice within an hour counts once, so its first hour ends where the next begins.
    following = F.lead("at").over(Window.partitionBy("order_id").orderBy("at"))
    delivered = delivered.select("at", F.least(F.col("at") + HOUR_MICROS, following).alias("until"), F.lit(0).alias("o"), F.lit(1).alias("d"))
    created = placed.select("at", (F.col("at") + HOUR_MICROS).alias("until"), F.lit(1).alias("o"), F.lit(0).alias("d"))
    changes = created.unionByName(delivered).select(F.explode(F.array(
        F.struct("at", F.col("o").alias("orders_last_hour"), F.col("d").alias("deliveries_last_hour")),
        F.struct(F.col("until").alias("at"), (-F.col("o")).alias("orders_last_hour"), (-F.col("d")).alias("deliveries_last_hour")),
    )).alias("c")).select("c.*")
    return totals_before(changes, ["orders_last_hour", "deliveries_last_hour"])


def order_history_features(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per order: the buyer's earlier orders and cancels, days since the last, their mean size, and the last hour's load.

    Orders placed at the same moment are not earlier.  Orders without a known creator have only the load.
    """
    buyers = user_actions.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == CREATE, F.col("user_id"))).alias("user_id"),
        wall_micros(F.min(F.when(F.col("action") == CANCEL, F.col("time")))).alias("cancelled"))
    checkpoint_root(orders.sparkSession)
    placed = distinct_order_columns(orders, "creation_time", basket_size().alias("size")).join(
        buyers, "order_id", "left").withColumn("at", wall_micros("creation_time")).checkpoint()
    rows = placed.select("order_id", "creation_time", "user_id", "at").join(
        _buyer_history(placed), ["user_id", "at"], "left").join(_load(placed, courier_actions), "at")
    return rows.select(
        "order_id", "creation_time", "user_id", "earlier_orders", "earlier_cancels",
        ((F.col("at") - F.col("last")) / DAY_MICROS).alias("days_since_last"),
        F.try_divide(F.col("sizes").cast("double"), F.col("sized").cast("double")).alias("avg_earlier_size"),
        "orders_last_hour", "deliveries_last_hour")


ORDER_HISTORY_FEATURES_SQL = with_(ORDERS_CTE) + f"""
, u AS (SELECT order_id, min(user_id) FILTER (WHERE action = 'create_order') AS user_id,
               min(time) FILTER (WHERE action = 'cancel_order') AS x FROM user_actions GROUP BY 1),
o AS (SELECT order_id, creation_time AS t, user_id, x, {SIZE} AS size FROM ord LEFT JOIN u USING (order_id)),
h AS (SELECT a.order_id, count(b.order_id) AS n, count(*) FILTER (WHERE b.x < a.t) AS c, max(b.t) AS last, avg(b.size) AS size
      FROM o a LEFT JOIN o b ON a.user_id = b.user_id AND b.t < a.t GROUP BY 1),
lo AS (SELECT a.t, count(*) AS n FROM (SELECT DISTINCT t FROM o) a JOIN o b ON b.t >= a.t - INTERVAL 1 HOUR AND b.t < a.t GROUP BY 1),
ld AS (SELECT a.t, count(DISTINCT b.order_id) AS n FROM (SELECT DISTINCT t FROM o) a
       JOIN (SELECT order_id, time FROM courier_actions WHERE action = 'deliver_order') b
       ON b.time >= a.t - INTERVAL 1 HOUR AND b.time < a.t GROUP BY 1)
SELECT order_id, o.t AS creation_time, user_id, CASE WHEN user_id IS NOT NULL THEN h.n END AS earlier_orders,
       CASE WHEN user_id IS NOT NULL THEN h.c END AS earlier_cancels,
       (epoch_us(o.t) - epoch_us(h.last)) / 86400000000 AS days_since_last, h.size AS avg_earlier_size,
       coalesce(lo.n, 0) AS orders_last_hour, coalesce(ld.n, 0) AS deliveries_last_hour
FROM o JOIN h USING (order_id) LEFT JOIN lo ON lo.t = o.t LEFT JOIN ld ON ld.t = o.t
"""
