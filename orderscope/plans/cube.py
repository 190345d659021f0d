"""Sales by day, age band and sex with every subtotal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import age_years
from orderscope.plans import customers
from orderscope.plans.sql_common import CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, with_
from orderscope.sources.publish import checkpoint_root


def _every_total(*dimensions: str) -> F.Column:
    """All ways to keep or sum over (null) each dimension, as an array of structs."""
    ways = [[]]
    for name in dimensions:
        ways = [way + [value.alias(name)] for way in ways for value in (F.col(name), F.lit(None).cast("string"))]
    return F.array(*[F.struct(*way) for way in ways])


def sales_cube(orders: DataFrame, user_actions: DataFrame, products: DataFrame, users: DataFrame,
               as_of: str = "2022-12-12") -> DataFrame:
    """Orders, buyers, revenue and mean order value for every combination of day, age band and sex.

    A dimension that is summed over is NULL; unknown ages and sexes are 'Not specified', so NULL
    always means all.  Distinct buyers don't add up over days, so they are counted once per day and once
    over all days; each has one band and one sex, so these two add up over the other dimensions.  An order has
    one day, so its counts do add up over days.
    """
    receipts = customers.dated_receipts(orders, user_actions, products, users)
    people = users.select(
        "user_id", customers.age_band(age_years("birth_date", F.lit(dt.date.fromisoformat(as_of)))).alias("group_age"),
        F.coalesce("sex", F.lit(customers.NOT_SPECIFIED)).alias("sex"))
    # Three counts start from the receipts, so they are priced once and kept as narrow rows.
    checkpoint_root(orders.sparkSession)
    rows = receipts.select("order_id", "user_id", "order_price", F.to_date("creation_time").alias("order_date")).join(
        people, "user_id").checkpoint()
    rows = rows.withColumn("total", F.explode(_every_total("group_age", "sex"))).select(
        "order_id", "user_id", "order_price", "order_date", "total.*")
    keys = ["order_date", "group_age", "sex"]

    # An order of two buyers gives two receipts, but counts once in a total over both.
    sold = rows.groupBy("order_id", *keys).agg(F.sum("order_price").alias("revenue"), F.count("order_price").alias("priced"))
    sold = sold.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"))
    sold = sold.select(F.explode(F.array("order_date", F.lit(None).cast("date"))).alias("order_date"), "group_age", "sex",
                       "orders", F.lit(0).cast("long").alias("buyers"), "revenue", "priced")
    daily = rows.select("user_id", *keys).distinct()
    ever = daily.withColumn("order_date", F.lit(None).cast("date")).distinct()
    buyers = daily.unionByName(ever).groupBy(*keys).agg(F.count(F.lit(1)).alias("buyers")).select(
        *keys, F.lit(0).cast("long").alias("orders"), "buyers", F.lit(None).cast("decimal(32,2)").alias("revenue"),
        F.lit(0).cast("long").alias("priced"))
    sums = sold.unionByName(buyers).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"), F.sum("priced").alias("priced"))
    return sums.select(*keys, "orders", "buyers", "revenue",
                       F.try_divide(F.col("revenue").cast("double"), F.col("priced").cast("double")).alias("aov"))


SALES_CUBE_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + """
, pr AS (SELECT i.order_id, CAST(sum(p.price) AS DECIMAL(22,2)) AS order_price
  FROM (SELECT order_id, unnest(product_ids) AS product_id FROM live) i LEFT JOIN products p USING (product_id) GROUP BY 1),
r AS (SELECT CAST(l.creation_time AS DATE) AS order_date, l.order_id, u.user_id, pr.order_price,
    coalesce(u.sex, 'Not specified') AS sex, date_diff('year', u.birth_date, DATE '2022-12-12')
      - CASE WHEN strftime(u.birth_date, '%m%d') > '1212' THEN 1 ELSE 0 END AS age
  FROM live l JOIN pr USING (order_id) JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id)
  JOIN users u ON u.user_id = b.user_id),
g AS (SELECT *, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 29 THEN '25-29'
    WHEN age BETWEEN 30 AND 35 THEN '30-35' WHEN age >= 36 THEN '36+' ELSE 'Not specified' END AS group_age FROM r)
SELECT order_date, group_age, sex, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(order_price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(order_price) AS DOUBLE) / count(order_price) AS aov
FROM g GROUP BY CUBE (order_date, group_age, sex) HAVING count(*) > 0
"""
