"""Product analyses: units sold, revenue and its correlations, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import pearson, share_percent, unordered_pairs
from orderscope.operators.orders import live_orders
from orderscope.operators.totals import attach_totals
from orderscope.plans.sql_common import CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, with_

_LIVE = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE)


def _purchase_counts(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    items = live_orders(orders, user_actions).select(F.explode("product_ids").alias("product_id"))
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_purchased"))


def product_purchase_counts(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Units of each product id sold in live orders (repeats in a basket counted)."""
    return _purchase_counts(orders, user_actions).orderBy(
        F.col("times_purchased").desc(), F.col("product_id")
    )


PRODUCT_PURCHASE_COUNTS_SQL = _LIVE + """
SELECT product_id, count(*) AS times_purchased
FROM (SELECT unnest(product_ids) AS product_id FROM live) GROUP BY product_id ORDER BY 2 DESC, 1
"""


def product_revenue_report(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, revenue share, grand total (GMV) and three Pearson correlations.

    Ids missing from the catalogue stay, with NULL name, price and revenue.  The totals and
    correlations come from one distributed aggregate over the per-product rows.
    """
    counts = _purchase_counts(orders, user_actions).join(
        products.select("product_id", "name", "price"), "product_id", "left"
    ).withColumn(
        "product_revenue", (F.col("price") * F.col("times_purchased")).cast("decimal(22,2)")
    )
    out = attach_totals(
        counts,
        F.sum("product_revenue").cast("decimal(22,2)").alias("total_revenue"),
        pearson("price", "times_purchased").alias("price_sales_corr"),
        pearson("price", "product_revenue").alias("price_revenue_corr"),
        pearson("times_purchased", "product_revenue").alias("sales_revenue_corr"),
    )
    return out.select(
        "product_id", "name", "price", "times_purchased", "product_revenue", "total_revenue",
        share_percent("product_revenue", "total_revenue").alias("revenue_percentage"),
        "price_sales_corr", "price_revenue_corr", "sales_revenue_corr",
    ).orderBy(F.col("revenue_percentage").desc_nulls_first(), F.col("product_id"))


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN isnan(corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE))) THEN NULL "
        f"ELSE corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) END"
    )


PRODUCT_REVENUE_REPORT_SQL = _LIVE + f"""
, c AS (SELECT product_id, count(*) AS times_purchased FROM (SELECT unnest(product_ids) AS product_id FROM live) GROUP BY 1),
r AS (SELECT c.product_id, p.name, p.price, c.times_purchased,
             CAST(p.price * c.times_purchased AS DECIMAL(22,2)) AS product_revenue
      FROM c LEFT JOIN products p USING (product_id)),
t AS (SELECT CAST(sum(product_revenue) AS DECIMAL(22,2)) AS total_revenue,
             {_corr_sql('price', 'times_purchased')} AS price_sales_corr,
             {_corr_sql('price', 'product_revenue')} AS price_revenue_corr,
             {_corr_sql('times_purchased', 'product_revenue')} AS sales_revenue_corr FROM r)
SELECT r.*, t.total_revenue,
       CASE WHEN t.total_revenue <> 0 THEN CAST(r.product_revenue * 100 AS DOUBLE) / CAST(t.total_revenue AS DOUBLE) END AS revenue_percentage,
       t.price_sales_corr, t.price_revenue_corr, t.sales_revenue_corr
FROM r, t ORDER BY revenue_percentage DESC NULLS FIRST, product_id
"""


def product_pairs_report(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Live orders holding each unordered pair of different product *names*.

    Each live basket is mapped to its set of catalogue names (unknown ids and NULL names
    drop out; two ids sharing a name give one name).  The pairs of that sorted set are
    generated inside the row, so an order's pairs never need a self join, and the only
    shuffle after the per-order grouping carries pairs, combined map-side.
    """
    items = live_orders(orders, user_actions).select(
        "order_id", F.explode("product_ids").alias("product_id")
    )
    named = items.join(
        products.filter(F.col("name").isNotNull()).select("product_id", "name"), "product_id"
    )
    names = named.groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    pairs = names.select(F.explode(unordered_pairs("names")).alias("p"))
    return pairs.groupBy(F.array(F.col("p.a"), F.col("p.b")).alias("pair")).agg(
        F.count(F.lit(1)).alias("count_pair")
    ).orderBy(F.col("count_pair").desc(), F.col("pair"))


PRODUCT_PAIRS_REPORT_SQL = _LIVE + """
, n AS (SELECT DISTINCT l.order_id, p.name FROM (SELECT order_id, unnest(product_ids) AS product_id FROM live) l
        JOIN products p USING (product_id) WHERE p.name IS NOT NULL)
SELECT [a.name, b.name] AS pair, count(*) AS count_pair
FROM n a JOIN n b ON a.order_id = b.order_id AND a.name < b.name
GROUP BY a.name, b.name ORDER BY count_pair DESC, pair
"""


def product_pairs_by_id(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Live orders holding each unordered pair of different product ids, unknown ids too.

    Pairs come straight from each basket's sorted distinct ids, so no join is needed.
    """
    ids = F.array_sort(F.array_distinct(F.filter("product_ids", lambda x: x.isNotNull())))
    pairs = live_orders(orders, user_actions).select(F.explode(unordered_pairs(ids)).alias("p"))
    return pairs.groupBy(
        F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("count_pair")).orderBy(
        F.col("count_pair").desc(), "product_a", "product_b"
    )


PRODUCT_PAIRS_BY_ID_SQL = _LIVE + """
, n AS (SELECT DISTINCT order_id, unnest(product_ids) AS product_id FROM live)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS count_pair
FROM n a JOIN n b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""


def product_daily_sales(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product and day of order creation, over live orders."""
    items = live_orders(orders, user_actions).select(
        F.to_date("creation_time").alias("order_date"), F.explode("product_ids").alias("product_id")
    )
    units = items.groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("units"))
    return units.join(products.select("product_id", "price"), "product_id", "left").select(
        "order_date", "product_id", "units",
        (F.col("units") * F.col("price")).cast("decimal(22,2)").alias("revenue"),
    )


PRODUCT_DAILY_SALES_SQL = _LIVE + """
, u AS (SELECT CAST(creation_time AS DATE) AS order_date, unnest(product_ids) AS product_id FROM live),
g AS (SELECT order_date, product_id, count(*) AS units FROM u GROUP BY 1, 2)
SELECT g.order_date, g.product_id, g.units, CAST(g.units * p.price AS DECIMAL(22,2)) AS revenue
FROM g LEFT JOIN products p USING (product_id)
"""


def approx_top_products(orders: DataFrame, user_actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling product ids by units in live orders.

    Units are summed with map-side partial aggregation, whose state per task is bounded
    by the number of distinct products, and the top ``k`` is a bounded top-k
    (``TakeOrderedAndProject``); the counts are therefore exact, which is within any
    approximation bound.
    """
    return _purchase_counts(orders, user_actions).select(
        "product_id", F.col("times_purchased").alias("units")
    ).orderBy(F.col("units").desc(), "product_id").limit(k)
