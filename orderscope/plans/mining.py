"""Products bought together: association rules, frequent itemsets and product bundles.

Baskets here are the *distinct catalogue* product ids of each live order.  Pairs are
generated inside each basket row (see ``unordered_pairs``) and counted with map-side
partial aggregation; itemsets of any size come from Spark ML's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import unordered_pairs
from orderscope.operators.components import connected_components
from orderscope.operators.orders import live_orders


def catalogue_baskets(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, items``: sorted distinct catalogue ids of every live order (maybe empty).

    Unknown ids are removed by a join with the catalogue; the regrouping by ``order_id``
    reuses the partitioning of the live orders, and orders left without items keep an
    empty basket so that they still count as transactions.
    """
    live = live_orders(orders, user_actions)
    known = live.select("order_id", F.explode("product_ids").alias("product_id")).join(
        products.select("product_id"), "product_id", "left_semi"
    ).groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    return live.select("order_id").join(known, "order_id", "left").select(
        "order_id", F.coalesce(F.col("items"), F.array().cast("array<bigint>")).alias("items")
    )


def product_association_rules(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                              min_orders: int = 20) -> DataFrame:
    """Rules 'bought a, also bought b' with support, confidence and lift, both directions.

    ``N`` counts live orders holding at least one catalogue product.
    """
    baskets = catalogue_baskets(orders, user_actions, products).filter(F.array_size("items") > 0)
    n_total = baskets.agg(F.count(F.lit(1)).alias("n_total"))
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_item")
    )
    pairs = baskets.select(F.explode(unordered_pairs("items")).alias("p")).groupBy(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")
    ).agg(F.count(F.lit(1)).alias("n_ab")).filter(F.col("n_ab") >= min_orders)
    directed = pairs.select("a", "b", "n_ab").unionByName(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_ab")
    )
    rules = (
        directed.join(singles.select(F.col("item").alias("a"), F.col("n_item").alias("n_a")), "a")
        .join(singles.select(F.col("item").alias("b"), F.col("n_item").alias("n_b")), "b")
        .crossJoin(F.broadcast(n_total))
    )
    confidence = F.col("n_ab") / F.col("n_a")
    return rules.select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"),
        F.col("n_ab").alias("orders_both"),
        (F.col("n_ab") / F.col("n_total")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / F.col("n_total"))).alias("lift"),
    ).orderBy("antecedent", "consequent")


PRODUCT_ASSOCIATION_RULES_SQL = """
WITH canc AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
live AS (SELECT DISTINCT order_id, product_ids FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM canc)),
b AS (SELECT DISTINCT order_id, product_id FROM (SELECT order_id, unnest(product_ids) AS product_id FROM live)
      WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n_ab FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.a AS antecedent, p.b AS consequent, p.n_ab AS orders_both, p.n_ab / n.n AS support,
       p.n_ab / sa.c AS confidence, (p.n_ab / sa.c) / (sb.c / n.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b CROSS JOIN n ORDER BY 1, 2
"""


def frequent_itemsets(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                      min_support: float = 0.002) -> DataFrame:
    """Every set of catalogue products contained in at least ``min_support * N`` live baskets.

    ``N`` counts all live orders.  Spark ML's FP-growth partitions the conditional
    pattern trees by item, so no basket set is gathered on one machine.
    """
    baskets = catalogue_baskets(orders, user_actions, products)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    n_total = baskets.agg(F.count(F.lit(1)).alias("n_total"))
    return model.freqItemsets.crossJoin(F.broadcast(n_total)).select(
        F.array_sort("items").alias("items"),
        F.array_size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.col("n_total")).alias("support"),
    ).orderBy("size", "items")


def product_bundle_components(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                              min_orders: int = 20) -> DataFrame:
    """Products linked by frequent co-purchase, grouped into connected components."""
    baskets = catalogue_baskets(orders, user_actions, products).filter(F.array_size("items") > 1)
    edges = baskets.select(F.explode(unordered_pairs("items")).alias("p")).groupBy(
        F.col("p.a").alias("src"), F.col("p.b").alias("dst")
    ).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), "component", "component_size"
    ).orderBy("product_id")
