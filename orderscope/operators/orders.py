"""Order status and baskets: the relations that almost every analysis starts from.

Partitioning note: ``distinct_orders`` shuffles the orders once, hash-partitioned by
``order_id``.  Everything derived per order afterwards (the anti join to cancellations,
exploding a basket, the broadcast lookup of the catalogue and the regrouping by
``order_id``) keeps that partitioning, so Spark plans no further exchange of order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import basket_size
from orderscope.sources.schemas import CANCEL, CREATE


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``.

    Rows that share an ``order_id`` are exact copies of one order, so keeping any one of
    them equals removing identical rows, at the cost of comparing only the key.
    """
    return orders.dropDuplicates(["order_id"])


def distinct_order_columns(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """``order_id`` and ``columns`` (expressions over one order row), one row per order.

    The columns are computed before the de-duplication, so its shuffle carries only them,
    not whole baskets; this is exact because rows sharing an ``order_id`` are copies.
    """
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def live_order_columns(orders: DataFrame, user_actions: DataFrame, *columns: Column | str) -> DataFrame:
    """``distinct_order_columns`` restricted to orders never cancelled."""
    return distinct_order_columns(orders, *columns).join(cancelled_orders(user_actions), "order_id", "left_anti")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df``, hash-partitioned by ``key``.

    Shuffling once by ``key`` satisfies both the de-duplication and any later grouping or
    join on ``key``; a plain ``distinct()`` would shuffle on all columns and then again.
    Use only where ``key`` is not skewed (order ids).
    """
    return df.repartition(key).distinct()


def cancelled_orders(user_actions: DataFrame) -> DataFrame:
    """Ids of orders with at least one ``cancel_order`` action (column ``order_id``)."""
    return user_actions.filter(F.col("action") == CANCEL).select("order_id").distinct()


def live_orders(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders never cancelled, with their own columns; identical repeated rows once.

    A left anti join, not ``NOT IN``: it ignores NULL ids and can run as a sort-merge join
    when the cancelled set is too large to broadcast.
    """
    return distinct_orders(orders).join(cancelled_orders(user_actions), "order_id", "left_anti")


def with_cancel_flag(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Adds ``is_cancelled`` (boolean, never NULL) to one-row-per-order data."""
    flags = cancelled_orders(user_actions).withColumn("is_cancelled", F.lit(True))
    return orders.join(flags, "order_id", "left").withColumn(
        "is_cancelled", F.coalesce(F.col("is_cancelled"), F.lit(False))
    )


def order_buyers(user_actions: DataFrame) -> DataFrame:
    """Distinct ``(order_id, user_id)`` pairs of the buyer log, partitioned by order."""
    return distinct_by(user_actions.select("order_id", "user_id"), "order_id")


def order_creators(user_actions: DataFrame) -> DataFrame:
    """Distinct ``(order_id, user_id)`` of ``create_order`` actions."""
    return distinct_by(
        user_actions.filter(F.col("action") == CREATE).select("order_id", "user_id"), "order_id"
    )


def order_sizes(orders: DataFrame) -> DataFrame:
    """``order_id, order_size`` for every distinct order (size NULL for empty baskets)."""
    return distinct_order_columns(orders, basket_size().alias("order_size"))


def priced_baskets(orders: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price, size and item names of each order with at least one basket element.

    ``order_price`` sums catalogue prices over the elements, repeats counted; unknown ids
    and NULL prices add nothing, and it is NULL when nothing is priced.  ``order_size``
    counts every element.  ``product_names`` lists each element's name in basket order,
    NULL for unknown ids.  ``orders`` must hold one row per ``order_id``; the columns in
    ``keep`` are carried through.  The catalogue join is an ordinary equi-join: Spark
    broadcasts the catalogue when its measured size allows and shuffles otherwise.
    """
    items = orders.select(
        "order_id", *keep, F.posexplode("product_ids").alias("pos", "product_id")
    )
    items = items.join(products.select("product_id", "name", "price"), "product_id", "left")
    return items.groupBy("order_id", *keep).agg(
        F.sum("price").cast("decimal(22,2)").alias("order_price"),
        F.count(F.lit(1)).alias("order_size"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]
        ).alias("product_names"),
    )
