"""Data-quality checks of the raw tables.

The tables arrive from an operational database and two device event logs, so keys may not
resolve, events may be logged twice or out of order, and personal data may be missing or
implausible.  Each check returns one row per finding, so the findings can be counted,
joined back or published like any other table.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.functions.columns import age_years, labels
from orderscope.operators.orders import distinct_orders
from orderscope.plans.sql_common import ORDERS_CTE, with_
from orderscope.sources.schemas import ACCEPT, CANCEL, CREATE, DELIVER


def _unresolved(relation: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Distinct non-NULL child values, and how many of them the parent column lacks."""
    c = child.toDF("k").filter(F.col("k").isNotNull()).distinct()
    p = parent.toDF("k").distinct().withColumn("hit", F.lit(True))
    return c.join(p, "k", "left").agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("hit").isNull()).alias("unresolved"),
    )


def orphan_references(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame,
                      products: DataFrame, users: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per relation (child column -> parent column): distinct child values, unresolved ones."""
    order_ids = orders.select("order_id")
    checks = [
        ("user_actions.order_id->delivery_orders.order_id", user_actions.select("order_id"), order_ids),
        ("courier_actions.order_id->delivery_orders.order_id", courier_actions.select("order_id"), order_ids),
        ("delivery_orders.product_ids->products.product_id",
         orders.select(F.explode("product_ids")), products.select("product_id")),
        ("user_actions.user_id->users.user_id", user_actions.select("user_id"), users.select("user_id")),
        ("courier_actions.courier_id->couriers.courier_id",
         courier_actions.select("courier_id"), couriers.select("courier_id")),
        ("delivery_orders.order_id->user_actions.order_id", order_ids, user_actions.select("order_id")),
    ]
    out = None
    for relation, child, parent in checks:
        part = _unresolved(relation, child, parent)
        out = part if out is None else out.unionByName(part)
    return out


def _orphan_sql(rel: str, child: str, parent: str) -> str:
    return (
        f"SELECT '{rel}' AS relation, count(*) AS checked, count(*) FILTER (WHERE k NOT IN ({parent})) AS unresolved "
        f"FROM (SELECT DISTINCT k FROM ({child}) c(k) WHERE k IS NOT NULL)"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _orphan_sql("user_actions.order_id->delivery_orders.order_id", "SELECT order_id FROM user_actions",
                "SELECT order_id FROM delivery_orders"),
    _orphan_sql("courier_actions.order_id->delivery_orders.order_id", "SELECT order_id FROM courier_actions",
                "SELECT order_id FROM delivery_orders"),
    _orphan_sql("delivery_orders.product_ids->products.product_id",
                "SELECT unnest(product_ids) FROM delivery_orders", "SELECT product_id FROM products"),
    _orphan_sql("user_actions.user_id->users.user_id", "SELECT user_id FROM user_actions",
                "SELECT user_id FROM users"),
    _orphan_sql("courier_actions.courier_id->couriers.courier_id", "SELECT courier_id FROM courier_actions",
                "SELECT courier_id FROM couriers"),
    _orphan_sql("delivery_orders.order_id->user_actions.order_id", "SELECT order_id FROM delivery_orders",
                "SELECT order_id FROM user_actions"),
])


def duplicate_events(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Action rows logged more than once, with their number of identical copies."""
    def dups(df: DataFrame, table: str, actor: str) -> DataFrame:
        g = df.groupBy("order_id", actor, "action", "time").agg(F.count(F.lit(1)).alias("copies"))
        return g.filter(F.col("copies") > 1).select(
            F.lit(table).alias("table_name"), "order_id", F.col(actor).alias("actor_id"),
            "action", "time", "copies",
        )
    return dups(user_actions, "user_actions", "user_id").unionByName(
        dups(courier_actions, "courier_actions", "courier_id")
    )


DUPLICATE_EVENTS_SQL = """
SELECT 'user_actions' AS table_name, order_id, user_id AS actor_id, action, time, count(*) AS copies
FROM user_actions GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'courier_actions', order_id, courier_id, action, time, count(*)
FROM courier_actions GROUP BY ALL HAVING count(*) > 1
"""


def event_sequence_anomalies(orders: DataFrame, user_actions: DataFrame,
                             courier_actions: DataFrame) -> DataFrame:
    """Orders whose events break the order create -> (cancel) -> accept -> deliver.

    The three tables are projected to one common shape and grouped once by ``order_id``
    (one shuffle, combined map-side) instead of joining three per-order aggregates.
    """
    null_t = F.lit(None).cast("timestamp_ntz")
    null_l = F.lit(None).cast("long")

    def shape(df: DataFrame, create=null_t, cancel=null_t, accept=null_t, deliver=null_t,
              courier=null_l, event=null_t, created=null_t) -> DataFrame:
        return df.select(
            "order_id", create.alias("create_t"), cancel.alias("cancel_t"), accept.alias("accept_t"),
            deliver.alias("deliver_t"), courier.alias("acc_courier"), event.alias("event_t"),
            created.alias("created_t"),
        )

    act = F.col("action")
    rows = shape(
        user_actions,
        create=F.when(act == CREATE, F.col("time")), cancel=F.when(act == CANCEL, F.col("time")),
        event=F.col("time"),
    ).unionByName(shape(
        courier_actions,
        accept=F.when(act == ACCEPT, F.col("time")), deliver=F.when(act == DELIVER, F.col("time")),
        courier=F.when(act == ACCEPT, F.col("courier_id")), event=F.col("time"),
    )).unionByName(shape(orders, created=F.col("creation_time")))
    o = rows.groupBy("order_id").agg(
        F.min("create_t").alias("cr"), F.min("cancel_t").alias("ca"),
        F.min("accept_t").alias("ac"), F.min("deliver_t").alias("de"),
        F.min("acc_courier").alias("c_lo"), F.max("acc_courier").alias("c_hi"),
        F.min("event_t").alias("ev"), F.min("created_t").alias("created"),
    )
    c = F.col
    found = labels(
        (c("ca").isNotNull() & (c("cr").isNull() | (c("ca") < c("cr"))), "cancel_before_create"),
        (c("de").isNotNull() & c("ac").isNull(), "deliver_without_accept"),
        (c("de") < c("ac"), "deliver_before_accept"),
        (c("de").isNotNull() & c("ca").isNotNull(), "delivered_but_cancelled"),
        (c("ev") < c("created"), "event_before_creation"),
        (c("c_lo") != c("c_hi"), "several_couriers"),
    )
    return o.select("order_id", F.explode(found).alias("anomaly"))


EVENT_SEQUENCE_ANOMALIES_SQL = """
WITH u AS (SELECT order_id, min(time) FILTER (WHERE action = 'create_order') AS cr,
                  min(time) FILTER (WHERE action = 'cancel_order') AS ca, min(time) AS ev FROM user_actions GROUP BY 1),
c AS (SELECT order_id, min(time) FILTER (WHERE action = 'accept_order') AS ac,
             min(time) FILTER (WHERE action = 'deliver_order') AS de,
             count(DISTINCT courier_id) FILTER (WHERE action = 'accept_order') AS nc, min(time) AS ev FROM courier_actions GROUP BY 1),
o AS (SELECT order_id, min(creation_time) AS created FROM delivery_orders GROUP BY 1),
k AS (SELECT order_id FROM u UNION SELECT order_id FROM c UNION SELECT order_id FROM o),
a AS (SELECT k.order_id, u.cr, u.ca, c.ac, c.de, c.nc, least(u.ev, c.ev) AS ev, o.created
      FROM k LEFT JOIN u USING (order_id) LEFT JOIN c USING (order_id) LEFT JOIN o USING (order_id))
SELECT order_id, 'cancel_before_create' AS anomaly FROM a WHERE ca IS NOT NULL AND (cr IS NULL OR ca < cr)
UNION ALL SELECT order_id, 'deliver_without_accept' FROM a WHERE de IS NOT NULL AND ac IS NULL
UNION ALL SELECT order_id, 'deliver_before_accept' FROM a WHERE de < ac
UNION ALL SELECT order_id, 'delivered_but_cancelled' FROM a WHERE de IS NOT NULL AND ca IS NOT NULL
UNION ALL SELECT order_id, 'event_before_creation' FROM a WHERE ev < created
UNION ALL SELECT order_id, 'several_couriers' FROM a WHERE nc >= 2
"""


def basket_anomalies(orders: DataFrame, products: DataFrame, max_items: int = 9) -> DataFrame:
    """Orders whose basket is missing, empty, oversized or names unknown or unpriced products."""
    d = distinct_orders(orders).select(
        "order_id", "product_ids", F.array_size("product_ids").cast("long").alias("elements")
    )
    items = d.select("order_id", F.explode("product_ids").alias("product_id")).join(
        products.select("product_id", F.lit(True).alias("known"), F.col("price").isNull().alias("unpriced")),
        "product_id", "left",
    )
    flags = items.groupBy("order_id").agg(
        F.max(F.col("known").isNull()).alias("unknown"),
        F.max(F.coalesce(F.col("unpriced"), F.lit(False))).alias("unpriced"),
    )
    rows = d.join(flags, "order_id", "left")
    found = labels(
        (F.col("product_ids").isNull(), "null_basket"),
        (F.col("elements") == 0, "empty_basket"),
        (F.col("elements") > max_items, "oversized"),
        (F.coalesce(F.col("unknown"), F.lit(False)), "unknown_product"),
        (F.coalesce(F.col("unpriced"), F.lit(False)), "unpriced_product"),
    )
    return rows.select("order_id", F.explode(found).alias("issue"), "elements")


BASKET_ANOMALIES_SQL = with_(ORDERS_CTE) + """
, i AS (SELECT order_id, unnest(product_ids) AS product_id FROM ord),
f AS (SELECT i.order_id, bool_or(p.product_id IS NULL) AS unknown, bool_or(p.product_id IS NOT NULL AND p.price IS NULL) AS unpriced
      FROM i LEFT JOIN products p USING (product_id) GROUP BY 1),
a AS (SELECT o.order_id, o.product_ids, CAST(len(o.product_ids) AS BIGINT) AS elements, f.unknown, f.unpriced
      FROM ord o LEFT JOIN f USING (order_id))
SELECT order_id, 'null_basket' AS issue, elements FROM a WHERE product_ids IS NULL
UNION ALL SELECT order_id, 'empty_basket', elements FROM a WHERE elements = 0
UNION ALL SELECT order_id, 'oversized', elements FROM a WHERE elements > 9
UNION ALL SELECT order_id, 'unknown_product', elements FROM a WHERE unknown
UNION ALL SELECT order_id, 'unpriced_product', elements FROM a WHERE unpriced
"""


def person_record_anomalies(users: DataFrame, couriers: DataFrame, as_of: str = "2022-12-12") -> DataFrame:
    """Buyer and courier records with missing or implausible personal data."""
    day = F.lit(dt.date.fromisoformat(as_of))

    def issues(df: DataFrame, table: str, key: str) -> DataFrame:
        age = age_years("birth_date", day)
        found = labels(
            (F.col("birth_date").isNull(), "null_birth_date"),
            (F.col("sex").isNull(), "null_sex"),
            (age < 18, "under_18"),
            (age > 100, "over_100"),
            (F.col("sex").isNotNull() & ~F.col("sex").isin("male", "female"), "unknown_sex"),
        )
        return df.select(
            F.lit(table).alias("table_name"), F.col(key).alias("person_id"), F.explode(found).alias("issue")
        )
    return issues(users, "users", "user_id").unionByName(issues(couriers, "couriers", "courier_id"))


def _person_sql(table: str, key: str) -> str:
    age = (
        "(year(DATE '2022-12-12') - year(birth_date) - CASE WHEN 1200 + 12 "
        "< month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END)"
    )
    return f"""
SELECT '{table}' AS table_name, {key} AS person_id, 'null_birth_date' AS issue FROM {table} WHERE birth_date IS NULL
UNION ALL SELECT '{table}', {key}, 'null_sex' FROM {table} WHERE sex IS NULL
UNION ALL SELECT '{table}', {key}, 'under_18' FROM {table} WHERE {age} < 18
UNION ALL SELECT '{table}', {key}, 'over_100' FROM {table} WHERE {age} > 100
UNION ALL SELECT '{table}', {key}, 'unknown_sex' FROM {table} WHERE sex IS NOT NULL AND sex NOT IN ('male', 'female')"""


PERSON_RECORD_ANOMALIES_SQL = _person_sql("users", "user_id") + "\nUNION ALL" + _person_sql("couriers", "courier_id")


def normal_name(name) -> F.Column:
    """Unicode NFC, outer white space removed, inner runs made one space, lower case.

    Spark has no Unicode normalisation function, so this one expression runs as a
    vectorised pandas UDF; it is applied to the catalogue only, never to order rows.
    """

    @F.pandas_udf(T.StringType())
    def normalise(names: pd.Series) -> pd.Series:
        import re
        import unicodedata

        space = re.compile(r"\s+")

        def one(s):
            if s is None or (isinstance(s, float) and pd.isna(s)):
                return None
            return space.sub(" ", unicodedata.normalize("NFC", s).strip()).lower()

        return names.map(one)

    return normalise(name)


def catalogue_name_collisions(products: DataFrame) -> DataFrame:
    """Groups of product ids whose names coincide once case, spacing and Unicode form are ignored."""
    named = products.filter(F.col("name").isNotNull()).select(
        "product_id", "name", normal_name(F.col("name")).alias("normal_name")
    )
    return named.groupBy("normal_name").agg(
        F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        F.count_distinct("name").alias("raw_variants"),
    ).filter(F.array_size("product_ids") >= 2).orderBy("normal_name")
