"""Buyer analyses: age bands, receipts, spend per buyer, order value, largest orders, RFM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.columns import age_years, basket_size, exact_mean, mean_half_up
from orderscope.operators.orders import (
    cancelled_orders, distinct_order_columns, live_order_columns, live_orders,
    order_buyers, order_creators, priced_baskets,
)
from orderscope.operators.quantiles import exact_percentile
from orderscope.operators.totals import attach_totals
from orderscope.plans.sql_common import CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, SIZE, half_up, with_

AGE_BANDS = (("18-24", 18, 24), ("25-29", 25, 29), ("30-35", 30, 35))
NOT_SPECIFIED = "Not specified"


def age_band(age) -> F.Column:
    """Band label by completed years; under 18 and unknown ages share 'Not specified'."""
    expr = F.when(age.between(18, 24), "18-24")
    for label, lo, hi in AGE_BANDS[1:]:
        expr = expr.when(age.between(lo, hi), label)
    return expr.when(age >= 36, "36+").otherwise(NOT_SPECIFIED)


def order_age_groups(orders: DataFrame, user_actions: DataFrame, users: DataFrame,
                     as_of: str = "2022-12-12") -> DataFrame:
    """Live orders of known buyers with basket length, birth date as text and age band."""
    live = live_order_columns(orders, user_actions, basket_size().alias("order_length"))
    rows = live.join(order_buyers(user_actions), "order_id").join(
        users.select("user_id", "birth_date"), "user_id"
    )
    age = age_years("birth_date", F.lit(dt.date.fromisoformat(as_of)))
    return rows.select(
        "order_id", "order_length", "user_id",
        F.coalesce(F.date_format("birth_date", "dd/MM/yyyy"), F.lit(NOT_SPECIFIED)).alias("birth_date"),
        age_band(age).alias("group_age"),
    )


def _age_sql(birth: str, as_of: str) -> str:
    return (
        f"(year({as_of}) - year({birth}) - CASE WHEN month({as_of}) * 100 + day({as_of}) "
        f"< month({birth}) * 100 + day({birth}) THEN 1 ELSE 0 END)"
    )


def _band_sql(age: str) -> str:
    return (
        f"CASE WHEN {age} BETWEEN 18 AND 24 THEN '18-24' WHEN {age} BETWEEN 25 AND 29 THEN '25-29' "
        f"WHEN {age} BETWEEN 30 AND 35 THEN '30-35' WHEN {age} >= 36 THEN '36+' ELSE 'Not specified' END"
    )


_AGE_ROWS_CTE = f"""ag AS (
  SELECT l.order_id, CAST({SIZE} AS BIGINT) AS order_length, b.user_id,
         coalesce(strftime(u.birth_date, '%d/%m/%Y'), 'Not specified') AS birth_date,
         {_band_sql(_age_sql('u.birth_date', "DATE '2022-12-12'"))} AS group_age
  FROM live l JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id)
  JOIN users u ON u.user_id = b.user_id)"""

ORDER_AGE_GROUPS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _AGE_ROWS_CTE) + "SELECT * FROM ag"


def age_group_report(orders: DataFrame, user_actions: DataFrame, users: DataFrame,
                     as_of: str = "2022-12-12") -> DataFrame:
    """Per age band: distinct buyers, live orders, grand totals and mean basket size."""
    rows = order_age_groups(orders, user_actions, users, as_of)
    bands = rows.groupBy("group_age").agg(
        F.count_distinct("user_id").alias("users_count"),
        F.count(F.lit(1)).alias("orders_count"),
        mean_half_up("order_length", 2).alias("avg_orders_len"),
    )
    out = attach_totals(
        bands, F.sum("users_count").alias("total_users_count"),
        F.sum("orders_count").alias("total_orders_count"),
    )
    return out.select(
        "group_age", "users_count", "orders_count", "total_users_count", "total_orders_count",
        "avg_orders_len",
    ).orderBy("group_age")


AGE_GROUP_REPORT_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _AGE_ROWS_CTE) + f"""
, g AS (SELECT group_age, count(DISTINCT user_id) AS users_count, count(*) AS orders_count,
               {half_up('sum(order_length)', 'count(order_length)', 2)} AS avg_orders_len FROM ag GROUP BY 1)
SELECT group_age, users_count, orders_count, CAST(sum(users_count) OVER () AS BIGINT) AS total_users_count,
       CAST(sum(orders_count) OVER () AS BIGINT) AS total_orders_count, avg_orders_len
FROM g ORDER BY group_age
"""


def _receipt_rows(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                  users: DataFrame, known_only: bool) -> DataFrame:
    """Priced live orders per buyer id, with ``creation_time`` kept for later use."""
    priced = priced_baskets(live_orders(orders, user_actions), products, keep=("creation_time",))
    buyers = order_buyers(user_actions)
    if known_only:
        return priced.join(buyers, "order_id").join(users.select("user_id"), "user_id", "left_semi")
    known = users.select("user_id", F.lit(True).alias("known"))
    buyers = buyers.join(known, "user_id", "left").select(
        "order_id", F.when(F.col("known"), F.col("user_id")).alias("user_id")
    )
    return priced.join(buyers, "order_id", "left")


_RECEIPT_COLUMNS = ("order_id", "user_id", "order_price", "order_size", "product_names")


def dated_receipts(orders: DataFrame, user_actions: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """The receipts of known buyers with the ``creation_time`` of their orders, in no order."""
    return _receipt_rows(orders, user_actions, products, users, known_only=True)


def order_receipts(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                   users: DataFrame) -> DataFrame:
    """One priced receipt per live order and known buyer: price, item count, item names."""
    rows = _receipt_rows(orders, user_actions, products, users, known_only=True)
    return rows.select(*_RECEIPT_COLUMNS).orderBy(F.col("order_price").desc_nulls_first(), "order_id")


def order_receipts_all_buyers(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                              users: DataFrame) -> DataFrame:
    """Receipts of every live order; a buyer missing from ``users`` shows as NULL."""
    rows = _receipt_rows(orders, user_actions, products, users, known_only=False)
    return rows.select(*_RECEIPT_COLUMNS).orderBy(F.col("order_price").desc_nulls_first(), "order_id")


_PRICED_CTE = """pr AS (
  SELECT i.order_id, CAST(sum(p.price) AS DECIMAL(22,2)) AS order_price, count(*) AS order_size,
         list(p.name ORDER BY i.pos) AS product_names
  FROM (SELECT order_id, unnest(product_ids) AS product_id, unnest(range(len(product_ids))) AS pos FROM live) i
  LEFT JOIN products p USING (product_id) GROUP BY i.order_id)"""

_RECEIPTS_CTE = """rc AS (
  SELECT pr.order_id, b.user_id, pr.order_price, pr.order_size, pr.product_names
  FROM pr JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id)
  WHERE b.user_id IN (SELECT user_id FROM users))"""

_RECEIPTS = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _PRICED_CTE, _RECEIPTS_CTE)

ORDER_RECEIPTS_SQL = _RECEIPTS + "SELECT * FROM rc ORDER BY order_price DESC NULLS FIRST, order_id"

ORDER_RECEIPTS_ALL_BUYERS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _PRICED_CTE) + """
SELECT pr.order_id, CASE WHEN b.user_id IN (SELECT user_id FROM users) THEN b.user_id END AS user_id,
       pr.order_price, pr.order_size, pr.product_names
FROM pr LEFT JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id)
ORDER BY order_price DESC NULLS FIRST, order_id
"""


def _spend(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_price").cast("decimal(22,2)").alias("total_price"),
        F.sum("order_size").alias("total_products"),
    )


def _spend_order() -> tuple[F.Column, ...]:
    return F.col("total_price").desc_nulls_first(), F.col("total_orders").desc(), F.col("user_id")


def user_spend(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
               users: DataFrame) -> DataFrame:
    """Orders, spend and items per known buyer over live orders, biggest spenders first."""
    receipts = _receipt_rows(orders, user_actions, products, users, known_only=True)
    return _spend(receipts).orderBy(*_spend_order())


def top_spenders(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                 users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known buyers who spent most (ties: more orders, then lower id)."""
    receipts = _receipt_rows(orders, user_actions, products, users, known_only=True)
    return _spend(receipts).orderBy(*_spend_order()).limit(k)


_SPEND_CTE = """sp AS (SELECT user_id, count(*) AS total_orders, CAST(sum(order_price) AS DECIMAL(22,2)) AS total_price,
                    CAST(sum(order_size) AS BIGINT) AS total_products FROM rc GROUP BY user_id)"""

USER_SPEND_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _PRICED_CTE, _RECEIPTS_CTE, _SPEND_CTE) + """
SELECT * FROM sp ORDER BY total_price DESC NULLS FIRST, total_orders DESC, user_id
"""

TOP_SPENDERS_SQL = USER_SPEND_SQL + " LIMIT 5"


def user_spend_stats(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                     users: DataFrame) -> DataFrame:
    """One row: mean, median and range of orders per buyer and of spend per buyer.

    Orders per buyer take few distinct values, so Spark's exact ``percentile`` is cheap;
    the median of spend uses ``exact_percentile``, which never gathers every distinct amount
    in one task.
    """
    spend = _spend(_receipt_rows(orders, user_actions, products, users, known_only=True))
    base = spend.agg(
        F.avg("total_orders").alias("avg_total_orders"),
        F.percentile("total_orders", 0.5).alias("median_orders"),
        F.min("total_orders").alias("min_total_orders"),
        F.max("total_orders").alias("max_total_orders"),
        exact_mean("total_price").alias("avg_total_price"),
        F.min("total_price").alias("min_total_price"),
        F.max("total_price").alias("max_total_price"),
    )
    median = exact_percentile(spend, "total_price", 0.5).select(F.col("value").alias("median_price"))
    return base.crossJoin(median).select(
        "avg_total_orders", F.col("median_orders").cast("double"), "min_total_orders",
        "max_total_orders", "avg_total_price", "median_price", "min_total_price", "max_total_price",
    )


USER_SPEND_STATS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _PRICED_CTE, _RECEIPTS_CTE, _SPEND_CTE) + """
SELECT avg(total_orders) AS avg_total_orders, CAST(quantile_cont(total_orders, 0.5) AS DOUBLE) AS median_orders,
       min(total_orders) AS min_total_orders, max(total_orders) AS max_total_orders,
       CAST(sum(total_price) AS DOUBLE) / count(total_price) AS avg_total_price,
       quantile_cont(CAST(total_price AS DOUBLE), 0.5) AS median_price,
       min(total_price) AS min_total_price, max(total_price) AS max_total_price
FROM sp
"""


def order_value_report(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                       users: DataFrame) -> DataFrame:
    """Average order value: mean, exact median and range of priced receipts of known buyers."""
    receipts = _receipt_rows(orders, user_actions, products, users, known_only=True).select("order_price")
    base = receipts.agg(
        exact_mean("order_price").alias("avg_total_price"),
        F.min("order_price").alias("min_total_price"),
        F.max("order_price").alias("max_total_price"),
    )
    median = exact_percentile(receipts, "order_price", 0.5).select(F.col("value").alias("median_price"))
    return base.crossJoin(median).select(
        "avg_total_price", "median_price", "min_total_price", "max_total_price"
    )


ORDER_VALUE_REPORT_SQL = _RECEIPTS + """
SELECT CAST(sum(order_price) AS DOUBLE) / count(order_price) AS avg_total_price,
       quantile_cont(CAST(order_price AS DOUBLE), 0.5) AS median_price,
       min(order_price) AS min_total_price, max(order_price) AS max_total_price
FROM rc WHERE order_price IS NOT NULL
"""


def largest_orders_report(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame,
                          users: DataFrame, couriers: DataFrame) -> DataFrame:
    """Who placed and who carried the live, created orders of the largest basket size.

    The maximum size is taken over all orders, cancelled ones included, so the result is
    empty when every largest order was cancelled.  The few chosen orders are found first;
    the action logs are then filtered to them by semi joins, which Spark broadcasts, so
    the large logs are never shuffled for the sake of a handful of rows.  Ages are
    completed years on the date of the last buyer action.
    """
    d = distinct_order_columns(orders, basket_size().alias("size"))
    top = d.join(F.broadcast(d.agg(F.max("size").alias("size"))), "size").select("order_id")
    chosen = top.join(cancelled_orders(user_actions), "order_id", "left_anti")
    creators = order_creators(user_actions).join(chosen, "order_id", "left_semi")
    carriers = courier_actions.select("order_id", "courier_id").join(chosen, "order_id", "left_semi").distinct()
    as_of = user_actions.agg(F.to_date(F.max("time")).alias("as_of"))
    rows = creators.join(carriers, "order_id", "left").crossJoin(F.broadcast(as_of))
    rows = rows.join(users.select("user_id", F.col("birth_date").alias("ub")), "user_id", "left")
    rows = rows.join(couriers.select("courier_id", F.col("birth_date").alias("cb")), "courier_id", "left")
    return rows.select(
        "order_id", "user_id", age_years("ub", "as_of").alias("user_age"),
        "courier_id", age_years("cb", "as_of").alias("courier_age"),
    ).distinct().orderBy("order_id", "user_id", F.col("courier_id").asc_nulls_last())


LARGEST_ORDERS_REPORT_SQL = with_(ORDERS_CTE, CANCELLED_CTE) + f"""
, m AS (SELECT max(len(product_ids)) AS m FROM ord),
ch AS (SELECT order_id FROM ord, m WHERE len(product_ids) = m.m AND order_id NOT IN (SELECT order_id FROM canc)),
cr AS (SELECT DISTINCT order_id, user_id FROM user_actions WHERE action = 'create_order' AND order_id IN (SELECT order_id FROM ch)),
ca AS (SELECT DISTINCT order_id, courier_id FROM courier_actions WHERE order_id IN (SELECT order_id FROM ch)),
asof_d AS (SELECT CAST(max(time) AS DATE) AS d FROM user_actions)
SELECT DISTINCT cr.order_id, cr.user_id, CAST({_age_sql('u.birth_date', 'asof_d.d')} AS INTEGER) AS user_age,
       ca.courier_id, CAST({_age_sql('c.birth_date', 'asof_d.d')} AS INTEGER) AS courier_age
FROM cr LEFT JOIN ca USING (order_id) CROSS JOIN asof_d
LEFT JOIN users u ON u.user_id = cr.user_id LEFT JOIN couriers c ON c.courier_id = ca.courier_id
ORDER BY 1, 2, 4 NULLS LAST
"""


def user_rfm(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
             users: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per known buyer from live receipts.

    Recency is counted from the day after the latest order creation in the data.
    """
    receipts = _receipt_rows(orders, user_actions, products, users, known_only=True)
    # A maximum is not changed by repeated rows, so no de-duplication (and no shuffle) is needed.
    as_of = orders.agg(F.date_add(F.to_date(F.max("creation_time")), 1).alias("as_of"))
    per_user = receipts.groupBy("user_id").agg(
        F.to_date(F.max("creation_time")).alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_price"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
    )
    return per_user.crossJoin(F.broadcast(as_of)).select(
        "user_id", "last_order_date",
        F.datediff("as_of", "last_order_date").cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


USER_RFM_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE, _PRICED_CTE, _RECEIPTS_CTE) + """
, asof_d AS (SELECT CAST(max(creation_time) AS DATE) + 1 AS d FROM ord)
SELECT rc.user_id, CAST(max(o.creation_time) AS DATE) AS last_order_date,
       CAST(any_value(asof_d.d) - CAST(max(o.creation_time) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(coalesce(sum(rc.order_price), 0) AS DECIMAL(22,2)) AS monetary
FROM rc JOIN ord o USING (order_id) CROSS JOIN asof_d GROUP BY rc.user_id
"""


# Upper bounds (exclusive) of the order-value bands, in roubles; the last band is open.
PRICE_BAND_EDGES = (250, 500, 1000, 2000)


def _band_label(lo: int | None, hi: int | None) -> str:
    if lo is None:
        return f"<{hi}"
    return f"{lo}+" if hi is None else f"{lo}-{hi}"


def basket_price_bands(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                       users: DataFrame, edges: tuple[int, ...] = PRICE_BAND_EDGES) -> DataFrame:
    """Orders, revenue and mean basket size per band of order value.

    Uses the priced receipts of live orders of known buyers; an order with nothing priced
    falls in no band.  Bands are ``[edge_i, edge_i+1)``, labelled like ``250-500``, and every
    band appears, with zero orders when empty.  ``revenue_share`` is the band's revenue ÷
    all banded revenue × 100, unrounded.
    """
    spark = orders.sparkSession
    bounds = [None, *edges, None]
    bands = spark.createDataFrame(
        [(i, _band_label(bounds[i], bounds[i + 1])) for i in range(len(edges) + 1)],
        "band_no int, price_band string",
    )
    price = F.col("order_price")
    band_no = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        band_no = F.when(price < edges[i], F.lit(i)).otherwise(band_no)
    receipts = _receipt_rows(orders, user_actions, products, users, known_only=True).filter(price.isNotNull())
    per = receipts.groupBy(band_no.alias("band_no")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_price").cast("decimal(22,2)").alias("revenue"),
        F.sum("order_size").alias("items"),
    )
    out = F.broadcast(bands).join(per, "band_no", "left").select(
        "band_no", "price_band",
        F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        F.col("items"),
    )
    with_total = attach_totals(out, F.sum("revenue").alias("all_revenue"))
    return with_total.select(
        "price_band", "orders", "revenue",
        F.try_divide(F.col("revenue").cast("double") * 100, F.col("all_revenue").cast("double")).alias("revenue_share"),
        F.try_divide(F.col("items").cast("double"), F.col("orders").cast("double")).alias("avg_order_size"),
    ).orderBy("band_no")


BASKET_PRICE_BANDS_SQL = _RECEIPTS + """
, b AS (SELECT * FROM (VALUES (0, '<250'), (1, '250-500'), (2, '500-1000'), (3, '1000-2000'), (4, '2000+')) t(band_no, price_band)),
r AS (SELECT CASE WHEN order_price < 250 THEN 0 WHEN order_price < 500 THEN 1 WHEN order_price < 1000 THEN 2
                  WHEN order_price < 2000 THEN 3 ELSE 4 END AS band_no, order_price, order_size
      FROM rc WHERE order_price IS NOT NULL),
p AS (SELECT band_no, count(*) AS orders, CAST(sum(order_price) AS DECIMAL(22,2)) AS revenue, sum(order_size) AS items
      FROM r GROUP BY 1),
j AS (SELECT b.band_no, b.price_band, coalesce(p.orders, 0) AS orders,
             coalesce(p.revenue, CAST(0 AS DECIMAL(22,2))) AS revenue, p.items FROM b LEFT JOIN p USING (band_no))
SELECT price_band, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(revenue AS DOUBLE) * 100 / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(items AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0) AS avg_order_size
FROM j ORDER BY band_no
"""
