"""Revenue at the prices that were in force when orders were placed, and how demand answered price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.columns import DAY_MICROS, from_wall_micros, wall_micros
from orderscope.operators.intervals import split_at
from orderscope.operators.orders import live_order_columns
from orderscope.operators.running import totals_before
from orderscope.plans.sql_common import CANCELLED_CTE, LIVE_CTE, ORDERS_CTE, with_
from orderscope.sources.publish import checkpoint_root


def price_periods(price_history: DataFrame) -> DataFrame:
    """``product_id, sale_price, valid_from, valid_to``: each price with the time it held (``valid_to`` excluded).

    Of several prices from one moment the highest counts.  The latest price has no end.
    """
    prices = price_history.groupBy("product_id", "valid_from").agg(F.max("price").alias("sale_price"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return prices.withColumn("valid_to", following)


def revenue_at_sale_prices(orders: DataFrame, user_actions: DataFrame, products: DataFrame,
                           price_history: DataFrame) -> DataFrame:
    """Per day: live revenue at the prices of each order's own time, unpriced units, and revenue at today's prices.

    An element meets only the periods of its own product, of which one at most holds its time.  A
    popular product is spread over many tasks, as the few prices are the side that is copied.
    """
    live = live_order_columns(orders, user_actions, "creation_time", "product_ids")
    items = live.select("creation_time", F.posexplode_outer("product_ids").alias("pos", "product_id"))
    periods = price_periods(price_history).withColumnRenamed("product_id", "priced_id")
    at = F.col("creation_time")
    held = (F.col("product_id") == F.col("priced_id")) & (at >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    priced = items.join(periods, held, "left").join(products.select("product_id", "price"), "product_id", "left")

    def revenue(price: str) -> F.Column:
        return F.coalesce(F.sum(price), F.lit(0)).cast("decimal(22,2)")

    return priced.groupBy(F.to_date("creation_time").alias("order_date")).agg(
        revenue("sale_price").alias("revenue_at_sale"),
        F.count_if(F.col("pos").isNotNull() & F.col("sale_price").isNull()).alias("unpriced_units"),
        revenue("price").alias("revenue_at_current"),
    ).orderBy("order_date")


REVENUE_AT_SALE_PRICES_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + """
, h AS (SELECT product_id, valid_from, max(price) AS sale_price FROM product_price_history GROUP BY 1, 2),
it AS (SELECT creation_time, unnest(product_ids) AS product_id FROM live),
pr AS (SELECT CAST(it.creation_time AS DATE) AS d, h.sale_price, p.price
  FROM it ASOF LEFT JOIN h ON it.product_id = h.product_id AND it.creation_time >= h.valid_from
  LEFT JOIN products p ON p.product_id = it.product_id)
SELECT d AS order_date, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22,2)) AS revenue_at_sale,
       coalesce(count(*) FILTER (WHERE found AND sale_price IS NULL), 0) AS unpriced_units,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue_at_current
FROM (SELECT *, true AS found FROM pr UNION ALL SELECT CAST(creation_time AS DATE), NULL, NULL, false FROM live)
GROUP BY 1 ORDER BY 1
"""


def _unchanged_periods(price_history: DataFrame, orders: DataFrame) -> DataFrame:
    """``product_id, price, start, end``: longest times at one price, within the dates that have orders."""
    product = Window.partitionBy("product_id").orderBy("valid_from")
    rows = price_periods(price_history).withColumn("changed", ~F.col("sale_price").eqNullSafe(F.lag("sale_price").over(product)))
    rows = rows.filter("changed").withColumn("valid_to", F.lead("valid_from").over(product)).filter("sale_price IS NOT NULL")
    span = orders.agg(
        wall_micros(F.to_date(F.min("creation_time")).cast("timestamp_ntz")).alias("opened"),
        (wall_micros(F.to_date(F.max("creation_time")).cast("timestamp_ntz")) + DAY_MICROS).alias("closed"))
    return rows.crossJoin(F.broadcast(span.filter("opened IS NOT NULL"))).select(
        "product_id", F.col("sale_price").alias("price"), F.greatest(wall_micros("valid_from"), "opened").alias("start"),
        F.least(wall_micros("valid_to"), "closed").alias("end")).filter("start < end")


def price_change_effect(price_history: DataFrame, orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per product and time at one price: units sold, their share of all units sold then, and the price elasticity.

    The share takes out busy and quiet weeks.  All units sold in a period are the difference of two running
    totals, one at its end and one at its start, so no period ever meets the orders of other products.
    """
    checkpoint_root(orders.sparkSession)
    periods = _unchanged_periods(price_history, orders).checkpoint()
    live = live_order_columns(orders, user_actions, wall_micros("creation_time").alias("at"), "product_ids")
    # Units meet the prices of their own product and day, so a best seller's units are spread over its days.
    items = live.select("at", F.floor(F.col("at") / DAY_MICROS).alias("number"), F.explode("product_ids").alias("product_id"))
    held = split_at(periods.select("product_id", F.col("start").alias("period"), "start", "end"), DAY_MICROS)
    sold = items.join(held, ["product_id", "number"]).filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("end"))).groupBy(
        "product_id", F.col("period").alias("start")).agg(F.count(F.lit(1)).alias("units"))

    edges = periods.select("product_id", "start", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("end").alias("at"), F.lit(1).alias("sign")))).alias("e")).select(
        "product_id", "start", "e.*")
    units = F.size(F.filter(F.coalesce("product_ids", F.array().cast("array<bigint>")), F.isnotnull)).cast("long")
    sales = live.select("at", units.alias("n")).unionByName(edges.select("at", F.lit(0).cast("long").alias("n")))
    everything = edges.join(totals_before(sales, ["n"]), "at").groupBy("product_id", "start").agg(
        F.sum(F.col("sign") * F.col("n")).alias("all_units"))
    rows = periods.join(sold, ["product_id", "start"], "left").fillna(0, ["units"]).join(everything, ["product_id", "start"])
    rows = rows.withColumn("unit_share", F.try_divide(F.col("units").cast("double"), F.col("all_units").cast("double")))
    earlier = Window.partitionBy("product_id").orderBy("start")

    def log_change(name: str) -> F.Column:
        now, then = F.col(name).cast("double"), F.lag(name).over(earlier).cast("double")
        return F.when((now > 0) & (then > 0), F.log(now / then))

    return rows.select(
        "product_id", from_wall_micros("start").alias("period_start"), "price",
        ((F.col("end") - F.col("start")) / DAY_MICROS).alias("days"), "units", "unit_share",
        F.try_divide(log_change("unit_share"), log_change("price")).alias("elasticity"))


PRICE_CHANGE_EFFECT_SQL = with_(ORDERS_CTE, CANCELLED_CTE, LIVE_CTE) + """
, span AS (SELECT date_trunc('day', min(creation_time))::TIMESTAMP AS s, date_trunc('day', max(creation_time))::TIMESTAMP + INTERVAL 1 DAY AS e FROM ord),
h AS (SELECT product_id, valid_from, max(price) AS price FROM product_price_history GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN price IS NOT DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) THEN 0 ELSE 1 END AS new FROM h),
i AS (SELECT *, sum(new) OVER (PARTITION BY product_id ORDER BY valid_from) AS stretch,
             lead(valid_from, 1, TIMESTAMP '9999-01-01') OVER (PARTITION BY product_id ORDER BY valid_from) AS until FROM c),
p AS (SELECT product_id, price, greatest(min(valid_from), s) AS a, least(max(until), e) AS b FROM i, span
      WHERE price IS NOT NULL GROUP BY product_id, price, stretch, s, e HAVING greatest(min(valid_from), s) < least(max(until), e)),
it AS (SELECT * FROM (SELECT creation_time AS t, unnest(product_ids) AS id FROM live) WHERE id IS NOT NULL),
own AS (SELECT p.product_id, a, count(it.id) AS units FROM p LEFT JOIN it ON id = product_id AND t >= a AND t < b GROUP BY 1, 2),
times AS (SELECT a, b, count(it.id) AS n FROM (SELECT DISTINCT a, b FROM p) LEFT JOIN it ON t >= a AND t < b GROUP BY 1, 2),
r AS (SELECT product_id, a, price, (epoch_us(b) - epoch_us(a)) / 86400000000 AS days, units,
             CASE WHEN n > 0 THEN units / n END AS share FROM p JOIN own USING (product_id, a) JOIN times USING (a, b)),
l AS (SELECT *, lag(share) OVER w AS s, lag(price) OVER w AS q FROM r WINDOW w AS (PARTITION BY product_id ORDER BY a))
SELECT product_id, a AS period_start, price, days, units, share AS unit_share,
       CASE WHEN share > 0 AND s > 0 AND price > 0 AND q > 0 AND price <> q
            THEN ln(share / s) / ln(price::DOUBLE / q::DOUBLE) END AS elasticity FROM l
"""
