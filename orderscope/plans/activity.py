"""Activity and revenue over time: active users, daily trends, ARPU, retention and LTV.

Distinct-user counts per period are computed in two steps, first one row per (period,
user) with map-side partial aggregation and then a count per period.  This avoids the
row-multiplying plan Spark uses for several distinct aggregates at once, and a buyer with
a large share of all actions is reduced to one row per period in every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.operators.orders import (
    distinct_orders, order_buyers, priced_baskets, with_cancel_flag,
)
from orderscope.plans.sql_common import CANCELLED_CTE, ORDERS_CTE, with_
from orderscope.sources.schemas import CREATE


def active_users_daily(user_actions: DataFrame) -> DataFrame:
    """Distinct users with any action, and with a create action, per calendar day."""
    per = user_actions.groupBy(F.to_date("time").alias("activity_date"), "user_id").agg(
        F.max(F.col("action") == CREATE).alias("created")
    )
    return per.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("created").alias("creating_users")
    ).orderBy("activity_date")


ACTIVE_USERS_DAILY_SQL = """
SELECT CAST(time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE action = 'create_order') AS creating_users
FROM user_actions GROUP BY 1 ORDER BY 1
"""


def _active_per(user_actions: DataFrame, period: F.Column, name: str) -> DataFrame:
    per = user_actions.select(period.alias(name), "user_id").distinct()
    return per.groupBy(name).agg(F.count(F.lit(1)).alias("active_users")).orderBy(name)


def active_users_weekly(user_actions: DataFrame) -> DataFrame:
    """Distinct users with any action per ISO week (Monday to Monday)."""
    return _active_per(user_actions, F.to_date(F.date_trunc("week", "time")), "week_start")


ACTIVE_USERS_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', time) AS DATE) AS week_start, count(DISTINCT user_id) AS active_users
FROM user_actions GROUP BY 1 ORDER BY 1
"""


def active_users_monthly(user_actions: DataFrame) -> DataFrame:
    """Distinct users with any action per calendar month."""
    return _active_per(user_actions, F.trunc(F.to_date("time"), "month"), "month_start")


ACTIVE_USERS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', time) AS DATE) AS month_start, count(DISTINCT user_id) AS active_users
FROM user_actions GROUP BY 1 ORDER BY 1
"""


def approx_distinct_buyers_daily(user_actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active users estimated with HyperLogLog++ (relative deviation ``rsd``).

    Each task keeps a fixed-size sketch per day, so the cost no longer grows with the
    number of distinct buyers; the set of days is exact.
    """
    return user_actions.groupBy(F.to_date("time").alias("activity_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    ).orderBy("activity_date")


def order_day_facts(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct order: date, live flag and price (NULL if nothing priced)."""
    d = with_cancel_flag(distinct_orders(orders), user_actions)
    prices = priced_baskets(d.select("order_id", "product_ids"), products).select("order_id", "order_price")
    return d.join(prices, "order_id", "left").select(
        "order_id", F.to_date("creation_time").alias("order_date"),
        (~F.col("is_cancelled")).alias("live"), "order_price",
    )


def daily_trends(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per creation day: orders, live orders, revenue of live orders and average order value."""
    return trends_of(order_day_facts(orders, user_actions, products))


def trends_of(f: DataFrame) -> DataFrame:
    """``daily_trends`` from the rows of ``order_day_facts``."""
    live_price = F.when(F.col("live"), F.col("order_price"))
    agg = f.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("live").alias("live_orders"),
        F.coalesce(F.sum(live_price), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.count(live_price).alias("priced"),
    )
    return agg.select(
        "order_date", "orders", "live_orders", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("priced").cast("double")).alias("aov"),
    ).orderBy("order_date")


_ORDER_FACTS_CTE = """of AS (
  SELECT o.order_id, CAST(o.creation_time AS DATE) AS order_date,
         o.order_id NOT IN (SELECT order_id FROM canc) AS live, pr.order_price
  FROM ord o LEFT JOIN (
    SELECT i.order_id, CAST(sum(p.price) AS DECIMAL(22,2)) AS order_price
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM ord) i
    LEFT JOIN products p USING (product_id) GROUP BY i.order_id) pr USING (order_id))"""

_DAILY_CTE = """dtr AS (
  SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE live) AS live_orders,
         CAST(coalesce(sum(order_price) FILTER (WHERE live), 0) AS DECIMAL(22,2)) AS revenue,
         count(order_price) FILTER (WHERE live) AS priced
  FROM of GROUP BY order_date)"""

DAILY_TRENDS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, _ORDER_FACTS_CTE, _DAILY_CTE) + """
SELECT order_date, orders, live_orders, revenue,
       CASE WHEN priced > 0 THEN CAST(revenue AS DOUBLE) / priced END AS aov
FROM dtr ORDER BY order_date
"""


def arpu_daily(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per active user and per paying user, per day.

    Revenue and paying users are dated by order creation; active users by action time.
    """
    return arpu_of(order_day_facts(orders, user_actions, products), user_actions)


def arpu_of(f: DataFrame, user_actions: DataFrame) -> DataFrame:
    """``arpu_daily`` from the rows of ``order_day_facts``."""
    rev = f.groupBy("order_date").agg(
        F.coalesce(F.sum(F.when(F.col("live"), F.col("order_price"))), F.lit(0))
        .cast("decimal(22,2)").alias("revenue")
    )
    paying_orders = f.filter(F.col("live") & F.col("order_price").isNotNull()).select("order_id", "order_date")
    paying = (
        paying_orders.join(order_buyers(user_actions), "order_id")
        .select("order_date", "user_id").distinct()
        .groupBy("order_date").agg(F.count(F.lit(1)).alias("paying_users"))
    )
    active = (
        user_actions.select(F.to_date("time").alias("order_date"), "user_id").distinct()
        .groupBy("order_date").agg(F.count(F.lit(1)).alias("active_users"))
    )
    days = rev.join(paying, "order_date", "left").join(active, "order_date", "full")
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    active_n = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    paying_n = F.coalesce(F.col("paying_users"), F.lit(0)).cast("long")
    return days.select(
        F.col("order_date").alias("activity_date"),
        revenue.alias("revenue"), active_n.alias("active_users"), paying_n.alias("paying_users"),
        F.try_divide(revenue.cast("double"), active_n.cast("double")).alias("arpu"),
        F.try_divide(revenue.cast("double"), paying_n.cast("double")).alias("arppu"),
    ).orderBy("activity_date")


ARPU_DAILY_SQL = with_(ORDERS_CTE, CANCELLED_CTE, _ORDER_FACTS_CTE, _DAILY_CTE) + """
, pay AS (SELECT of.order_date, count(DISTINCT b.user_id) AS paying_users
          FROM of JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id)
          WHERE of.live AND of.order_price IS NOT NULL GROUP BY 1),
act AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS active_users FROM user_actions GROUP BY 1),
days AS (SELECT order_date AS d FROM dtr UNION SELECT d FROM act)
SELECT days.d AS activity_date, CAST(coalesce(dtr.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(act.active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(pay.paying_users, 0) AS BIGINT) AS paying_users,
       CASE WHEN coalesce(act.active_users, 0) > 0 THEN CAST(coalesce(dtr.revenue, 0) AS DOUBLE) / act.active_users END AS arpu,
       CASE WHEN coalesce(pay.paying_users, 0) > 0 THEN CAST(coalesce(dtr.revenue, 0) AS DOUBLE) / pay.paying_users END AS arppu
FROM days LEFT JOIN dtr ON dtr.order_date = days.d LEFT JOIN act ON act.d = days.d
LEFT JOIN pay ON pay.order_date = days.d ORDER BY 1
"""


def retention_cohorts(user_actions: DataFrame) -> DataFrame:
    """Share of each first-activity-day cohort active again n days later.

    Works on one row per (user, active day), so even a very active buyer contributes at
    most one row per day.  The cohort-by-day grid is generated from the cohort sizes and
    the last date, and filled by a join, so days without returning users show 0.
    """
    days = user_actions.select("user_id", F.to_date("time").alias("d")).distinct()
    first = days.groupBy("user_id").agg(F.min("d").alias("cohort_date"))
    returning = days.join(first, "user_id").groupBy(
        "cohort_date", F.datediff("d", "cohort_date").cast("int").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("retained_users"))
    sizes = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = days.agg(F.max("d").alias("last_date"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("last_date", "cohort_date"))).alias("day_number"),
    )
    out = grid.join(returning, ["cohort_date", "day_number"], "left")
    retained = F.coalesce(F.col("retained_users"), F.lit(0)).cast("long")
    return out.select(
        "cohort_date", F.col("day_number").cast("int"), "cohort_size", retained.alias("retained_users"),
        (retained / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_date", "day_number")


RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM user_actions),
f AS (SELECT user_id, min(d) AS cohort_date FROM d GROUP BY 1),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY 1),
lst AS (SELECT max(d) AS last_date FROM d),
g AS (SELECT cohort_date, cohort_size, CAST(unnest(range(0, (last_date - cohort_date) + 1)) AS INTEGER) AS day_number FROM sz, lst),
r AS (SELECT f.cohort_date, CAST(d.d - f.cohort_date AS INTEGER) AS day_number, count(*) AS retained_users
      FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_date, g.day_number, g.cohort_size, CAST(coalesce(r.retained_users, 0) AS BIGINT) AS retained_users,
       CAST(coalesce(r.retained_users, 0) AS DOUBLE) / g.cohort_size AS retention
FROM g LEFT JOIN r USING (cohort_date, day_number) ORDER BY 1, 2
"""


def ltv_cohorts(orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Cumulative live revenue per user of each first-order-day cohort, by day number.

    Revenue is reduced to one row per (buyer, day) before it meets the cohorts, so the
    join on ``user_id`` carries at most one row per buyer and day.
    """
    return ltv_of(order_day_facts(orders, user_actions, products), user_actions)


def ltv_of(facts: DataFrame, user_actions: DataFrame) -> DataFrame:
    """``ltv_cohorts`` from the rows of ``order_day_facts``."""
    cohort = user_actions.filter(F.col("action") == CREATE).groupBy("user_id").agg(
        F.to_date(F.min("time")).alias("cohort_date")
    )
    f = facts.filter("live").select(
        "order_id", "order_date", "order_price"
    )
    credit = f.join(order_buyers(user_actions), "order_id").groupBy("user_id", "order_date").agg(
        F.sum("order_price").alias("rev")
    )
    daily = credit.join(cohort, "user_id").filter(F.col("order_date") >= F.col("cohort_date")).groupBy(
        "cohort_date", F.datediff("order_date", "cohort_date").cast("int").alias("day_number")
    ).agg(F.sum("rev").alias("rev"))
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = facts.agg(F.max("order_date").alias("last_date"))
    grid = sizes.crossJoin(F.broadcast(last)).filter(F.col("last_date") >= F.col("cohort_date")).select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("last_date", "cohort_date"))).alias("day_number"),
    )
    w = Window.partitionBy("cohort_date").orderBy("day_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = grid.join(daily, ["cohort_date", "day_number"], "left").withColumn(
        "cumulative_revenue",
        F.coalesce(F.sum("rev").over(w), F.lit(0)).cast("decimal(22,2)"),
    )
    return out.select(
        "cohort_date", F.col("day_number").cast("int"), "cohort_size", "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("ltv"),
    ).orderBy("cohort_date", "day_number")


LTV_COHORTS_SQL = with_(ORDERS_CTE, CANCELLED_CTE, _ORDER_FACTS_CTE) + """
, coh AS (SELECT user_id, CAST(min(time) AS DATE) AS cohort_date FROM user_actions WHERE action = 'create_order' GROUP BY 1),
cr AS (SELECT b.user_id, of.order_date, of.order_price FROM of
       JOIN (SELECT DISTINCT order_id, user_id FROM user_actions) b USING (order_id) WHERE of.live),
dly AS (SELECT coh.cohort_date, CAST(cr.order_date - coh.cohort_date AS INTEGER) AS day_number, sum(cr.order_price) AS rev
        FROM cr JOIN coh USING (user_id) WHERE cr.order_date >= coh.cohort_date GROUP BY 1, 2),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM coh GROUP BY 1),
lst AS (SELECT CAST(max(creation_time) AS DATE) AS last_date FROM ord),
g AS (SELECT cohort_date, cohort_size, CAST(unnest(range(0, (last_date - cohort_date) + 1)) AS INTEGER) AS day_number
      FROM sz, lst WHERE last_date >= cohort_date),
c AS (SELECT g.*, CAST(coalesce(sum(dly.rev) OVER (PARTITION BY g.cohort_date ORDER BY g.day_number), 0) AS DECIMAL(22,2)) AS cumulative_revenue
      FROM g LEFT JOIN dly USING (cohort_date, day_number))
SELECT cohort_date, day_number, cohort_size, cumulative_revenue, CAST(cumulative_revenue AS DOUBLE) / cohort_size AS ltv
FROM c ORDER BY 1, 2
"""
