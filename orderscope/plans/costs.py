"""What deliveries and new buyers cost, what couriers were paid and what new buyers brought in.

Costs and counts are stacked and grouped once by their common key, so days, weeks and channels
that only one side has stay, and a null channel is a channel of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.operators.orders import distinct_order_columns, priced_baskets
from orderscope.sources.schemas import CANCEL, CREATE, DELIVER


def _total(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def _ratio(cost: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(cost).cast("double") / F.col(count))


def cost_per_delivery_daily(courier_costs: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per day: courier pay, orders delivered (on the day of their last delivery event) and pay per order."""
    pay = courier_costs.distinct().select("cost_date", "amount", F.lit(0).alias("delivered"))
    delivered = courier_actions.filter(F.col("action") == DELIVER).groupBy("order_id").agg(
        F.to_date(F.max("time")).alias("cost_date")).select(
        "cost_date", F.lit(None).cast("decimal(12,2)").alias("amount"), F.lit(1).alias("delivered"))
    days = pay.unionByName(delivered).groupBy("cost_date").agg(
        _total("amount").alias("total_cost"), F.sum("delivered").alias("deliveries"))
    return days.withColumn("cost_per_delivery", _ratio("total_cost", "deliveries"))


def new_buyers(user_signups: DataFrame, user_actions: DataFrame) -> DataFrame:
    """``user_id, week_start, channel``: when each buyer first placed an order, and where it had signed up."""
    first = user_actions.filter(F.col("action") == CREATE).groupBy("user_id").agg(F.min("time").alias("time"))
    return first.join(user_signups.select("user_id", "channel"), "user_id", "left").select(
        "user_id", F.trunc(F.to_date("time"), "week").alias("week_start"), "channel")


def customer_acquisition_cost(marketing_spend: DataFrame, user_signups: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per week and channel: marketing spend, buyers with their first order and spend per new buyer."""
    spent = marketing_spend.select(
        F.trunc("spend_date", "week").alias("week_start"), "channel", "amount", F.lit(0).alias("won"))
    won = new_buyers(user_signups, user_actions).select(
        "week_start", "channel", F.lit(None).cast("decimal(12,2)").alias("amount"), F.lit(1).alias("won"))
    weeks = spent.unionByName(won).groupBy("week_start", "channel").agg(
        _total("amount").alias("spend"), F.sum("won").alias("new_buyers"))
    return weeks.withColumn("cac", _ratio("spend", "new_buyers"))


def channel_unit_economics(marketing_spend: DataFrame, user_signups: DataFrame, user_actions: DataFrame, orders: DataFrame,
                           products: DataFrame, courier_costs: DataFrame) -> DataFrame:
    """Per week and channel: what buyers won then have brought in since, less courier pay and advertising.

    Orders are added up per buyer first, so a buyer with very many orders meets its week and channel as one row.
    """
    placed = distinct_order_columns(orders, "product_ids")
    buyers = user_actions.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == CREATE, F.col("user_id"))).alias("user_id"),
        F.max(F.col("action") == CANCEL).alias("cancelled")).filter("user_id IS NOT NULL")
    pay = courier_costs.distinct().groupBy("order_id").agg(F.sum("amount").alias("pay"))
    prices = priced_baskets(placed, products).select("order_id", "order_price")
    bought = placed.select("order_id").join(buyers, "order_id").join(prices, "order_id", "left").join(
        pay, "order_id", "left").groupBy("user_id").agg(
        F.count_if(~F.col("cancelled")).alias("orders"), F.sum("pay").alias("pay"),
        F.sum(F.when(~F.col("cancelled"), F.col("order_price"))).alias("revenue"))
    won = new_buyers(user_signups, user_actions).join(bought, "user_id", "left").withColumn("won", F.lit(1)).drop("user_id")
    spent = marketing_spend.select(F.trunc("spend_date", "week").alias("week_start"), "channel", "amount")
    weeks = won.unionByName(spent, allowMissingColumns=True).groupBy("week_start", "channel").agg(
        F.count("won").alias("new_buyers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        _total("revenue").alias("revenue"), _total("pay").alias("courier_pay"), _total("amount").alias("spend"))
    return weeks.withColumn(
        "contribution", (F.col("revenue") - F.col("courier_pay") - F.col("spend")).cast("decimal(22,2)")).withColumn(
        "contribution_per_buyer", _ratio("contribution", "new_buyers"))


CHANNEL_UNIT_ECONOMICS_SQL = """
WITH ord AS (SELECT DISTINCT order_id, product_ids FROM delivery_orders),
u AS (SELECT order_id, min(user_id) FILTER (WHERE action = 'create_order') AS user_id,
             bool_or(action = 'cancel_order') AS gone FROM user_actions GROUP BY 1),
pr AS (SELECT order_id, sum(price) AS price FROM (SELECT order_id, unnest(product_ids) AS product_id FROM ord)
       JOIN products USING (product_id) GROUP BY 1),
pay AS (SELECT order_id, sum(amount) AS pay FROM (SELECT DISTINCT * FROM courier_costs) GROUP BY 1),
f AS (SELECT user_id, date_trunc('week', min(time))::DATE AS w FROM user_actions WHERE action = 'create_order' GROUP BY 1),
n AS (SELECT user_id, w, channel AS c FROM f LEFT JOIN user_signups USING (user_id)),
e AS (SELECT w, c, 0 AS won, CASE WHEN gone THEN 0 ELSE 1 END AS orders, CASE WHEN NOT gone THEN price END AS revenue, pay, NULL AS spend
      FROM ord JOIN u USING (order_id) JOIN n USING (user_id) LEFT JOIN pr USING (order_id) LEFT JOIN pay USING (order_id)
      UNION ALL SELECT w, c, 1, 0, NULL, NULL, NULL FROM n
      UNION ALL SELECT date_trunc('week', spend_date)::DATE, channel, 0, 0, NULL, NULL, amount FROM marketing_spend),
s AS (SELECT w, c, sum(won) AS won, sum(orders) AS orders, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(pay), 0) AS pay,
             coalesce(sum(spend), 0) AS spend FROM e GROUP BY 1, 2)
SELECT w AS week_start, c AS channel, won AS new_buyers, orders, revenue, pay AS courier_pay, spend,
       revenue - pay - spend AS contribution,
       CASE WHEN won > 0 THEN (revenue - pay - spend)::DOUBLE / won END AS contribution_per_buyer FROM s
"""


def courier_pay_statement(courier_costs: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per courier and week: orders delivered, pay by kind, payments not settled and deliveries not paid for.

    An order is delivered by the courier of its last delivery event; only pay to that courier, of whatever
    date, settles it.  Deliveries meet payments by order, so a courier with a large share of both is spread out.
    """
    last = F.max(F.struct("time", (-F.col("courier_id")).alias("courier"))).alias("last")
    delivered = courier_actions.filter(F.col("action") == DELIVER).groupBy("order_id").agg(last).select(
        "order_id", (-F.col("last.courier")).alias("courier_id"), F.to_date("last.time").alias("day"))
    costs = courier_costs.distinct()
    paid = costs.filter("amount > 0").select("order_id", "courier_id").distinct().withColumn("paid", F.lit(True))
    work = delivered.join(paid, ["order_id", "courier_id"], "left").select(
        "courier_id", "day", F.lit(1).alias("delivery"), F.when(F.col("paid").isNull(), 1).alias("unpaid"))
    pay = costs.select("courier_id", F.col("cost_date").alias("day"), "order_id", "amount", F.lit(1).alias("payment"))
    amount, by_order = F.col("amount"), F.col("order_id").isNotNull()
    rows = work.unionByName(pay, allowMissingColumns=True).withColumns({
        "order_pay": F.when((amount > 0) & by_order, amount), "day_pay": F.when((amount > 0) & ~by_order, amount),
        "corrections": F.when(amount < 0, amount)})
    return rows.groupBy("courier_id", F.trunc("day", "week").alias("week_start")).agg(
        F.count("delivery").alias("deliveries"), _total("order_pay").alias("order_pay"), _total("day_pay").alias("day_pay"),
        _total("corrections").alias("corrections"), _total("amount").alias("total_pay"),
        F.count_if(F.col("payment").isNotNull() & amount.isNull()).alias("unsettled_payments"),
        F.count("unpaid").alias("unpaid_deliveries"))


COURIER_PAY_STATEMENT_SQL = """
WITH c AS (SELECT DISTINCT * FROM courier_costs),
d AS (SELECT order_id, arg_max(courier_id, (time, -courier_id)) AS courier_id, max(time)::DATE AS day
      FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1),
r AS (SELECT courier_id, day, 1 AS n, 0 AS a, 0 AS b, 0 AS x, 0 AS open,
             CASE WHEN (order_id, courier_id) IN (SELECT (order_id, courier_id) FROM c WHERE amount > 0 AND order_id IS NOT NULL)
                  THEN 0 ELSE 1 END AS unpaid FROM d
      UNION ALL SELECT courier_id, cost_date, 0, CASE WHEN amount > 0 AND order_id IS NOT NULL THEN amount ELSE 0 END,
             CASE WHEN amount > 0 AND order_id IS NULL THEN amount ELSE 0 END, CASE WHEN amount < 0 THEN amount ELSE 0 END,
             CASE WHEN amount IS NULL THEN 1 ELSE 0 END, 0 FROM c)
SELECT courier_id, date_trunc('week', day)::DATE AS week_start, sum(n) AS deliveries, sum(a) AS order_pay, sum(b) AS day_pay,
       sum(x) AS corrections, sum(a + b + x) AS total_pay, sum(open) AS unsettled_payments, sum(unpaid) AS unpaid_deliveries
FROM r GROUP BY 1, 2
"""
