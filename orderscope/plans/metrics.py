"""The service's daily product metrics in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.plans import activity, costs, delivery
from orderscope.sources.publish import checkpoint_root
from orderscope.sources.schemas import CREATE


def acquisition_cost_daily(marketing_spend: DataFrame, user_actions: DataFrame) -> DataFrame:
    """``metric_date, cac``: marketing spend per user whose first order was placed that day."""
    spent = marketing_spend.distinct().groupBy(F.col("spend_date").alias("metric_date")).agg(F.sum("amount").alias("spend"))
    won = user_actions.filter(F.col("action") == CREATE).groupBy("user_id").agg(
        F.to_date(F.min("time")).alias("metric_date")).groupBy("metric_date").agg(F.count(F.lit(1)).alias("won"))
    return won.join(spent, "metric_date", "left").select(
        "metric_date", (F.coalesce(F.col("spend"), F.lit(0)).cast("double") / F.col("won")).alias("cac"))


def key_metrics_daily(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame, products: DataFrame,
                      courier_costs: DataFrame, marketing_spend: DataFrame) -> DataFrame:
    """Active users, revenue, retention, delivery time, costs and lifetime value for every date with any data.

    Each metric is defined by its own report; here they meet on one list of dates.  What
    several of them start from is worked out once and checkpointed: one narrow row per order and
    one per user, day and action.  The joins are between tables of one row per date.
    """
    checkpoint_root(orders.sparkSession)
    facts = activity.order_day_facts(orders, user_actions, products).checkpoint()
    # Weekly, monthly and retention counts only look at the day of an action.
    days = user_actions.select("user_id", F.to_date("time").alias("time")).distinct().checkpoint()

    dates = reduce(DataFrame.unionByName, [
        facts.select(F.col("order_date").alias("metric_date")), days.select(F.col("time").alias("metric_date")),
        courier_actions.select(F.to_date("time").alias("metric_date")),
        courier_costs.select(F.col("cost_date").alias("metric_date")),
        marketing_spend.select(F.col("spend_date").alias("metric_date")),
    ]).distinct().select("metric_date", F.trunc("metric_date", "week").alias("week_start"),
                         F.trunc("metric_date", "month").alias("month_start"))

    def by_date(report: DataFrame, date: str, **columns: str) -> DataFrame:
        return report.select(F.col(date).alias("metric_date"), *[F.col(c).alias(name) for name, c in columns.items()])

    lifetime = activity.ltv_of(facts, user_actions).groupBy("cohort_date").agg(F.max_by("ltv", "day_number").alias("ltv"))
    times = delivery.delivery_times(courier_actions, orders, user_actions)
    weekly = activity.active_users_weekly(days).withColumnRenamed("active_users", "wau")
    monthly = activity.active_users_monthly(days).withColumnRenamed("active_users", "mau")
    out = dates.join(weekly, "week_start", "left").join(monthly, "month_start", "left")
    for metric in (
        days.groupBy(F.col("time").alias("metric_date")).agg(F.count(F.lit(1)).alias("dau")),
        by_date(activity.trends_of(facts), "order_date", gmv="revenue", aov="aov"),
        by_date(activity.arpu_of(facts, user_actions), "activity_date", arpu="arpu", arppu="arppu"),
        by_date(activity.retention_cohorts(days).filter("day_number = 1"), "cohort_date", retention_day_1="retention"),
        by_date(delivery.delivery_time_by_day(times), "start_date", adt="avg_delivery_time"),
        by_date(costs.cost_per_delivery_daily(courier_costs, courier_actions), "cost_date", cost_per_delivery="cost_per_delivery"),
        acquisition_cost_daily(marketing_spend, user_actions),
        by_date(lifetime, "cohort_date", ltv="ltv"),
    ):
        out = out.join(metric, "metric_date", "left")
    return out.select("metric_date", "dau", "wau", "mau", "gmv", "aov", "arpu", "arppu", "retention_day_1", "adt",
                      "cost_per_delivery", "cac", "ltv")
