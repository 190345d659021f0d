"""Which differences between groups of buyers, and between parts of the week, are more than chance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.columns import age_years, is_weekend
from orderscope.functions.stats import student_t_two_sided_p
from orderscope.operators.twosample import welch_statistics
from orderscope.plans.customers import age_band
from orderscope.plans.facts import ORDER_FACT_TABLE_SQL, order_fact_table
from orderscope.sources.publish import checkpoint_root

METRICS = ("order_size", "order_price", "delivery_time", "is_cancelled")


def _observations(facts: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """``grouping, group_name`` and the metrics: one row per order for the part of the week, per buyer for age and sex."""
    orders = facts.select(F.lit("week_part").alias("grouping"), "group_name", *METRICS)
    # Orders of one buyer resemble each other, so a buyer counts once, with its means.
    buyers = facts.filter("user_id IS NOT NULL").groupBy("user_id").agg(*[F.avg(m).alias(m) for m in METRICS])
    age = age_band(age_years("birth_date", F.lit(dt.date.fromisoformat(as_of))))
    groups = F.array(F.struct(F.lit("group_age").alias("grouping"), age.alias("group_name")),
                     F.struct(F.lit("sex").alias("grouping"), F.col("sex").alias("group_name")))
    people = users.select("user_id", F.explode(groups).alias("g")).select("user_id", "g.*").filter("group_name IS NOT NULL")
    return orders.unionByName(buyers.join(people, "user_id").drop("user_id"))


def metric_group_tests(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame, products: DataFrame,
                       users: DataFrame, as_of: str = "2022-12-12") -> DataFrame:
    """Welch's t-test of each metric between every two groups, also adjusted for the number of tests (Bonferroni).

    The facts are worked out once and kept as narrow rows.  Only one summary row per metric and group is paired.
    """
    checkpoint_root(orders.sparkSession)
    live_price = F.when(~F.col("is_cancelled"), F.col("order_price"))
    facts = order_fact_table(orders, user_actions, courier_actions, products).select(
        "user_id", F.when(is_weekend("creation_time"), "weekend").otherwise("weekdays").alias("group_name"),
        F.col("order_size").cast("double").alias("order_size"), live_price.cast("double").alias("order_price"),
        F.col("delivery_time").cast("double").alias("delivery_time"), F.col("is_cancelled").cast("double").alias("is_cancelled"),
    ).checkpoint()
    values = _observations(facts, users, as_of).select("grouping", "group_name", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("v")).select(
        "v.*", "grouping", "group_name").filter("value IS NOT NULL")
    groups = values.groupBy("metric", "grouping", "group_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("deviation"))

    def side(name: str) -> DataFrame:
        return groups.select("metric", "grouping", *[
            F.col(c).alias(f"{to}_{name}") for c, to in (("group_name", "group"), ("n", "n"), ("mean", "mean"), ("deviation", "s"))])

    pairs = side("a").join(side("b"), ["metric", "grouping"]).filter("group_a < group_b")
    t, dof = welch_statistics(*[F.col(f"{c}_{g}") for g in ("a", "b") for c in ("n", "mean", "s")])
    tests = pairs.withColumns({"t_stat": t, "df": dof}).withColumn("p_value", student_t_two_sided_p("t_stat", "df"))
    # The window spans only the few dozen tests.
    count: Column = F.count("p_value").over(Window.partitionBy())
    return tests.select(
        "metric", "grouping", "group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b", "t_stat", "df", "p_value",
        F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.col("p_value") * count)).alias("p_adjusted"))


# All columns but the probabilities, for which SQL has no function.
METRIC_GROUP_TESTS_SQL = f"""
WITH f AS ({ORDER_FACT_TABLE_SQL}),
v AS (SELECT user_id, CASE WHEN isodow(creation_time) > 5 THEN 'weekend' ELSE 'weekdays' END AS part,
  unnest(['order_size', 'order_price', 'delivery_time', 'is_cancelled']) AS metric,
  unnest([order_size::DOUBLE, CASE WHEN NOT is_cancelled THEN order_price::DOUBLE END, delivery_time::DOUBLE,
          is_cancelled::INT::DOUBLE]) AS x FROM f),
b AS (SELECT user_id, metric, avg(x) AS x FROM v WHERE user_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT user_id, sex, date_diff('year', birth_date, DATE '2022-12-12')
        - CASE WHEN strftime(birth_date, '%m%d') > '1212' THEN 1 ELSE 0 END AS age FROM users),
o AS (SELECT metric, 'week_part' AS grouping, part AS g, x FROM v
  UNION ALL SELECT metric, 'sex', sex, x FROM b JOIN p USING (user_id) WHERE sex IS NOT NULL
  UNION ALL SELECT metric, 'group_age', CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 29 THEN '25-29'
    WHEN age BETWEEN 30 AND 35 THEN '30-35' WHEN age >= 36 THEN '36+' ELSE 'Not specified' END, x FROM b JOIN p USING (user_id)),
m AS (SELECT metric, grouping, g, count(x) AS n, avg(x) AS mean, var_samp(x) / count(x) AS q FROM o WHERE x IS NOT NULL GROUP BY 1, 2, 3)
SELECT metric, grouping, a.g AS group_a, b.g AS group_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
       CASE WHEN a.q + b.q > 0 THEN (b.mean - a.mean) / sqrt(a.q + b.q) END AS t_stat,
       CASE WHEN a.q + b.q > 0 THEN (a.q + b.q) ** 2 / (a.q ** 2 / (a.n - 1) + b.q ** 2 / (b.n - 1)) END AS df
FROM m a JOIN m b USING (metric, grouping) WHERE a.g < b.g
"""
