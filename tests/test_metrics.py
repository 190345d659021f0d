"""The metrics table against the reports that define its columns, and models tested on later orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderscope import jobs
from orderscope.plans.backtest import model_backtest, predictions
from orderscope.sources.tables import read_table, read_tables

MONDAY = {"week_start": lambda d: d - dt.timedelta(days=d.weekday()), "month_start": lambda d: d.replace(day=1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_metric_equals_its_own_report(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    found = {r["metric_date"]: r for r in jobs.key_metrics_daily(spark, path).collect()}

    def report(job, date, value, keep="true"):
        return {r[date]: r[value] for r in job(spark, path).filter(keep).collect()}

    lifetime = {}
    for r in sorted(jobs.ltv_cohorts(spark, path).collect(), key=lambda r: r["day_number"]):
        lifetime[r["cohort_date"]] = r["ltv"]
    expected = {
        "dau": report(jobs.active_users_daily, "activity_date", "active_users"),
        "gmv": report(jobs.daily_trends, "order_date", "revenue"), "aov": report(jobs.daily_trends, "order_date", "aov"),
        "arpu": report(jobs.arpu_daily, "activity_date", "arpu"), "arppu": report(jobs.arpu_daily, "activity_date", "arppu"),
        "retention_day_1": report(jobs.retention_cohorts, "cohort_date", "retention", "day_number = 1"),
        "adt": report(jobs.delivery_time_by_day, "start_date", "avg_delivery_time"),
        "cost_per_delivery": report(jobs.cost_per_delivery_daily, "cost_date", "cost_per_delivery"), "ltv": lifetime,
    }
    for job, date, name in ((jobs.active_users_weekly, "week_start", "wau"), (jobs.active_users_monthly, "month_start", "mau")):
        counts = report(job, date, "active_users")
        expected[name] = {d: counts.get(MONDAY[date](d)) for d in found}
    for name, values in expected.items():
        assert set(values) <= set(found)
        for day, row in found.items():
            want = values.get(day)
            assert row[name] == (want if want is None else pytest.approx(want)), (name, day)


def test_acquisition_cost_counts_first_orders(spark, data_dir):
    path, first, spend = f"{data_dir}/sf0.001", {}, {}
    for r in read_tables(spark, path).user_actions.filter("action = 'create_order'").collect():
        first[r["user_id"]] = min(r["time"], first.get(r["user_id"], r["time"]))
    for r in read_table(spark, path, "marketing_spend").filter("amount IS NOT NULL").collect():
        spend[r["spend_date"]] = spend.get(r["spend_date"], 0) + r["amount"]
    won = [t.date() for t in first.values()]
    for row in jobs.key_metrics_daily(spark, path).collect():
        day = row["metric_date"]
        assert row["cac"] == (pytest.approx(float(spend.get(day, 0)) / won.count(day)) if day in won else None)


def test_models_are_no_worse_than_the_average_on_later_orders(spark, data_dir):
    rows = {r["model"]: r for r in jobs.model_backtest(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == {"cancel_risk", "delivery_time"}
    assert all(r["test_orders"] > 0 and r["model_error"] <= 1.1 * r["baseline_error"] for r in rows.values())


def test_an_outcome_changes_no_prediction_up_to_its_order(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    last = t.orders.join(t.user_actions.filter("action = 'cancel_order'"), "order_id", "left_anti").join(
        t.courier_actions.filter("action = 'deliver_order'"), "order_id").orderBy(F.desc("creation_time")).first()
    order, placed = last["order_id"], last["creation_time"]
    buyer = t.user_actions.filter(F.col("order_id") == order).first()["user_id"]
    cancel = spark.createDataFrame([(order, buyer, "cancel_order", placed)], t.user_actions.schema)
    slow = F.when((F.col("order_id") == order) & (F.col("action") == "deliver_order"),
                  F.col("time") + F.expr("INTERVAL 9 HOURS")).otherwise(F.col("time"))
    before = predictions(t.orders, t.user_actions, t.courier_actions)
    changed = {
        "cancel_risk": predictions(t.orders, t.user_actions.union(cancel), t.courier_actions)["cancel_risk"],
        "delivery_time": predictions(t.orders, t.user_actions, t.courier_actions.withColumn("time", slow))["delivery_time"],
    }
    earlier = t.orders.filter(F.col("creation_time") <= F.lit(placed)).select("order_id").distinct()
    for name, rows in changed.items():
        old, new = ({r["order_id"]: r for r in df.join(earlier, "order_id").collect()} for df in (before[name], rows))
        assert old[order]["outcome"] != new[order]["outcome"]
        assert {k: r["prediction"] for k, r in new.items()} == {k: pytest.approx(r["prediction"], abs=1e-9) for k, r in old.items()}


def test_backtest_without_orders_has_no_errors(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    rows = model_backtest(t.orders.limit(0), t.user_actions.limit(0), t.courier_actions.limit(0)).collect()
    assert [(r["test_orders"], r["baseline_error"], r["model_error"], r["skill"]) for r in rows] == [(0, None, None, None)] * 2
