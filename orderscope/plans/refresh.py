"""Rebuilding every report table from the raw tables in one run.

Each report is published as a new committed version (see ``sources.publish``), so readers
see either the old or the new table, never a half-written one.  A run has an id; when a
run is started again with the same id, reports already committed for it are skipped, so
an interrupted refresh resumes and ends with the same tables and manifest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.plans import cancellations, customers, delivery, orders, products
from orderscope.sources.publish import commits, new_version, publish
from orderscope.sources.tables import Tables, read_tables

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "basket_size_report": lambda t: orders.basket_size_report(t.orders, t.user_actions),
    "delivery_time_ztest": lambda t: delivery.delivery_time_ztest(
        delivery.delivery_times(t.courier_actions, t.orders, t.user_actions)),
    "product_revenue_report": lambda t: products.product_revenue_report(t.orders, t.user_actions, t.products),
    "product_pairs_report": lambda t: products.product_pairs_report(t.orders, t.user_actions, t.products),
    "age_group_report": lambda t: customers.age_group_report(t.orders, t.user_actions, t.users),
    "cancel_count_report": lambda t: cancellations.cancel_count_report(t.user_actions),
    "weekday_success_report": lambda t: cancellations.weekday_success_report(t.user_actions, t.orders),
    "order_value_report": lambda t: customers.order_value_report(t.orders, t.user_actions, t.products, t.users),
    "largest_orders_report": lambda t: customers.largest_orders_report(
        t.orders, t.user_actions, t.courier_actions, t.users, t.couriers),
}


def refresh_reports(spark: SparkSession, tables_dir: str, root: str, run_id: str | None = None) -> DataFrame:
    """Publish all reports under ``root`` for run ``run_id``; return the manifest (report, rows)."""
    run_id = run_id or new_version()
    tables = read_tables(spark, tables_dir)
    done = {
        r["name"] for r in commits(spark, root).filter(F.col("run_id") == run_id).select("name").collect()
    }
    for name, build in REPORTS.items():
        if name not in done:
            publish(build(tables), name, root, run_id=run_id)
    manifest = commits(spark, root).filter(F.col("run_id") == run_id).groupBy("name").agg(
        F.max_by("rows", "version").alias("rows")
    )
    return manifest.select(F.col("name").alias("report"), F.col("rows").cast("long")).orderBy("report")
