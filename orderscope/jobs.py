"""Jobs: each reads the raw tables from a folder and runs one analysis.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Reports that are meant
to be kept (the ones a dashboard or a later job reads) are also published as a new
committed version of a table under the session's output folder; the returned DataFrame
then reads that committed table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.operators import orders as order_ops
from orderscope.plans import activity, approx, backtest, cancellations, costs, cube, customers, delivery, funnel, group_tests, history, metrics, mining, orders
from orderscope.plans import prices, products, quality, repurchases, workload
from orderscope.plans import facts as facts_plan
from orderscope.plans import models, refresh
from orderscope.sources import validation
from orderscope.sources.publish import output_root, publish_and_read
from orderscope.sources.tables import read_table, read_tables


def _published(df: DataFrame, name: str, *order_by) -> DataFrame:
    out = publish_and_read(df, name)
    return out.orderBy(*order_by) if order_by else out


# Orders and baskets ---------------------------------------------------------------------

def live_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return order_ops.live_orders(t.orders, t.user_actions)


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_status_summary(read_tables(spark, tables_dir).user_actions)


def order_size_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return orders.order_size_range(t.orders, t.user_actions)


def basket_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return _published(orders.basket_size_report(t.orders, t.user_actions), "basket_size_report", "order_size")


def order_size_by_week_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_size_by_week_part(read_tables(spark, tables_dir).orders)


def cancel_rate_by_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return orders.cancel_rate_by_basket_size(t.orders, t.user_actions)


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return orders.hourly_demand_profile(t.orders, t.user_actions)


# Cancellations --------------------------------------------------------------------------

def user_cancel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.user_cancel_rates(read_tables(spark, tables_dir).user_actions)


def cancel_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cancellations.cancel_count_report(read_tables(spark, tables_dir).user_actions)
    return _published(df, "cancel_count_report", "cancel_orders")


def weekday_success_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = cancellations.weekday_success_report(t.user_actions, t.orders)
    return _published(df, "weekday_success_report", "weekday_number")


# Products -------------------------------------------------------------------------------

def product_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return products.product_purchase_counts(t.orders, t.user_actions)


def product_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = products.product_revenue_report(t.orders, t.user_actions, t.products)
    return _published(df, "product_revenue_report",
                      F.col("revenue_percentage").desc_nulls_first(), "product_id")


def product_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = products.product_pairs_report(t.orders, t.user_actions, t.products)
    return _published(df, "product_pairs_report", F.col("count_pair").desc(), "pair")


def product_pairs_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return products.product_pairs_by_id(t.orders, t.user_actions)


def product_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return products.product_daily_sales(t.orders, t.user_actions, t.products)


def product_repurchase_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return repurchases.product_repurchase_rates(t.orders, t.user_actions)


def revenue_at_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    history = read_table(spark, tables_dir, "product_price_history")
    return prices.revenue_at_sale_prices(t.orders, t.user_actions, t.products, history)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return products.approx_top_products(t.orders, t.user_actions)


# Buyers ---------------------------------------------------------------------------------

def order_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.order_age_groups(t.orders, t.user_actions, t.users)


def age_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = customers.age_group_report(t.orders, t.user_actions, t.users)
    return _published(df, "age_group_report", "group_age")


def order_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.order_receipts(t.orders, t.user_actions, t.products, t.users)


def order_receipts_all_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.order_receipts_all_buyers(t.orders, t.user_actions, t.products, t.users)


def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.user_spend(t.orders, t.user_actions, t.products, t.users)


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.top_spenders(t.orders, t.user_actions, t.products, t.users)


def user_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.user_spend_stats(t.orders, t.user_actions, t.products, t.users)


def order_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = customers.order_value_report(t.orders, t.user_actions, t.products, t.users)
    return _published(df, "order_value_report")


def basket_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.basket_price_bands(t.orders, t.user_actions, t.products, t.users)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return _published(cube.sales_cube(t.orders, t.user_actions, t.products, t.users), "sales_cube")


def largest_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = customers.largest_orders_report(t.orders, t.user_actions, t.courier_actions, t.users, t.couriers)
    return _published(df, "largest_orders_report", "order_id", "user_id", "courier_id")


def user_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return customers.user_rfm(t.orders, t.user_actions, t.products, t.users)


# Delivery -------------------------------------------------------------------------------

def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return delivery.delivery_times(t.courier_actions, t.orders, t.user_actions)


def delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _times(spark, tables_dir)


def delivery_time_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_time_by_day(_times(spark, tables_dir))


def delivery_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_time_stats(_times(spark, tables_dir))


def delivery_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_time_histogram(_times(spark, tables_dir))


def delivery_time_histogram_over_four(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_time_histogram(_times(spark, tables_dir), above_minutes=4)


def delivery_time_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(delivery.delivery_time_ztest(_times(spark, tables_dir)), "delivery_time_ztest")


def delivery_ztest_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_ztest_by_day(_times(spark, tables_dir))


def welch_ttest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.welch_ttest_delivery(_times(spark, tables_dir))


def delivery_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return delivery.delivery_sla_breaches(t.courier_actions, t.user_actions)


def courier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return delivery.courier_performance(t.courier_actions, t.orders, t.user_actions)


def order_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return funnel.order_funnel_daily(t.user_actions, t.courier_actions)


def peak_open_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.peak_open_deliveries(read_tables(spark, tables_dir).courier_actions)


def courier_utilization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.courier_utilization_daily(read_tables(spark, tables_dir).courier_actions)


def cost_per_delivery_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.cost_per_delivery_daily(*(read_table(spark, tables_dir, t) for t in ("courier_costs", "courier_actions")))


def customer_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.customer_acquisition_cost(
        *(read_table(spark, tables_dir, t) for t in ("marketing_spend", "user_signups", "user_actions")))


def channel_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.channel_unit_economics(*(read_table(spark, tables_dir, t) for t in (
        "marketing_spend", "user_signups", "user_actions", "delivery_orders", "products", "courier_costs")))


def courier_pay_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.courier_pay_statement(*(read_table(spark, tables_dir, t) for t in ("courier_costs", "courier_actions")))


# Comparisons ----------------------------------------------------------------------------

def metric_group_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return group_tests.metric_group_tests(t.orders, t.user_actions, t.courier_actions, t.products, t.users)


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_change_effect(
        *(read_table(spark, tables_dir, t) for t in ("product_price_history", "delivery_orders", "user_actions")))


# Activity and revenue over time ---------------------------------------------------------

def active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users_daily(read_tables(spark, tables_dir).user_actions)


def active_users_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users_weekly(read_tables(spark, tables_dir).user_actions)


def active_users_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users_monthly(read_tables(spark, tables_dir).user_actions)


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_distinct_buyers_daily(read_tables(spark, tables_dir).user_actions)


def daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return activity.daily_trends(t.orders, t.user_actions, t.products)


def arpu_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return activity.arpu_daily(t.orders, t.user_actions, t.products)


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.retention_cohorts(read_tables(spark, tables_dir).user_actions)


def ltv_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return activity.ltv_cohorts(t.orders, t.user_actions, t.products)


def key_metrics_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    df = metrics.key_metrics_daily(
        t.orders, t.user_actions, t.courier_actions, t.products,
        read_table(spark, tables_dir, "courier_costs"), read_table(spark, tables_dir, "marketing_spend"))
    return _published(df, "key_metrics_daily", "metric_date")


# Approximate quantiles ------------------------------------------------------------------

def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(order_receipts(spark, tables_dir))


def approx_user_spend_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_user_spend_median(user_spend(spark, tables_dir))


def approx_delivery_time_median_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_delivery_time_median_daily(_times(spark, tables_dir))


# Data quality ---------------------------------------------------------------------------

def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.orphan_references(t.orders, t.user_actions, t.courier_actions, t.products, t.users, t.couriers)


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.duplicate_events(t.user_actions, t.courier_actions)


def event_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.event_sequence_anomalies(t.orders, t.user_actions, t.courier_actions)


def basket_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.basket_anomalies(t.orders, t.products)


def person_record_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.person_record_anomalies(t.users, t.couriers)


def catalogue_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalogue_name_collisions(read_tables(spark, tables_dir).products)


def raw_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = output_root(spark) + "/validated"
    return validation.validate_tables(spark, tables_dir, root)


# Order facts ----------------------------------------------------------------------------

def order_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table and publish it partitioned by creation date."""
    t = read_tables(spark, tables_dir)
    facts = facts_plan.order_fact_table(t.orders, t.user_actions, t.courier_actions, t.products)
    dated = facts.withColumn("creation_date", F.to_date("creation_time"))
    return publish_and_read(dated, "order_fact_table", partition_by=("creation_date",)).select(
        *facts_plan.FACT_COLUMNS
    )


# Products bought together ---------------------------------------------------------------

def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return mining.product_association_rules(t.orders, t.user_actions, t.products)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return mining.frequent_itemsets(t.orders, t.user_actions, t.products)


def product_bundle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return mining.product_bundle_components(t.orders, t.user_actions, t.products)


# Learning -------------------------------------------------------------------------------

def user_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return models.segments_from_tables(t.orders, t.user_actions, t.products, t.users)


def cancel_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return models.cancel_risk_model(t.orders, t.user_actions, t.courier_actions, t.products)


def delivery_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return models.delivery_time_model(t.courier_actions, t.orders, t.user_actions)


def order_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the feature table for prediction models."""
    t = read_tables(spark, tables_dir)
    return _published(history.order_history_features(t.orders, t.user_actions, t.courier_actions), "order_history_features")


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return backtest.model_backtest(t.orders, t.user_actions, t.courier_actions)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return models.product_recommendations(t.orders, t.user_actions, t.products, t.users)


def daily_order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return models.daily_order_forecast(t.orders, t.user_actions, t.products)


# Refresh of all reports -----------------------------------------------------------------

def analytics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the nine report tables under the output folder; returns the manifest."""
    return refresh.refresh_reports(spark, tables_dir, output_root(spark) + "/reports")
