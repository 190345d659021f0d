"""Loading the six raw tables of one data set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderscope.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_TASK_SHARE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _keep_tasks_small(spark: SparkSession) -> None:
    """Let a task group or join 16 MB of shuffled rows, unless the session names a size.

    Action rows are a few compressed bytes each, so Spark's default of 64 MB grows to over a
    gigabyte when a task groups them by order.
    """
    if spark.conf.get(_TASK_SHARE) in ("64MB", "67108864b"):
        spark.conf.set(_TASK_SHARE, "16MB")


_FIRST_SHARES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_SHARE = 2 << 20


def _allow_enough_tasks(spark: SparkSession, path: str) -> None:
    """Let a shuffle have a partition for each 2 MB that the table at ``path`` takes as Parquet.

    Spark joins small partitions but never cuts one, so a fixed number of them would give each task
    more rows the larger the table is.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    needed = -(-stored // _STORED_SHARE)
    if needed > int(spark.conf.get(_FIRST_SHARES, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_SHARES, needed)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference, no extra columns)."""
    path = table_path(tables_dir, name)
    table = spark.read.schema((schemas.TABLES | schemas.COST_TABLES)[name]).parquet(path)
    _keep_tasks_small(spark)
    _allow_enough_tasks(spark, path)
    return table


@dataclass(frozen=True)
class Tables:
    """The six raw tables of one data set, as lazy DataFrames."""

    orders: DataFrame
    users: DataFrame
    couriers: DataFrame
    products: DataFrame
    user_actions: DataFrame
    courier_actions: DataFrame


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read all six tables from a folder holding ``<name>.parquet`` for each."""
    return Tables(
        orders=read_table(spark, tables_dir, "delivery_orders"),
        users=read_table(spark, tables_dir, "users"),
        couriers=read_table(spark, tables_dir, "couriers"),
        products=read_table(spark, tables_dir, "products"),
        user_actions=read_table(spark, tables_dir, "user_actions"),
        courier_actions=read_table(spark, tables_dir, "courier_actions"),
    )
