"""How much shuffled data one task takes."""

from pyspark.sql import functions as F

from orderscope.sources.tables import read_table


def test_tasks_take_small_shares_unless_the_session_names_a_size(spark, data_dir):
    share = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(share)
    try:
        for named, used in (("64MB", "16MB"), ("100MB", "100MB")):
            spark.conf.set(share, named)
            read_table(spark, f"{data_dir}/sf0.001", "user_actions")
            assert spark.conf.get(share) == used
    finally:
        spark.conf.set(share, before)


def test_a_large_table_gets_more_shuffle_partitions_than_the_session_has(spark, tmp_path):
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(first, None)
    rows = spark.range(2_000_000).select(
        F.xxhash64("id").alias("order_id"), F.xxhash64("id", F.lit(1)).alias("user_id"),
        F.lit("create_order").alias("action"), F.lit(None).cast("timestamp_ntz").alias("time"))
    rows.write.parquet(f"{tmp_path}/user_actions.parquet")
    try:
        spark.conf.unset(first)
        grouped = read_table(spark, str(tmp_path), "user_actions").repartition("order_id")
        stored = sum(p.stat().st_size for p in (tmp_path / "user_actions.parquet").glob("*.parquet"))
        assert int(spark.conf.get(first)) >= stored / (2 << 20) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert grouped.count() == 2_000_000
    finally:
        spark.conf.unset(first) if before is None else spark.conf.set(first, before)
