"""Exact continuous percentiles, of a whole column or per group, that never sort it in one task.

Equal values are counted together and range-partitioned, so partitions follow each other in order.
One small row per group and partition tells how many values lie before it; only the partitions
that hold the two wanted ranks are then ranked value by value.  The largest piece of work is one range
partition, for one huge group as for many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.sources.publish import checkpoint_root


def exact_percentile(df: DataFrame, column: str, q: float, by: Sequence[str] = ()) -> DataFrame:
    """``by`` and ``value``: the continuous ``q``-quantile of ``column`` in each group.

    Linear interpolation at position ``q * (N - 1)`` of the sorted non-NULL values, as a double.
    Groups without a value have no row; without ``by`` there is always one row, NULL if empty.
    """
    checkpoint_root(df.sparkSession)
    by = list(by)
    counted = df.select(*by, F.col(column).alias("x")).filter("x IS NOT NULL").groupBy(*by, "x").agg(
        F.count(F.lit(1)).alias("c"))
    # The partition of a value must not change between the two uses below.
    placed = counted.repartitionByRange(*by, "x").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy(*by, "part").agg(F.sum("c").alias("held"))
    group = Window.partitionBy(*by)
    parts = parts.select(
        *by, "part", "held", F.sum("held").over(group.orderBy("part")).alias("upto"),
        (F.lit(q) * (F.sum("held").over(group) - 1)).alias("pos"))
    k = F.floor("pos")
    wanted = parts.filter((F.col("upto") > k) & (F.col("upto") - F.col("held") <= k + 1)).select(
        *[F.col(b).alias(f"_{b}") for b in by], F.col("part").alias("_part"),
        (F.col("upto") - F.col("held")).alias("before"), "pos")
    same: Column = reduce(lambda a, b: a & b, [F.col(b).eqNullSafe(F.col(f"_{b}")) for b in by], F.col("part") == F.col("_part"))
    upto = F.col("before") + F.sum("c").over(Window.partitionBy(*by, "part").orderBy("x"))
    ranked = placed.join(wanted, same).withColumn("end", upto).withColumn("start", F.col("end") - F.col("c"))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("x").cast("double")))

    picked = ranked.groupBy(*by).agg(at(k).alias("low"), at(k + 1).alias("high"), F.first("pos").alias("pos"))
    step = F.coalesce(F.col("high"), F.col("low")) - F.col("low")
    return picked.select(*by, (F.col("low") + (F.col("pos") - k) * step).alias("value"))
