"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words.  A budget above the source's own size first takes the
whole source as often as it fits; what is left is filled by a weighted sample without
replacement: each document draws an exponential key divided by its quality weight, documents
are taken in the order of their keys, and a running sum of sizes stops at the budget.

The running sum never gathers a source.  Keys fall into fixed ranges, whose sums tell in
which range the budget ends; only the documents of that one range are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.columns import fresh_names

KEY_RANGES = 4096
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (``source, source_size``) with ``target``, the words to take of each source.

    Sources in code-point order, null last, have ``weights`` in turn and divide ``share``
    times all words.  No target passes ``most`` times its source's size; the excess goes to
    the others by weight until none is above.  That is one common level for all sources
    below their limit, found by ordering sources by limit over weight.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("nth"))
    everywhere = Window.partitionBy()
    level = (
        (F.lit(share) * F.sum("source_size").over(everywhere)
         - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    return (
        sizes.withColumn("nth", nth)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("below", F.when(F.col("limit") > F.col("weight") * F.col("level"),
                                    F.struct(F.col("limit") / F.col("weight"), F.col("nth"), F.col("level").alias("level"))))
        .withColumn("common", F.min("below").over(everywhere)["level"])
        .select("source", "source_size",
                F.when(F.col("below").isNull(), F.col("limit")).otherwise(F.col("weight") * F.col("common")).alias("target"))
    )


def mix_sources(docs: DataFrame, source: str, size: Column, identity: Sequence[Column], quality: Column,
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``size`` is a row's number of words, ``identity`` the values that its random key is drawn
    from (the same rows give the same mix again), ``quality`` its sampling weight; null, NaN and
    values under 0.01 count as 0.01.  The document in which a budget ends is taken if more than
    half of it fits.  Rows of size 0 count as any other but add no words; a source without
    words has target 0 and copies 0.  A null source is a source of its own.  Columns named like
    the results are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    n, key, part = fresh_names(docs, "words", "key", "key_range")
    uniform = (F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), *identity), F.lit(11)) + F.lit(0.5)) / F.lit(2.0**53)
    weight = F.greatest(F.lit(0.01), F.when(~F.isnan(quality), quality))
    keyed = (
        docs.withColumn(n, size).withColumn(key, -F.log(uniform) / weight)
        .withColumn(part, F.least(F.floor(F.lit(KEY_RANGES) * (1 - F.exp(-F.col(key)))), F.lit(KEY_RANGES - 1)))
    )
    parts = keyed.groupBy(F.col(source).alias("source"), F.col(part).alias("part")).agg(F.sum(n).alias("words")).checkpoint()
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.floor(F.col("target") / F.col("source_size"))
    ends = (
        parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rounds", F.when(F.col("source_size") > 0, rounds).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size") - F.col("before"))
        .groupBy("source").agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"),
            F.first("rounds").alias("rounds"),
            F.max(F.when((F.col("rest") >= 0) & (F.col("rest") < F.col("words")),
                         F.struct(F.col("part"), F.col("rest")))).alias("end"))
    ).checkpoint()
    (plan,) = fresh_names(keyed, "plan")
    ends = ends.select(F.struct("*").alias(plan))
    if ends.count() <= BROADCAST_SOURCES:
        ends = F.broadcast(ends)
    planned = keyed.join(ends, F.col(source).eqNullSafe(F.col(f"{plan}.source")))
    last = F.coalesce(F.col(f"{plan}.end.part"), F.lit(-1))
    ordered = Window.partitionBy(source).orderBy(key, n, *identity).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.sum(n).over(ordered) - F.col(n) / 2 <= F.col(f"{plan}.end.rest")
    extra, = fresh_names(planned, "extra")
    decided = planned.filter(F.col(part) != last).withColumn(extra, (F.col(part) < last).cast("int")).unionByName(
        planned.filter(F.col(part) == last).withColumn(extra, fits.cast("int")))
    return decided.select(*docs.columns, F.col(f"{plan}.source_size").alias("source_size"),
                          F.col(f"{plan}.target").alias("target"),
                          (F.col(f"{plan}.rounds") + F.col(extra)).cast("int").alias("copies"))
