"""A uniform shuffle of a table into shards of exact sizes.

A row's shard must not depend on where it was read, and shard sizes may differ by one row at
most.  Sorting the whole table by a random key would do that at the price of a global sort.
Instead each source partition is permuted on its own, and a communication matrix says how
many of its rows go to each shard.  The matrix is drawn from the multivariate hypergeometric
distribution, which is how the counts of a uniform shuffle are distributed, so the result is
a uniform shuffle too.  After the exchange each shard is permuted again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.columns import fresh_names
from orderscope.sources.publish import checkpoint_root

_ROW_BITS = 33
ROWS_PER_SORT = 20_000


def hypergeometric(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``good`` among ``total`` rows are in a random draw of ``drawn`` rows.

    Inverts the distribution over 40 standard deviations on both sides of its mean, so
    that, unlike numpy's own draw, it has no upper bound on ``total``.
    """
    low, high = max(0, drawn - (total - good)), min(drawn, good)
    if low == high:
        return low
    mean = drawn * good / total
    reach = 40 * (mean * (1 - good / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 40
    first, last = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(total - good - drawn + k + 1)
    log_weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(log_weight - log_weight.max()))
    return first + int(np.searchsorted(weight, rng.random() * weight[-1], side="right"))


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in sizes:
        row, left, space = [], size, sum(room)
        for s in range(shards):
            taken = hypergeometric(rng, room[s], space, left)
            space -= room[s]
            room[s] -= taken
            left -= taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 20_240_101) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Columns of these names are replaced.  Rows are told apart by their place, not by their
    content, so nulls, repeated rows and hot keys change nothing.  An empty table stays
    empty.  The permuted rows are checkpointed once: the counts and the exchange then see the
    same partitions even if executors are lost.  The driver holds one number for each source
    partition and shard, never rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("shard", "slot")
    place, source, rank, key, block, base, bounds = fresh_names(
        docs, "place", "source_partition", "rank", "key", "block", "base", "bounds")
    in_partition = F.lit((1 << _ROW_BITS) - 1)
    permuted = (
        docs.withColumn(place, F.monotonically_increasing_id())
        .withColumn(source, F.shiftright(place, _ROW_BITS))
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.col(place)), place)
        .withColumn(rank, F.monotonically_increasing_id().bitwiseAND(in_partition))
        .drop(place).checkpoint()
    )
    sizes = sorted((r[0], r[1]) for r in permuted.groupBy(source).count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    upto = [{"s": s, "b": np.cumsum(row)[:-1].tolist()} for (s, _), row in zip(sizes, matrix)]
    limits = spark.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(upto)), "array<struct<s: bigint, b: array<bigint>>>")).alias("x")
    ).select(F.col("x.s").alias(source), F.col("x.b").alias(bounds))
    blocks = max(1, -(-sum(n for _, n in sizes) // (shards * ROWS_PER_SORT)))
    sent = (
        permuted.join(limits, source)
        .withColumn("shard", F.size(F.filter(bounds, lambda b: b <= F.col(rank))))
        .withColumn(key, F.xxhash64(F.lit(seed + 1), F.col(source), F.col(rank)))
        .withColumn(block, F.pmod(F.col(key), F.lit(blocks)))
    )
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    bases = sent.groupBy("shard", block).count().select(
        "shard", block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base))
    within = F.row_number().over(Window.partitionBy("shard", block).orderBy(key, source, rank))
    return (
        sent.withColumn("slot", within.cast("long") - 1).join(bases, ["shard", block])
        .select(*docs.columns, "shard", (F.col("slot") + F.col(base)).alias("slot"))
    )
