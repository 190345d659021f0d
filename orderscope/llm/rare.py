"""Joining a large table with keys that few of its rows have, without shuffling the rest.

The keys are hashed into a table of at most 65,536 words of 64 bits.  It stays under 2 MB
however many keys there are, so it can always be broadcast.  A row whose bit is not set
surely has no partner and passes straight through; only the others are shuffled and joined
exactly.  The more keys there are, the more rows take the exact join: results never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.columns import fresh_names

_WORDS = 1 << 16


def _word(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_WORDS - 1))


def _bit(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 32).bitwiseAND(F.lit(63)).cast("int"))


def key_bits(keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The bit table of ``columns`` in ``keys``: ``word, bits``, at most 65,536 rows."""
    hashed = keys.select(F.xxhash64(*columns).alias("hashed"))
    return hashed.groupBy(_word(F.col("hashed")).alias("word")).agg(F.bit_or(_bit(F.col("hashed"))).alias("bits"))


def flag_possible(df: DataFrame, bits: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: false only where the keys are surely not in ``bits``."""
    word, found, hashed = fresh_names(df, "word", "bits", "hashed")
    table = F.broadcast(bits.select(F.col("word").alias(word), F.col("bits").alias(found)))
    joined = df.withColumn(hashed, F.xxhash64(*keys)).join(table, _word(F.col(hashed)) == F.col(word), "left")
    possible = F.coalesce(F.col(found).bitwiseAND(_bit(F.col(hashed))) != 0, F.lit(False))
    return joined.withColumn(flag, possible).drop(word, found, hashed)


def left_join_rare(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined with ``other`` on ``key``, where few rows have a partner.

    ``other`` has at most one row for each key; its remaining columns must not clash with
    those of ``df``.  A null key has no partner.
    """
    other = other.filter(F.col(key).isNotNull()).checkpoint()
    (flag,) = fresh_names(df, "possible")
    marked = flag_possible(df, key_bits(other, [key]), [key], flag)
    added = [f for f in other.schema.fields if f.name != key]
    alone = marked.filter(~F.col(flag)).select(
        *df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    met = marked.filter(F.col(flag)).drop(flag).join(other, key, "left").select(
        *df.columns, *[f.name for f in added])
    return alone.unionByName(met)
