"""Exact duplicates by progressive refinement: length, then a hash of the start, then the whole text.

Texts count as equal when they are identical after replacing each run of ASCII white space
by one space; null counts as empty.  A first pass counts texts by their length and the hash
of their first characters.  Only texts that share both with another are hashed whole, so
nothing but short keys is ever shuffled for the others, and a group of copies of any size is
reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.columns import fresh_names, with_single_spaced
from orderscope.llm.rare import flag_possible, key_bits
from orderscope.sources.publish import checkpoint_root

START_CHARACTERS = 256


def _with_shared_flag(docs: DataFrame, text: str, plain: str, flag: str) -> DataFrame:
    """``docs`` with the single-spaced text and ``flag``: false where length and start are surely unique."""
    length, start = fresh_names(docs, "length", "start")
    keyed = (
        with_single_spaced(docs, text, plain)
        .withColumn(length, F.octet_length(plain))
        .withColumn(start, F.xxhash64(F.substring(plain, 1, START_CHARACTERS)))
    )
    repeated = keyed.groupBy(length, start).count().filter("count > 1")
    return flag_possible(keyed, key_bits(repeated, [length, start]), [length, start], flag).drop(length, start)


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    hash_all: bool = False) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest key among equal texts (null only if all are null).  Of equal
    rows with that key, one is kept.  ``text_sha256`` is the hash of the single-spaced text;
    it is null for texts that never needed one, unless ``hash_all`` asks for it.  An empty
    table gives an empty result; other columns of ``docs`` are left out.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    flag, plain = fresh_names(docs, "shared", "plain")
    needed = F.lit(True) if hash_all else F.col(flag)
    rows = _with_shared_flag(docs, "text", plain, flag).select(
        key, F.col(flag).alias("shared"), F.when(needed, F.sha2(plain, 256)).alias("text_sha256")).checkpoint()
    alone = rows.filter(~F.col("shared")).select(
        key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    shared = rows.filter("shared")
    groups = shared.groupBy("text_sha256").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    joined = shared.join(groups, "text_sha256")
    is_first = F.col(key).eqNullSafe(F.col("keep_id"))
    nth = F.row_number().over(Window.partitionBy("text_sha256", key).orderBy("group_size"))
    marked = joined.filter(is_first).withColumn("kept", nth == 1).unionByName(
        joined.filter(~is_first).withColumn("kept", F.lit(False)))
    return alone.unionByName(marked.select(*alone.columns))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the smallest key.

    A null key comes last.  All columns are kept, whatever their names.  Equal rows leave
    one; an empty table stays empty.
    """
    flag, digest, plain = fresh_names(docs, "shared", "digest", "plain")
    marked = _with_shared_flag(docs, text, plain, flag)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text))
    first = (
        marked.filter(flag).groupBy(F.sha2(plain, 256).alias(digest))
        .agg(F.min_by(whole, order).alias("row")).select("row.*")
    )
    return marked.filter(~F.col(flag)).select(*docs.columns).unionByName(first)
