"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree gives each vector a string of 32 bits, the sides of random planes it lies on, and
keeps the strings sorted.  A query looks up the strings that share its longest prefix in each
tree, then shortens the prefix in all trees together until enough candidates are found, and
ranks these by their exact inner product.

Vectors are dealt into blocks of bounded size, each with its own forest, and meet the queries
in blocks as well, so that no task depends on the size of the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TREES = 24
BITS = 32
CANDIDATE_SHARE = 0.6
VECTORS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048


class HashForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 5):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.size = len(vectors)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each tree, one 32-bit number for each vector."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the numbers of at least ``wanted`` vectors (or all)."""
        strings = self._strings(queries)
        low = np.zeros((BITS + 1, *strings.shape), np.int64)
        high = np.full((BITS + 1, *strings.shape), self.size)
        for depth in range(1, BITS + 1):
            rest = (1 << (BITS - depth)) - 1
            for tree, keys in enumerate(self.sorted):
                low[depth, tree] = np.searchsorted(keys, strings[tree] & ~rest, side="left")
                high[depth, tree] = np.searchsorted(keys, strings[tree] | rest, side="right")
        matches = (high - low).sum(axis=1)
        for q in range(len(queries)):
            # The trees can't hold enough different vectors before their sum is enough.
            depth = int(np.flatnonzero(matches[:, q] >= min(wanted, self.size))[-1])
            found = np.zeros(self.size, bool)
            while True:
                for tree in range(len(self.order)):
                    found[self.order[tree, low[depth, tree, q] : high[depth, tree, q]]] = True
                if depth == 0 or np.count_nonzero(found) >= wanted:
                    break
                depth -= 1
            yield np.flatnonzero(found)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int,
                       share: float = CANDIDATE_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest by inner product.

    Candidates are all rows of ``vectors`` with another key than the query's.  ``share`` of each
    block is compared exactly at least; more finds more of the true neighbours.  Ties go to the
    smaller key.  Rows take no part whose key is null or whose vector is null, zero, of another
    length than most, or holds null or non-finite numbers.  Of repeated keys each row counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("vector")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & finite & F.exists(x, lambda v: v != 0))

    asked, given = usable(queries), usable(vectors)
    common = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        common = (0, 0)
    asked, given = (df.filter(F.size("vector") == common[0]) for df in (asked, given))
    vector_blocks = max(1, -(-common[1] // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = given.withColumn("v", F.pmod(F.xxhash64("id", "vector"), F.lit(vector_blocks)).cast("int")).withColumn("q", every(query_blocks))
    right = asked.withColumn("q", F.pmod(F.xxhash64("id", "vector"), F.lit(query_blocks)).cast("int")).withColumn("v", every(vector_blocks))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if block.empty or wanted.empty:
            return empty
        block = block.sort_values("id", kind="stable")
        ids, values = block["id"].to_numpy(), np.stack(block["vector"].to_list())
        asked_values = np.stack(wanted["vector"].to_list())
        forest, found = HashForest(values), [empty]
        enough = max(4 * k, int(np.ceil(share * len(ids))))
        for query, q, near in zip(wanted["id"], asked_values, forest.candidates(asked_values, enough)):
            near = near[ids[near] != query]
            score = values[near] @ q
            best = np.lexsort((ids[near], -score))[:k] if len(near) <= k else _first(score, ids[near], k)
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInPandas(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by id, without sorting all."""
    least = np.partition(score, len(score) - k)[len(score) - k]
    chosen = np.flatnonzero(score >= least)
    return chosen[np.lexsort((ids[chosen], -score[chosen]))[:k]]
