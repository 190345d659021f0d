"""Clustering vectors around centroids, in integers, skipping most distances (Shallot search).

Each vector is turned into whole numbers and remembers its nearest and second-nearest centroid with
bounds on both distances.  After the centroids have moved, bounds that still hold decide most
vectors without any distance.  For the others the search starts at the closer of the two remembered
centroids and goes through that one's neighbours by distance.  A neighbour outside the ball that
the two best distances span can't be among the nearest two, and each better find shrinks the ball.
Whatever is left is compared exactly, in integers, so results depend neither on the bounds nor on
the order of rows.

The centroids are the only thing sent to all tasks: ``count`` vectors, whatever the table's size.
Sums are added up within each task before they are shuffled.

- Vectors that are null or of another length, or that hold a null or non-finite component, are left
  out; so are those with a component beyond ``LARGEST``, whose distances exceed 64 bits.
- Of equally near centroids the one with the smaller number counts.  Equal vectors may start several
  centroids; the later ones then stay where they are while nothing is nearest to them.
- With fewer vectors than centroids, each vector starts one; no vectors give no rows.
- Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.sources.publish import checkpoint_root

SCALE = 64
LARGEST = 2.0**21
# Bounds are floating-point numbers, kept on the safe side by more than their rounding.
_MARGIN = 1e-9


def usable(vector: Column, length: int) -> Column:
    """Whether a vector takes part: ``length`` finite components, none too large."""
    return F.coalesce((F.size(vector) == length) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False))), F.lit(False))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid in the same place."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Finds the nearest centroid of each vector from what is known of it."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        between = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(float))
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        # A centroid's own place in its list comes first, whatever equals it.
        self.neighbours = np.array([[c, *row[row != c]] for c, row in enumerate(self.neighbours)])
        self.gaps = np.take_along_axis(between, self.neighbours, axis=1)
        before = centroids if before is None else before
        self.moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(float)) * (1 + _MARGIN)

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, near: np.ndarray,
               far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """``cluster, second, near, far`` after this round's search, and how many distances it took.

        ``near`` is at least the distance to ``cluster``, ``far`` at most that to any other centroid.
        """
        cluster, second, count = cluster.copy(), second.copy(), len(self.centroids)
        near = near + self.moved[cluster]
        far = far - self.moved.max(initial=0.0)
        if count == 1:
            return cluster, second, near, far, 0
        half = self.gaps[cluster, 1] / 2
        open_ = np.flatnonzero(near * (1 + _MARGIN) >= np.maximum(far, half))
        x = vectors[open_]
        a, b = cluster[open_], second[open_]
        da, db = squared_distances(x, self.centroids[a]), squared_distances(x, self.centroids[b])
        taken = 2 * len(open_)
        swap = (db < da) | ((db == da) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        da, db = np.where(swap, db, da), np.where(swap, da, db)
        start, reach = a.copy(), np.sqrt(da.astype(float))
        going = np.arange(len(open_))
        for rank in range(1, count):
            ball = (reach[going] + np.sqrt(db[going].astype(float))) * (1 + _MARGIN)
            going = going[self.gaps[start[going], rank] <= ball]
            if not len(going):
                break
            other = self.neighbours[start[going], rank]
            fresh = going[(other != a[going]) & (other != b[going])]
            c = self.neighbours[start[fresh], rank]
            dc = squared_distances(x[fresh], self.centroids[c])
            taken += len(fresh)
            first = (dc < da[fresh]) | ((dc == da[fresh]) & (c < a[fresh]))
            next_ = ~first & ((dc < db[fresh]) | ((dc == db[fresh]) & (c < b[fresh])))
            won, late = fresh[first], fresh[next_]
            b[won], db[won] = a[won], da[won]
            a[won], da[won] = c[first], dc[first]
            b[late], db[late] = c[next_], dc[next_]
        cluster[open_], second[open_] = a, b
        near[open_] = np.sqrt(da.astype(float)) * (1 + _MARGIN)
        far[open_] = np.sqrt(db.astype(float)) * (1 - _MARGIN)
        return cluster, second, near, far, taken


def _vectors(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length).astype(np.int64)


def _assigned(state: DataFrame, search: Broadcast, length: int) -> DataFrame:
    """``state`` after one search, with the exact distance to the nearest centroid."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch["vector"], length)
            known = [batch[name].to_numpy() for name in ("cluster", "second", "near", "far")]
            *found, _ = search.value.assign(x, *known)
            distance = squared_distances(x, search.value.centroids[found[0]])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], *map(pa.array, (*found, distance))],
                ["row", "vector", "cluster", "second", "near", "far", "distance"])

    return state.mapInArrow(assign, state.schema)


def _sums(state: DataFrame, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors and sum of each component, per centroid."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, length + 1), np.int64)
        for batch in batches:
            x, cluster = _vectors(batch["vector"], length), batch["cluster"].to_numpy()
            for c in np.unique(cluster):
                own = x[cluster == c]
                total[c, 0] += len(own)
                total[c, 1:] += own.sum(axis=0)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total.ravel()[met])], ["cell", "part"])

    cells = state.select("vector", "cluster").mapInArrow(add, "cell long, part long").groupBy("cell").agg(F.sum("part").alias("total"))
    sums = np.zeros(count * (length + 1), np.int64)
    for row in cells.collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(count, length + 1)
    return sums[:, 0], sums[:, 1:]


def cluster_vectors(df: DataFrame, vector: str = "embedding", keep: Sequence[str] = ("vec_id",), length: int = 64,
                    count: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """The usable rows of ``df`` in ``count`` clusters after ``rounds`` rounds, and the final centroids.

    Of each row the columns ``keep`` stay, beside ``cluster`` and ``distance``, the squared distance to
    the centroid in units of ``1 / SCALE``.  The first of ``keep`` is the key: vectors whose keys have
    the smallest hashes start the centroids, and each round moves a centroid to the rounded-down mean
    of its vectors.  Between rounds only whole-number vectors and their bounds are written, to the
    session's checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    state = df.filter(usable(F.col(vector), length)).select(
        F.struct(*keep).alias("row"), whole.alias("vector"), F.lit(0).alias("cluster"), F.lit(1).alias("second"),
        F.lit(float("inf")).alias("near"), F.lit(0.0).alias("far"), F.lit(0).cast("long").alias("distance"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"row.{keep[0]}").cast("string"), F.lit(""))), 256)
    chosen = state.select(hashed.alias("hashed"), "vector").orderBy("hashed", "vector").limit(count).collect()
    centroids = np.array([row["vector"] for row in chosen], np.int64).reshape(-1, length)
    before = None
    for number in range(rounds + 1 if len(centroids) else 0):
        search = spark.sparkContext.broadcast(Search(centroids, before))
        state = _assigned(state, search, length).checkpoint()
        if number < rounds:
            sizes, sums = _sums(state, len(centroids), length)
            before, centroids = centroids, np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
    return state.select("row.*", "cluster", "distance"), centroids


def with_inertia(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``clustered`` with each cluster's and the whole table's sum of distances, and a digest of the centroid."""
    digests = [(c, hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for c, row in enumerate(centroids)]
    named = clustered.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))).join(F.broadcast(named), "cluster")
    # One row for each centroid.
    return clustered.join(F.broadcast(totals), "cluster")
