"""Near-duplicate texts: consistent weighted sampling, banding, verification, components.

A text is a bag of five-word shingles.  A shingle weighs its count times a damped inverse
document frequency, which lowers passages that very many documents share.  Improved consistent
weighted sampling draws samples of each bag so that two bags agree in a sample with a
probability equal to their weighted Jaccard similarity.  Texts that agree in a band of samples
meet in a bucket.

Texts of a bucket are compared with each other on their whole content, unless links already join
them.  A large bucket is cut into blocks that one task can hold.  First each block is compared with
itself and with a few texts of the bucket, its hubs, which joins a group of near copies with work
that grows only with its size.  Then the texts outside the bucket's largest component are compared
with all others, block by block; only they can hold a link that joins anything new.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.columns import send_few_texts
from orderscope.llm.rare import flag_possible, key_bits
from orderscope.llm.words import mixed, window_hashes, word_hashes
from orderscope.operators.components import connected_components
from orderscope.sources.publish import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 12
SAMPLES_PER_BAND = 2
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 23
HUBS = 8
FREQUENT = 1 << 16
_COUNTED = 1 << 20
_PART = 1 << 21
_DRAWS = 1 << 12
_BLOCK = 1 << 12
_COLUMNS = 1 << 11
_CELL = ["band", "low", "high"]


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the random numbers of each sample: step, offset and logarithm of the scale."""
    rng = np.random.default_rng(3)
    shape = (BANDS * SAMPLES_PER_BAND, _DRAWS)
    return rng.gamma(2, 1, shape).ravel(), rng.random(shape).ravel(), np.log(rng.gamma(2, 1, shape)).ravel()


_STEP, _OFFSET, _SCALE = _draws()
_RANK_OF_ONE = _SCALE - _STEP * (1 - _OFFSET)
_SAMPLES = np.arange(BANDS * SAMPLES_PER_BAND)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and their counts; a shorter text is one shingle."""
    hashes = word_hashes(text.encode())
    found = window_hashes(hashes, min(SHINGLE, len(hashes))) if len(hashes) else hashes
    return np.unique(found, return_counts=True)


def weights(found: np.ndarray, counts: np.ndarray, *rarities: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Count times rarity; each of ``rarities`` holds shingles in order and theirs, others have 1."""
    weight = counts.astype(float)
    for known, values in rarities:
        if len(known):
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            weight *= np.where(known[at] == found, values[at], 1.0)
    return weight


def weighted_samples(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Consistent weighted samples; those of different draws never agree."""
    best, chosen = np.full(len(_SAMPLES), np.inf), np.zeros(len(_SAMPLES), np.uint64)
    factors = (2 * _SAMPLES + 1).astype(np.uint64)[:, None]
    for start in range(0, len(found), _BLOCK):
        own, height = found[start : start + _BLOCK], np.log(weight[start : start + _BLOCK])
        at = ((own * factors) >> np.uint64(20)).astype(np.int64) & (_DRAWS - 1)
        at += _SAMPLES[:, None] * _DRAWS
        # Most shingles weigh 1, where the level is 0 and the rank comes from a table.
        rank, other = _RANK_OF_ONE[at], np.flatnonzero(height)
        level = np.zeros(rank.shape, np.int64)
        if len(other):
            step, offset = _STEP[at[:, other]], _OFFSET[at[:, other]]
            reached = np.floor(height[other] / step + offset)
            rank[:, other] = _SCALE[at[:, other]] - step * (reached - offset + 1)
            level[:, other] = reached
        i = rank.argmin(axis=1)
        lower = rank[_SAMPLES, i] < best
        best = np.where(lower, rank[_SAMPLES, i], best)
        sample = own[i] ^ (level[_SAMPLES, i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        chosen = np.where(lower, sample, chosen)
    return mixed(chosen + _SAMPLES.astype(np.uint64))


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band of samples."""
    parts = samples.reshape(BANDS, SAMPLES_PER_BAND)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in parts.T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The frequent shingles, in order, and the number of all shingles of all documents.

    Frequent are those with about one in ``FREQUENT`` of all shingles, so there are never more than
    that.  A million shingles are counted at a time; one that occurs once in such a portion is left
    out of it, so a shingle near the limit may be missing.
    """
    def portion(held: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        repeated = n > 1
        return pd.DataFrame({"shingle": pd.array([*found[repeated].view(np.int64), None], "Int64"),
                             "n": np.append(n[repeated], n.sum())})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for value in frame["text"]:
                held.append(shingles(value)[0])
                size += len(held[-1])
                if size >= _COUNTED:
                    yield portion(held)
                    held, size = [], 0
        if size:
            yield portion(held)

    found = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    total = found.filter("shingle IS NULL").agg(F.max("n")).first()[0] or 1
    frequent = found.filter(F.col("shingle").isNotNull() & (F.col("n") * FREQUENT >= total)).select("shingle").toArrow()
    return np.sort(frequent["shingle"].to_numpy().view(np.uint64)), total


def _dealt(parts: int, by: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """``part`` and the packed values of each column that ``by`` deals to it."""
    part = (by.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    return pd.DataFrame({"part": part[starts].astype(np.int64)} | {
        name: [own.tobytes() for own in np.split(values[order], starts)[1:]] for name, values in columns.items()})


def shingle_rarity(docs: DataFrame, text: str) -> DataFrame:
    """``row_key, shingles, worth``: the damped inverse document frequency of shingles, 0.5 to 1.

    Each document's row has its shingles that other documents hold too, in order and packed as
    bytes; shingles of one document alone are left out and have 1.  Frequent shingles are in one
    row without a key instead, as no task could hold all their documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.xxhash64("doc", text).alias("row_key"), F.col(text).alias("text")).filter("text IS NOT NULL")
    frequent, total = _frequent_shingles(docs)
    known = spark.sparkContext.broadcast(frequent)
    parts = total // _PART + 1

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = known.value
        tally = np.zeros(len(frequent), np.int64)

        def portion(keys: list[int], held: list[np.ndarray]) -> pd.DataFrame:
            found, keys = np.concatenate(held), np.repeat(np.array(keys, np.int64), list(map(len, held)))
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                common = frequent[at] == found
                np.add.at(tally, at[common], 1)
                found, keys = found[~common], keys[~common]
            return _dealt(parts, found, key=keys, shingle=found)

        keys, held, size = [], [], 0
        for frame in frames:
            for key, value in zip(frame["row_key"], frame["text"]):
                keys.append(key)
                held.append(shingles(value)[0])
                size += len(held[-1])
                if size >= _COUNTED:
                    yield portion(keys, held)
                    keys, held, size = [], [], 0
        if size:
            yield portion(keys, held)
        # Frequent shingles go to parts of their own, with their counts in place of keys.
        seen = tally > 0
        yield _dealt(parts, frequent[seen], key=tally[seen], shingle=frequent[seen]).assign(
            part=lambda chunks: -1 - chunks["part"])

    def unpacked(chunks: pd.DataFrame, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(chunks[column]), kind)

    def count(part: tuple[int], chunks: pd.DataFrame) -> pd.DataFrame:
        keys, held = unpacked(chunks, "key", np.int64), unpacked(chunks, "shingle", np.uint64)
        found, at, n = np.unique(held, return_inverse=True, return_counts=True)
        if part[0] < 0:
            rows = pd.DataFrame({"key": np.int64(0), "shingle": found, "n": np.bincount(at, keys, len(found))})
        else:
            repeated = n[at] > 1
            rows = pd.DataFrame({"key": keys[repeated], "shingle": held[repeated], "n": n[at][repeated]}).drop_duplicates()
        keys, found = rows["key"].to_numpy(), rows["shingle"].to_numpy()
        worth = 1 - 0.5 * np.log(rows["n"].to_numpy()) / np.log(max(total, 2))
        dealt = _dealt(parts, keys, key=keys, shingle=found, worth=worth)
        return dealt.assign(part=-1) if part[0] < 0 else dealt

    def gather(part: tuple[int], chunks: pd.DataFrame) -> pd.DataFrame:
        keys, found, worth = unpacked(chunks, "key", np.int64), unpacked(chunks, "shingle", np.uint64), unpacked(chunks, "worth", float)
        order = np.lexsort((found, keys))
        keys, found, worth = keys[order], found[order], worth[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pd.DataFrame({
            "row_key": pd.array([None] if part[0] < 0 else keys[starts], "Int64"),
            "shingles": [own.tobytes() for own in np.split(found, starts)[1:]],
            "worth": [own.tobytes() for own in np.split(worth, starts)[1:]]})

    dealt = docs.mapInPandas(deal, "part long, key binary, shingle binary")
    counted = dealt.groupBy("part").applyInPandas(count, "part long, key binary, shingle binary, worth binary")
    return counted.groupBy("part").applyInPandas(gather, "row_key long, shingles binary, worth binary").checkpoint()


def _unpacked(found: bytes | None, worth: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(found or b"", np.uint64), np.frombuffer(worth or b"", float)


def similarities(texts: list[str], left: np.ndarray, right: np.ndarray,
                 rarity: tuple[np.ndarray, np.ndarray], own_rarities: Sequence[tuple[np.ndarray, np.ndarray]] = ()) -> np.ndarray:
    """Weighted Jaccard similarity of each text in ``left`` with each other one in ``right``.

    Both are positions in ``texts``; a text's similarity with itself has no meaning here.
    ``own_rarities`` has for each text those of its shingles that are not in ``rarity``.
    """
    tokens, weight = [], []
    for text, own_rarity in zip_longest(texts, own_rarities, fillvalue=_unpacked(None, None)):
        found, counts = shingles(text)
        own = np.repeat(found, counts)
        # The second, third, ... occurrence of a shingle is a token of its own, so bags become sets.
        occurrence = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        tokens.append(own ^ mixed(occurrence.astype(np.uint64)))
        weight.append(weights(own, np.ones(len(own)), rarity, own_rarity))
    owner = np.repeat(np.arange(len(texts)), list(map(len, tokens)))
    weight = np.concatenate(weight)
    total = np.bincount(owner, weight, len(texts))
    _, column, held = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    common = held > 1
    column = np.where(common, np.cumsum(common) - 1, -1)[column]
    order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0):]
    owner, weight, column = owner[order], weight[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for first in range(0, int(common.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
        width = int(column[part][-1]) - first + 1
        holds, worth = np.zeros((len(texts), width)), np.zeros(width)
        holds[owner[part], column[part] - first] = 1
        worth[column[part] - first] = weight[part]
        shared += (holds[left] * worth) @ holds[right].T
    return shared / (total[left][:, None] + total[right] - shared)


def _signatures(docs: DataFrame, shared: DataFrame, rarity: Broadcast) -> DataFrame:
    """``doc, row_key, copy, size, text_key, bands``; texts with the same words have the same key, texts without words none."""
    @F.pandas_udf("text_key long, bands array<long>")
    def sign(texts: pd.Series, found_shared: pd.Series, worth: pd.Series) -> pd.DataFrame:
        rows = []
        for value, *own in zip(texts, found_shared, worth):
            hashes = word_hashes((value or "").encode())
            if not len(hashes):
                rows.append((None, None))
                continue
            found, counts = np.unique(window_hashes(hashes, min(SHINGLE, len(hashes))), return_counts=True)
            whole = window_hashes(hashes, len(hashes)).view(np.int64)[0]
            samples = weighted_samples(found, weights(found, counts, rarity.value, _unpacked(*own)))
            rows.append((whole, band_keys(samples).view(np.int64)))
        return pd.DataFrame(rows, columns=["text_key", "bands"]).astype({"text_key": "Int64"})

    keyed = docs.withColumn("row_key", F.xxhash64("doc", "text")).join(shared, "row_key", "left")
    return keyed.select("doc", "row_key", F.monotonically_increasing_id().alias("copy"),
                        F.octet_length("text").alias("size"), sign("text", "shingles", "worth").alias("s")).select(
        "doc", "row_key", "copy", "size", "s.*")


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one cell after the other, from frames that are sorted by cell."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        cell = frame[_CELL].to_numpy()
        starts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield frame.iloc[start:end]
        rest = frame.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _joined(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` members, the smallest one that the links ``a, b`` lead to."""
    label = np.arange(count)
    while True:
        lowest, after = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(after, a, lowest)
        np.minimum.at(after, b, lowest)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _cell_links(cell: pd.DataFrame, rarity: tuple[np.ndarray, np.ndarray], similarity: float) -> pd.DataFrame:
    """``low, high``: the fewest links that join the cell's similar texts."""
    number, low, high = (int(cell[c].iloc[0]) for c in ("number", "low", "high"))
    bands, block = np.stack(cell["bands"].to_list()), cell["block"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    label = cell["label"].to_numpy()
    new = label[left][:, None] != label[right]
    # Texts that meet in several buckets are compared in the first.
    for earlier in range(number):
        new &= bands[left, earlier][:, None] != bands[right, earlier]
    if low == high:
        new = np.triu(new, 1)
    rows, columns = new.any(axis=1), new.any(axis=0)
    keys = cell["text_key"].to_numpy()
    if not rows.any():
        return pd.DataFrame({"low": keys[:0], "high": keys[:0]})
    left, right = left[rows], right[columns]
    used, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = at[: len(left)], at[len(left):]
    own = [_unpacked(*packed) for packed in zip(cell["shingles"].iloc[used], cell["worth"].iloc[used])]
    near = similarities(cell["text"].iloc[used].to_list(), left, right, rarity, own) >= similarity
    a, b = np.nonzero(near & new[rows][:, columns])
    label, keys = _joined(left[a], right[b], len(used)), keys[used]
    linked = label != np.arange(len(used))
    return pd.DataFrame({"low": keys[label[linked]], "high": keys[linked]})


def _blocks(texts: Column, size: Column) -> Column:
    """Into how many blocks to cut texts, so that one task can hold two of them."""
    return F.least(texts, F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES))).cast("int")


def _place(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("text_key", "band"), blocks).cast("int")


def _compared(docs: DataFrame, texts: DataFrame, placed: DataFrame, shared: DataFrame, rarity: Broadcast,
              similarity: float) -> DataFrame:
    """``low, high``: links within the cells of ``placed``, between texts of different ``label``."""
    rows = placed.select("row_key", "text_key").distinct().checkpoint()
    keyed = docs.select(F.xxhash64("doc", "text").alias("row_key"), "text")
    candidates = flag_possible(keyed, key_bits(rows, ["row_key"]), ["row_key"], "possible").filter("possible")
    content = candidates.join(rows, "row_key").groupBy("text_key").agg(F.first("text").alias("text")).join(
        texts.select("text_key", "row_key", "bands"), "text_key").join(shared, "row_key", "left").drop("row_key")
    cells = placed.drop("row_key").join(content, "text_key")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _cells(frames):
            yield _cell_links(cell, rarity.value, similarity)

    return cells.repartition(*_CELL).sortWithinPartitions(*_CELL).mapInPandas(compare, "low long, high long").checkpoint()


def _links(docs: DataFrame, signed: DataFrame, shared: DataFrame, rarity: Broadcast, similarity: float) -> DataFrame:
    """``low, high``: links that join all similar texts which meet in a bucket."""
    texts = signed.filter("text_key IS NOT NULL").groupBy("text_key").agg(
        F.min(F.struct("row_key", "size", "bands")).alias("first")).select("text_key", "first.*")
    banded = texts.select("text_key", "row_key", "size", F.posexplode("bands").alias("number", "band"))
    met = F.count(F.lit(1))
    buckets = banded.groupBy("band").agg(met.alias("met"), _blocks(met, F.sum("size")).alias("blocks")).filter("met > 1")
    banded = banded.join(buckets.drop("met"), "band").withColumn("block", _place(F.col("blocks"))).checkpoint()

    cell = ["text_key", "row_key", "number", "band", "block"]
    large = banded.filter("blocks > 1")
    hubs = large.filter(F.col("block") < HUBS).groupBy("band", "block").agg(
        F.min(F.struct("text_key", "row_key", "number", "blocks")).alias("hub")).select(
        "hub.*", "band", F.col("block").alias("own"), F.explode(F.sequence(F.lit(0), F.col("hub.blocks") - 1)).alias("block"))
    within = banded.select(*cell).unionByName(hubs.filter("own <> block").select(*cell)).select(
        *cell, F.col("block").alias("low"), F.col("block").alias("high"), F.col("text_key").alias("label"))
    links = _compared(docs, texts, within, shared, rarity, similarity)
    if large.isEmpty():
        return links
    across = _open_cells(large, connected_components(links, "low", "high"))
    return links.unionByName(_compared(docs, texts, across, shared, rarity, similarity))


def _open_cells(large: DataFrame, components: DataFrame) -> DataFrame:
    """Cells in which each text outside its bucket's largest component meets all others of the bucket."""
    labels = components.select(F.col("node").alias("text_key"), "component")
    large = large.join(labels, "text_key", "left").select(
        "text_key", "row_key", "size", "number", "band", F.coalesce("component", "text_key").alias("label")).checkpoint()
    main = large.groupBy("band", "label").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("size")).groupBy("band").agg(
        F.max(F.struct("texts", "label", "size")).alias("main"), F.sum("texts").alias("texts"), F.sum("size").alias("size"))
    main = main.filter("texts > main.texts").select(
        "band", F.col("main.label").alias("main"), _blocks(F.col("main.texts"), F.col("main.size")).alias("joined"),
        _blocks(F.col("texts") - F.col("main.texts"), F.col("size") - F.col("main.size")).alias("open"))
    inside = F.col("label") == F.col("main")
    # Open blocks have the first numbers and meet every block; joined ones meet only open ones.
    return large.join(main, "band").withColumn(
        "block", F.when(inside, F.col("open") + _place(F.col("joined"))).otherwise(_place(F.col("open")))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("open") - 1 + F.when(inside, 0).otherwise(F.col("joined"))))).select(
        "text_key", "row_key", "number", "band", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "label").checkpoint()


def _with_group(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """``rows`` joined with their group; no task gets all rows of a large one.

    Groups with at least a thousandth of all members are at most a thousand and are broadcast.
    """
    groups = groups.checkpoint()
    total = groups.agg(F.sum(members)).first()[0] or 0
    large = F.col(members) * 1000 >= total
    common = groups.filter(large)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(groups.filter(~large), key)
    return rows.join(F.broadcast(common), key).unionByName(others).drop(members)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``key, class_id, class_size, kept, row_key`` for each row of ``docs``.

    Rows are in one class if a chain of texts of at least ``similarity`` joins them; texts with
    the same words are always in one.  ``class_id`` is the smallest key of the class, which is the
    row that is ``kept``; of repeated rows one is.  Null and empty texts are alone, with their own key.  Null keys come
    last and are never compared as equal to another row's.  ``row_key`` is the hash of key and
    text.  An empty table gives an empty result; other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    send_few_texts(spark)
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    shared = shingle_rarity(docs, "text")
    frequent = shared.filter("row_key IS NULL").select("shingles", "worth").first() or (None, None)
    rarity = spark.sparkContext.broadcast(_unpacked(*frequent))
    shared = shared.filter("row_key IS NOT NULL")
    signed = _signatures(docs, shared, rarity).checkpoint()
    labels = connected_components(_links(docs, signed, shared, rarity, similarity), "low", "high").select(
        F.col("node").alias("text_key"), "component")
    alone = signed.filter("text_key IS NULL").select(
        "doc", F.col("doc").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "row_key")
    rows = signed.filter("text_key IS NOT NULL").select("text_key", "doc", "row_key", "copy")
    texts = rows.groupBy("text_key").agg(
        F.min(F.struct(F.col("doc").isNull().alias("no_key"), "doc", "copy")).alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = texts.join(labels, "text_key", "left").select(
        "text_key", "first", "copies", F.coalesce("component", "text_key").alias("label")).checkpoint()
    classes = texts.groupBy("label").agg(
        F.min("first").alias("kept_row"), F.sum("copies").alias("class_size"), F.count(F.lit(1)).alias("texts"))
    classed = _with_group(texts.select("text_key", "copies", "label"), classes, "label", "texts").drop("label")
    grouped = _with_group(rows, classed, "text_key", "copies").select(
        "doc", F.col("kept_row.doc").alias("class_id"), "class_size",
        (F.col("copy") == F.col("kept_row.copy")).alias("kept"), "row_key")
    return alone.unionByName(grouped).withColumnRenamed("doc", key)
