"""Removing passages that an earlier document already holds, by level-wise doubling.

Windows of half the wanted length are compared first.  A long window can only be repeated if
the short ones inside it are, so only where these occur in several documents are windows of
twice the length compared.  At the short level it is enough to look at the one with the
smallest hash in each long window, its anchor: equal long windows have equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.rare import flag_possible, key_bits, left_join_rare
from orderscope.llm.words import window_hashes, word_hashes
from orderscope.sources.publish import checkpoint_root

WORDS = 50


def _anchors(hashes: np.ndarray, words: int) -> np.ndarray:
    """For every window of ``words``, the smallest hash among the half-length windows in it."""
    short = window_hashes(hashes, words // 2)
    inside = words - words // 2 + 1
    if len(short) < inside:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(short, inside).min(axis=1)


def _windows_within(hashes: np.ndarray, words: int, repeated: np.ndarray) -> np.ndarray:
    """Hashes of the windows of ``words`` whose anchor is repeated."""
    return window_hashes(hashes, words)[np.isin(_anchors(hashes, words), repeated)]


def repeated_windows(docs: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """``key, windows``: hashes of a document's windows that start in one with a smaller key too."""
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).filter("doc IS NOT NULL AND text IS NOT NULL")
    kind = docs.schema["doc"].dataType.simpleString()

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(_anchors(word_hashes(t.encode()), words)) for t in frame["text"]]
            yield pd.DataFrame({"doc": np.repeat(frame["doc"].to_numpy(), [len(f) for f in found]),
                                "gram": np.concatenate(found).view(np.int64)})

    def longer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start : start + 256]
                found = [np.unique(_windows_within(word_hashes(t.encode()), words, np.array(g).view(np.uint64)))
                         for t, g in zip(part["text"], part["grams"])]
                yield pd.DataFrame({"doc": np.repeat(part["doc"].to_numpy(), [len(f) for f in found]),
                                    "gram": np.concatenate(found).view(np.int64)})

    def in_several(grams: DataFrame) -> DataFrame:
        return grams.groupBy("gram").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")

    short = docs.mapInPandas(anchors, f"doc {kind}, gram long").checkpoint()
    survivors = short.join(in_several(short).select("gram"), "gram").groupBy("doc").agg(
        F.collect_set("gram").alias("grams")).checkpoint()
    candidates = flag_possible(docs, key_bits(survivors, ["doc"]), ["doc"], "possible").filter("possible")
    long = candidates.join(survivors, "doc").select("doc", "text", "grams").mapInPandas(
        longer, f"doc {kind}, gram long").checkpoint()
    return (
        long.join(in_several(long).select("gram", "first"), "gram").filter("doc > first")
        .groupBy("doc").agg(F.collect_set("gram").alias("windows")).withColumnRenamed("doc", key)
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """``key, n_words, n_removed, kept`` for each row of ``docs``.

    A window is ``words`` (an even number) consecutive words of one document, split at ASCII
    white space.  Each word is removed that lies in a window whose words also start in a
    document with a smaller key; ``kept`` joins the others by single spaces.  Windows are judged
    on the given texts.  A null text has no words; documents without a key are neither changed
    nor compared.  Repeated rows lose the same words; other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    found = repeated_windows(docs, key, "text", words)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for value, repeated in zip(texts, windows):
            data = (value or "").encode()
            parts, covered = data.split(), None
            if repeated is not None:
                hit = np.isin(window_hashes(word_hashes(data), words), np.array(repeated).view(np.uint64))
                edges = np.zeros(len(parts) + 1, np.int64)
                edges[: len(hit)] += hit
                edges[words : words + len(hit)] -= hit
                covered = np.cumsum(edges)[:-1] > 0
            kept = parts if covered is None else [p for p, gone in zip(parts, covered) if not gone]
            rows.append((len(parts), len(parts) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = left_join_rare(docs, found, key)
    return joined.select(key, keep(F.col("text"), F.col("windows")).alias("result")).select(key, "result.*")
