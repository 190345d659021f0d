"""Counting the tokens of texts without encoding them.

A byte-level tokenizer cuts a text into pre-tokens (roughly words) and encodes each by itself.  So it
is enough to run it once on each distinct pre-token of the whole table, and to join these counts to
how often each document holds each pre-token.  No token ids are kept.

The join takes two ways.  The most frequent pre-tokens, at most ``FREQUENT`` of at most
``FREQUENT_BYTES``, make up most of any text; their counts are sent to every task and looked up there,
which also keeps hot keys out of the shuffle.  All others are joined and summed by Spark.

- A null text counts as empty; an empty one has no tokens.
- Special strings such as ``<|endoftext|>`` in a text are one token each, as the tokenizer does by default.
- Very long words are pre-tokens like any other.  Repeated rows give as many results.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderscope.llm.tokens import split_pieces, split_words
from orderscope.sources.publish import checkpoint_root

FREQUENT, FREQUENT_BYTES = 200_000, 256
# Steps of frequency per doubling, to find how rare a pre-token may be among the frequent ones.
_LEVELS = 4
# Distinct words that a task holds before it passes their counts on or forgets them.
HELD_WORDS = 200_000


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path``, sent to every executor once.

    Only byte-level tokenizers that encode each pre-token by itself can be counted this way.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    settings = json.loads(text)
    cut = settings["pre_tokenizer"] or {}
    if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or settings["normalizer"]:
        raise ValueError(f"{path} doesn't cut texts into byte-level pre-tokens")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    return spark.sparkContext.broadcast(text)


def _special(tokenizer: str) -> re.Pattern:
    """Finds the added tokens of a tokenizer, or nothing if it has none."""
    strings = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, strings)) or r"(?!)")


def distinct_pieces(docs: DataFrame, tokenizer: Broadcast, text: str = "text") -> DataFrame:
    """``piece, n, tokens``: each distinct pre-token, how often it occurs and how many tokens it has."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, words = _special(tokenizer.value), Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in special.split(value.as_py()):
                    words.update(split_words(part))
                if len(words) >= HELD_WORDS:
                    yield from pieces(words)
                    words.clear()
        yield from pieces(words)

    def pieces(words: Counter[str]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for word, n in words.items():
            for piece in split_pieces(word):
                found[piece] += n
        for some in batched(found.items(), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["piece", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer.value)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            sizes = [len(e) for e in encoder.encode_batch_fast(batch["piece"].to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch["piece"], batch["n"], pa.array(sizes, pa.int64())], ["piece", "n", "tokens"])

    used = docs.select(F.col(text).alias("text")).filter("text <> ''").mapInArrow(cut, "piece string, n long")
    return used.groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(count, "piece string, n long, tokens long")


def frequent_pieces(pieces: DataFrame) -> dict[str, int]:
    """The tokens of the most frequent pre-tokens, at most ``FREQUENT`` of them."""
    short = pieces.filter(F.octet_length("piece") <= FREQUENT_BYTES).withColumn("level", F.floor(F.log2("n") * _LEVELS))
    kept, least = 0, None
    # One row for each level, so a few hundred whatever the table's size.
    for row in short.groupBy("level").count().orderBy(F.col("level").desc()).collect():
        kept += row["count"]
        if kept > FREQUENT:
            break
        least = row["level"]
    if least is None:
        return {}
    return {r["piece"]: r["tokens"] for r in short.filter(F.col("level") >= least).select("piece", "tokens").collect()}


def count_tokens(docs: DataFrame, tokenizer: Broadcast, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and ``n_tokens``, a long."""
    checkpoint_root(docs.sparkSession)
    pieces = distinct_pieces(docs, tokenizer, text).checkpoint()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(pieces))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, known, joined = _special(tokenizer.value), frequent.value, {}
        for batch in batches:
            totals, offsets, rare, times = [], [0], [], []
            for value in batch["text"]:
                parts = special.split(value.as_py() or "")
                # One token for each special string between two parts.
                total, left = len(parts) - 1, Counter()
                words = Counter(split_words(parts[0]))
                for part in parts[1:]:
                    words.update(split_words(part))
                for word, n in words.items():
                    tokens = known.get(word) or joined.get(word)
                    if tokens is None:
                        tokens, whole = 0, True
                        for piece in split_pieces(word):
                            if piece in known:
                                tokens += known[piece]
                            else:
                                left[piece] += n
                                whole = False
                        if whole and len(joined) < HELD_WORDS:
                            joined[word] = tokens
                    total += tokens * n
                totals.append(total)
                rare += left.keys()
                times += left.values()
                offsets.append(len(rare))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(rare, pa.string()), pa.array(times, pa.int64())], ["piece", "times"]))
            yield pa.RecordBatch.from_arrays(
                [batch["copy"], batch["row"], pa.array(totals, pa.int64()), lists], ["copy", "row", "known", "rare"])

    source = docs.select(F.monotonically_increasing_id().alias("copy"), F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["copy"], source.schema["row"]]).add("known", "long").add(
        "rare", T.ArrayType(T.StructType().add("piece", "string").add("times", "long")))
    # Written once, so that each document keeps its number in both uses below.
    found = source.mapInArrow(look_up, schema).checkpoint()
    rare = found.select("copy", F.explode("rare").alias("rare")).select("copy", "rare.*")
    counted = rare.join(pieces.select("piece", "tokens"), "piece").groupBy("copy").agg(
        F.sum(F.col("times") * F.col("tokens")).alias("others"))
    return found.select("copy", "row", "known").join(counted, "copy", "left").select(
        "row.*", (F.col("known") + F.coalesce(F.col("others"), F.lit(0))).alias("n_tokens"))
