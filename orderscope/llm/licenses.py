"""License statements by diagonal voting.

Every pair of consecutive words of a document is joined with the places where the pair stands
in a set of license statements.  A hit votes for a diagonal, the distance between both places;
a statement that is quoted whole puts all its votes on one diagonal, one with words added or
left out on a few neighbouring ones.  Neighbouring diagonals are merged into spans.  A span counts
if it holds the statement's words but for a few, and all of those that name the license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.words import lower_case_codes, window_hashes, word_hashes

# Phrases that must stand word for word: label, words.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Statements of which small changes are allowed: label, words, and the words that must stay as they name the
# license.  Such a word counts as found beside an unchanged neighbour.
STATEMENTS = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache 2"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", ""),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "nc 4"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "general"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general 3"),
    ("gpl-3.0", "licensed under the gnu general public license 3", "gnu general 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ""),
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", ""),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
)

# How many words of a statement may be missing or changed: two, or a tenth if that is more.
CHANGED_WORDS, CHANGED_SHARE = 2, 0.1
SLACK = 2
GRAM = 2
ROWS_AT_ONCE = 1 << 18

_IN_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]|[A-Z]")
GAPS = np.array([not _IN_WORDS.match(bytes([b])) for b in range(256)])
CODES = lower_case_codes()


def _grams(text: str | None) -> tuple[int, np.ndarray]:
    hashes = word_hashes((text or "").encode("utf-8", "replace"), GAPS, CODES)
    return len(hashes), window_hashes(hashes, GRAM)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, key, n_words, place, gram`` for every pair of words, and one with place -1 for each text."""
    for batch in batches:
        found = []
        held = first = 0
        for number, text in enumerate(batch.column("text"), 1):
            found.append(_grams(text.as_py()))
            held += found[-1][0]
            if held >= ROWS_AT_ONCE or number == batch.num_rows:
                lengths = np.array([len(grams) + 1 for _, grams in found])
                source = np.repeat(np.arange(first, number), lengths)
                place = np.arange(len(source)) - np.repeat(np.cumsum(lengths) - lengths, lengths) - 1
                gram = np.concatenate([x for _, grams in found for x in (np.zeros(1, np.int64), grams.view(np.int64))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(source)), batch.column("key").take(pa.array(source)),
                     pa.array(np.repeat(np.array([size for size, _ in found]), lengths)), pa.array(place), pa.array(gram)],
                    ["row", "key", "n_words", "place", "gram"])
                found, held, first = [], 0, number


def _statement_places(docs: DataFrame) -> DataFrame:
    """Where each pair of words stands in the statements; a few hundred rows."""
    found = []
    for number, (label, text, needed) in enumerate([(*p, p[1]) for p in PHRASES] + list(STATEMENTS)):
        exact, words = number < len(PHRASES), text.split()
        changes = 0 if exact else max(CHANGED_WORDS, int(CHANGED_SHARE * len(words)))
        places = [words.index(word) for word in needed.split()]
        found += [(g, number, label, exact, at, len(words), changes, places)
                  for at, g in enumerate(_grams(text)[1].view(np.int64).tolist())]
    return docs.sparkSession.createDataFrame(
        found, "gram long, statement int, label string, exact boolean, at int, size int, changes int, needed array<int>")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the license statements in its text.

    ``key``, ``n_words``, and ``spans``: an array of ``label, exact, start, words, coverage``, where
    ``start`` is the span's first word, from 0.  Words are runs of ASCII letters, digits and any
    other characters outside ASCII, in lower case.  Null and empty texts have no words and no
    spans.  Repeated rows and null keys are kept apart; other columns are left out.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    places = rows.mapInArrow(_places, f"row long, key {kind}, n_words long, place long, gram long")
    # The row with place -1 has no statement; it carries texts without any hit to the end.
    is_text = F.col("place") < 0
    hits = places.withColumn("gram", F.when(~is_text, F.col("gram"))).join(
        F.broadcast(_statement_places(docs)), "gram", "left").filter(F.col("statement").isNotNull() | is_text)
    text_columns = ["row", "key", "n_words"]
    statement_columns = ["statement", "label", "exact", "size", "changes", "needed"]
    diagonals = (
        hits.repartition("row")
        .groupBy(*text_columns, *statement_columns, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("at"), F.min("place").alias("start"), F.max("place").alias("end"))
    )
    own = Window.partitionBy("row", "statement").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(own) > F.when(F.col("exact"), 0).otherwise(SLACK), F.lit(True))
    spans = (
        diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(own))
        .groupBy(*text_columns, *statement_columns, "span")
        .agg(F.flatten(F.collect_list("at")).alias("at"), F.min("start").alias("start"), F.max("end").alias("end"))
        # Each pair that is found stands for two words of the statement.
        .withColumn("held", F.array_union("at", F.transform("at", lambda x: x + 1)))
        .withColumn("coverage", F.size("held") / F.col("size"))
    )
    enough = (F.size("held") >= F.col("size") - F.col("changes")) & (F.size(F.array_except("needed", "held")) == 0)
    span = F.struct("label", "exact", "start", (F.col("end") - F.col("start") + GRAM).alias("words"), "coverage")
    return spans.groupBy(*text_columns).agg(F.collect_list(F.when(enough, span)).alias("spans")).select(
        F.col("key").alias(key), "n_words", "spans")
