"""Preparing the ``documents`` table for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; the last
returns their tokens.  ``run`` writes each stage's result as Parquet in the session's shared
checkpoint folder and reads it back for the next, so a stage never runs twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import language, tokens
from orderscope.llm.columns import fresh_names
from orderscope.llm.exact_duplicates import drop_duplicates
from orderscope.llm.jobs import read_corpus_table, with_size_and_quality
from orderscope.llm.mixing import mix_sources
from orderscope.llm.near_duplicates import near_duplicate_classes
from orderscope.llm.rare import left_join_rare
from orderscope.sources.publish import checkpoint_root


def identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without any letter go.

    The languages are learned from the documents' own ``lang``; if none has one, all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    (found,) = fresh_names(docs, "found")
    told = docs.withColumn(found, language.identify(F.col("text"), spark.sparkContext.broadcast(model)))
    return told.filter(F.col(f"{found}.lang_pred") != "und").drop(found)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    row, dropped = fresh_names(docs, "row_key", "dropped")
    gone = near_duplicate_classes(docs).groupBy(F.col("row_key").alias(row)).agg(F.max("kept").alias("stays")).filter(
        ~F.col("stays")).select(row, F.lit(True).alias(dropped))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return left_join_rare(keyed, gone, row).filter(F.col(dropped).isNull()).drop(row, dropped)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix of sources, as often as it takes them."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    mixed = mix_sources(with_size_and_quality(sized, "text"), "source", F.col("size"),
                        [F.col("doc_id"), F.xxhash64("text")], F.col("quality"))
    return mixed.filter("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and the token ids of each document."""
    vocabulary = tokens.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", tokens.encode_text(F.col("text"), vocabulary).alias("ids"))


STAGES = [
    ("language identification", identified_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
