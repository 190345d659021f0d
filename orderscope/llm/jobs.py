"""Corpus jobs on a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import language, neighbours, tokens, toxicity
from orderscope.llm.clusters import cluster_vectors, with_inertia
from orderscope.llm.columns import with_word_count
from orderscope.llm.exact_duplicates import mark_duplicates
from orderscope.llm.fill_in_middle import output_pieces, piece_digests
from orderscope.llm.licenses import scan_licenses
from orderscope.llm.mixing import mix_sources
from orderscope.llm.near_duplicates import near_duplicate_classes
from orderscope.llm.repeated_passages import remove_repeated_passages
from orderscope.llm.sharding import shuffle_into_shards
from orderscope.llm.token_counts import count_tokens, load_tokenizer
from orderscope.sources.publish import checkpoint_root
from orderscope.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return mark_duplicates(read_corpus_table(spark, tables_dir, "documents"), hash_all=True)


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place after a uniform shuffle into 40 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def with_size_and_quality(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``size``, its words, and ``quality``, its weight in a sample.

    Texts whose words have an ordinary mean length in characters weigh 1, others (encoded data,
    strings of symbols) a half.  Scripts written without spaces have no such length; texts with over
    two bytes a character, as these have, weigh 1 too.
    """
    characters, size = F.char_length(text), F.greatest(F.col("size"), F.lit(1))
    ordinary = (characters / size).between(4, 12) | (F.octet_length(text) > 2 * characters)
    return with_word_count(docs, text, "size").withColumn("quality", F.when(ordinary, 1.0).otherwise(0.5))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 3, 1, 2 in turn."""
    checkpoint_root(spark)
    docs = with_size_and_quality(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), "text")
    docs = docs.select("doc_id", "source", "size", "quality", F.xxhash64("text").alias("text_hash")).checkpoint()
    mixed = mix_sources(docs, "source", F.col("size"), [F.col("doc_id"), F.col("text_hash")], F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = tokens.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_corpus_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", tokens.round_trip(F.col("text"), vocabulary).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure a model on it."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = spark.sparkContext.broadcast(language.train(docs.filter(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, "vec_id", "embedding", k=20)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    found = remove_repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates; ``class_id`` names the one that stays."""
    return near_duplicate_classes(read_corpus_table(spark, tables_dir, "documents")).drop("row_key")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license statements and phrases in every document."""
    found = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["start"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~held_out())
    model = spark.sparkContext.broadcast(toxicity.train(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return piece_digests(output_pieces(docs)).withColumn("key", F.col("key").cast("long")).withColumnRenamed("key", "doc_id")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 16, with how tight the clusters are."""
    clustered, centroids = cluster_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    return with_inertia(clustered, centroids).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a window of 512 tokens."""
    tokenizer = load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_corpus_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, tokenizer, keep=("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
