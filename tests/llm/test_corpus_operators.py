"""Corpus operators against brute force, round trips and known answers, odd rows included."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from orderscope.llm import language, near_duplicates, neighbours, tokens, toxicity
from orderscope.llm.exact_duplicates import drop_duplicates, mark_duplicates
from orderscope.llm.licenses import scan_licenses
from orderscope.llm.mixing import mix_sources
from orderscope.llm.near_duplicates import near_duplicate_classes
from orderscope.llm.repeated_passages import remove_repeated_passages
from orderscope.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from orderscope.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, Plain string"
LONG = " ".join(f"w{i}" for i in range(30_000))


def passage(start: int, count: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + count))


# Invented rows: nulls in every column, empty and long texts, ties, repeated rows and a column
# whose name clashes with a helper column.
ROWS = [
    (1, passage(0, 80), "en", "a", "x"),
    (2, "  " + passage(0, 80).replace(" ", "\n\t"), "en", "a", None),
    (3, passage(0, 79) + " changed", "en", "b", "x"),
    (4, passage(1000, 20) + " " + passage(10, 55) + " tail", "en", None, "x"),
    (5, None, None, "b", None), (6, "", "en", "b", "x"), (7, " \n", "en", "b", "x"),
    (8, LONG, "en", "a", "x"), (9, LONG, "en", "a", "x"),
    (10, "All rights reserved. Licensed under CC-BY, all RIGHTS   reserved", "en", "b", "x"),
    (10, "All rights reserved. Licensed under CC-BY, all RIGHTS   reserved", "en", "b", "x"),
    (None, "a text without a key", "en", None, "x"), (None, None, None, None, None),
    (11, "1234 !!", None, "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_tiktoken_and_decode_back(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = tokens.load_vocabulary(spark, path)
    encoder = tokens.PrefixEncoder(vocabulary.value)
    expected = tiktoken.Encoding("t", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = np.random.default_rng(0)
    signs = list("abcdest'  \n\t.,!0129éß中😀\x00\x1c\x85 ")
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(3000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [expected.encode_ordinary(t) for t in texts]
    ids = docs.select("text", tokens.encode_text(F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("text", "ids", tokens.decode_ids(F.col("ids"), vocabulary).alias("data")).collect():
        assert row["ids"] == expected.encode_ordinary(row["text"] or "")
        assert row["data"].decode() == (row["text"] or "")


def test_appended_bytes_extend_the_table(spark):
    encoder = tokens.PrefixEncoder(tokens.load_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).value)
    short, whole = b" inter", b" internationally"
    assert encoder.last_tokens(whole, encoder.last_tokens(short)) == encoder.last_tokens(whole)


def test_exact_duplicates(docs, empty):
    def plain(text):
        return re.sub(r"[ \t-\r]+", " ", text or "")

    sizes = Counter(plain(r[1]) for r in ROWS)
    found = mark_duplicates(docs, hash_all=True).collect()
    assert len(found) == len(ROWS) and sum(r["kept"] for r in found) == len(sizes)
    expected = {(r[0], hashlib.sha256(plain(r[1]).encode()).hexdigest(), sizes[plain(r[1])],
                 min((q[0] for q in ROWS if plain(q[1]) == plain(r[1]) and q[0] is not None), default=None)) for r in ROWS}
    assert {(r["doc_id"], r["text_sha256"], r["group_size"], r["keep_id"]) for r in found} == expected
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns and Counter(plain(r["text"]) for r in kept.collect()) == Counter(set(sizes))
    assert mark_duplicates(empty).count() == 0 and drop_duplicates(empty).count() == 0


def test_shards_are_exact_and_gapless(docs, empty):
    rows = shuffle_into_shards(docs, 4).collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(ROWS)
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(found == list(range(len(found))) for found in slots.values())
    assert shuffle_into_shards(empty, 4).count() == 0


def test_communication_matrix_is_hypergeometric():
    matrix = np.array(communication_matrix([1000, 0, 37, 500], 7, seed=1))
    assert matrix.sum(axis=1).tolist() == [1000, 0, 37, 500] and np.ptp(matrix.sum(axis=0)) <= 1
    rng = np.random.default_rng(1)
    draws = [hypergeometric(rng, 30, 100, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert 0 <= hypergeometric(rng, 10**11, 10**12, 10**9) <= 10**9


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 1 + i % 13) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")

    def mix(df):
        return mix_sources(df, "source", F.col("size"), [F.col("doc_id")], F.lit(1.0))

    found = mix(table).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(table.repartition(5)).collect()))
    taken, targets = Counter(), {}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - t) <= 13 for s, t in targets.items())
    odd = docs.select("doc_id", "source", F.length("text").alias("size"))
    assert mix(odd.fillna(0, ["size"])).count() == len(ROWS)
    assert mix(empty.select("doc_id", "source", F.length("text").alias("size"))).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    known = [(i, (t or "").split()) for i, t, *_ in ROWS]
    first = {}
    for i, words in known:
        for k in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[k : k + 50])
            first[window] = min(first.get(window, i), i)
    expected = Counter()
    for i, words in known:
        gone = set()
        for k in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == expected
    assert remove_repeated_passages(empty).count() == 0


def test_words_longer_than_a_segment_count_once(spark):
    for size in (2**20 - 1, 2**20, 2**20 + 1, 2**21, 2**21 + 5):
        long = b"ab" * (size // 2) + b"c" * (size % 2)
        own = word_hashes(long)
        assert len(own) == 1 and own != word_hashes(long[:-1] + b"d")
        for text in (b"one " + long + b" two", b"one " + long + b"\n two "):
            assert word_hashes(text).tolist() == [*word_hashes(b"one"), *own, *word_hashes(b"two")]
    long = "x" * (2**20 + 5)
    table = spark.createDataFrame([(1, passage(0, 52)), (2, f"{long} {passage(0, 52)}")], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(table).collect()}
    assert found == {1: (52, 0, passage(0, 52)), 2: (53, 52, long)}
    assert {r["doc_id"]: r["n_words"] for r in scan_licenses(table).collect()} == {1: 52, 2: 53}


def test_near_duplicates_form_classes(docs, empty):
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(ROWS)
    classes = {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] is not None}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert near_duplicate_classes(empty).count() == 0


def test_edited_copies_join_one_class(spark):
    rng = np.random.default_rng(4)
    words = [f"t{k}" for k in range(400)]
    copies = []
    for i in range(60):
        own = list(words)
        for place in rng.integers(0, 400, i % 8):
            own[place] = f"new{i}"
        copies.append((i, " ".join(own)))
    others = [(100 + i, " ".join(f"o{i}x{k}" for k in range(100))) for i in range(20)]
    found = near_duplicate_classes(spark.createDataFrame(copies + others, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found if r["doc_id"] < 100} == {0}
    assert all(r["class_id"] == r["doc_id"] for r in found if r["doc_id"] >= 100)


def test_pairs_within_a_large_group_are_found(spark):
    # Invented texts: pairs that are nearly equal, each pair too far from all others.
    rng = np.random.default_rng(6)
    copies = []
    for pair in range(200):
        own = [f"t{k}" for k in range(400)]
        for place in np.arange(0, 396, 66) + rng.integers(0, 60, 6):
            own[place] = f"pair{pair}"
        copies += [(2 * pair, " ".join(own)), (2 * pair + 1, " ".join([*own[:-1], f"end{pair}"]))]
    found = near_duplicate_classes(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_similar_texts_with_few_equal_samples_are_joined(spark):
    # Invented texts with a similarity of 0.806 that agree in only 11 of 24 samples.
    words = [f"v4752x{k}" for k in range(100)]
    edited = [w if k not in (30, 60) else "new" for k, w in enumerate(words)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicate_classes(table).collect()} == {1}


def test_similarities_equal_those_of_bags():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("ab"), n)) for n in (1, 3, 30, 60, 200)]
    bags = [dict(zip(*near_duplicates.shingles(t))) for t in texts]
    frequent = np.unique([s for bag in bags for s in bag])[::2]
    rarity = frequent, rng.random(len(frequent)) + 0.5
    worth = dict(zip(*rarity))
    every = np.arange(len(texts))
    found = near_duplicates.similarities(texts, every, every, rarity)
    for i, j in zip(*np.triu_indices(len(texts), 1)):
        a, b = bags[i], bags[j]
        low, high = (sum(pick(a.get(s, 0), b.get(s, 0)) * worth.get(s, 1) for s in {*a, *b}) for pick in (min, max))
        assert found[i, j] == pytest.approx(low / high)


def test_each_shingle_weighs_by_its_own_document_frequency(spark, monkeypatch):
    # Invented texts: one passage in all, one in every second, one in every tenth, one of their own.
    monkeypatch.setattr(near_duplicates, "FREQUENT", 20)
    passages = [" ".join(f"p{k}w{i}" for i in range(8)) for k in (1, 2, 10)]
    texts = {i: " ".join([p for p, k in zip(passages, (1, 2, 10)) if i % k == 0] + [f"own{i}x{j}" for j in range(6)]) for i in range(40)}
    held = {i: near_duplicates.shingles(t)[0].tolist() for i, t in texts.items()}
    n = Counter(s for own in held.values() for s in own)
    table = spark.createDataFrame(list(texts.items()), "doc long, text string").repartition(3)
    rows = near_duplicates.shingle_rarity(table, "text").collect()
    found = {r["row_key"]: dict(zip(np.frombuffer(r["shingles"], np.uint64).tolist(), np.frombuffer(r["worth"]))) for r in rows}
    frequent = found.pop(None)
    assert 0 < len(frequent) < sum(count > 1 for count in n.values())
    keys = {r["doc"]: r["key"] for r in table.select("doc", F.xxhash64("doc", "text").alias("key")).collect()}
    for i, own in held.items():
        known = frequent | found.get(keys[i], {})
        for s in own:
            assert known.get(s, 1) == pytest.approx(1 - 0.5 * np.log(n[s]) / np.log(n.total()))


def test_license_phrases_and_statements(docs, empty):
    found = {(r["doc_id"], r["n_words"]): r["spans"] for r in scan_licenses(docs).collect()}
    spans = found[10, 10]
    assert sorted((s["label"], s["start"]) for s in spans if s["exact"]) == [("cc-by", 5), ("reserved", 0), ("reserved", 7)]
    assert found[5, 0] == [] and found[8, 30_000] == []
    assert scan_licenses(docs).count() == len(ROWS) and scan_licenses(empty).count() == 0


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    values = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = neighbours.nearest_neighbours(table.filter("vec_id % 20 = 0"), table, "vec_id", "v", k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = values @ values[q]
        score[q] = -np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert all(s == pytest.approx(score[v]) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(-score)[:10].tolist()))
    assert hits / 300 >= 0.9 and {r["query_id"] for r in found} == set(range(0, 600, 20))
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0), "vec_id", "v", k=10).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = spark.sparkContext.broadcast(language.train(docs.filter("doc_id % 4 <> 2")))
    told = docs.filter("doc_id % 4 = 2").select("lang", language.identify(F.col("text"), model)["lang_pred"].alias("told"))
    assert told.filter("lang = told").count() >= 0.95 * told.count()
    assert model.value.score(None) == ("und", 0.0) and model.value.score("123 !") == ("und", 0.0)
    assert language.train(docs.limit(0)).score("text") == ("und", 0.0)


def test_disguised_words_are_restored_and_scored(spark):
    # Invented texts; the insults stand for toxic ones.
    clean = ["the weather is kind today and we walk", "this idea is a good one for you", "it is a list of old tools"]
    texts = [(i, clean[i % 3] + (" you idiot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    texts = [(i, f"{t} number{i}", y) for i, t, y in texts] + [(900, None, 1), (None, "text", 0)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    for word in ("1d1ot", "id!0t", "iiidiot"):
        assert toxicity.restore_word(word, model.characters) == "idiot"
    for text in ("you idiot", "an 1d1ot again", "such an i d i o t indeed"):
        assert model.score(text) > 0.5
    assert max(map(model.score, [None, "", *clean])) < 0.3


def test_spaced_out_words_are_read_with_breaks_and_symbols(spark):
    # Invented texts; the insults stand for toxic ones.
    clean = ["the weather is kind today and we walk", "this idea is a good one for you", "it is a list of old tools"]
    insults = ["what a moron", "you scum", "you idiot"]
    texts = [(i, clean[i % 3] + (f" {insults[i // 5 % 3]}" if i % 5 == 0 else "") + f" number{i}", int(i % 5 == 0))
             for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    for text in ("such a m o r o n", "they are s c u m.", "an i d ! 0 t again", "(i.d.i.o.t)", "i d i o t !", "i s s c u m"):
        assert model.score(text) > 0.5, text
    assert max(map(model.score, ["a g o o d o n e", "1 2 3 4 5", "i t i s a l i s t.", "! ! ! ! !"])) < 0.3


def test_pipeline_handles_odd_rows(spark, docs, empty):
    for table in (docs, empty):
        kept = table
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, "").checkpoint()
            if name != "tokens":
                assert kept.columns == docs.columns
        assert kept.columns == ["doc_id", "ids"]
