"""Fill-in-the-middle texts, clusters, token counts and the corpus reports, against plain Python."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderscope.llm import clusters, fill_in_middle, jobs, licenses, token_counts, toxicity
from orderscope.llm.near_duplicates import near_duplicate_classes

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(30_000))
# Invented rows: nulls, empty and long texts, markers, wide characters, repeated rows, a clashing column name.
ROWS = [(i, t, "x") for i, t in enumerate([
    None, "", " ", "one", " two words\n", "a <P> marker", LONG, "é 中文 😀 \x1c\x85 end  ", "x" * 70_000 + " y", "it's 42 <|endoftext|> more",
    *(f"text number {i} with a few words" for i in range(40))])] + [(3, "one", "x"), (3, "one", "x"), (None, "no key here", None)]
SCHEMA = "doc_id long, text string, Piece string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


def expected_form(key, text):
    """Units, form, output and the number of characters in prefix and middle."""
    text = text or ""
    units = UNITS.findall(text)
    drawn = digest(f"42:{'' if key is None else key}")
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{after}<P>{before}<M>{middle}", len(before), len(middle)
    return len(units), "psm", f"<P>{before}<S>{after}<M>{middle}", len(before), len(middle)


def test_middles_are_moved_and_restored(docs):
    pieces = fill_in_middle.output_pieces(docs)
    want = [(None if k is None else str(k), *expected_form(k, t), digest(t or "")) for k, t, _ in ROWS]
    found = [tuple(r) for r in fill_in_middle.piece_digests(pieces).collect()]
    assert Counter(found) == Counter((k, n, form, a, b, digest(out), own) for k, n, form, out, a, b, own in want)
    texts = [tuple(r) for r in fill_in_middle.output_texts(pieces).collect()]
    assert Counter(texts) == Counter((k, form, out) for k, _, form, out, *_ in want)
    assert {"psm", "spm", "plain"} == {form for _, form, _ in texts}
    assert fill_in_middle.piece_digests(fill_in_middle.output_pieces(docs.limit(0))).count() == 0


def plain_clusters(keys, vectors, count, rounds):
    order = sorted(range(len(keys)), key=lambda i: digest(f"1:{keys[i]}"))[:count]
    centroids = vectors[order]
    for left in range(rounds, -1, -1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if left:
            centroids = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return {k: (int(c), int(d[c])) for k, c, d in zip(keys, nearest, distance)}, centroids


@pytest.mark.parametrize("spread", [3.0, 0.02])
def test_clusters_equal_those_of_comparing_everything(spark, spread):
    rng = np.random.default_rng(8)
    # A small spread gives many equal vectors and equally near centroids.
    values = rng.standard_normal((700, 8)) * spread + rng.integers(0, 3, (700, 1))
    odd = [(901, None), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0]), (905, [1e12] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id long, embedding array<double>")
    found, centroids = clusters.cluster_vectors(table, length=8, count=9, rounds=4)
    want, final = plain_clusters(list(range(700)), np.floor(values * 64).astype(np.int64), 9, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert (centroids == final).all()
    rows = clusters.with_inertia(found, centroids).collect()
    assert {r["inertia"] for r in rows} == {sum(d for _, d in want.values())}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(table, length=2)
    assert len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}
    found, centroids = clusters.cluster_vectors(table.limit(0), length=2)
    assert found.count() == 0 and clusters.with_inertia(found, centroids).count() == 0


def test_bounds_save_most_distances():
    rng = np.random.default_rng(1)
    homes = rng.integers(-5000, 5000, (16, 8))
    vectors = homes[rng.integers(0, 16, 2000)] + rng.integers(-99, 99, (2000, 8))
    start = np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.zeros(2000)
    *known, _ = clusters.Search(homes).assign(vectors, *start)
    *_, taken = clusters.Search(homes + 1, homes).assign(vectors, *known)
    assert taken < 0.01 * 16 * 2000


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 5, 0])
def test_token_counts_equal_the_tokenizer(spark, docs, frequent, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, plain = token_counts.load_tokenizer(spark, path), Tokenizer.from_file(path)
    rng = np.random.default_rng(0)
    signs = list("abcdest'  \n\t.,!0129éß中😀\x00\x1c\x85 ") + ["<|endoftext|>", "'s", "안", "ـ", "²"]
    made = [(1000 + i, "".join(rng.choice(signs, rng.integers(0, 40))), None) for i in range(1500)]
    table = docs.union(spark.createDataFrame(made, SCHEMA))
    found = Counter(map(tuple, token_counts.count_tokens(table, tokenizer).collect()))
    assert found == Counter((k, len(plain.encode(t or "", add_special_tokens=False))) for k, t, _ in ROWS + made)
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_symbols_take_linear_time():
    # Invented text: long runs of symbols that could each begin a spaced-out word.
    model = toxicity.ToxicityModel(np.full((28, 28, 28), -3.0), {"idiot": (5, 5)})
    for text in ("+-" * 500_000 + "ab", "+ " * 500_000 + "ab", "a" + "-" * 1_000_000 + "b"):
        assert model.score(text) == 0.5
    assert toxicity.spaced_runs("(i.d.i.o.t) or s c u m, a b\nc d") == ["idiot", "scum"]


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, "the same text in both rows"), (1, "the same text in both rows"), (2, "another text that stands alone")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in found) == [(1, False), (1, True), (2, True)]


def test_one_changed_added_or_missing_word_keeps_the_license(spark):
    rows, want = [], {}
    for label, text, needed in licenses.STATEMENTS:
        words = text.split()
        # A needed last word has one neighbour only, which must stay.
        for at, word in enumerate(words[:-2] if words[-1] in needed.split() else words):
            edits = [words[:at] + ["added"] + words[at:]] if at else []
            if word not in needed.split():
                edits += [words[:at] + words[at + 1 :], words[:at] + ["changed"] + words[at + 1 :]]
            for edit in edits:
                want[len(rows)] = label
                rows.append((len(rows), f"Some text before. {' '.join(edit).capitalize()}, and after."))
    for text, label in (("Licensed under the MIT License", "mit"), ("Licensed under the Apache License 2.0", "apache-2.0"),
                        ("released under the sea, with license to dive", None), ("subject to the terms of the public", None)):
        want[len(rows)] = label
        rows.append((len(rows), text))
    found = {r["doc_id"]: {s["label"] for s in r["spans"]} for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(rows[i], label) for i, label in want.items() if (label not in found[i] if label else found[i])] == []


def test_reports_have_one_row_per_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    reports = {
        jobs.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
        jobs.shard_assignment: "doc_id size text_crc32 law shard slot grown_shard",
        jobs.toxicity_scores: "doc_id held_out score predicted",
        jobs.source_mix: "doc_id size source_size target taken",
        jobs.passage_removal: "doc_id n_words n_removed kept_sha256",
        jobs.near_duplicate_report: "doc_id class_id class_size kept",
        jobs.exact_duplicate_report: "doc_id keep_id group_size kept text_sha256",
        jobs.language_predictions: "doc_id held_out lang_pred score",
        jobs.license_report: "doc_id n_words n_base first_word last_word base_labels labels score",
        jobs.fill_in_middle_digests: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
        jobs.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    }
    for report, columns in reports.items():
        found = report(spark, folder)
        assert found.columns == columns.split()
        keys = [r["doc_id"] for r in found.select("doc_id").collect()]
        assert len(keys) == len(ids) and set(keys) == ids
    assert jobs.embedding_clusters(spark, folder).filter(F.col("distance") < 0).count() == 0


def test_quality_does_not_depend_on_the_script(spark):
    texts = ["several ordinary words stand here", "यह एक साधारण हिंदी वाक्य है", "这是一个没有空格的普通中文句子", "обычное предложение на русском",
             "QUJDREVGR0hJSktMTU5PUFFSU1RVVldYWVo=", "- + - + -", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: r["quality"] for r in jobs.with_size_and_quality(table, "text").collect()}
    assert [found[t] for t in texts] == [1, 1, 1, 1, 0.5, 0.5, 0.5]


def test_large_group_of_edited_copies_is_one_class(spark):
    # Invented texts: more copies than one block holds, edited at different places, beside lone texts.
    words = [f"c{k}" for k in range(300)]
    copies = [(i, " ".join(w if k != 7 * i % 300 else f"edit{i}" for k, w in enumerate(words))) for i in range(700)]
    lone = [(1000 + i, " ".join(f"l{i}x{k}" for k in range(50))) for i in range(5)]
    found = near_duplicate_classes(spark.createDataFrame(copies + lone, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: 0 if i < 1000 else i for i, _ in copies + lone}
