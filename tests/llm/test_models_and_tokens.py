"""Packing plans, tokenizers, held-out accuracy, fingerprints and recall on made-up data."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from samples import documents, words

from vigil.llm.fingerprints import fingerprints, likeness
from vigil.llm.languages import identify_languages, learn_languages
from vigil.llm.matrices import best_fit_decreasing
from vigil.llm.neighbours import nearest_neighbours
from vigil.llm.patterns import plan_sequences
from vigil.llm.quality import learn_quality, score_quality

tokenizers = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("low, high", [(1, 2048), (700, 1400), (1, 60), (2048, 2048)])
def test_plan_places_every_piece_once(low, high):
    lengths = np.random.default_rng(1).integers(low, high + 1, 3000)
    counts = np.bincount(lengths, minlength=2049)
    used, held = np.zeros(3000), np.zeros(2049, int)
    for length, first, number, sequence, offset in plan_sequences(counts):
        assert first == held[length] and (used[sequence : sequence + number] == offset).all()
        used[sequence : sequence + number] += length
        held[length] += number
    assert (held == counts).all() and used.max() <= 2048
    assert (used > 0).sum() <= 1.005 * len(best_fit_decreasing(lengths, 2048))


@pytest.mark.skipif(not tokenizers, reason="TOKENIZER_DIR is not set")
def test_encoders_equal_the_libraries():
    import tiktoken
    from tokenizers import Tokenizer

    from vigil.llm.bpe import RANKS, rank_encoder
    from vigil.llm.merges import PATTERN, Merger
    from vigil.llm.packing import VOCABULARY
    from vigil.llm.tokens import library_encoder

    rng = random.Random(0)
    alphabet = ["a", "the", "é", "日", " ", "  ", "\n", "\t", " ", " ", "'s", "'", "12", ",", ".\n", "!", "<|endoftext|>", "\x1c"]
    texts = [None, "", "x" * 300, *["".join(rng.choices(alphabet, k=40)) for _ in range(400)]]
    ranks, vocabulary = open(f"{tokenizers}/{RANKS}", "rb").read(), open(f"{tokenizers}/{VOCABULARY}", "rb").read()
    by_ranks = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=Merger(ranks).ranks, special_tokens={})
    library = Tokenizer.from_buffer(vocabulary)
    library.encode_special_tokens = True
    for encoder, expected in ((rank_encoder(ranks), by_ranks.encode_ordinary), (library_encoder(vocabulary), lambda t: library.encode(t, add_special_tokens=False).ids)):
        ids, bounds = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == expected(text or ""), repr(text)


def test_languages_on_unseen_texts(spark):
    rng = random.Random(1)
    speak = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    texts = {i: speak("aeiouklm" if i % 2 else "aeiourst") for i in range(60)}
    docs = documents(spark, texts).withColumn("lang", language())
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 40"))).where("doc_id >= 40").collect()
    assert all(r.lang_pred == ("odd" if r.doc_id % 2 else "even") and 0.5 < r.score <= 1 for r in found)


def language():
    from pyspark.sql import functions as F

    return F.when(F.col("doc_id") % 2 == 1, "odd").otherwise("even")


def test_quality_on_unseen_texts(spark):
    good = lambda s: " ".join(words(s, 200))
    bad = lambda s: " ".join(words(s, 100)) + " " + " ".join(w.upper() + "!!" for w in words(s + 1, 100))
    docs = documents(spark, {i: bad(i) if i % 3 == 0 else good(i) for i in range(150)})
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(100)], "doc_id long, quality int")
    found = score_quality(docs, learn_quality(docs, labels)).where("doc_id >= 100").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in found]) > 0.95


def test_fingerprints_survive_shifts():
    text, other = " ".join(words(1, 2000)), " ".join(words(2, 2000))
    a = fingerprints(pa.array([text, text]))
    b = fingerprints(pa.array(["shifted by this " + text, other]))
    near, far = likeness(a, b)
    assert near > 0.95 and far < 0.1 and (a[0] == a[1]).all()


def test_equal_texts_have_equal_fingerprints_in_any_batch():
    texts = [" ".join(words(s, n)) for n in (1, 2, 5, 20, 100) for s in range(40)]
    whole, rng = fingerprints(pa.array(texts)), random.Random(3)
    for size in (1, 7, 64):
        order = rng.sample(range(200), 200)
        for i in range(0, 200, size):
            some = order[i : i + size]
            assert (fingerprints(pa.array([texts[k] for k in some])) == whole[some]).all()


def test_texts_without_letters_have_no_language(spark):
    texts = dict(enumerate(["12 34", "²½①Ⅷ", "?! ...", "_", "", None, "a1", "日2", "é"]))
    docs = documents(spark, texts).withColumn("lang", language())
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert [found[i] == "und" for i in range(9)] == [True] * 6 + [False] * 3


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[100:140] = x[7]  # copies: ties go to the smaller id
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_neighbours(table, "vec_id % 50 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 3000, 50):
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        hits.append(len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found[q])) / 10)
    assert np.mean(hits) >= 0.9 and all(len(f) == 10 for f in found.values())


def test_neighbours_recall_with_many_lists(spark, work_dir):
    value = "(pmod(xxhash64(id, i), 1000003) + pmod(xxhash64(i, id), 1000003)) / 1000003D - 1"
    spark.range(200_000).selectExpr("id as vec_id", f"transform(sequence(1, 64), i -> {value}) as embedding").write.parquet(f"{work_dir}/vectors")
    table = spark.read.parquet(f"{work_dir}/vectors")
    found: dict = {}
    for r in nearest_neighbours(table, "vec_id % 2000 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    rows = table.toArrow().sort_by("vec_id")
    x = rows.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, 64)
    hits = [len(found[q] & {i for i in np.argsort(-(x @ x[q]))[:21].tolist() if i != q}) / 20 for q in range(0, 200_000, 2000)]
    print("recall", np.mean(hits))
    assert np.mean(hits) >= 0.93
