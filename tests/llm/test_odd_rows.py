"""Every operator on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest
from samples import odd_documents

from vigil.llm.bpe import RANKS, decode_documents, encode_documents
from vigil.llm.fingerprints import fingerprint_documents
from vigil.llm.languages import identify_languages, learn_languages
from vigil.llm.matrices import token_matrices
from vigil.llm.near_duplicates import drop_near_duplicates, near_duplicates
from vigil.llm.neighbours import nearest_neighbours
from vigil.llm.packing import VOCABULARY, pack_documents
from vigil.llm.quality import drop_low_quality, learn_quality, score_quality
from vigil.llm.repeated_lines import drop_repeated_lines
from vigil.llm.repeated_passages import drop_repeated_passages

tokenizers = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not tokenizers, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    found = odd_documents(spark)
    return found if request.param == "odd" else found.limit(0)


def test_near_duplicates(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert all(groups[i] == (4 if i == 5 else i) for i in groups)
    assert all(r.n_shingles == 0 for r in rows if r.doc_id in (0, 1, 2))
    assert drop_near_duplicates(docs).columns == docs.columns


def test_quality(spark, docs):
    labels = spark.createDataFrame([(3, 1), (9, 0), (None, 1), (6, None)], "doc_id long, quality int")
    scores = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_repeats(docs):
    lines = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    passages = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    expected = {r.doc_id: r.text for r in docs.collect() if r.doc_id != 5}  # a whole copy of document 4
    assert lines == expected and passages == expected


@needs_tokenizers
def test_tokens(docs):
    pieces = pack_documents(docs, f"{tokenizers}/{VOCABULARY}").collect()
    assert len({r.doc_id for r in pieces}) == docs.select("doc_id").distinct().count()
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    matrices = token_matrices(docs, f"{tokenizers}/{VOCABULARY}").collect()
    assert sum(p == 0 for r in matrices for p in r.pieces) == docs.count()
    decoded = decode_documents(encode_documents(docs, f"{tokenizers}/{RANKS}"), f"{tokenizers}/{RANKS}").collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in decoded), key=key) == sorted(
        ((r.doc_id, (r.text or "").encode()) for r in docs.collect()), key=key
    )


def test_fingerprints(docs):
    rows = fingerprint_documents(docs, bucket_rows=3).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    if by_id:
        assert by_id[4].fingerprint == by_id[5].fingerprint and by_id[5].near_next == 1
        assert by_id[0].n_chars == 0


def test_languages(docs):
    predicted = identify_languages(docs, learn_languages(docs.withColumn("lang", docs["lang"]))).collect()
    assert len(predicted) == docs.count() and all(r.lang_pred == "und" for r in predicted)


def test_neighbours_skip_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [0.9, 0.1], None, [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [0.9, 0.1], [], [-1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id = 0", k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.9), (2, 8, 0.9), (3, 10, -1.0)]
    assert nearest_neighbours(table.limit(0), "vec_id = 0").count() == 0
