"""The whole corpus preparation and the jobs over a table folder, against plain versions on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, odd_documents, words

import corpus_pipeline
from vigil.llm.bpe import token_digests
from vigil.llm.languages import predicted_languages
from vigil.llm.packing import packed_documents
from vigil.llm.quality import quality_scores
from vigil.llm.repeated_passages import repeated_passage_report

tokenizers = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not tokenizers, reason="TOKENIZER_DIR is not set")
SHARED = words(900, 60)


def text(i: int) -> str:
    """Distinct texts; every tenth holds a shared passage and every fifteenth repeats the one before it."""
    own = words(i - (i % 15 == 14), 120)
    return " ".join(own + (SHARED if i % 10 == 0 else []))


@pytest.fixture(scope="module")
def tables(spark, work_dir):
    folder = f"{work_dir}/corpus"
    rows = [(i, text(i), "even" if i % 2 == 0 else "odd", "s", len(text(i)), "x", "y", "z") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(0, 60, 2)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_passages_equal_a_plain_comparison(spark, tables):
    sha = lambda kept: hashlib.sha256(" ".join(kept).encode()).hexdigest()
    windows, expected = {}, {}
    for i in range(60):
        own = text(i).split()
        for k in range(len(own) - 49):
            windows.setdefault(tuple(own[k : k + 50]), i)
    for i in range(60):
        own = text(i).split()
        gone = {k + j for k in range(len(own) - 49) if windows[tuple(own[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(own), len(gone), sha([w for k, w in enumerate(own) if k not in gone]))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passage_report(spark, tables).collect()}
    assert found == expected and sum(n for _, n, _ in found.values()) > 300


@needs_tokenizers
def test_tokens_equal_the_libraries(spark, tables):
    import tiktoken
    from tokenizers import Tokenizer

    from vigil.llm.bpe import RANKS
    from vigil.llm.merges import PATTERN, Merger
    from vigil.llm.packing import VOCABULARY

    library = Tokenizer.from_file(f"{tokenizers}/{VOCABULARY}")
    by_ranks = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=Merger(open(f"{tokenizers}/{RANKS}", "rb").read()).ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for r in token_digests(spark, tables).collect():
        ids = by_ranks.encode_ordinary(text(r.doc_id))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text(r.doc_id).encode()))
    pieces = packed_documents(spark, tables).orderBy("sequence_id", "offset").collect()
    ids = {i: [*library.encode(text(i), add_special_tokens=False).ids, 0] for i in range(60)}
    filled: dict = {}
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert p.offset == filled.get(p.sequence_id, 0) and p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
        filled[p.sequence_id] = p.offset + p.length
    assert sum(p.length for p in pieces) == sum(map(len, ids.values())) and max(filled.values()) <= 2048


def test_held_out_documents_are_never_learned_from(spark, tables):
    held = lambda folds, n: {i for i in range(60) if zlib.crc32(str(i).encode()) % folds == n}
    for job, folds, n in ((quality_scores, 3, 1), (predicted_languages, 4, 2)):
        rows = job(spark, tables).collect()
        assert {r.doc_id for r in rows if r.held_out} == held(folds, n) and len(rows) == 60 and all(0 <= r.score <= 1 for r in rows)


@needs_tokenizers
@pytest.mark.parametrize("kind", ["plain", "odd", "empty"])
def test_preparation_from_raw_documents_to_sequences(spark, tables, work_dir, kind):
    folder = tables
    if kind != "plain":
        folder, docs = f"{work_dir}/corpus-{kind}", odd_documents(spark)
        (docs if kind == "odd" else docs.limit(0)).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(3, 1), (9, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", "), name
    pieces = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    if kind == "plain":
        kept = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
        assert found == kept - {i for i in kept if i % 15 == 14 and i - 1 in kept}
    assert (pieces.agg(F.count("*")).first()[0] == 0) == (kind == "empty")
