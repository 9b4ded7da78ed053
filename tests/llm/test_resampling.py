"""Importance resampling against a plain version over all features."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from samples import documents, odd_documents, words

from vigil.llm.resampling import importance_gains, rank_highest, resample_documents, score_documents
from vigil.llm.tables import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None) -> tuple[int, list[int]]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    pairs = [" ".join(p) for p in zip(found, found[1:])]
    return len(found), [zlib.crc32(f.encode()) % 10_000 for f in found + pairs]


def expected(docs: list, target: list) -> dict:
    own = Counter(b for _, t in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(own.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000))))
    out, entrants = {}, []
    for doc_id, text in docs:
        n, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = [len(buckets), weight, score, None]
        if n >= 20:
            entrants.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(entrants)[: 25 * len(entrants) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_scores_and_ranks_equal_a_plain_version(spark):
    texts = {i: " ".join(words(i % 90, 5 + i % 60)) for i in range(400)}
    texts |= {400: "Ünïcode, 日本 and " + "long" * 40 + " x" * 30 + " " + "y" * 100, 401: None, 402: "", 403: "!?", 404: "É é A a\x00b[c]`d{e}" * 9}
    target = [" ".join(words(i, 30)) for i in range(5)] + [None]
    docs, aims = documents(spark, texts).repartition(7), documents(spark, dict(enumerate(target)))
    scored = stored(score_documents(docs, importance_gains(docs, aims)), "scores")
    want = expected(list(texts.items()), target)
    for rows in (20_000, 10):  # one segment, and many
        found = rank_highest(scored, segment_rows=rows).collect()
        assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want and len(found) == len(texts)
    drawn = resample_documents(docs, aims).collect()
    assert {r.doc_id for r in drawn} == {i for i, r in want.items() if r[3]} and drawn[0].row == "x"


def test_ties_go_to_smaller_ids_across_segments(spark):
    rows = [(i, 20, 1, 0, 5 - i % 2) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    ranks = {r["rank"]: r.doc_id for r in rank_highest(table.repartition(5), 80, segment_rows=30).where("rank is not null").collect()}
    order = [*range(0, 1000, 2), *range(1, 1000, 2)]
    assert ranks == {k + 1: i for k, i in enumerate(order[:800])}


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    drawn = resample_documents(docs, docs, percent=50)
    assert {r.doc_id for r in drawn.collect()} <= {4, 5, 9} and drawn.columns == docs.columns
    assert resample_documents(docs, docs.limit(0), percent=100).select("doc_id").distinct().count() == 3
    assert resample_documents(docs.limit(0), docs).count() == 0
