"""Document fingerprints by locally consistent parsing.

Each level cuts the sequence of names below it into short phrases and names
every phrase by its content.  Where a phrase starts depends only on a few
neighbouring names, by deterministic coin tossing, so a passage is parsed the
same way wherever it stands, but for its edges.  A fingerprint is a MinHash
sketch of the phrases of the third level, some 25 characters each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import documents
from vigil.llm.words import _VALUES, Prefixes, buffers, mix

LEVELS = 3
SLOTS = 64
_FACTORS = np.random.default_rng(23).integers(1, 2**63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ONE = np.uint64(1)


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which each name differs from the one before it, plus that bit: small, and unlike its neighbours'."""
    before = np.r_[names[:1], names[:-1]]
    before[first] = names[first] ^ _ONE
    differs = names ^ before
    lowest = differs & (~differs + _ONE)
    return (np.log2(lowest.astype(np.float64)).astype(np.uint64) << _ONE) | (names & lowest != 0)


def _parse(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases one level up, and the bounds of each text's phrases."""
    starts = np.zeros(len(names) + 1, bool)
    starts[bounds] = True
    new = starts[:-1].copy()
    new[1:] |= names[1:] != names[:-1]
    runs = np.flatnonzero(new)  # a run of one name becomes a single name, so that neighbours always differ
    length = np.diff(np.r_[runs, len(names)]).astype(np.uint64)
    names = np.where(length > 1, mix(names[runs] + length * np.uint64(0x9E3779B97F4A7C15)), names[runs])
    first = np.flatnonzero(starts[:-1][runs])
    bounds = np.searchsorted(runs, bounds)
    labels = names
    for _ in range(4):
        labels = _toss(labels, first)
    peak = np.zeros(len(names), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[np.r_[first[1:], len(names)] - 1] = False  # a text's last name has no right neighbour: never look at the next text
    peak[first] = True
    cuts = np.flatnonzero(peak)
    return Prefixes(names).spans(cuts, np.r_[cuts[1:], len(names)]), np.searchsorted(cuts, bounds)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit numbers per text; all zero for null and empty ones."""
    data, bounds = buffers(texts)
    out = np.zeros((len(bounds) - 1, SLOTS), ">u2")
    if len(data):
        names = _VALUES[data]
        for _ in range(LEVELS):
            names, bounds = _parse(names, bounds)
        full = np.flatnonzero(np.diff(bounds))
        for k, factor in enumerate(_FACTORS):
            out[full, k] = mix(np.minimum.reduceat(names * factor, bounds[:-1][full])).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases that two texts have in common (Dice coefficient), from their fingerprints."""
    same = (a == b).mean(1)
    return 2 * same / (1 + same)


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
_FIRST = -(2**63)


def _deal(edges: np.ndarray, lent: dict[int, list[int]]):
    """Put each document into the bucket of its id, and the ones that other buckets need also there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_FIRST).to_numpy()
            rows, buckets = np.arange(len(ids)), np.searchsorted(edges, ids, "right")
            extra = [(i, b) for i in np.flatnonzero(np.isin(ids, list(lent))) for b in lent[int(ids[i])]]
            borrowed = np.r_[np.zeros(len(ids), bool), np.ones(len(extra), bool)]
            rows, buckets = np.r_[rows, [i for i, _ in extra]].astype(int), np.r_[buckets, [b for _, b in extra]].astype(int)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(borrowed), *taken.columns], ["bucket", "borrowed", *batch.schema.names])

    return run


def _greatest(edges: np.ndarray):
    """(bucket, greatest id) of the buckets in each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch.column("doc_id").to_numpy())
            buckets = np.searchsorted(edges, ids, "right")
            last = np.flatnonzero(np.r_[buckets[1:] != buckets[:-1], True][: len(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(buckets[last]), pa.array(ids[last])], ["bucket", "top"])

    return run


def _compare(rows: list[tuple], after: str) -> pa.RecordBatch:
    """Results for (doc_id, text) rows in order; ``after`` is the text that follows the last."""
    ids, texts = [r[0] for r in rows], [r[1] for r in rows]
    follow = [*texts[1:], after]
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, follow)]
    own, new = fingerprints(pa.array([*texts, after], pa.string())), fingerprints(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([r.tobytes().hex() for r in own[:-1]]), pa.array([r.tobytes().hex() for r in new]),
            pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:])),
        ],
        [f.split()[0] for f in _SCHEMA.split(", ")],
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's documents, which arrive in descending order and then the one borrowed from the next bucket."""
    waiting, size = [], 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("borrowed", "doc_id", "text"))
        for borrowed, doc_id, text in zip(*columns):
            text = text or ""
            if waiting and (borrowed or size > 2 << 20):
                yield _compare(waiting, text)
                waiting, size = [], 0
            if not borrowed:
                waiting.append((doc_id, text))
                size += len(text)


def fingerprint_documents(docs: DataFrame, bucket_rows: int = 5_000) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and neighbouring documents look.

    The copy has its last third of characters replaced by the beginning of the
    next document in descending order of doc_id; the first follows the last.
    Null texts count as empty and a null doc_id comes last; documents of equal
    doc_id follow each other in the order of their texts' hashes.

    One shuffle brings neighbours together: buckets of nearby ids, each with a
    copy of the one document that follows it.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    ids = docs.select(F.coalesce("doc_id", F.lit(_FIRST)).alias("doc_id"))
    parts = max(1, ids.count() // bucket_rows)
    edges = np.unique(ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)) if parts > 1 else []
    edges = np.array(edges, np.int64)
    numbered = ids.mapInArrow(_greatest(edges), "bucket long, top long")
    tops = sorted(tuple(r) for r in numbered.groupBy("bucket").agg(F.max("top")).collect())
    lent: dict[int, list[int]] = {}
    for k, (b, _) in enumerate(tops):
        lent.setdefault(tops[k - 1][1], []).append(b)
    dealt = docs.mapInArrow(_deal(edges, lent), "bucket long, borrowed boolean, doc_id long, text string")
    order = ["bucket", "borrowed", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    return dealt.repartition("bucket").sortWithinPartitions(*order).mapInArrow(_walk, _SCHEMA)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(documents(spark, sf_dir))
