"""Draws the documents that look most like a target collection, by importance resampling.

Words and word pairs fall into hashed buckets.  A bucket's gain says how much
more common it is in the target than in the documents; a document weighs as
much as its features gain on average.  Gumbel noise on the weights makes the
highest scores a sample without replacement.

Scores are ranked by parallel sorting by regular sampling: every task sorts its
own run and reports keys at regular distances, these give the splitters of the
segments, segments are exchanged and merged, and the sizes of the segments
before it give each row its exact rank.
"""

from __future__ import annotations

import functools
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import documents, stored
from vigil.llm.words import buffers, slices
from vigil.session import load_table

BUCKETS = 10_000
_SHORT = 64  # bytes of a word up to which whole arrays of words are hashed together
_IN_WORD = np.array([chr(c).isalnum() or c >= 0x80 for c in range(256)])
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


@functools.cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 steps for one byte, and what ``n`` further bytes do to a checksum, by ``n``, place and value of its bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    shifts = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_SHORT):
        shifts.append(step[shifts[-1] & 255] ^ (shifts[-1] >> 8))
    return step, np.stack(shifts)


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    step, _ = _crc_tables()
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    live = np.flatnonzero(lengths <= _SHORT)
    for i in range(_SHORT):
        live = live[lengths[live] > i]
        if not len(live):
            break
        sums[live] = step[(sums[live] ^ data[starts[live] + i]) & 255] ^ (sums[live] >> 8)
    sums ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > _SHORT):
        sums[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return sums


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all single words, then of all pairs of consecutive ones, with the text that each belongs to; and words per text.

    A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z.  The bucket is the CRC-32 of the words joined by a space.
    """
    data, bounds = buffers(texts)
    data = _FOLDED[data]
    inside = np.zeros(len(data) + len(bounds) + 1, bool)  # a gap between texts keeps their words apart
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside[np.arange(len(data)) + text_of + 1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    gaps = np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), edges[::2], "right")
    starts, lengths = edges[::2] - gaps, edges[1::2] - edges[::2]
    sums = _word_checksums(data, starts, lengths)
    owner = text_of[starts] if len(starts) else np.zeros(0, np.int64)
    step, shifts = _crc_tables()
    first = np.flatnonzero(owner[1:] == owner[:-1])
    head = sums[first] ^ np.uint32(0xFFFFFFFF)
    head = step[(head ^ np.uint32(32)) & 255] ^ (head >> 8) ^ np.uint32(0xFFFFFFFF)
    after = lengths[first + 1]
    pairs = sums[first + 1]
    for k in range(4):
        pairs = pairs ^ shifts[np.minimum(after, _SHORT), k, (head >> np.uint32(8 * k)) & 255]
    for i in np.flatnonzero(after > _SHORT):
        at = starts[first[i] + 1]
        pairs[i] = zlib.crc32(data[at : at + after[i]], int(head[i]))
    return np.r_[sums, pairs] % BUCKETS, np.r_[owner, owner[first]], np.bincount(owner, minlength=len(bounds) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            counts += np.bincount(feature_buckets(part.column("text"))[0], minlength=BUCKETS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all whole texts (column ``text``) fall into each bucket."""
    rows = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def importance_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents, rounded down."""
    own, wanted = bucket_counts(docs), bucket_counts(target)
    all_own, all_wanted = float(own.sum() + BUCKETS), float(wanted.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_own / ((s + 1.0) * all_wanted) for s, t in zip(own.tolist(), wanted.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for an id in every run."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each whole text; a null or wordless text weighs 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, owner, n_words = feature_buckets(part.column("text"))
                sums = np.zeros(part.num_rows, np.int64)
                np.add.at(sums, owner, gains[buckets])
                features = np.bincount(owner, minlength=part.num_rows)
                weight = sums // np.maximum(features, 1)
                noise = np.array([_noise(i, seed) for i in part.column("doc_id").to_pylist()], np.int64)
                columns = [pa.array(c) for c in (n_words, features, weight, weight + noise)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def _keys(scores: pa.Array, ids: pa.Array) -> np.ndarray:
    """Sort keys, best first; complex numbers order by real, then imaginary part.

    An id beyond 2**53 is rounded, which keeps the order of ids and so moves no row past a better one.
    """
    return -scores.to_numpy().astype(complex) + 1j * ids.to_numpy()


def _sample_run(distance: int):
    """Keys at regular distances in the sorted run of one task, with the number of rows that each stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.sort(np.concatenate([np.zeros(0, complex), *(_keys(b.column("score"), b.column("doc_id")) for b in batches)]))
        if len(keys):
            some = keys[min(distance, len(keys)) // 2 :: distance]
            columns = [some.real, some.imag, np.full(len(some), len(keys) / len(some))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["real", "imaginary", "rows"])

    return run


def _split(splitters: np.ndarray):
    """Adds the segment that each row belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _keys(batch.column("score"), batch.column("doc_id")), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    return run


def _number(before: np.ndarray, drawn: int):
    """Adds ranks to merged segments: the rows of all segments ``before``, and those ahead in its own; null past the drawn ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = -1, 0
        for batch in batches:
            segments = batch.column("segment").to_numpy()
            starts = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]][: len(segments)])
            ahead = np.arange(len(segments)) - np.repeat(starts, np.diff(np.r_[starts, len(segments)]))
            if len(segments):
                ahead[segments == last] += place
                last, place = segments[-1], int(ahead[-1]) + 1
            rank = before[segments] + ahead + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank, mask=rank > drawn)], [*batch.schema.names, "rank"])

    return run


def rank_highest(scored: DataFrame, percent: int = 25, least_words: int = 20, segment_rows: int = 20_000, most_segments: int = 2_000) -> DataFrame:
    """Adds ``rank``: 1, 2, 3... for the highest scores, ties to the smaller doc_id; null for all other rows.

    ``percent`` of the rows with an id and ``least_words`` words are drawn,
    rounded down.  ``scored`` should be a stored table, as it is read several
    times.  The driver gets some 50,000 sample keys at most, plus one per task;
    only segments with drawn rows are exchanged.
    """
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    entrants = scored.where(eligible)
    n = entrants.count()
    drawn = percent * n // 100
    samples = entrants.select("score", "doc_id").mapInArrow(_sample_run(max(1, n // 50_000)), "real double, imaginary double, rows double").toPandas()
    keys = samples["real"].to_numpy() + 1j * samples["imaginary"].to_numpy()
    order = np.argsort(keys)
    segments = max(1, min(most_segments, n // segment_rows))
    passed = np.cumsum(samples["rows"].to_numpy()[order])
    splitters = keys[order][np.searchsorted(passed, n / segments * np.arange(1, segments))] if n else keys

    names = ", ".join(f"`{c}` {t}" for c, t in scored.dtypes)
    split = stored(entrants.mapInArrow(_split(splitters), f"{names}, segment long"), "segments")
    sizes = np.zeros(segments + 1, np.int64)
    for segment, size in split.groupBy("segment").count().collect():
        sizes[segment + 1] = size
    before = np.cumsum(sizes)
    has_drawn = F.col("segment") < int(np.searchsorted(before, drawn))
    merged = split.where(has_drawn).repartition("segment").sortWithinPartitions("segment", F.desc("score"), "doc_id")
    ranked = merged.mapInArrow(_number(before, drawn), f"{names}, segment long, rank long").drop("segment")
    unranked = F.lit(None).cast("long").alias("rank")
    return ranked.union(split.where(~has_drawn).drop("segment").select("*", unranked)).union(scored.where(~eligible).select("*", unranked))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that are drawn to resemble the texts of ``target``, with all their columns.

    Rows of one doc_id are drawn together; rows without an id, or with fewer
    than ``least_words`` words, never are.
    """
    scored = stored(score_documents(docs, importance_gains(docs, target), seed), "scores")
    drawn = rank_highest(scored, percent, least_words).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["doc_id"], "left_semi")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark texts."""
    docs = documents(spark, sf_dir)
    scored = stored(score_documents(docs, importance_gains(docs, load_table(spark, sf_dir, "benchmark"))), "scores")
    return rank_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")
