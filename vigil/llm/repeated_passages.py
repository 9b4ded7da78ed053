"""Removal of passages that another document already holds, by seeds and window hashes.

Each window of consecutive words is seeded by its least k-gram, so two equal
windows always have the same seed and neighbouring windows mostly share one:
the table of seeds is a small fraction of the text.  Only windows whose
seed several documents hold are hashed whole, and equal hashes are grouped.  A passage held by many documents thus costs a row per
holder and never a row per pair; the union of a document's matched windows is
its maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import documents, stored
from vigil.llm.words import Words, find_words, ranges, runs_of, slices


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies within one text, and the bounds of each text's windows."""
    counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    return ranges(words.bounds[:-1], counts), np.r_[0, np.cumsum(counts)]


def _seeds(words: Words, length: int) -> np.ndarray:
    """Least k-gram hash inside the window that starts at each word."""
    least, size = runs_of(words.hashes, max(1, length // 4)), 1
    wanted = length - max(1, length // 4) + 1
    while 2 * size <= wanted:
        least, size = np.minimum(least[: len(least) - size], least[size:]), 2 * size
    rest = wanted - size
    return np.minimum(least[: len(least) - rest], least[rest:]).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _seed_lists(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                at, bounds = _windows(words, length)
                seeds = _seeds(words, length)[at]
                new = np.r_[True, seeds[1:] != seeds[:-1]][: len(seeds)]
                new[bounds[:-1][bounds[:-1] < len(seeds)]] = True
                seeds = _lists(seeds[new], np.r_[0, np.cumsum(new)][bounds])
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), seeds], ["row", "doc_id", "seeds"])

    return run


def _fingerprints(length: int):
    """(print, doc_id) for each window that has one of its document's shared seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                at, bounds = _windows(words, length)
                seeds, prints = _seeds(words, length)[at], runs_of(words.hashes, length).view(np.int64)[at]
                shared = part.column("seeds").to_pylist()
                found = [np.unique(prints[a:b][np.isin(seeds[a:b], s)]) for a, b, s in zip(bounds, bounds[1:], shared)]
                ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), ids], ["print", "doc_id"])

    return run


def _cut(length: int):
    """Take the words covered by each text's repeated windows out of it, with the blanks that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                at, bounds = _windows(words, length)
                prints, texts, removed = runs_of(words.hashes, length).view(np.int64)[at], [], []
                for k, repeated in enumerate(part.column("repeated").to_pylist()):
                    a, b = words.bounds[k], words.bounds[k + 1]
                    starts = np.flatnonzero(np.isin(prints[bounds[k] : bounds[k + 1]], repeated))
                    edges = np.bincount(starts, minlength=b - a + 1) - np.bincount(starts + length, minlength=b - a + 1)
                    kept = np.cumsum(edges[:-1]) == 0
                    turns = np.flatnonzero(np.diff(np.r_[False, kept, False])) + a
                    spans = [(words.starts[x], words.starts[y] if y < b else words.ends[b - 1]) for x, y in zip(turns[::2], turns[1::2])]
                    texts.append(b"".join(words.data[x:y].tobytes() for x, y in spans).decode())
                    removed.append(int(b - a - kept.sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                    ["row", "doc_id", "text", "n_removed"],
                )

    return run


def keyed(docs: DataFrame) -> DataFrame:
    """row, doc_id and text, where ``row`` tells apart rows that differ and is never null."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents that lose words, as (row, doc_id, text, n_removed); see :func:`keyed` for ``row``.

    A word goes if it lies in ``length`` consecutive words that also occur in
    a document with a smaller doc_id, as both were given.  Null and short texts
    and null doc_ids neither lose words nor make others lose any.
    """
    docs = keyed(docs)
    seeds = stored(docs.mapInArrow(_seed_lists(length), "row long, doc_id long, seeds array<long>"), "seeds")
    single = seeds.where("doc_id is not null").select("row", "doc_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    shared = single.groupBy("seed").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("seed")
    seeded = single.select("row", "seed").distinct().join(shared, "seed").groupBy("row").agg(F.collect_list("seed").alias("seeds"))
    texts = stored(docs.join(seeded, "row").dropDuplicates(["row"]), "seeded")

    prints = stored(texts.select("doc_id", "text", "seeds").mapInArrow(_fingerprints(length), "print long, doc_id long"), "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = prints.join(first.select("print", "first"), "print").where("doc_id > first")
    repeated = repeated.groupBy("doc_id").agg(F.collect_list("print").alias("repeated"))
    return texts.select("row", "doc_id", "text").join(repeated, "doc_id").select("row", "doc_id", "text", "repeated").mapInArrow(
        _cut(length), "row long, doc_id long, text string, n_removed long"
    ).where("n_removed > 0")


def by_number(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named c0, c1 and so on, which clash with no name used inside."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


def same_row(docs: DataFrame, changed: DataFrame) -> Column:
    """Whether rows of :func:`by_number` columns and of ``changed`` (row, doc_id) are the same, by id and by a hash of id and text."""
    doc_id, text = (F.col(f"c{docs.columns.index(c)}") for c in ("doc_id", "text"))
    return (F.xxhash64(doc_id, text) == changed["row"]) & doc_id.cast("long").eqNullSafe(changed["doc_id"])


def with_texts(docs: DataFrame, changed: DataFrame, drop_blank: bool = False) -> DataFrame:
    """``docs`` with the texts of ``changed`` (row, doc_id, text) in place of their own.

    ``drop_blank`` leaves out documents whose new text has no words.
    """
    joined = by_number(docs).join(changed, same_row(docs, changed), "left")
    if drop_blank:
        joined = joined.where(changed["text"].isNull() | changed["text"].rlike(r"[^\x20\x09-\x0D]"))
    columns = [F.col(f"c{i}") for i in range(len(docs.columns))]
    return joined.select(*[(F.coalesce(changed["text"], c) if name == "text" else c).alias(name) for name, c in zip(docs.columns, columns)])


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the words that :func:`cut_repeats` removes; documents that lose all their words go."""
    return with_texts(docs, cut_repeats(docs, length), drop_blank=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(c) for c in batch.schema.names if c != "text"],
                pa.array([len(w) for w in words], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string()),
            ],
            [*[c for c in batch.schema.names if c != "text"], "n_words", "kept_sha256"],
        )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many belong to earlier documents' 50-word passages, and a digest of the rest."""
    docs = documents(spark, sf_dir)
    own = keyed(docs).mapInArrow(_digests, "row long, doc_id long, n_words long, kept_sha256 string")
    cut = cut_repeats(docs).mapInArrow(_digests, "row long, doc_id long, n_removed long, _left long, _kept string")
    return own.join(cut, ["row", "doc_id"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("_kept", "kept_sha256").alias("kept_sha256")
    )
