"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import bounded_sample, fold
from vigil.llm.words import slices
from vigil.session import load_table

BUCKETS = 1 << 16
SIZES = (2, 3)
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the lower-cased texts, and the bounds of each text's n-grams."""
    padded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    bounds = np.r_[0, np.cumsum([len(t) for t in padded])]
    grams = np.zeros((len(codes), len(SIZES)), np.int64)
    for k, size in enumerate(SIZES):
        h = np.full(len(codes) - size + 1 if len(codes) else 0, size, np.uint64)
        for i in range(size):
            h = h * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(h)]
        grams[: len(h), k] = (h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
    return grams.ravel(), bounds * len(SIZES)


@dataclass
class LanguageModel:
    """Log probabilities of each language and of each bucket given the language."""

    names: list[str]
    prior: np.ndarray
    buckets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        known = np.array([bool(t and self.names and _LETTER.search(t)) for t in texts])
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known.any():
            grams, bounds = hashed_ngrams([t for t, k in zip(texts, known) if k])
            logs = np.stack([np.add.reduceat(own[grams], bounds[:-1]) for own in self.buckets], 1) + self.prior
            best = logs.argmax(1)
            scores[known] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            for i, b in zip(np.flatnonzero(known), best):
                names[i] = self.names[b]
        return names, scores


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            grams, bounds = hashed_ngrams(part.column("text").fill_null("").to_pylist())
            for name, a, b in zip(part.column("lang").to_pylist(), bounds[:-1], bounds[1:]):
                own = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                np.add.at(own, grams[a:b], 1)
                own[BUCKETS] += 1  # documents
    for name, own in counts.items():
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some), pa.array(own[some])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame, most_documents: int = 50_000) -> LanguageModel:
    """Fit the model to rows with a text and a lang, at most about ``most_documents`` of them.

    Tasks count n-grams and Spark adds them up; the driver receives one number
    per language and bucket.  No usable rows give a model without languages.
    """
    rows = bounded_sample(docs.where("lang is not null and text is not null"), most_documents).select("text", "lang")
    totals = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(totals["lang"].unique())
    counts = np.zeros((len(names), BUCKETS + 1))
    counts[np.searchsorted(names, totals["lang"]), totals["bucket"]] = totals["n"]
    smooth = counts[:, :BUCKETS] + 0.5
    return LanguageModel(names, np.log(counts[:, BUCKETS]), np.log(smooth / smooth.sum(1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the posterior, 0 to 1) of each whole text.

    A null text or one without a letter is ``und`` with score 0.  The model's
    size depends on the number of languages alone, so it travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by a model that never saw the held-out quarter of them."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
