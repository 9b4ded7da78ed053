"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole bag has a label.  Each
passage is encoded from its look (kinds of characters in sequence, repeated
words), a gated attention network weighs the passages, and a logistic layer
scores their weighted mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import bounded_sample, documents, fold
from vigil.llm.words import find_words, mix, ranges, slices
from vigil.session import load_table

PASSAGE = 64
SHAPES = 192
FEATURES = SHAPES + 3
_KIND = np.arange(256, dtype=np.uint64)
for _low, _high in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _KIND[_low : _high + 1] = _low


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``PASSAGE`` words, and the bounds of each text's passages.

    Every text has a passage; one without words has all features 0.
    """
    words = find_words(texts, fold_case=True)
    sizes = np.diff(words.bounds)
    counts = np.maximum(-(-sizes // PASSAGE), 1)
    bounds = np.r_[0, np.cumsum(counts)]
    place = ranges(np.zeros(len(sizes), np.int64), sizes)
    passage = np.repeat(bounds[:-1], sizes) + place // PASSAGE
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    if not len(passage):
        return out, bounds
    # Three kinds of characters in a row, hashed; a byte belongs to the passage of the last word begun.
    kind = _KIND[words.data]
    shape = np.zeros(len(kind), np.int64)
    shape[2:] = (mix(kind[2:] + (kind[1:-1] << np.uint64(8)) + (kind[:-2] << np.uint64(16))) % np.uint64(SHAPES)).astype(np.int64)
    ends = np.r_[words.starts[1:], len(kind)]
    owner = np.repeat(passage, ends - words.starts)
    seen = np.bincount(owner * SHAPES + shape[words.starts[0] :], minlength=bounds[-1] * SHAPES).reshape(-1, SHAPES)
    out[:, :SHAPES] = np.sqrt(seen / np.maximum(seen.sum(1, keepdims=True), 1))
    n = np.maximum(np.bincount(passage, minlength=bounds[-1]), 1)
    again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])]
    distinct = np.unique(mix(words.hashes + mix(passage.astype(np.uint64))), return_index=True)[1]
    out[:, SHAPES] = np.bincount(passage[again], minlength=bounds[-1]) / n
    out[:, SHAPES + 1] = np.bincount(passage[distinct], minlength=bounds[-1]) / n
    out[:, SHAPES + 2] = np.log1p(np.bincount(passage, words.ends - words.starts, bounds[-1]) / n)
    return out, bounds


class AttentionModel:
    """Passage encoder, gated attention and logistic score, trained by Adam on whole bags."""

    def __init__(self, encoded: int = 24, gates: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        shapes = {"E": (FEATURES, encoded), "e": (encoded,), "V": (encoded, gates), "U": (encoded, gates), "w": (gates,), "c": (encoded,), "b": (1,)}
        self.p = {k: (draw(size=s) / np.sqrt(s[0]) if len(s) > 1 or k in "wc" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        p, starts, sizes = self.p, bounds[:-1], np.diff(bounds)
        h = np.tanh((x - self.mean) / self.scale @ p["E"] + p["e"])
        tanh, gate = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        a = (tanh * gate) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, tanh, gate, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward(x, bounds)[-1]

    def _gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(bounds)
        h, tanh, gate, a, z, score = self._forward(x, bounds)
        error = (score - labels) / len(labels)
        each = np.repeat(error, sizes)
        along = each * (h @ p["c"])
        da = a * (along - np.repeat(np.add.reduceat(a * along, bounds[:-1]), sizes))
        dt, dg = da[:, None] * p["w"] * gate * (1 - tanh**2), da[:, None] * p["w"] * tanh * gate * (1 - gate)
        dh = ((each * a)[:, None] * p["c"] + dt @ p["V"].T + dg @ p["U"].T) * (1 - h**2)
        return {
            "E": ((x - self.mean) / self.scale).T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg,
            "w": (tanh * gate).T @ da, "c": z.T @ error, "b": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128) -> AttentionModel:
        self.mean, self.scale = x.mean(0), x.std(0) + 0.01
        pick, m, v = np.random.default_rng(11), {k: 0 for k in self.p}, {k: 0 for k in self.p}
        for step in range(1, steps + 1):
            docs = pick.integers(0, len(labels), batch)
            sizes = np.diff(bounds)[docs]
            found = self._gradients(x[ranges(bounds[docs], sizes)], np.r_[0, np.cumsum(sizes)], labels[docs])
            for k, g in found.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            x, bounds = passage_features(part.column("text"))
            rows = [x[a:b].astype(np.float16).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "passages"])


def learn_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 6_000, longest: int = 100_000) -> AttentionModel | None:
    """Fit the model to labelled documents.

    Uses about ``most_documents`` of them at most and, to bound the driver's
    memory, none longer than ``longest`` characters.  None if there are no labels.
    """
    chosen = bounded_sample(labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality"), most_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    found = rows.selectExpr("cast(doc_id as long) as doc_id", "text", "cast(quality as int) as quality").mapInArrow(
        _collect_features, "doc_id long, quality int, passages binary"
    ).toPandas().sort_values(["doc_id", "passages"])
    if not len(found):
        return None
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in found["passages"]]
    bounds = np.r_[0, np.cumsum([len(b) for b in bags])]
    return AttentionModel().fit(np.concatenate(bags).astype(np.float32), bounds, found["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of each whole text; null counts as empty, and no model gives 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.score(*passage_features(part.column("text"))) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that score below ``least``; all columns stay."""
    rejected = score_quality(docs, learn_quality(docs, labels)).where(F.col("score") < least).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out third of the labels."""
    docs, held_out = documents(spark, sf_dir), F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = learn_quality(docs, load_table(spark, sf_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
