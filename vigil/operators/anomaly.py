"""Anomaly detection: standardise, rotate onto principal components, isolation forest.

The isolation forest follows Liu, Ting and Zhou (ICDM 2008).  Fitting only
ever touches a bounded sample: a seeded-hash Bernoulli pre-sample of about
``trees * max_samples`` rows, from which each tree takes its ``max_samples``
rows with the smallest per-tree hash.  Trees are grown in parallel with one
``applyInPandas`` group per tree and gathered (a few hundred nodes each).

A cut picks a component in proportion to its spread in the node, as in random
cut forests (Guha et al., ICML 2016).  After the rotation an extreme row stands
out on a single component, which a uniform pick would miss more often than not.

To score rows, all trees form one set of flat arrays and a whole Arrow batch
walks down them level by level.  Only the components travel to Python.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import json
import math
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.functions.stats import exact_quantiles
from vigil.operators.features import anomaly_features, anomaly_inputs, exact_medians, fit_standardizer, impute
from vigil.session import cut_lineage, written

EULER_GAMMA = 0.5772156649


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def covariance_spectrum(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Eigenvalues (descending) and eigenvectors of the population covariance, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.avg(F.col(a) * F.col(columns[j])).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).first()
    k = len(columns)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) - means[i] * means[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = np.clip(values[order], 0.0, None), vectors[:, order]
    # Fix the sign of each component: its largest-magnitude loading is positive.
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), range(k)])
    signs[signs == 0] = 1.0
    return values, vectors * signs, int(row["n"])


def contamination_for(n: int, cfg: Settings = DEFAULT) -> float:
    share = cfg.contamination if n >= 50 else max(0.01, 1.0 / n)
    return min(share, 0.5)


def _grow_tree(x: np.ndarray, rng: np.random.RandomState, max_depth: int) -> dict:
    """One isolation tree as flat arrays; a leaf stores depth + c(size)."""
    feature, threshold, left, right, value = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feature)
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1), value.append(0.0)
        if depth >= max_depth or len(rows) <= 1:
            value[idx] = depth + float(average_path(np.array([len(rows)]))[0])
            return idx
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        spread = np.cumsum(hi - lo)
        if not spread[-1] > 0:
            value[idx] = depth + float(average_path(np.array([len(rows)]))[0])
            return idx
        f = int(np.searchsorted(spread, rng.uniform(0, spread[-1]), "right"))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feature[idx], threshold[idx] = f, t
        left[idx] = node(rows[go_left], depth + 1)
        right[idx] = node(rows[~go_left], depth + 1)
        return idx

    node(np.arange(len(x)), 0)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value}


class Forest:
    """All trees in flat arrays; a leaf leads back to itself, so every row may take the same number of steps."""

    def __init__(self, trees: list[dict]):
        sizes = [len(t["feature"]) for t in trees]
        self.roots = np.cumsum([0, *sizes[:-1]])
        joined = lambda name: np.concatenate([np.asarray(t[name]) for t in trees])
        feature, base = joined("feature"), np.repeat(self.roots, sizes)
        leaf = feature < 0
        own = np.arange(len(feature))
        self.feature = np.where(leaf, 0, feature)
        self.threshold = np.where(leaf, np.inf, joined("threshold"))
        self.children = np.stack([np.where(leaf, own, joined(side) + base) for side in ("left", "right")], 1).ravel()
        self.value = joined("value")
        reached, self.depth = self.roots, 0
        while not leaf[reached].all():
            reached, self.depth = np.unique(self.children.reshape(-1, 2)[reached]), self.depth + 1

    def path_lengths(self, x: np.ndarray, rows: int = 2048) -> np.ndarray:
        """Mean path length of each row over all trees."""
        out = np.zeros(len(x))
        for i in range(0, len(x), rows):
            part = x[i : i + rows]
            at, row = np.tile(self.roots, (len(part), 1)), np.arange(len(part))[:, None]
            for _ in range(self.depth):
                at = self.children[2 * at + (part[row, self.feature[at]] >= self.threshold[at])]
            out[i : i + rows] = self.value[at].mean(1)
        return out


@dataclass
class AnomalyModel:
    """Everything needed to score new rows: imputation, scaling, rotation and trees."""

    features: list[str]
    medians: dict[str, float]
    scaling: dict[str, tuple[float, float]]
    components: list[list[float]]
    eigenvalues: list[float]
    sample_size: int
    offset: float = 0.0
    trees: list[dict] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "AnomalyModel":
        d = json.loads(text)
        d["scaling"] = {k: tuple(v) for k, v in d["scaling"].items()}
        return AnomalyModel(**d)


def components(model: AnomalyModel) -> list[Column]:
    """The imputed, standardised and rotated features, one expression per component."""
    z = []
    for c in model.features:
        mean, std = model.scaling[c]
        value = F.coalesce(F.col(c).cast("double"), F.lit(float(model.medians[c])))
        z.append(F.lit(0.0) if not std else (value - F.lit(mean)) / F.lit(std))
    return [reduce(add, [a * F.lit(float(w)) for a, w in zip(z, weights)]) for weights in np.asarray(model.components).T]


def _with_strength(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Adds ``_raw`` = -s, the negated anomaly strength (lower is more anomalous)."""
    forest = Forest(model.trees)
    norm = float(average_path(np.array([model.sample_size]))[0]) or 1.0

    @F.pandas_udf("double")
    def strength(*parts: pd.Series) -> pd.Series:
        return pd.Series(-np.power(2.0, -forest.path_lengths(np.column_stack(parts)) / norm))

    return df.withColumn("_raw", strength(*components(model)))


def fit_isolation_forest(
    df: DataFrame, cfg: Settings = DEFAULT, key: str = "trans_num", keep_scores: bool = False
):
    """Fit the scaling, the rotation and the forest on ``df`` (one row per transaction).

    With ``keep_scores`` it returns ``(model, scored)``: the training rows
    already scored and stored, without their features, so callers scoring the
    same rows do not traverse the forest twice.

    The rows are stored first: the fit reads them about ten times, and each
    time would otherwise remove the re-deliveries again.
    """
    df = cut_lineage(df)
    features = anomaly_features(df, cfg)
    medians = exact_medians(df, features)
    empty = [c for c, v in medians.items() if v is None]
    if empty:
        raise ValueError(f"feature columns without any value: {', '.join(empty)}")
    filled = impute(df, medians)
    scaling = fit_standardizer(filled, features)
    zcols = [((F.col(c) - F.lit(mu)) / F.lit(sd)) if sd else F.lit(0.0) for c, (mu, sd) in scaling.items()]
    zframe = filled.select(*[z.alias(f"z{i}") for i, z in enumerate(zcols)])
    values, vectors, n = covariance_spectrum(zframe, [f"z{i}" for i in range(len(features))])
    if n < 2:
        raise ValueError("the anomaly model needs at least two rows")
    k = min(cfg.pca_components, len(features), n)
    m = min(cfg.forest_max_samples, n)
    model = AnomalyModel(features, medians, scaling, vectors[:, :k].tolist(), values.tolist(), m)
    rotated = df.select(key, F.array(*components(model)).alias("pc"))

    # Bounded training sample: Bernoulli on a seeded hash, then per-tree picks.
    target = min(n, cfg.forest_trees * m)
    p = min(1.0, 1.5 * target / n + 1e-9)
    unit = (F.xxhash64(F.lit(cfg.seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    pool = rotated.filter(unit < p)
    trees = F.explode(F.sequence(F.lit(0), F.lit(cfg.forest_trees - 1))).alias("tree")
    # A tree takes the m smallest hashes; twice the share that m rows make up holds them all.
    most = int(min(1.0, 2.0 * m / (n * p)) * ((1 << 62) - 1))
    picks = pool.select(trees, key, "pc").withColumn(
        "_h", F.xxhash64(F.lit(cfg.seed), F.col("tree"), F.col(key)).bitwiseAND(F.lit((1 << 62) - 1))
    ).filter(F.col("_h") <= most)
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    seed = cfg.seed

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_h", key]).head(m)
        tree_id = int(pdf["tree"].iloc[0])
        x = np.vstack(pdf["pc"].to_numpy())
        tree = _grow_tree(x, np.random.RandomState(seed + tree_id), max_depth)
        return pd.DataFrame({"tree": [tree_id], "nodes": [json.dumps(tree)]})

    grown = picks.groupBy("tree").applyInPandas(grow, "tree int, nodes string").orderBy("tree").collect()
    model.trees = [json.loads(r["nodes"]) for r in grown]

    scored = written(_with_strength(df, model).drop(*features), "anomaly-strengths")
    share = contamination_for(n, cfg)
    model.offset = float(exact_quantiles(scored, ["_raw"], share)["_raw"])
    return (model, scored) if keep_scores else model


def score_anomalies(df: DataFrame, model: AnomalyModel, decimals: int = 6, scored: DataFrame | None = None) -> DataFrame:
    """``anomaly_score`` = -s - offset (rounded), ``anomaly`` = 1 when it is below 0.

    ``scored`` may pass rows already scored by :func:`fit_isolation_forest`.
    """
    if scored is None:
        scored = _with_strength(df, model)
    raw = F.col("_raw") - F.lit(model.offset)
    return scored.withColumn("anomaly_score", F.round(raw, decimals)).withColumn(
        "anomaly", (raw < 0).cast("int")
    ).drop("_raw")


def save_model(spark: SparkSession, model: AnomalyModel, path: str) -> None:
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> AnomalyModel:
    return AnomalyModel.from_json(spark.read.text(path).first()[0])


def fit_or_load(spark: SparkSession, df: DataFrame, path: str | None, force: bool = False, cfg: Settings = DEFAULT):
    """Reuse a saved model only when a path is given; refit when missing, unreadable or forced."""
    if path and not force:
        try:
            return load_model(spark, path)
        except (AnalysisException, ValueError, TypeError, KeyError):  # no such file, or not a model
            pass
    model = fit_isolation_forest(df, cfg)
    if path:
        save_model(spark, model, path)
    return model


def fit_and_score(df: DataFrame, cfg: Settings = DEFAULT) -> tuple[AnomalyModel, DataFrame]:
    """Fit on ``df`` and return the model with ``df`` scored, traversing the forest once."""
    model, scored = fit_isolation_forest(df, cfg, keep_scores=True)
    return model, score_anomalies(df, model, scored=scored)


def detect_anomalies(tx: DataFrame, cfg: Settings = DEFAULT, model: AnomalyModel | None = None) -> DataFrame:
    rows = anomaly_inputs(tx, cfg)
    if model is None:
        _, scored = fit_and_score(rows, cfg)
    else:
        scored = score_anomalies(rows, model)
    return scored.select("trans_num", "is_fraud", "anomaly", "anomaly_score")


# Tasks receive these helpers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
