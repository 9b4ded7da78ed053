import math

import numpy as np
from pyspark.sql import functions as F

from vigil.functions import stats
from vigil.operators import evaluation, risk


def _rows(spark, labels, scores, preds=None, detector="d"):
    preds = preds or [0] * len(labels)
    return spark.createDataFrame(
        [(detector, l, p, s) for l, p, s in zip(labels, preds, scores)], "detector string, label int, pred int, score double"
    )


def test_auprc_trapezoid_example(spark):
    rows = _rows(spark, [1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1])
    assert math.isclose(evaluation.auprc(rows).first().auprc, 0.7916666666, rel_tol=1e-6)
    pts = evaluation.pr_curve(rows).orderBy("point").collect()
    assert [(p.point, p.threshold, round(p.precision, 4), p.recall) for p in pts] == [
        (0, None, 1.0, 0.0), (1, 0.9, 1.0, 0.5), (2, 0.8, 0.5, 0.5), (3, 0.7, 0.6667, 1.0), (4, 0.1, 0.5, 1.0)]


def test_auprc_null_without_positives_and_ties(spark):
    assert evaluation.auprc(_rows(spark, [0, 0], [0.2, 0.4])).first().auprc is None
    tied = evaluation.pr_curve(_rows(spark, [1, 0, 1], [0.5, 0.5, 0.1])).orderBy("point").collect()
    assert [(p.point, p.precision, p.recall) for p in tied][1] == (1, 0.5, 0.5)


def test_metrics_zero_denominators(spark):
    conf = evaluation.confusion_matrix(_rows(spark, [0, 1, 1], [None] * 3, preds=[0, 0, 0]))
    m = evaluation.classification_metrics(conf).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (1, 0, 2, 0)
    assert (m.precision, m.recall, m.f1_score) == (0.0, 0.0, 0.0) and math.isclose(m.accuracy, 1 / 3)


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(1)
    vals = np.unique(np.round(rng.random(500), 3))
    df = spark.createDataFrame([("g", float(v), 1) for v in vals], "g string, v double, one int")
    got = {r.v: r.cum_one for r in stats.descending_running_totals(df, "g", "v", ["one"]).collect()}
    assert all(got[float(v)] == int((vals >= v).sum()) for v in vals)


def test_risk_blend_boundaries(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (0, 0.0, 1.0), (1, 0.0, 1.0), (1, -0.2, 1.0), (0, 0.05, 0.2)],
                               "rule_triggered int, anomaly_score double, fraud_probability double")
    got = [(r.risk_score, r.risk_level) for r in risk.blend(df).collect()]
    assert got == [(0.3, "Low"), (0.4, "Medium"), (0.7, "High"), (1.0, "High"), (0.08, "Low")]


def test_merge_fills_missing_signals(spark):
    flags = spark.createDataFrame([("a", "t", 1.0, "m", "c", 0, "", 0), ("b", "t", 2.0, "m", "c", 1, "", 0)],
                                  "trans_num string, trans_date_trans_time string, amt double, merchant string, category string, "
                                  "is_fraud int, rule_flags string, rule_triggered int")
    anomaly = spark.createDataFrame([("a", 1, -0.01)], "trans_num string, anomaly int, anomaly_score double")
    merged = {r.trans_num: r for r in risk.merge_signals(flags, anomaly, None).collect()}
    assert (merged["b"].anomaly, merged["b"].anomaly_score, merged["b"].fraud_probability) == (0, 0.0, 0.0)
    frame = evaluation.evaluation_frame(flags, anomaly, anomaly.select("trans_num", F.lit(0).alias("predicted_fraud"),
                                                                          F.lit(0.1).alias("fraud_probability")))
    assert [r.trans_num for r in frame.collect()] == ["a"]


def test_histogram_and_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.lognormal(3, 1, 2000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "amt double")
    hist = stats.histogram(df, "amt", 30).orderBy("bin").collect()
    expect, _ = np.histogram(vals, bins=30, range=(vals.min(), vals.max()))
    assert [r["count"] for r in hist] == list(expect)
    box = stats.box_stats(df, "amt").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert math.isclose(box.q1, q1) and math.isclose(box.median, med) and math.isclose(box.q3, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box.whisker_low == vals[vals >= lo].min() and box.whisker_high == vals[vals <= hi].max()
    assert box.outliers == int(((vals < box.whisker_low) | (vals > box.whisker_high)).sum())


def test_density_matches_numpy(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0, 10.0])
    df = spark.createDataFrame([(float(v),) for v in vals], "amt double")
    got = stats.density_curve(df, "amt", 200).orderBy("point").collect()
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    grid = np.linspace(vals.min(), vals.max(), 200)
    dens = np.exp(-((grid[:, None] - vals[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert len(got) == 200 and all(math.isclose(r.density, d, rel_tol=1e-9) for r, d in zip(got, dens))


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(stats, "_ACCURACY", 50)
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, 3001)
    b = np.round(rng.integers(0, 5, 3000).astype(float), 0)
    rows = [(float(x), float(y) if i < len(b) else None) for i, (x, y) in enumerate(zip(a, list(b) + [0.0]))]
    df = spark.createDataFrame(rows, "a double, b double")
    # A coarse sketch forces several rounds, with many repeated values at the bounds.
    got = stats.exact_quantiles(df, ["a", "b"], 0.5)
    assert math.isclose(got["a"], float(np.median(a)), rel_tol=0, abs_tol=1e-12)
    assert got["b"] == float(np.median(b))
    q = stats.exact_quantiles(df, ["a"], 0.25)["a"]
    assert math.isclose(q, float(np.percentile(a, 25)), abs_tol=1e-12)
