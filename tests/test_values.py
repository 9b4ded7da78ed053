"""Expected values of reports, features and distribution tables on small hand-made rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import accounts, counted_reads, tx_rows
from vigil.functions import similarity, stats
from vigil.functions.geo import vincenty_km
from vigil.operators import anomaly, evaluation, features, prepare, rules


@pytest.fixture(scope="module")
def flagged(spark):
    far, high = "RULE_VIOLATION:LOCATION_FAR_FROM_HOME (900km > 500km)", "RULE_VIOLATION:HIGH_AMOUNT ($2000.00 > $1000)"
    rows = [
        ("a", "A", "2024-01-01 10:00:00", "shop", "food", 10.0, 0, "", 0, True), ("b", "A", "2024-01-01 11:00:00", "shop", "food", 2000.0, 1, f"{far}; {high}", 1, True),
        ("c", "B", "2024-01-02 10:00:00", "cafe", "food", None, None, "INFO:Missing_Amount_For_Check", 0, False), ("d", "B", "2024-01-02 12:00:00", None, None, 30.0, 0, far, 1, False),
    ]
    schema = ("trans_num string, account_id string, trans_date_trans_time string, merchant string, category string, amt double, is_fraud int, "
              "rule_flags string, rule_triggered int, account_found boolean")
    return spark.createDataFrame(rows, schema).selectExpr("*", "cast(trans_date_trans_time as timestamp_ntz) as t")


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_grouped_and_joint_histograms(spark):
    df = spark.createDataFrame([(0, 0.0, 1.0), (0, 9.0, 1.0), (0, 10.0, 3.0), (1, 5.0, 2.0), (1, None, 2.0)], "g int, x double, y double")
    got = {(r.g, r.bin): (r.lower, r["count"]) for r in stats.grouped_histogram(df, "g", "x", 2).collect()}
    assert got == {(0, 0): (0.0, 1), (0, 1): (5.0, 2), (1, 0): (4.5, 0), (1, 1): (5.0, 1)}
    assert _rows(stats.joint_histogram(df, "x", "y", 2), "x_bin", "y_bin", "x_lower", "y_lower", "count") == [
        (0, 0, 0.0, 1.0, 1), (1, 0, 5.0, 1.0, 1), (1, 1, 5.0, 2.0, 2)]


def test_box_stats_of_crowded_groups(spark):
    rng = np.random.default_rng(2)
    groups = {"many": np.r_[np.zeros(3000), rng.random(500)], "few": np.array([1.0, 2.0, 4.0, 100.0, 3.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    for r in stats.box_stats(df, "v", by="g").collect():
        q1, median, q3 = np.percentile(groups[r.g], [25, 50, 75])
        high = q3 + 1.5 * (q3 - q1)
        assert np.allclose([r.q1, r.median, r.q3], [q1, median, q3]) and r.n == len(groups[r.g])
        assert r.whisker_high == groups[r.g][groups[r.g] <= high].max() and r.outliers == (groups[r.g] > high).sum()


def test_evaluation_of_all_detectors(spark):
    rows = spark.createDataFrame(
        [("m", 1, 1, 0.9), ("m", 0, 1, 0.8), ("m", 1, 0, 0.7), ("m", 0, 0, 0.1), ("rules", 1, 1, None), ("rules", 0, 0, None)],
        "detector string, label int, pred int, score double")
    m, r = evaluation.evaluate_detectors(rows).orderBy("detector").collect()
    assert (m.tn, m.fp, m.fn, m.tp, m.accuracy, m.precision, m.recall, m.f1_score) == (1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5)
    assert math.isclose(m.auprc, 0.7916666667, rel_tol=1e-9) and r.auprc is None and (r.tn, r.tp, r.f1_score) == (1, 1, 1.0)
    a = spark.createDataFrame([("x", 1), ("y", 0), ("z", 1)], "trans_num string, anomaly int")
    c = spark.createDataFrame([("x", 1), ("y", 1)], "trans_num string, predicted_fraud int")
    assert _rows(evaluation.model_agreement(a, c), "anomaly", "predicted_fraud", "transactions", "models_disagree") == [
        (0, 0, 0, False), (0, 1, 1, True), (1, 0, 0, True), (1, 1, 1, False)]


def test_engineered_features(spark):
    acc = prepare.current_accounts(accounts(spark, [{"account_id": "A"}]))
    tx = tx_rows(spark, [
        {"trans_date_trans_time": "2024-01-06 23:00:00", "amt": 99.0, "category": "b", "merchant": "Fraud Shop", "city_pop": 10, "unix_time": 1},
        {"trans_date_trans_time": "2024-01-08 12:00:00", "amt": None, "category": "a", "merch_lat": 1.0, "city_pop": 30, "unix_time": 3},
        {"trans_date_trans_time": "no time", "amt": 1001.0, "category": None, "city_pop": None, "unix_time": 5},
    ])
    rows, vocabulary, medians = features.engineer_features(tx, acc)
    x, y, z = rows.orderBy("trans_num").collect()
    assert vocabulary == ["a", "b"] and medians["amt"] == 550.0 and medians["city_pop"] == 20.0
    assert (x.hour, x.day_of_week, x.is_weekend, x.is_night, x.suspicious_merchant, x.category_onehot) == (23, 5, 1, 1, 1, [0, 1])
    assert (y.amt, y.amount_bin_medium, y.dist_bin_far, round(y.distance_km)) == (550.0, 0, 1, 111) and y.category_onehot == [1, 0]
    assert (z.hour, z.city_pop, z.amount_bin_xlarge, z.category_onehot) == (17.5, 20.0, 1, [0, 0])


def test_variance_shares_match_numpy(spark):
    x = np.random.default_rng(4).normal(size=(200, 3)) @ np.array([[1.0, 0.5, 0], [0, 1, 0.2], [0, 0, 0.3]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    values, _, n = anomaly.covariance_spectrum(df, ["a", "b", "c"])
    assert n == 200 and np.allclose(values, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1])


def test_outputs_paired_by_position(spark):
    left = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    right = spark.createDataFrame([("y",), ("x",)], "b string")
    got = prepare.align_by_position({"l": left, "r": right}, {"l": ["a"], "r": ["b"]}).orderBy("position").collect()
    assert [(r.position, r.l.a, r.r and r.r.b) for r in got] == [(0, 1, "x"), (1, 2, "y"), (2, 3, None)]


def test_anomaly_features_that_are_there(spark):
    df = spark.createDataFrame([(f"t{i}", float(i), 99.0 if i else 10.0) for i in range(60)], "trans_num string, amt double, merch_lat double")
    rows = features.anomaly_inputs(df)
    model, scored = anomaly.fit_and_score(rows)
    assert model.features == ["amt", "merch_lat"] and scored.count() == 60
    with pytest.raises(ValueError, match="none of the feature columns"):
        features.anomaly_inputs(df.select("trans_num"))


def test_anomaly_model_reads_its_rows_once(spark):
    df, reads = counted_reads(spark.range(60).select(F.col("id").cast("string").alias("trans_num"), F.col("id").cast("double").alias("amt")), "amt")
    _, scored = anomaly.fit_and_score(features.anomaly_inputs(df))
    assert scored.count() == 60 and reads.value == 60


def test_name_matcher_scores_like_the_plain_comparison():
    rng = random.Random(1)
    words = ["ab", "abc", "shop", "the", "inc", "co"]
    for _ in range(500):
        name, *names = (" ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(6))
        fast = similarity.Matcher(names).top(name, 3)
        plain = similarity.rank_candidates(name, [(n, similarity.normalise(n)) for n in names], 3)
        assert [round(s, 9) for _, s in fast] == [round(s, 9) for _, s in plain]


def test_distance_of_nearly_opposite_points():
    km = vincenty_km(*(np.array(x, float) for x in ([0, 0, 90, 0], [0, 0, 0, 0], [0, 0.5, -90, 0.5], [180, 179.7, 0, 179.5])))
    assert np.allclose(km, [20003.931459, 19944.127421, 20003.931459, 19936.288579], atol=1e-4)
