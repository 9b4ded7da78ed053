import numpy as np
from pyspark.sql import functions as F

from vigil.config import Settings
from vigil.operators import anomaly as iforest
from vigil.operators.prepare import current_accounts
from vigil.plans.assessment import with_details


def _anomaly_rows(spark, n=600, planted=4):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        rows.append((f"t{i:05d}", 0, float(rng.normal(50, 10)), float(rng.normal(40, 1)), float(rng.normal(-100, 1)),
                     float(rng.normal(40, 1)), float(rng.normal(-100, 1)), float(rng.integers(1000, 5000))))
    for j in range(planted):
        rows.append((f"x{j}", 1, 90000.0 + j, 10.0, 10.0, -60.0, 120.0, 9_000_000.0))
    return spark.createDataFrame(rows, "trans_num string, is_fraud int, amt double, lat double, long double, "
                                       "merch_lat double, merch_long double, city_pop double")


def test_isolation_forest_invariants(spark, work_dir):
    rows = _anomaly_rows(spark)
    model = iforest.fit_isolation_forest(rows, Settings())
    scored = iforest.score_anomalies(rows, model).persist()
    lowest = [r.trans_num for r in scored.orderBy("anomaly_score", "trans_num").limit(4).collect()]
    assert sorted(lowest) == ["x0", "x1", "x2", "x3"]
    share = scored.agg(F.avg("anomaly")).first()[0]
    assert 0.04 <= share <= 0.06
    # Scores do not depend on how the rows are partitioned.
    again = iforest.score_anomalies(rows.repartition(7), iforest.fit_isolation_forest(rows.repartition(3), Settings()))
    a = {r.trans_num: r.anomaly_score for r in scored.collect()}
    b = {r.trans_num: r.anomaly_score for r in again.collect()}
    assert a == b
    # A saved model scores exactly like the fitted one.
    path = f"{work_dir}/iforest-model"
    iforest.save_model(spark, model, path)
    loaded = iforest.score_anomalies(rows, iforest.load_model(spark, path))
    assert {r.trans_num: r.anomaly_score for r in loaded.collect()} == a


def test_scored_training_rows_are_stored_without_features(spark):
    _, scored = iforest.fit_and_score(_anomaly_rows(spark, 60, 0))
    assert scored.columns == ["trans_num", "is_fraud", "anomaly_score", "anomaly"]
    assert scored.count() == 60


def test_details_of_ranked_rows_come_once(spark):
    from helpers import tx_rows

    tx = tx_rows(spark, [{"trans_num": f"t{i}", "amt": float(i), "merchant": f"m{i}"} for i in range(9)])
    top = spark.createDataFrame([(1, "t7"), (2, "t3"), (3, "gone")], "rank int, trans_num string")
    found = with_details(top, tx.unionByName(tx)).orderBy("rank").collect()
    assert [(r.rank, r.trans_num, r.amt, r.merchant) for r in found] == [(1, "t7", 7.0, "m7"), (2, "t3", 3.0, "m3")]


def test_planted_rows_score_lowest_for_any_seed():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(600, 6)), np.tile([3.0, -2.0, 1.0, -4.0, 5.0, 9.0], (4, 1)) * 4])
    x = (x - x.mean(0)) / x.std(0)
    x = x @ np.linalg.eigh(np.cov(x.T))[1]  # the planted rows now stand out on one component
    for seed in range(20):
        trees = []
        for tree in range(100):
            pick = np.random.RandomState(1000 * seed + tree)
            trees.append(iforest._grow_tree(x[pick.permutation(len(x))[:256]], pick, 8))
        assert sorted(np.argsort(iforest.Forest(trees).path_lengths(x))[:4]) == [600, 601, 602, 603], seed


def test_batches_walk_trees_like_single_rows():
    rng = np.random.RandomState(0)
    x = rng.normal(size=(300, 3))
    trees = [iforest._grow_tree(x[rng.choice(300, n)], rng, 8) for n in (1, 2, 100, 256)]

    def walk(tree, row):
        at = 0
        while tree["feature"][at] >= 0:
            at = tree["left" if row[tree["feature"][at]] < tree["threshold"][at] else "right"][at]
        return tree["value"][at]

    expected = [np.mean([walk(t, row) for t in trees]) for row in x]
    assert np.allclose(iforest.Forest(trees).path_lengths(x, rows=70), expected)


def test_contamination_for_small_inputs():
    assert [iforest.contamination_for(n) for n in (20, 40, 50)] == [0.05, 0.025, 0.05]
    assert iforest.contamination_for(1) == 0.5
