import math

from pyspark.sql import functions as F

from vigil.functions.geo import with_geodesic_km
from vigil.functions.similarity import Matcher, normalise, rank_candidates, weighted_ratio
from vigil.functions.times import event_time, iso_time, iso_time_valid


def test_event_time_is_strict(spark):
    texts = ["2024-02-29 23:59:59", "2024-02-30 10:00:00", "2024-1-5 10:00:00", " 2024-01-05 10:00:00",
             "N/A", "", None, "2024-01-05 24:00:00", "05/01/2024 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(event_time("s")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def test_iso_time_fraction_and_validity(spark):
    texts = ["2024-01-05T10:00:00.123456", "2024-01-05 10:00:00", "2024-01-05T10:00:00.1234567", "", None, "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(iso_time("s").alias("t"), iso_time_valid("s").alias("v")).collect()
    assert rows[0].t.microsecond == 123456 and rows[1].t is not None and rows[2].t is None
    assert [r.v for r in rows] == [True, True, False, None, None, False]


def test_geodesic_known_distances(spark):
    pts = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 4.49), (0.0, 0.0, 0.0, 4.495), (10.0, 10.0, 10.0, 10.0),
           (91.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.km for r in with_geodesic_km(df, "km", "a", "b", "c", "d").collect()]
    assert math.isclose(got[0], 111.3195, abs_tol=1e-3)
    assert got[1] < 500 < got[2]
    assert math.isclose(got[2], 500.38, abs_tol=0.01)
    assert got[3] == 0.0 and got[4] is None and got[5] is None


def test_similarity_examples():
    assert round(weighted_ratio(normalise("Amazn"), normalise("Amazon"))) == 91
    # A name contained in a much longer one scores 0.9 of a perfect window match.
    assert math.isclose(weighted_ratio(normalise("Amazon"), normalise("Amazon Web Services Holdings")), 90.0)
    assert weighted_ratio("", "amazon") == 0.0


def test_matcher_agrees_with_brute_force():
    allow = ["Amazon", "Apple Store", "Best Buy", "Target", "Walmart Supercenter", "Home Depot", "Café Rouge"]
    names = ["amazn", "appel", "zzqx", "walmart", "the home depot store on main street", "", "cafe", "Best-Buy!!"]
    m = Matcher(allow)
    cands = [(a, normalise(a)) for a in allow]
    for n in names:
        fast, slow = m.top(n, 3), rank_candidates(n, cands, 3)
        assert [x[0] for x in fast] == [x[0] for x in slow]
        assert all(math.isclose(a[1], b[1]) for a, b in zip(fast, slow))
