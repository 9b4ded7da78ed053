"""Files written and read back, and tables that are only half written."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.functions.stats import exact_quantiles
from vigil.functions.times import event_time
from vigil.operators.prepare import current_accounts


def test_time_with_a_line_end_is_invalid(spark):
    row = spark.range(1).select(event_time(F.lit("2024-01-01 00:00:00\n")).alias("x"), event_time(F.lit("2024-01-01 00:00:00")).alias("y")).first()
    assert row.x is None and row.y is not None


def test_quantiles_of_skewed_values_are_exact(spark):
    values = [1.0] * 60_000 + [float(i) for i in range(40_001)]
    df = spark.createDataFrame([(v, None) for v in values], "v double, none double").repartition(7)
    ranked = sorted(values)
    for q in (0.0, 0.05, 0.5, 0.75, 0.999, 1.0):
        at = (len(ranked) - 1) * q
        expected = ranked[int(at)] + (ranked[min(int(at) + 1, len(ranked) - 1)] - ranked[int(at)]) * (at - int(at))
        found = exact_quantiles(df, ["v", "none"], q)
        assert abs(found["v"] - expected) < 1e-9 and found["none"] is None
