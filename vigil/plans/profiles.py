"""Distribution tables behind the fraud dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import stats
from vigil.functions.times import event_time
from vigil.operators.features import distance_features
from vigil.operators.prepare import attach_accounts, deduplicate_transactions
from vigil.operators.rules import extract_violations
from vigil.plans.common import inputs, transactions
from vigil.plans.screening import flagged_detail

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _distinct(spark: SparkSession, tables_dir: str, columns: list[str] = ("amt", "category")) -> DataFrame:
    return deduplicate_transactions(transactions(spark, tables_dir), list(columns))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct(spark, tables_dir, ["trans_date_trans_time", "amt"]).withColumn("t", event_time("trans_date_trans_time")).filter(F.col("t").isNotNull())


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.histogram(_distinct(spark, tables_dir), "amt", 30)


def log_amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    positive = _distinct(spark, tables_dir).filter(F.col("amt") > 0).select(F.log1p("amt").alias("log_amount"))
    return stats.histogram(positive, "log_amount", 30)


def amount_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.density_curve(_distinct(spark, tables_dir), "amt", 200)


def amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_stats(_distinct(spark, tables_dir), "amt")


def amount_box_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_stats(extract_violations(flagged_detail(spark, tables_dir), ["amt"]), "amt", by="rule")


def transactions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _timed(spark, tables_dir).groupBy(F.hour("t").alias("hour")).agg(F.count(F.lit(1)).alias("transactions"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select("hour", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))


def transactions_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _timed(spark, tables_dir).groupBy(F.weekday("t").alias("day_of_week")).agg(F.count(F.lit(1)).alias("transactions"))
    days = spark.createDataFrame(list(enumerate(DAY_NAMES)), "day_of_week int, day_name string")
    return days.join(counts, "day_of_week", "left").select(
        "day_of_week", "day_name", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")
    )


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _timed(spark, tables_dir).groupBy(F.to_date("t").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amt").alias("total_amt")
    )


def hourly_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = flagged_detail(spark, tables_dir).filter(F.col("t").isNotNull())
    per = timed.groupBy(F.hour("t").alias("hour")).agg(
        F.sum(F.coalesce("rule_triggered", F.lit(0))).cast("bigint").alias("triggered"), F.count(F.lit(1)).alias("transactions")
    )
    return per.withColumn("flag_rate_pct", 100.0 * F.col("triggered") / F.col("transactions"))


def _distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    cols = ["account_id", "amt", "merch_lat", "merch_long"]
    return distance_features(attach_accounts(deduplicate_transactions(tx, cols), current))


def distance_histogram_by_rule_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = flagged_detail(spark, tables_dir)
    return stats.grouped_histogram(detail, "rule_triggered", "distance_km", 20)


def amount_distance_joint_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = stats.joint_histogram(_distances(spark, tables_dir), "amt", "distance_km", 20)
    return cells.select(
        F.col("x_bin").alias("amt_bin"), F.col("y_bin").alias("dist_bin"),
        F.col("x_lower").alias("amt_lower"), F.col("y_lower").alias("dist_lower"), "count",
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per category from a mergeable sketch (rank error 1/accuracy)."""
    pcts = [1, 5, 25, 50, 75, 95, 99]
    per = (
        _distinct(spark, tables_dir)
        .filter(F.col("amt").isNotNull())
        .groupBy("category")
        .agg(F.percentile_approx("amt", [p / 100 for p in pcts], accuracy).alias("_q"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in pcts]).alias("pct"), F.col("_q").alias("amt_estimate"))
    return per.select("category", F.explode(pairs).alias("e")).select(
        "category", F.col("e.pct").cast("int").alias("pct"), F.col("e.amt_estimate").alias("amt_estimate")
    )


def approx_distinct_merchants(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchant texts per category and day."""
    timed = transactions(spark, tables_dir).withColumn("t", event_time("trans_date_trans_time"))
    return (
        timed.filter(F.col("t").isNotNull() & F.col("merchant").isNotNull())
        .groupBy("category", F.to_date("t").alias("event_date"))
        .agg(F.approx_count_distinct("merchant", rsd).alias("merchants_estimate"))
    )


# The same results stated as DuckDB SQL, for the tests.
_TIMED_SQL = """
WITH timed AS (
  SELECT trans_num, amt,
         CASE WHEN regexp_full_match(trans_date_trans_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM (SELECT DISTINCT * FROM card_txns)
)
"""

TRANSACTIONS_BY_HOUR_SQL = _TIMED_SQL + """
SELECT h.hour, count(t.t) AS transactions
FROM range(24) AS h(hour) LEFT JOIN timed t ON hour(t.t) = h.hour
GROUP BY h.hour
"""

TRANSACTIONS_BY_WEEKDAY_SQL = _TIMED_SQL + """
SELECT d.day_of_week, d.day_name, count(t.t) AS transactions
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'),
             (6, 'Sunday')) AS d(day_of_week, day_name)
LEFT JOIN timed t ON isodow(t.t) - 1 = d.day_of_week
GROUP BY d.day_of_week, d.day_name
"""

DAILY_VOLUME_SQL = _TIMED_SQL + """
SELECT CAST(t AS DATE) AS event_date, count(*) AS transactions, sum(amt) AS total_amt
FROM timed WHERE t IS NOT NULL GROUP BY 1
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
),
b AS (SELECT least(greatest(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS INT), 0), {bins - 1}) AS bin FROM v, r)
SELECT g.bin, lo + g.bin * ((hi - lo) / {bins}) AS lower, lo + (g.bin + 1) * ((hi - lo) / {bins}) AS upper,
       count(b.bin) AS count
FROM range({bins}) AS g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql("SELECT amt AS x FROM (SELECT DISTINCT * FROM card_txns) WHERE amt IS NOT NULL", 30)

LOG_AMOUNT_HISTOGRAM_SQL = _histogram_sql("SELECT ln(1 + amt) AS x FROM (SELECT DISTINCT * FROM card_txns) WHERE amt > 0", 30)

AMOUNT_BOX_STATS_SQL = """
WITH v AS (SELECT amt AS x FROM (SELECT DISTINCT * FROM card_txns) WHERE amt IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
w AS (
  SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM v, q
)
SELECT n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE x < whisker_low OR x > whisker_high) AS outliers
FROM q, w
"""
