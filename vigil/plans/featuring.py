"""Feature jobs for the anomaly model and the fraud classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT
from vigil.operators import features as feat
from vigil.operators.anomaly import covariance_spectrum
from vigil.operators.prepare import attach_accounts, coerce_types, conform, deduplicate_transactions, sample_rows
from vigil.plans.common import inputs, transactions


def distance_from_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    base = attach_accounts(deduplicate_transactions(tx, ["account_id", "merch_lat", "merch_long"]), current)
    return feat.distance_features(base).select("trans_num", "distance_km", "dist_bin_close", "dist_bin_medium", "dist_bin_far")


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = deduplicate_transactions(transactions(spark, tables_dir), ["trans_date_trans_time"])
    return feat.time_features(base).select("trans_num", "hour", "day_of_week", "is_weekend", "is_night")


def amount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = deduplicate_transactions(transactions(spark, tables_dir), ["amt", "merchant"])
    return feat.amount_features(base).select(
        "trans_num", "log_amount", "amount_bin_small", "amount_bin_medium", "amount_bin_large", "amount_bin_xlarge",
        "suspicious_merchant",
    )


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = deduplicate_transactions(transactions(spark, tables_dir), ["category"])
    return feat.one_hot(base, feat.category_vocabulary(base)).select("trans_num", "category_onehot")


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    feats, _, _ = feat.engineer_features(tx, current)
    return feats.drop("is_fraud")


def impute_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled, _ = feat.impute_feature_medians(transactions(spark, tables_dir))
    return filled.select("trans_num", *DEFAULT.anomaly_features)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled, _ = feat.impute_feature_medians(transactions(spark, tables_dir))
    cols = list(DEFAULT.anomaly_features)
    params = feat.fit_standardizer(filled, cols)
    return feat.standardize(filled, params).select("trans_num", *[f"z_{c}" for c in cols])


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalues of the population covariance of the z-scores and each one's share."""
    z = standardize_features(spark, tables_dir)
    cols = [c for c in z.columns if c.startswith("z_")]
    values, _, n = covariance_spectrum(z, cols)
    k = min(DEFAULT.pca_components, len(cols), n)
    total = float(values.sum())
    rows = [(i + 1, float(values[i]), float(values[i] / total) if total > 0 else 0.0) for i in range(k)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double")


def coerce_transaction_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["trans_date_trans_time", "amt", "merch_lat", "merch_long"]
    return coerce_types(deduplicate_transactions(transactions(spark, tables_dir), cols))


def conform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = conform(transactions(spark, tables_dir))
    return tx.select("trans_num", "trans_date_trans_time", "amt", "merchant", "category", "is_fraud")


def deduplicate_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_transactions(transactions(spark, tables_dir))


def sample_transactions(spark: SparkSession, tables_dir: str, n: int = 75, seed: int = 42) -> DataFrame:
    picked = sample_rows(transactions(spark, tables_dir), n, seed)
    return picked.select(
        F.col("draw").cast("bigint"), "trans_num", "account_id", "trans_date_trans_time", "merchant", "category", "amt",
        "merch_lat", "merch_long", "is_fraud",
    )


# The same results stated as DuckDB SQL, for the tests.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(trans_date_trans_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END"
)

TIME_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {EVENT_TIME_SQL} AS t FROM card_txns)
SELECT trans_num, hour(t) AS hour, isodow(t) - 1 AS day_of_week,
       coalesce(CAST(isodow(t) - 1 >= 5 AS INT), 0) AS is_weekend,
       coalesce(CAST(hour(t) < 6 OR hour(t) >= 22 AS INT), 0) AS is_night
FROM t
"""

AMOUNT_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT trans_num, amt, merchant FROM card_txns)
SELECT trans_num, CASE WHEN amt > -1 THEN ln(1 + amt) END AS log_amount,
       coalesce(CAST(amt < 10 AS INT), 0) AS amount_bin_small,
       coalesce(CAST(amt >= 10 AND amt < 100 AS INT), 0) AS amount_bin_medium,
       coalesce(CAST(amt >= 100 AND amt < 1000 AS INT), 0) AS amount_bin_large,
       coalesce(CAST(amt >= 1000 AS INT), 0) AS amount_bin_xlarge,
       coalesce(CAST(contains(lower(merchant), 'fraud') AS INT), 0) AS suspicious_merchant
FROM d
"""

COERCE_TRANSACTION_TYPES_SQL = f"""
WITH d AS (SELECT DISTINCT trans_num, trans_date_trans_time, amt, merch_lat, merch_long FROM card_txns)
SELECT trans_num, {EVENT_TIME_SQL} AS event_time, amt,
       CASE WHEN abs(merch_lat) <= 90 THEN merch_lat END AS merch_lat,
       CASE WHEN abs(merch_long) <= 180 THEN merch_long END AS merch_long,
       ({EVENT_TIME_SQL}) IS NOT NULL AS time_ok
FROM d
"""

CONFORM_TRANSACTIONS_SQL = """
SELECT trans_num, trans_date_trans_time, amt, merchant, category, is_fraud FROM card_txns
"""

DEDUPLICATE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txns"
