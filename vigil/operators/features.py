"""Feature engineering for the anomaly model and the fraud classifier.

All features are column expressions over one pass of the data.  Fitted
state (medians, means, deviations, the category vocabulary) comes from one
aggregate each and is small: one value per feature column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vigil.config import DEFAULT, Settings
from vigil.functions.geo import with_geodesic_km
from vigil.functions.stats import exact_quantiles
from vigil.functions.times import event_time
from vigil.operators.prepare import attach_accounts, deduplicate_transactions
from vigil.session import cut_lineage

CLASSIFIER_NUMERIC = ["amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long"]
#: Derived features that can be null.
IMPUTED = ["distance_km", "hour", "day_of_week", "log_amount"]
#: Numeric columns that never are features.
NOT_FEATURES = ("is_fraud", "unix_time")


def distance_features(df: DataFrame) -> DataFrame:
    """``distance_km`` from the merchant to ``home_lat/home_long`` and three distance bins."""
    d = F.col("distance_km")
    return (
        with_geodesic_km(df, "distance_km", "merch_lat", "merch_long", "home_lat", "home_long")
        .withColumn("dist_bin_close", F.coalesce((d < 10).cast("int"), F.lit(0)))
        .withColumn("dist_bin_medium", F.coalesce(((d >= 10) & (d < 100)).cast("int"), F.lit(0)))
        .withColumn("dist_bin_far", F.coalesce((d >= 100).cast("int"), F.lit(0)))
    )


def time_features(df: DataFrame, text: str = "trans_date_trans_time") -> DataFrame:
    """Hour, Monday-0 weekday, weekend and night indicators; null time gives 0 indicators."""
    t = event_time(text)
    hour, dow = F.hour(t), F.weekday(t)
    return (
        df.withColumn("hour", hour)
        .withColumn("day_of_week", dow)
        .withColumn("is_weekend", F.coalesce((dow >= 5).cast("int"), F.lit(0)))
        .withColumn("is_night", F.coalesce(((hour < 6) | (hour >= 22)).cast("int"), F.lit(0)))
    )


def amount_features(df: DataFrame) -> DataFrame:
    """Log amount, amount-size bins and the suspicious-merchant indicator."""
    a = F.col("amt")
    return (
        df.withColumn("log_amount", F.when(a > -1, F.log1p(a)))
        .withColumn("amount_bin_small", F.coalesce((a < 10).cast("int"), F.lit(0)))
        .withColumn("amount_bin_medium", F.coalesce(((a >= 10) & (a < 100)).cast("int"), F.lit(0)))
        .withColumn("amount_bin_large", F.coalesce(((a >= 100) & (a < 1000)).cast("int"), F.lit(0)))
        .withColumn("amount_bin_xlarge", F.coalesce((a >= 1000).cast("int"), F.lit(0)))
        .withColumn("suspicious_merchant", F.coalesce(F.lower("merchant").contains("fraud").cast("int"), F.lit(0)))
    )


def category_vocabulary(df: DataFrame, column: str = "category") -> list[str]:
    """Distinct non-null categories in code-point order (the one-hot layout).

    The vocabulary is fitted state and is gathered once.
    """
    return [r[0] for r in df.filter(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]


def one_hot(df: DataFrame, vocabulary: list[str], column: str = "category", name: str = "category_onehot") -> DataFrame:
    """Indicator array over ``vocabulary``; unseen or null values give all zeros."""
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    c = F.col(column)
    return df.withColumn(name, F.transform(vocab, lambda v: F.coalesce((v == c).cast("int"), F.lit(0))))


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (mean of the middle two for even counts).

    Computed by distributed selection, so no task holds a column's values.
    """
    return exact_quantiles(df, columns, 0.5)


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    for c, m in medians.items():
        df = df.withColumn(c, F.col(c).cast("double") if m is None else F.coalesce(F.col(c).cast("double"), F.lit(float(m))))
    return df


def numeric_columns(df: DataFrame, drop: tuple[str, ...] = NOT_FEATURES) -> list[str]:
    """The numeric columns of ``df`` less a drop list, in the order of their names."""
    return sorted(f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in drop)


def classifier_features(tx: DataFrame, current: DataFrame, numeric: list[str] = CLASSIFIER_NUMERIC) -> DataFrame:
    """Un-imputed classifier features per distinct transaction (bins before imputation), with the columns ``numeric`` as they are."""
    wanted = ["account_id", "trans_date_trans_time", "merchant", "category", "is_fraud", "amt", "merch_lat", "merch_long", *numeric]
    base = attach_accounts(deduplicate_transactions(tx, wanted), current)
    return amount_features(time_features(distance_features(base)))


def feature_columns(numeric: list[str]) -> list[str]:
    """The columns of a feature row: its key, derived features and the numeric columns."""
    return [
        "trans_num", "distance_km", "dist_bin_close", "dist_bin_medium", "dist_bin_far", "hour", "day_of_week",
        "is_weekend", "is_night", "log_amount", "amount_bin_small", "amount_bin_medium", "amount_bin_large",
        "amount_bin_xlarge", "suspicious_merchant", "category_onehot", *numeric,
    ]


FEATURE_COLUMNS = feature_columns(CLASSIFIER_NUMERIC)


def engineer_features(
    tx: DataFrame, current: DataFrame, vocabulary: list[str] | None = None, medians: dict | None = None
) -> tuple[DataFrame, list[str], dict]:
    """Full classifier feature rows, median-imputed.

    Returns ``(features, vocabulary, medians)``; pass saved ``vocabulary`` and
    ``medians`` to rebuild the exact layout used at training time.
    """
    raw = classifier_features(tx, current)
    if vocabulary is None or medians is None:
        raw = cut_lineage(raw)
        vocabulary = category_vocabulary(raw) if vocabulary is None else vocabulary
        medians = exact_medians(raw, IMPUTED + CLASSIFIER_NUMERIC) if medians is None else medians
    return feature_rows(raw, vocabulary, medians), vocabulary, medians


def feature_rows(raw: DataFrame, vocabulary: list[str], medians: dict, numeric: list[str] = CLASSIFIER_NUMERIC) -> DataFrame:
    """Rows of :func:`classifier_features` imputed and laid out for the classifier."""
    feats = one_hot(impute(raw, medians), vocabulary)
    return feats.select(*feature_columns(numeric), *[c for c in ("is_fraud",) if c in feats.columns])


def anomaly_features(df: DataFrame, cfg: Settings = DEFAULT) -> list[str]:
    """The configured feature columns present in ``df``; none at all is an error."""
    found = [c for c in cfg.anomaly_features if c in df.columns]
    if not found:
        raise ValueError(f"none of the feature columns is present: {', '.join(cfg.anomaly_features)}")
    return found


def anomaly_inputs(tx: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The anomaly features that ``tx`` has, as doubles, merchant coordinates out of range set to null."""
    features = anomaly_features(tx, cfg)
    base = deduplicate_transactions(tx, ["is_fraud", *features])
    out = base.select("trans_num", *[c for c in ("is_fraud",) if c in base.columns], *features)
    for c in features:
        v = F.col(c).cast("double")
        if c == "merch_lat":
            v = F.when(F.abs(v) <= 90, v)
        elif c == "merch_long":
            v = F.when(F.abs(v) <= 180, v)
        out = out.withColumn(c, v)
    return out


def impute_feature_medians(tx: DataFrame, cfg: Settings = DEFAULT) -> tuple[DataFrame, dict]:
    """Missing anomaly features replaced by the column's exact median; an empty column is an error."""
    raw = anomaly_inputs(tx, cfg)
    medians = exact_medians(raw, anomaly_features(raw, cfg))
    empty = [c for c, m in medians.items() if m is None]
    if empty:
        raise ValueError(f"feature columns without any value: {', '.join(empty)}")
    return impute(raw, medians), medians


def fit_standardizer(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column, from one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def standardize(df: DataFrame, params: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """z-scores with the population deviation; a constant column gives 0."""
    for c, (mean, std) in params.items():
        z = F.lit(0.0) if not std else (F.col(c) - F.lit(mean)) / F.lit(std)
        df = df.withColumn(prefix + c, z)
    return df
