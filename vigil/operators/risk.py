"""Blending the three detectors into one risk score and level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings

BASE_COLUMNS = [
    "trans_num", "trans_date_trans_time", "amt", "merchant", "category", "is_fraud", "rule_flags", "rule_triggered",
]


def merge_signals(flags: DataFrame, anomaly: DataFrame | None, classifier: DataFrame | None) -> DataFrame:
    """One row per rules row with both models' outputs joined on ``trans_num``; missing signals are 0."""
    out = flags.select(*BASE_COLUMNS)
    if anomaly is not None:
        out = out.join(anomaly.select("trans_num", "anomaly", "anomaly_score"), "trans_num", "left")
    else:
        out = out.withColumn("anomaly", F.lit(None).cast("int")).withColumn("anomaly_score", F.lit(None).cast("double"))
    if classifier is not None:
        out = out.join(classifier.select("trans_num", "predicted_fraud", "fraud_probability"), "trans_num", "left")
    else:
        out = out.withColumn("predicted_fraud", F.lit(None).cast("int")).withColumn(
            "fraud_probability", F.lit(None).cast("double")
        )
    return out.fillna({"anomaly": 0, "anomaly_score": 0.0, "predicted_fraud": 0, "fraud_probability": 0.0})


def blend(df: DataFrame, cfg: Settings = DEFAULT, decimals: int = 4) -> DataFrame:
    """``risk_score`` (rounded) and ``risk_level`` (from the unrounded score).

    The terms are added in a fixed order in double precision, then clamped to [0, 1].
    """
    anomaly_part = F.least(F.lit(1.0), F.greatest(F.lit(0.0), -F.col("anomaly_score") / F.lit(cfg.anomaly_scale)))
    raw = (
        F.lit(cfg.rule_weight) * F.col("rule_triggered").cast("double")
        + F.lit(cfg.anomaly_weight) * anomaly_part
        + F.lit(cfg.classifier_weight) * F.col("fraud_probability")
    )
    raw = F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))
    level = F.when(raw >= cfg.high_risk, "High").when(raw >= cfg.medium_risk, "Medium").otherwise("Low")
    return df.withColumn("risk_level", level).withColumn("risk_score", F.round(raw, decimals))


def risk_summary(risk: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of ``risk_score``."""
    r = F.col("risk_score")
    q = F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return risk.agg(
        F.count(r).alias("count"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"), F.min(r).alias("min"),
        q.alias("_q"), F.max(r).alias("max"),
    ).select("count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q75"), "max")


def risk_level_shares(risk: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    per = risk.groupBy("risk_level").agg(F.count(F.lit(1)).alias("transactions"))
    return per.withColumn("percentage", 100.0 * F.col("transactions") / F.sum("transactions").over(Window.partitionBy()))
