"""Evaluating detectors against fraud labels: confusion counts, metrics, PR curves, AUPRC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.stats import descending_running_totals
from vigil.session import cut_lineage

SIGNAL_COLUMNS = ["trans_num", "is_fraud", "rule_triggered", "anomaly", "anomaly_score", "predicted_fraud", "fraud_probability"]


def evaluation_frame(flags: DataFrame, anomaly: DataFrame, classifier: DataFrame) -> DataFrame:
    """Inner join of the three outputs: only transactions present in all of them."""
    return (
        flags.select("trans_num", "is_fraud", "rule_triggered")
        .join(anomaly.select("trans_num", "anomaly", "anomaly_score"), "trans_num")
        .join(classifier.select("trans_num", "predicted_fraud", "fraud_probability"), "trans_num")
        .select(*SIGNAL_COLUMNS)
    )


def detector_rows(frame: DataFrame, with_risk: bool = False) -> DataFrame:
    """Long form ``detector, label, pred, score`` over labelled rows (score null for rules)."""
    entries = [
        F.struct(F.lit("rules").alias("detector"), F.col("rule_triggered").alias("pred"), F.lit(None).cast("double").alias("score")),
        F.struct(F.lit("pca_isolation_forest").alias("detector"), F.col("anomaly").alias("pred"), (-F.col("anomaly_score")).alias("score")),
        F.struct(F.lit("random_forest").alias("detector"), F.col("predicted_fraud").alias("pred"), F.col("fraud_probability").alias("score")),
    ]
    if with_risk:
        entries.append(
            F.struct(F.lit("integrated_score").alias("detector"), (F.col("risk_level") == "High").cast("int").alias("pred"),
                     F.col("risk_score").alias("score"))
        )
    return frame.filter(F.col("is_fraud").isNotNull()).select(
        F.col("is_fraud").alias("label"), F.explode(F.array(*entries)).alias("d")
    ).select(F.col("d.detector").alias("detector"), "label", F.col("d.pred").alias("pred"), F.col("d.score").alias("score"))


def score_counts(rows: DataFrame) -> DataFrame:
    """How many rows (``n``) share a detector, label, prediction and score; stored, as every metric follows from it."""
    if "n" in rows.columns:
        return rows
    return cut_lineage(rows.groupBy("detector", "label", "pred", "score").agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """Counts by label and prediction, of rows or of :func:`score_counts`."""
    n = F.col("n") if "n" in rows.columns else F.lit(1)

    def cell(label: int, pred: int):
        here = (F.col("label") == label) & (F.col("pred") == pred)
        return F.coalesce(F.sum(F.when(here, n)), F.lit(0)).cast("bigint")

    return rows.groupBy("detector").agg(
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp")
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    out = (
        confusion.withColumn("accuracy", _ratio(tp + tn, tn + fp + fn + tp))
        .withColumn("precision", _ratio(tp, tp + fp))
        .withColumn("recall", _ratio(tp, tp + fn))
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1_score", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))


def pr_points(rows: DataFrame) -> DataFrame:
    """One row per (detector, distinct score) with cumulative counts at or above it.

    Adds precision and recall, and the previous point's values, so the curve
    area needs no ordered pass.  Detectors without a positive label are dropped.
    """
    scored = score_counts(rows).filter(F.col("score").isNotNull())
    per = scored.groupBy("detector", "score").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(F.lit(0))).alias("pos"), F.sum("n").alias("tot")
    ).withColumn("one", F.lit(1))
    cum = descending_running_totals(per, "detector", "score", ["pos", "tot", "one"])
    totals = cum.groupBy("detector").agg(F.sum("pos").alias("_P")).filter(F.col("_P") > 0)
    cum = cum.join(F.broadcast(totals), "detector")  # a row per detector
    prev_pos, prev_tot = F.col("cum_pos") - F.col("pos"), F.col("cum_tot") - F.col("tot")
    return cum.select(
        "detector",
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / F.col("cum_tot")).alias("precision"),
        (F.col("cum_pos") / F.col("_P")).alias("recall"),
        F.when(prev_tot > 0, prev_pos / prev_tot).otherwise(F.lit(1.0)).alias("_prev_precision"),
        (prev_pos / F.col("_P")).alias("_prev_recall"),
        F.col("cum_one").cast("bigint").alias("point"),
    )


def pr_curve(rows: DataFrame) -> DataFrame:
    """Curve points numbered from 0 (threshold null, precision 1, recall 0), then by descending threshold.

    A point's number is the count of distinct scores at or above it, a running
    total like the others, so no single task ranks a whole detector.
    """
    pts = pr_points(rows)
    firsts = pts.select("detector").distinct().select(
        "detector", F.lit(0).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return firsts.unionByName(pts.select("detector", "point", "threshold", "precision", "recall"))


def auprc(rows: DataFrame) -> DataFrame:
    """Trapezoid area under each detector's PR curve; null when it has no positive label."""
    rows = score_counts(rows)
    pts = pr_points(rows)
    area = (F.col("recall") - F.col("_prev_recall")) * (F.col("precision") + F.col("_prev_precision")) / 2
    curves = pts.groupBy("detector").agg(F.sum(area).alias("auprc"))
    detectors = rows.select("detector").distinct()
    return detectors.join(curves, "detector", "left")


def evaluate_detectors(rows: DataFrame) -> DataFrame:
    """Confusion counts, metrics and AUPRC per detector (AUPRC null for the unscored rules)."""
    rows = score_counts(rows)
    metrics = classification_metrics(confusion_matrix(rows))
    return metrics.join(auprc(rows), "detector", "left").select(
        "detector", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1_score", "auprc"
    )


def metric_comparison(evaluation: DataFrame) -> DataFrame:
    """Long table (detector, metric, value) with nulls shown as 0."""
    long = evaluation.select(
        "detector",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0.0)).alias("value"))
                      for m in ("precision", "recall", "f1_score", "auprc")])
        ).alias("m"),
    )
    return long.select("detector", F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))


def model_agreement(anomaly: DataFrame, classifier: DataFrame) -> DataFrame:
    """Cross-count of the two models' predictions, all four combinations present."""
    both = anomaly.select("trans_num", "anomaly").join(classifier.select("trans_num", "predicted_fraud"), "trans_num")
    counts = both.groupBy("anomaly", "predicted_fraud").agg(F.count(F.lit(1)).alias("transactions"))
    spark = anomaly.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "anomaly int, predicted_fraud int")
    return grid.join(counts, ["anomaly", "predicted_fraud"], "left").select(
        "anomaly", "predicted_fraud", F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        (F.col("anomaly") != F.col("predicted_fraud")).alias("models_disagree"),
    )
