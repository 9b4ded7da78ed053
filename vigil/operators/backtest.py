"""Testing the fraud classifier as it would have run: each month is scored by a model of the months before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.functions.times import event_time
from vigil.operators import evaluation
from vigil.operators.classifier import assembled_rows, fit_features, predict
from vigil.operators.features import classifier_features
from vigil.session import cut_lineage

SCHEMA = (
    "month date, train_rows bigint, test_rows bigint, frauds bigint, flagged bigint, precision double, recall double, "
    "f1_score double, auprc double"
)


def backtest(tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per month with labelled transactions, but for the first.

    Medians, scaling and category vocabulary come from the earlier months too, so
    later rows never change a month's result.  ``auprc`` is null without frauds.
    """
    spark = tx.sparkSession
    month = F.to_date(F.date_trunc("month", event_time("trans_date_trans_time")))
    raw = cut_lineage(
        classifier_features(tx, current).withColumn("month", month).filter(F.col("month").isNotNull() & F.col("is_fraud").isNotNull())
    )
    sizes = raw.groupBy("month").count().orderBy("month").collect()  # a row per calendar month
    tested, train_rows, seen = [], [], 0
    for i, (first_day, rows) in enumerate(sizes):
        if i:
            model, _ = fit_features(raw.filter(F.col("month") < F.lit(first_day)), cfg)
            scored = predict(model, assembled_rows(raw.filter(F.col("month") == F.lit(first_day)), model), cfg)
            tested.append(scored.select(
                F.lit(str(first_day)).alias("detector"), F.col("is_fraud").alias("label"),
                F.col("predicted_fraud").alias("pred"), F.col("fraud_probability").alias("score"),
            ))
            train_rows.append((str(first_day), seen))
        seen += rows
    if not tested:
        return spark.createDataFrame([], SCHEMA)
    table = evaluation.evaluate_detectors(reduce(DataFrame.union, tested))
    return table.join(F.broadcast(spark.createDataFrame(train_rows, "detector string, train_rows bigint")), "detector").select(
        F.to_date("detector").alias("month"), "train_rows", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        (F.col("fn") + F.col("tp")).alias("frauds"), (F.col("fp") + F.col("tp")).alias("flagged"),
        "precision", "recall", "f1_score", "auprc",
    )
