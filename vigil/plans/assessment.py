"""Model jobs and the end-to-end assessment: rules, both detectors and the risk blend."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.operators import anomaly as iforest
from vigil.operators import classifier as rf
from vigil.operators import evaluation, flags, risk, rules
from vigil.operators.activity import transaction_gaps, velocity_stats
from vigil.operators.backtest import backtest
from vigil.operators.prepare import current_accounts, deduplicate_transactions
from vigil.plans.common import inputs, transactions
from vigil.session import cut_lineage, run_dir, written
from vigil.sources.files import read_accounts, read_results, read_transactions, table_complete, write_report, write_table

log = logging.getLogger(__name__)

RISK_COLUMNS = [
    "trans_num", "trans_date_trans_time", "amt", "merchant", "category", "is_fraud", "rule_flags", "rule_triggered",
    "anomaly", "anomaly_score", "predicted_fraud", "fraud_probability", "risk_score", "risk_level",
]


def detect_anomalies(spark: SparkSession, tables_dir: str, model_path: str | None = None, force: bool = False) -> DataFrame:
    """Isolation-forest scores for every distinct transaction, as written to the shared folder along with the model.

    With ``model_path`` a saved model is reused (refit when missing,
    unreadable or ``force``) and the fitted one is saved there.
    """
    rows = iforest.anomaly_inputs(transactions(spark, tables_dir))
    if model_path is None:
        model, scored = iforest.fit_and_score(rows)
        iforest.save_model(spark, model, run_dir(spark, "anomaly-model"))
    else:
        scored = iforest.score_anomalies(rows, iforest.fit_or_load(spark, rows, model_path, force))
    return written(scored.select("trans_num", "is_fraud", "anomaly", "anomaly_score"), "anomaly-scores")


def classifier_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None, cfg: Settings = DEFAULT):
    tx, current = inputs(spark, tables_dir)
    model, assembled = rf.train_classifier(tx, current, cfg)
    if model_path:
        rf.save(model, spark, model_path)
    return model, rf.predict(model, assembled, cfg)


def classify_fraud(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Class-balanced random-forest probability and prediction for every distinct transaction.

    The scores and the model are written to the shared folder, or the model to ``model_path``.
    """
    _, scores = classifier_scores(spark, tables_dir, model_path or run_dir(spark, "classifier"))
    return written(scores.select("trans_num", "is_fraud", "fraud_probability", "predicted_fraud"), "fraud-scores")


def classify_feed(feed: DataFrame, current: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Fraud scores of a feed by a classifier that uses every numeric column the feed has; scores and model are written."""
    spark = feed.sparkSession
    model, assembled = rf.train_classifier(feed, current, cfg, all_numeric=True)
    rf.save(model, spark, run_dir(spark, "classifier"))
    return written(rf.predict(model, assembled, cfg).select("trans_num", "fraud_probability", "predicted_fraud"), "fraud-scores")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = classifier_scores(spark, tables_dir)
    return spark.createDataFrame(rf.feature_importances(model, 10), "rank int, feature string, importance double")


def score_unlabelled_transactions(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score with the saved classifier, never retraining, and write the scores; fails when no model is saved."""
    model = rf.load(spark, model_path)
    tx, current = inputs(spark, tables_dir)
    scores = rf.score_unlabelled(tx.drop("is_fraud"), current, model).select("trans_num", "fraud_probability", "predicted_fraud")
    return written(scores, "fraud-scores")


def with_details(top: DataFrame, tx: DataFrame) -> DataFrame:
    """A few ranked rows with the details of their transactions; only these transactions' deliveries are moved."""
    columns = ["trans_num", "trans_date_trans_time", "amt", "merchant", "category"]
    top = cut_lineage(top)
    deliveries = tx.select(*columns).join(F.broadcast(top.select("trans_num")), "trans_num", "left_semi")
    return top.join(deduplicate_transactions(deliveries), "trans_num")


def top_anomalies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    scores = detect_anomalies(spark, tables_dir)
    top = scores.select("trans_num", "anomaly_score").orderBy("anomaly_score", "trans_num").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("anomaly_score", "trans_num")).cast("int"))
    return with_details(ranked, transactions(spark, tables_dir)).select(
        "rank", "trans_num", "trans_date_trans_time", "amt", "merchant", "category", "anomaly_score"
    )


def top_fraud_probabilities(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    scores = classify_fraud(spark, tables_dir)
    order = [F.desc("fraud_probability"), F.asc("trans_num")]
    top = scores.select("trans_num", "is_fraud", "fraud_probability").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return with_details(ranked, transactions(spark, tables_dir)).select(
        "rank", "trans_num", "trans_date_trans_time", "amt", "merchant", "category", "is_fraud", "fraud_probability"
    )


def assess(spark: SparkSession, tables_dir: str, cfg: Settings = DEFAULT, models_dir: str | None = None) -> DataFrame:
    """Rules, anomaly model, classifier and risk blend as one table-to-table job."""
    tx, current = inputs(spark, tables_dir)
    detail = rules.flag_detail(tx, current, cfg, ["merchant", "category", "is_fraud"])
    anomaly_path = f"{models_dir}/anomaly" if models_dir else None
    classifier_path = f"{models_dir}/classifier" if models_dir else None
    rows = iforest.anomaly_inputs(tx, cfg)
    if anomaly_path is None:
        _, anomaly = iforest.fit_and_score(rows, cfg)
    else:
        anomaly = iforest.score_anomalies(rows, iforest.fit_or_load(spark, rows, anomaly_path, force=False, cfg=cfg))
    c_model, assembled = rf.train_classifier(tx, current, cfg)
    if classifier_path:
        rf.save(c_model, spark, classifier_path)
    classifier = rf.predict(c_model, assembled, cfg)
    merged = risk.merge_signals(written(detail.select(*risk.BASE_COLUMNS), "flags"), anomaly, written(classifier.select("trans_num", "fraud_probability", "predicted_fraud"), "fraud-scores"))
    return risk.blend(merged, cfg).select(*RISK_COLUMNS)


def assess_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk table, as written to the shared folder."""
    return written(assess(spark, tables_dir), "risk")


def backtest_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the classifier would have done each month, trained on the months before it."""
    return backtest(*inputs(spark, tables_dir))


def assess_files(
    spark: SparkSession, transactions_csv: str, accounts_json: str, results: dict[str, str], out: str, cfg: Settings = DEFAULT
) -> DataFrame:
    """The risk table from stored files alone; also written to ``out`` as CSV.

    ``results`` names the detectors' outputs, ``anomaly`` and ``classifier``; the
    signals of an absent one count as 0.  Absent transactions or accounts are an error.
    """
    tx, current = read_transactions(spark, transactions_csv), current_accounts(read_accounts(spark, accounts_json))
    detail = rules.flag_detail(tx, current, cfg, ["merchant", "category", "is_fraud"])
    found = read_results(spark, results)
    merged = risk.merge_signals(detail, found.get("anomaly"), found.get("classifier"))
    rows = written(risk.blend(merged, cfg).select(*RISK_COLUMNS), "risk")
    write_table(rows, out, {"risk_score": 4}, "csv")
    return rows


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged by each detector and the classifier's training accuracy."""
    scored = assess(spark, tables_dir)
    per = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("rule_triggered") == 1).alias("rules"),
        F.count_if(F.col("anomaly") == 1).alias("pca_isolation_forest"),
        F.count_if(F.col("predicted_fraud") == 1).alias("random_forest"),
        F.try_divide(
            F.count_if(F.col("is_fraud").isNotNull() & (F.col("predicted_fraud") == F.col("is_fraud"))).cast("double"),
            F.count("is_fraud").cast("double"),
        ).alias("_acc"),
    )
    names = ["rules", "pca_isolation_forest", "random_forest"]
    long = per.select(
        "total", "_acc",
        F.explode(F.array(*[F.struct(F.lit(n).alias("detector"), F.col(n).alias("flagged")) for n in names])).alias("d"),
    )
    return long.select(
        F.col("d.detector").alias("detector"), "total", F.col("d.flagged").alias("flagged"),
        F.when(F.col("total") > 0, 100.0 * F.col("d.flagged") / F.col("total")).otherwise(F.lit(0.0)).alias("flagged_pct"),
        F.when(F.col("d.detector") == "random_forest", F.col("_acc")).alias("training_accuracy"),
    )


def evaluate_assessment(risk_rows: DataFrame, with_risk: bool = True) -> DataFrame:
    """Evaluation table over labelled rows of a risk table; rows missing a signal are dropped."""
    needed = ["rule_triggered", "anomaly", "anomaly_score", "predicted_fraud", "fraud_probability"]
    frame = risk_rows.dropna(subset=needed)
    return evaluation.evaluate_detectors(evaluation.detector_rows(frame, with_risk=with_risk))


def evaluate_detectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_assessment(assess(spark, tables_dir))


def report_sections(detail: DataFrame, tx: DataFrame, detailed: bool = True) -> dict:
    """The flag report as plain dictionaries; every section is a small aggregate."""

    def rows(df: DataFrame) -> list[dict]:
        return [r.asDict(recursive=True) for r in df.collect()]

    violations = rules.extract_violations(detail)
    out = {
        "summary": rows(flags.flag_summary(detail))[0],
        "rule_violations": rows(flags.violation_counts(violations).orderBy("rank")),
        "time_analysis": rows(flags.daily_flag_counts(detail).orderBy("event_date")),
        "amount_analysis": rows(flags.amount_by_flag_status(detail).orderBy("status")),
        "merchant_analysis": {
            "top_flagged": rows(flags.top_flagged_merchants(detail)),
            "unique_merchants": rows(flags.unique_merchants(detail))[0]["unique_merchants"],
        },
    }
    if detailed:
        gaps = transaction_gaps(tx)
        distinct = detail.count()
        out["fraud_label_analysis"] = rows(flags.flags_by_label(detail).orderBy("is_fraud"))
        out["co_occurring_rules"] = rows(flags.rule_cooccurrence(detail).filter(F.col("rank") <= 5).orderBy("rank"))
        out["velocity_analysis"] = rows(velocity_stats(gaps, distinct))[0]
    return out


def analyze_flags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flag report, one row per section with the section as JSON text."""
    import json

    tx, current = inputs(spark, tables_dir)
    detail = cut_lineage(rules.flag_transactions(tx, current))
    sections = report_sections(detail, tx)
    data = [(name, json.dumps(body, default=str, sort_keys=True)) for name, body in sections.items()]
    return spark.createDataFrame(data, "section string, content string")


def run_assessment(spark: SparkSession, tables_dir: str, out_dir: str, cfg: Settings = DEFAULT, force: bool = False) -> dict:
    """The batch pipeline with written, restartable steps.

    Steps: flagged, anomaly, classifier, risk tables, then the evaluation and
    flag reports.  A step whose table is already complete is skipped on
    restart.  A failing rule or integration step stops the later steps; a
    failing model step only warns and its signal counts as 0.
    """
    status: dict[str, str] = {}
    tx, current = inputs(spark, tables_dir)
    paths = {s: f"{out_dir}/{s}" for s in ("flagged", "anomaly", "classifier", "risk")}

    def step(name: str, build, decimals=None) -> bool:
        if not force and table_complete(spark, paths[name]):
            status[name] = "skipped"
            return True
        try:
            write_table(build(), paths[name], decimals)
            status[name] = "done"
            return True
        except Exception as exc:
            status[name] = f"failed: {exc}"
            return False

    if not step("flagged", lambda: rules.flag_detail(tx, current, cfg)):
        return status
    for name, build, dec in (
        ("anomaly", lambda: iforest.score_anomalies(iforest.anomaly_inputs(tx, cfg),
                                                    iforest.fit_or_load(spark, iforest.anomaly_inputs(tx, cfg),
                                                                        f"{out_dir}/models/anomaly", force, cfg)), None),
        ("classifier", lambda: _classifier_table(spark, tx, current, f"{out_dir}/models/classifier", cfg), None),
    ):
        if not step(name, build, dec):
            log.warning("model step %s failed; its signal counts as 0", name)
    read = spark.read.parquet
    anomaly = read(paths["anomaly"]) if table_complete(spark, paths["anomaly"]) else None
    classifier = read(paths["classifier"]) if table_complete(spark, paths["classifier"]) else None
    ok = step(
        "risk",
        lambda: risk.blend(risk.merge_signals(read(paths["flagged"]), anomaly, classifier), cfg).select(*RISK_COLUMNS),
        {"risk_score": 4},
    )
    if not ok:
        return status
    risk_rows = read(paths["risk"])
    write_report(spark, _evaluation_report(evaluate_assessment(risk_rows)), f"{out_dir}/evaluation_report")
    status["evaluation_report"] = "done"
    write_report(spark, report_sections(read(paths["flagged"]), tx), f"{out_dir}/flag_report")
    status["flag_report"] = "done"
    return status


def _classifier_table(spark, tx, current, path, cfg):
    model, assembled = rf.train_classifier(tx, current, cfg)
    rf.save(model, spark, path)
    return rf.predict(model, assembled, cfg).select("trans_num", "is_fraud", "fraud_probability", "predicted_fraud")


def _evaluation_report(table: DataFrame) -> dict:
    """Per detector: confusion matrix and metrics rounded to 4 decimals, no curve points."""
    report = {}
    for r in table.collect():
        report[r["detector"]] = {
            "confusion_matrix": {k: r[k] for k in ("tn", "fp", "fn", "tp")},
            **{k: (None if r[k] is None else round(r[k], 4)) for k in ("accuracy", "precision", "recall", "f1_score", "auprc")},
        }
    return report
