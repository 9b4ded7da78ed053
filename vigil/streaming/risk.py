"""Risk scoring of streamed transactions with saved models (no refitting while streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.operators import anomaly as iforest
from vigil.operators import classifier as rf
from vigil.operators import risk


def risk_scorer(anomaly_model: iforest.AnomalyModel, fraud_model: rf.FraudModel, current: DataFrame, cfg: Settings = DEFAULT):
    """A function from re-evaluated flag rows to risk rows, using only the saved models."""

    def score(changed: DataFrame) -> DataFrame:
        base = changed.drop("rule_flags", "violations", "rule_triggered", "t", "_s", "age_days", "home_known",
                            "distance_km", "trans_24h", "home_lat", "home_long", "created_at", "creation_valid",
                            "account_found")
        anomaly = iforest.score_anomalies(iforest.anomaly_inputs(base, cfg), anomaly_model)
        probs = rf.score_unlabelled(base, current, fraud_model, cfg)
        merged = changed.select("trans_num", "trans_date_trans_time", "amt", "merchant", "category", "is_fraud",
                                "rule_flags", "rule_triggered")
        merged = risk.merge_signals(merged, anomaly, probs)
        return risk.blend(merged, cfg).select(
            "trans_num", "rule_triggered", "anomaly_score", "fraud_probability", "risk_score", "risk_level"
        )

    return score


def batch_risk(tx: DataFrame, current: DataFrame, anomaly_model, fraud_model, cfg: Settings = DEFAULT) -> DataFrame:
    """The same scoring over a whole table at once, for comparison with the stream."""
    from vigil.operators.rules import flag_detail

    return risk_scorer(anomaly_model, fraud_model, current, cfg)(flag_detail(tx, current, cfg))
