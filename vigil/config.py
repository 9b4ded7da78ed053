"""Settings shared by the rules, models and risk blend."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Thresholds and model parameters.

    The defaults are the values the fraud rules and models are tuned for.
    """

    # Rules: far from home (km), high amount, recent-account age (days) and
    # the number of transactions in 24 hours above which velocity fires.
    far_from_home_km: float = 500.0
    high_amount: float = 1000.0
    recent_account_days: int = 30
    velocity_limit: int = 5
    velocity_span_seconds: int = 86_400

    # Anomaly model.
    anomaly_features: tuple[str, ...] = ("amt", "lat", "long", "merch_lat", "merch_long", "city_pop")
    pca_components: int = 10
    contamination: float = 0.05
    forest_trees: int = 100
    forest_max_samples: int = 256
    seed: int = 42

    # Classifier.
    rf_trees: int = 100
    rf_max_depth: int = 10
    rf_threshold: float = 0.5

    # Risk blend: weights of rules, anomaly and classifier, level cut-offs.
    rule_weight: float = 0.3
    anomaly_weight: float = 0.3
    classifier_weight: float = 0.4
    anomaly_scale: float = 0.1
    medium_risk: float = 0.4
    high_risk: float = 0.7

    # Merchant screening.
    fuzzy_cutoff: float = 85.0
    suggestions: int = 3

    # Width of the time buckets that split one account's history so that a
    # busy account never lands in a single window task.
    bucket_seconds: int = 3_600


DEFAULT = Settings()
