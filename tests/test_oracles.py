"""Jobs compared with SQL statements of their results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from vigil.plans import featuring, merchant_checks, profiles, screening

TABLES = ["card_txns", "accounts", "txn_csv_lines", "allowlist", "merchant_checks"]

CASES = [
    ("time_features", featuring.time_features, featuring.TIME_FEATURES_SQL),
    ("amount_features", featuring.amount_features, featuring.AMOUNT_FEATURES_SQL),
    ("coerce_transaction_types", featuring.coerce_transaction_types, featuring.COERCE_TRANSACTION_TYPES_SQL),
    ("conform_transactions", featuring.conform_transactions, featuring.CONFORM_TRANSACTIONS_SQL),
    ("deduplicate_transactions", featuring.deduplicate_transactions_job, featuring.DEDUPLICATE_TRANSACTIONS_SQL),
    ("transactions_by_hour", profiles.transactions_by_hour, profiles.TRANSACTIONS_BY_HOUR_SQL),
    ("transactions_by_weekday", profiles.transactions_by_weekday, profiles.TRANSACTIONS_BY_WEEKDAY_SQL),
    ("daily_volume", profiles.daily_volume, profiles.DAILY_VOLUME_SQL),
    ("unique_merchants", screening.unique_merchants, screening.UNIQUE_MERCHANTS_SQL),
    ("transaction_gaps", screening.transaction_gaps, screening.TRANSACTION_GAPS_SQL),
    ("account_sessions", screening.account_sessions, screening.ACCOUNT_SESSIONS_SQL),
    ("late_arrival_profile", screening.late_arrival_profile, screening.LATE_ARRIVAL_PROFILE_SQL),
    ("attach_accounts", screening.attach_accounts_job, screening.ATTACH_ACCOUNTS_SQL),
    ("rule_velocity", screening.rule_velocity, screening.RULE_VELOCITY_SQL),
    ("data_quality_notes", screening.data_quality_notes, screening.DATA_QUALITY_NOTES_SQL),
    ("compromise_points", screening.find_compromise_points, screening.COMPROMISE_POINTS_SQL),
    ("current_accounts", screening.current_accounts_job, screening.CURRENT_ACCOUNTS_SQL),
    ("amount_histogram", profiles.amount_histogram, profiles.AMOUNT_HISTOGRAM_SQL),
    ("log_amount_histogram", profiles.log_amount_histogram, profiles.LOG_AMOUNT_HISTOGRAM_SQL),
    ("amount_box_stats", profiles.amount_box_stats, profiles.AMOUNT_BOX_STATS_SQL),
    ("clean_allowlist", merchant_checks.clean_allowlist, merchant_checks.CLEAN_ALLOWLIST_SQL),
    ("merchant_prefix_check", merchant_checks.merchant_prefix_check, merchant_checks.MERCHANT_PREFIX_CHECK_SQL),
    ("merchant_exact_match", merchant_checks.merchant_exact_match, merchant_checks.MERCHANT_EXACT_MATCH_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables_dir, name, job, sql):
    df = job(spark, tables_dir)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert sorted((tuple(map(_norm, r)) for r in got), key=_key) == sorted((tuple(map(_norm, r)) for r in expected), key=_key)
