import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import accounts, moved_with, tx_rows
from vigil.operators import rules
from vigil.operators.prepare import current_accounts
from vigil.operators.windows import trailing_counts


def _flags(spark, txs, accs):
    return {r.trans_num: r for r in rules.flag_transactions(tx_rows(spark, txs), current_accounts(accounts(spark, accs))).collect()}


def test_creation_amount_and_notes(spark):
    accs = [{"account_id": "A", "account_creation_date": "2024-01-10T12:00:00"},
            {"account_id": "B", "account_creation_date": "not a date", "lat": None}]
    txs = [
        {"trans_date_trans_time": "2024-01-10 12:00:00", "amt": 1000.0},
        {"trans_date_trans_time": "2024-01-10 11:59:59", "amt": 1000.01},
        {"trans_date_trans_time": "2024-03-01 00:00:00", "amt": None},
        {"trans_date_trans_time": "2024-02-30 00:00:00", "account_id": "B"},
        {"trans_date_trans_time": "2024-03-01 00:00:00", "account_id": "missing"},
    ]
    f = _flags(spark, txs, accs)
    assert f["t0000"].rule_flags == "" and f["t0000"].rule_triggered == 0
    assert f["t0001"].rule_flags == (
        "RULE_VIOLATION:TRANSACTION_BEFORE_ACCOUNT_CREATION (2024-01-10 vs 2024-01-10); "
        "RULE_VIOLATION:HIGH_AMOUNT ($1000.01 > $1000)"
    )
    assert f["t0001"].violations == ["TRANSACTION_BEFORE_ACCOUNT_CREATION", "HIGH_AMOUNT"]
    assert f["t0002"].rule_flags == "INFO:Missing_Amount_For_Check" and f["t0002"].rule_triggered == 0
    assert f["t0003"].rule_flags == (
        "INVALID_TIMESTAMP; INVALID_ACCOUNT_DATE_FORMAT; INFO:Missing_Account_Coordinates_For_Location_Check"
    )
    assert f["t0004"].rule_flags == "INFO:Missing_Account_Coordinates_For_Location_Check"


def test_location_rule_and_missing_merchant_point(spark):
    accs = [{"account_id": "A"}]
    txs = [{"trans_date_trans_time": "2024-03-01 00:00:00", "merch_long": 4.49},
           {"trans_date_trans_time": "2024-03-01 00:00:00", "merch_long": 4.495},
           {"trans_date_trans_time": "2024-03-01 00:00:00", "merch_lat": None},
           {"trans_date_trans_time": "2024-03-01 00:00:00", "merch_lat": 91.0}]
    f = _flags(spark, txs, accs)
    assert f["t0000"].rule_triggered == 0
    assert f["t0001"].rule_flags == "RULE_VIOLATION:LOCATION_FAR_FROM_HOME (500km > 500km)"
    assert f["t0002"].rule_flags == "RULE_VIOLATION:LOCATION_FAR_FROM_HOME (infkm > 500km)"
    assert f["t0003"].rule_flags == "RULE_VIOLATION:LOCATION_FAR_FROM_HOME (infkm > 500km)"


def test_velocity_boundaries(spark):
    accs = [{"account_id": "A", "account_creation_date": "2024-01-01T00:00:00"},
            {"account_id": "S", "account_creation_date": "2024-01-01T00:00:00"},
            {"account_id": "O", "account_creation_date": "2024-01-01T00:00:00"}]
    hourly = [{"trans_date_trans_time": f"2024-01-05 {h:02d}:00:00"} for h in range(6)]
    same = [{"account_id": "S", "trans_date_trans_time": "2024-01-05 10:00:00"} for _ in range(6)]
    # A burst at age 30 days 23 hours fires; the same burst at 31 days does not.
    late = [{"account_id": "O", "trans_date_trans_time": f"2024-01-31 23:{m:02d}:00"} for m in range(6)]
    later = [{"account_id": "O", "trans_date_trans_time": f"2024-02-01 01:{m:02d}:00"} for m in range(6)]
    f = _flags(spark, hourly + same + late + later, accs)
    fired = {k for k, r in f.items() if "HIGH_VELOCITY_RECENT_ACCOUNT" in r.violations}
    assert fired == {"t0005", "t0017"}
    assert f["t0005"].rule_flags.endswith("RULE_VIOLATION:HIGH_VELOCITY_RECENT_ACCOUNT (6 trans in 24h > 5)")


def test_trailing_counts_match_brute_force(spark):
    rng = random.Random(7)
    events = []
    for key in ("a", "b", "c"):
        base = 1_700_000_000
        for _ in range(300):
            events.append((key, base + rng.choice([0, 1, 3600, 86_399, 86_400, 86_401]) * rng.randint(0, 3) + rng.randint(0, 400_000)))
    df = spark.createDataFrame(events, "k string, s long")
    got = {(r.k, r.s): r.before for r in trailing_counts(df, "k", "s", 86_400).collect()}
    for (k, s), before in got.items():
        expect = sum(1 for k2, s2 in events if k2 == k and s - 86_400 <= s2 < s)
        assert before == expect


def test_whole_transactions_move_once(spark, capsys):
    tx, current = tx_rows(spark, [{}]), current_accounts(accounts(spark, [{"account_id": "A"}]), ["lat", "long"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many accounts
    try:
        assert moved_with(rules.flag_detail(tx, current), "city_pop", capsys) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
