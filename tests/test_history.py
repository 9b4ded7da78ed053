"""Jobs that look at an account's past, and flags refreshed after uploads."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from helpers import accounts, counted_reads, tx_rows
from vigil.config import Settings
from vigil.operators import history
from vigil.operators.backtest import backtest
from vigil.plans import screening
from vigil.plans.common import inputs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_history_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_txns AS SELECT * FROM read_parquet('{data_root}/{folder}/card_txns.parquet')")
    cursor = con.execute(screening.ACCOUNT_HISTORY_SQL)
    names = [d[0] for d in cursor.description]
    expected = {r[0]: dict(zip(names, r)) for r in cursor.fetchall()}
    got = screening.score_against_account_history(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(expected) and len(got) > 0
    for row in got:
        for c in names:
            x, y = row[c], expected[row.trans_num][c]
            assert (x is None) == (y is None) and (x is None or x == y or math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6)), (row, c, y)


def test_far_verdict_of_moved_accounts(spark):
    # A made-up account that moves 1,100 km north in March, and one that stays.
    acc = accounts(spark, [
        {"account_id": "A", "updated_at": dt.datetime(2024, 1, 1)}, {"account_id": "A", "lat": 10.0, "updated_at": dt.datetime(2024, 3, 1)},
        {"account_id": "B", "updated_at": dt.datetime(2024, 1, 1)}, {"account_id": "B", "updated_at": dt.datetime(2024, 3, 1)},
    ])
    tx = tx_rows(spark, [
        {"trans_num": "near then", "trans_date_trans_time": "2024-02-01 10:00:00"},
        {"trans_num": "before all versions", "trans_date_trans_time": "2023-02-01 10:00:00"},
        {"trans_num": "near now", "trans_date_trans_time": "2024-02-01 10:00:00", "merch_lat": 10.0},
        {"trans_num": "after the move", "trans_date_trans_time": "2024-03-01 00:00:00", "merch_lat": 0.0},
        {"trans_num": "stayed", "account_id": "B", "trans_date_trans_time": "2024-02-01 10:00:00", "merch_lat": 10.0},
        {"trans_num": "no place", "trans_date_trans_time": "2024-02-01 10:00:00", "merch_lat": 95.0},
    ])
    got = {r.trans_num: (round(r.km_then), round(r.km_now), r.far_now) for r in history.moved_homes(tx, acc).collect()}
    assert got == {"near then": (0, 1106, True), "before all versions": (0, 1106, True), "near now": (1106, 0, False)}


def test_backtest_never_looks_ahead(spark, small_tables):
    tx, current = inputs(spark, small_tables)
    cfg = Settings(rf_trees=3, rf_max_depth=4)
    early = tx.filter("trans_date_trans_time < '2024-04'")
    part, more = (backtest(rows, current, cfg).orderBy("month").collect() for rows in (early, tx.filter("trans_date_trans_time < '2024-05'")))
    assert [r.month.month for r in more] == [2, 3, 4] and part == more[:2]
    assert all(r.train_rows > 0 and r.test_rows >= r.frauds for r in more) and more[1].train_rows == more[0].train_rows + more[0].test_rows


def test_account_history_reads_the_transactions_once(spark):
    tx, reads = counted_reads(tx_rows(spark, [{"trans_date_trans_time": f"2024-01-{d:02d} 00:00:00"} for d in range(1, 21)]), "amt")
    assert history.account_history(tx).filter("prior_transactions = 19 and prior_mean = 10").count() == 1
    assert reads.value == 20
