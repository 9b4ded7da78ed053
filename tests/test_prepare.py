import datetime as dt

from pyspark.sql import functions as F

from helpers import accounts, moved_with, tx_rows
from vigil.operators import prepare
from vigil.operators.prepare import conform, current_accounts, row_index, sample_rows, smallest_hashes, with_row_keys


def test_current_accounts_latest_version(spark):
    acc = accounts(spark, [
        {"account_id": "A", "lat": 1.0, "updated_at": dt.datetime(2024, 1, 1)},
        {"account_id": "A", "lat": 2.0, "updated_at": dt.datetime(2024, 3, 1)},
        {"account_id": "A", "lat": 2.0, "updated_at": dt.datetime(2024, 3, 1)},
        {"account_id": "B", "account_creation_date": "2024-13-01 00:00:00"},
        {"account_id": "C", "account_creation_date": None},
    ])
    cur = {r.account_id: r for r in current_accounts(acc).collect()}
    assert cur["A"].lat == 2.0 and cur["A"].creation_valid is True
    assert cur["B"].creation_valid is False and cur["B"].created_at is None
    assert cur["C"].creation_valid is None


def test_row_index_is_dense(spark):
    df = spark.range(0, 5000).select(F.xxhash64("id").alias("k"))
    idx = sorted(r.row_idx for r in row_index(df, ["k"], partitions=7).collect())
    assert idx == list(range(5000))


def test_numbered_rows_stay_where_they_are_stored(spark, capsys):
    numbered = row_index(spark.range(0, 50).select("id", (F.col("id") % 7).alias("k")), ["k", "id"], partitions=3)
    assert moved_with(numbered, "id", capsys) == 0
    rows = numbered.orderBy("row_idx").collect()
    assert [(r.k, r.id) for r in rows] == sorted((i % 7, i) for i in range(50)) and [r.row_idx for r in rows] == list(range(50))


def test_sample_rows_reproducible_and_exact(spark):
    tx = tx_rows(spark, [{"trans_date_trans_time": "2024-01-01 00:00:00"} for _ in range(50)])
    a = [r.trans_num for r in sample_rows(tx, 10, seed=1).orderBy("draw").collect()]
    b = [r.trans_num for r in sample_rows(tx.repartition(5), 10, seed=1).orderBy("draw").collect()]
    assert a == b and len(set(a)) == 10
    many = sample_rows(tx, 120, seed=2)
    assert many.count() == 120 and many.select("draw").distinct().count() == 120


def test_conform_names_missing_columns(spark):
    import pytest

    df = spark.createDataFrame([("x", 1.0)], "trans_num string, amt double")
    with pytest.raises(ValueError, match="trans_date_trans_time"):
        conform(df)
    ok = conform(tx_rows(spark, [{}]).drop("is_fraud"))
    assert ok.first().is_fraud == 0


def test_median_imputation_fills_nulls(spark):
    from vigil.operators.features import exact_medians, impute

    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "amt double")
    medians = exact_medians(df, ["amt"])
    assert medians == {"amt": 3.0}
    assert sorted(r.amt for r in impute(df, medians).collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_account_upsert_keeps_newest_version(spark):
    from vigil.operators.prepare import upsert_accounts

    stored = current_accounts(accounts(spark, [{"account_id": "A", "lat": 1.0, "updated_at": dt.datetime(2024, 2, 1)}]))
    newer = accounts(spark, [{"account_id": "A", "lat": 2.0, "updated_at": dt.datetime(2024, 3, 1)},
                             {"account_id": "B", "lat": 5.0}])
    older = accounts(spark, [{"account_id": "A", "lat": 0.5, "updated_at": dt.datetime(2024, 1, 1)}])
    merged = upsert_accounts(upsert_accounts(stored, newer), older)
    got = {r.account_id: r.lat for r in merged.collect()}
    assert got == {"A": 2.0, "B": 5.0}


def test_row_keys_last(spark, monkeypatch):
    monkeypatch.setattr(prepare, "_COPIES", 7)
    rows = [("a", None, 1.5)] * 30 + [("a", "", 1.5), ("A", None, 1.5), (None, None, None), (None, None, None), ("b", "null", 0.1 + 0.2)]
    feed = spark.createDataFrame(rows, "merchant string, city string, amt double")
    keyed = {tuple(r) for r in with_row_keys(feed).select("trans_num", "occurrence", "merchant", "city", "amt").collect()}
    assert len({r[0] for r in keyed}) == len(rows) and None not in {r[0] for r in keyed}
    assert sorted((r[2:] for r in keyed), key=str) == sorted(rows, key=str)
    assert sorted(r[1] for r in keyed if r[2:] == rows[0]) == list(range(1, 31))
    other = spark.createDataFrame([*rows[::-1], ("new", None, 1.0)], feed.schema).select("amt", "merchant", "city").repartition(5)
    assert keyed < {tuple(r) for r in with_row_keys(other).select("trans_num", "occurrence", "merchant", "city", "amt").collect()}


def test_rows_with_a_key_keep_it(spark):
    feed = spark.createDataFrame([("k1", "a"), (None, "a"), (None, "a")], "trans_num string, merchant string")
    found = with_row_keys(feed).orderBy("occurrence").collect()
    assert [r.occurrence for r in found] == [None, 1, 2] and found[0].trans_num == "k1"
    assert {r.trans_num for r in with_row_keys(feed.drop("trans_num")).filter("occurrence < 3").collect()} == {r.trans_num for r in found[1:]}


def test_smallest_hashes_with_ties(spark):
    hashes = [(5 << 48) + i // 3 for i in range(30)] + [-(7 << 48)] * 3 + [9 << 48] * 5
    table = spark.createDataFrame(list(enumerate(hashes)), "key int, h long").repartition(4)
    order = [k for _, k in sorted((h, k) for k, h in enumerate(hashes))]
    for n in (1, 3, 11, 33, 34, 38):
        assert sorted(r.key for r in smallest_hashes(table, n, "h", "key").collect()) == sorted(order[:n])
    assert smallest_hashes(table.limit(0), 3, "h", "key").count() == 0
