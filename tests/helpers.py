"""Builders for small hand-made transaction and account tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TX_SCHEMA = (
    "trans_num string, account_id string, trans_date_trans_time string, cc_num string, merchant string, "
    "category string, amt double, first string, last string, gender string, city string, state string, zip string, "
    "lat double, long double, city_pop bigint, job string, dob date, unix_time bigint, merch_lat double, "
    "merch_long double, is_fraud int, received_at timestamp_ntz"
)
ACC_SCHEMA = (
    "account_id string, cc_num string, first string, last string, gender string, street string, city string, "
    "state string, zip string, lat double, long double, city_pop bigint, job string, dob date, "
    "account_creation_date string, email string, updated_at timestamp_ntz"
)


def tx_rows(spark: SparkSession, rows: list[dict]):
    """Transactions from partial dicts; unspecified columns are null or a neutral value."""
    fields = [f.split(" ")[0] for f in TX_SCHEMA.split(", ")]
    defaults = {"category": "misc", "amt": 10.0, "merchant": "Shop", "lat": 0.0, "long": 0.0,
                "merch_lat": 0.0, "merch_long": 0.0, "is_fraud": 0, "account_id": "A"}
    data = []
    for i, r in enumerate(rows):
        row = {**defaults, "trans_num": f"t{i:04d}", **r}
        data.append(tuple(row.get(f) for f in fields))
    return spark.createDataFrame(data, TX_SCHEMA)


def accounts(spark: SparkSession, rows: list[dict]):
    import datetime as dt

    fields = [f.split(" ")[0] for f in ACC_SCHEMA.split(", ")]
    defaults = {"lat": 0.0, "long": 0.0, "account_creation_date": "2024-01-01T00:00:00", "updated_at": dt.datetime(2024, 1, 1)}
    data = [tuple({**defaults, **r}.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, ACC_SCHEMA)


def moved_with(df, column: str, capsys) -> int:
    """How many exchanges of the plan, without broadcasts, carry ``column``."""
    capsys.readouterr()
    df.explain("formatted")
    return len(re.findall(rf"\) Exchange\s*\nInput \[\d+\]: \[[^\]]*\b{column}#", capsys.readouterr().out))


def counted_reads(df, column: str):
    """``df`` with an accumulator that counts how often a value of ``column`` is computed."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("double")
    def same(v):
        reads.add(1)
        return v

    return df.withColumn(column, same(column)), reads
