"""Loading the landing tables shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.prepare import current_accounts
from vigil.session import load_table


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "card_txns")


HOME_FIELDS = ["lat", "long"]


def accounts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_accounts(load_table(spark, tables_dir, "accounts"), columns)


def inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw transactions and the current account dimension (home location and creation time)."""
    return transactions(spark, tables_dir), accounts(spark, tables_dir, HOME_FIELDS)
