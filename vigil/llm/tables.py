"""Reading the corpus tables and storing intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import load_table, run_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The id and text of every document."""
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs a re-read, and lets several
    later steps use the rows without computing them again.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``: the same rows in every run and partitioning."""
    share = min(1.0, most / max(1, df.count()))
    return df.where((F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003) | F.lit(share == 1))


def fold(doc_id: str, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id's decimal text; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
