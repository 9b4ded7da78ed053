"""Continuous screening of merchant-check requests with a verdict cache per normalised name.

Each micro-batch screens only names never seen before (the cache holds one
verdict per trimmed name), appends them to the cache, and emits a verdict for
every request of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.operators.merchants import NO_NAME, screen_names, trimmed
from vigil.streaming import tables

VERDICT_COLUMNS = ["is_legitimate", "match_type", "matched_name", "score", "reason", "suggestions"]


def process_checks(spark: SparkSession, batch: DataFrame, batch_id: int, clean: DataFrame, out_dir: str,
                   cfg: Settings = DEFAULT) -> None:
    cache_path, out_path = f"{out_dir}/verdicts", f"{out_dir}/checks"
    names = batch.select(trimmed("merchant_name").alias("name_text")).filter(F.col("name_text").isNotNull()).distinct()
    cache = tables.read_log(spark, cache_path)
    if cache is not None:
        names = names.join(cache.filter(F.col("batch") != batch_id).select("name_text"), "name_text", "left_anti")
    fresh = screen_names(names, "name_text", clean, cfg).select("name_text", *VERDICT_COLUMNS)
    tables.write_batch(fresh, cache_path, batch_id)
    verdicts = tables.read_log(spark, cache_path).drop("batch")
    out = batch.withColumn("name_text", trimmed("merchant_name")).join(verdicts, "name_text", "left").drop("name_text")
    out = out.withColumn("is_legitimate", F.coalesce("is_legitimate", F.lit(False))).withColumn(
        "match_type", F.coalesce("match_type", F.lit("none"))
    ).withColumn("reason", F.coalesce("reason", F.lit(NO_NAME)))
    tables.write_batch(out.select("check_id", "merchant_name", "requested_at", *VERDICT_COLUMNS), out_path, batch_id)


def start_check_stream(spark: SparkSession, source: DataFrame, clean: DataFrame, out_dir: str, checkpoint: str,
                       cfg: Settings = DEFAULT, available_now: bool = True):
    clean = clean.persist()
    writer = source.writeStream.foreachBatch(lambda df, bid: process_checks(spark, df, bid, clean, out_dir, cfg)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def check_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.current(spark, f"{out_dir}/checks", ["check_id"])
