"""Per-account time windows that stay balanced when one account is huge.

A plain ``Window.partitionBy(account)`` sends every row of an account to one
task.  These helpers split each account's history into time buckets, compute
within a bucket, and stitch the buckets together with a small per-bucket
summary (one row per account and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_counts(events: DataFrame, key: str, seconds: str, span: int, counted: bool = False) -> DataFrame:
    """For every distinct ``(key, seconds)``: events of the key in ``[s - span, s)``.

    ``counted`` events hold one row per key and second already, with their number ``at``.

    Equal times are aggregated first, so a bucket never holds more than
    ``2 * span`` distinct seconds, however many events share the key.  Each
    second is also copied into the next bucket so that a frame reaching back
    one span finds all its rows in its own bucket.  Returns ``key, seconds,
    before, at`` where ``at`` counts the events sharing that exact second.
    """
    # Explicit exchanges: an earlier join on the key alone would otherwise keep all its rows in one task.
    per_second = events if counted else events.repartition(key, seconds).groupBy(key, seconds).agg(F.count(F.lit(1)).alias("at"))
    own_bucket = F.floor(F.col(seconds) / span)
    spread = per_second.withColumn("_own", own_bucket).withColumn(
        "_b", F.explode(F.array(own_bucket, own_bucket + 1))
    ).repartition(key, "_b")
    w = Window.partitionBy(key, "_b").orderBy(seconds).rangeBetween(-span, -1)
    return (
        spread.withColumn("before", F.coalesce(F.sum("at").over(w), F.lit(0)))
        .filter(F.col("_b") == F.col("_own"))
        .select(key, seconds, F.col("before").cast("bigint").alias("before"), "at")
    )


def neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    carry: list[str],
    direction: str = "previous",
    prefix: str | None = None,
) -> DataFrame:
    """Values of the previous (or next) row of the same key in ``order``.

    Adds ``<prefix><c>`` for each ``c`` in ``carry``.  Within a time bucket this
    is ``lag``/``lead``; the first (last) row of a bucket takes the last
    (first) row of the nearest earlier (later) bucket of its key from a
    per-bucket summary.
    """
    previous = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if previous else "next_")
    shift = F.lag if previous else F.lead
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    out = b.withColumn("_edge", shift(F.lit(1)).over(w).isNull())
    for c in carry:
        out = out.withColumn(prefix + c, shift(F.col(c)).over(w))
    pick = F.max_by if previous else F.min_by
    summary = b.groupBy(key, "_b").agg(pick(F.struct(*carry), F.struct(*order)).alias("_row"))
    summary = summary.withColumn("_carry", shift("_row").over(Window.partitionBy(key).orderBy("_b"))).select(
        key, "_b", "_carry"
    )
    out = out.join(summary, [key, "_b"], "left")
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return out.drop("_b", "_edge", "_carry")


def last_marked(
    df: DataFrame, key: str, order: list[str], bucket: Column, mark: str, value: str, name: str
) -> DataFrame:
    """``name`` = ``value`` of the latest row at or before this one (same key) where ``mark`` holds."""
    b = df.withColumn("_b", bucket)
    marked = F.when(F.col(mark), F.col(value))
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.withColumn("_in", F.last(marked, ignorenulls=True).over(w))
    summary = b.groupBy(key, "_b").agg(F.max_by(marked, F.when(F.col(mark), F.struct(*order))).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb)).select(key, "_b", "_carry")
    return (
        out.join(summary, [key, "_b"], "left")
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_b", "_in", "_carry")
    )
