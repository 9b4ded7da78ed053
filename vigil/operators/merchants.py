"""Merchant-name screening against an allow-list of legitimate companies.

The cascade per name: exact case-insensitive match (legitimate), a
``fraud_`` prefix (suspicious), a weighted-similarity match of at least the
cut-off (legitimate), else suspicious with the closest suggestions.

Work is done once per distinct normalised name and joined back, so a
merchant that appears millions of times is screened once.  Names are matched
exactly by a join.  For similarity the allow-list is dealt into blocks of
bounded size; a task indexes the character pairs of one block and sends a share
of the names through it, each meeting only the entries that can still win.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.functions.similarity import Matcher, weighted_ratio

BLOCK = 20_000
WHITESPACE_EDGES = r"^\s+|\s+$"
PREFIX = "fraud_"
NO_NAME = "no name given"


def trimmed(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, WHITESPACE_EDGES, "")


def clean_allowlist(allowlist: DataFrame, column: str = "name") -> DataFrame:
    """Trimmed, non-blank, distinct names with their lower-case matching key."""
    names = allowlist.select(trimmed(column).alias("name")).filter(F.col("name") != "").distinct()
    return names.withColumn("name_key", F.lower("name"))


def require_names(clean: DataFrame) -> None:
    """Fails when the cleaned allow-list is empty."""
    if clean.isEmpty():
        raise ValueError("the cleaned allow-list is empty")


def name_key(c: str | Column) -> Column:
    return F.lower(trimmed(c))


def exact_matches(names: DataFrame, clean: DataFrame, column: str) -> DataFrame:
    """``exact_match`` and ``matched_name`` (smallest matching name) for each row."""
    require_names(clean)
    keys = clean.groupBy("name_key").agg(F.min("name").alias("matched_name"))
    out = names.withColumn("_key", name_key(column)).join(
        keys, F.col("_key") == F.col("name_key"), "left"
    )
    return out.withColumn("exact_match", F.col("matched_name").isNotNull()).drop("_key", "name_key")


def prefix_flag(column: str) -> Column:
    return F.coalesce(name_key(column).startswith(PREFIX), F.lit(False))


def _best_of_cells(k: int):
    """The ``k`` closest entries of each cell for every name in it; a cell's entries arrive before its names."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, entries, matcher = None, [], None
        for pdf in batches:
            found = []
            for c, is_name, text in zip(pdf["cell"], pdf["is_name"], pdf["text"]):
                if c != cell:
                    cell, entries, matcher = c, [], None
                if not is_name:
                    entries.append(text)
                    continue
                matcher = matcher or Matcher(entries)
                found += [(text, name, float(score)) for name, score in matcher.top(text, k)]
            yield pd.DataFrame(found, columns=["_raw", "name", "score"])

    return run


def closest_names(names: DataFrame, clean: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """``_raw``, ``name`` and ``score``: the ``k`` most similar allow-list entries of every block for each name.

    Blocks hold about ``block`` entries each, however long the list is.  Every
    cell pairs one of them with a share of the names; there are several cells
    per task, as some names take longer than others.
    """
    spark = names.sparkSession
    blocks = max(1, round(clean.count() / block))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = max(1, 4 * tasks // blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    entries = clean.select(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block"), every(shares).alias("share"), F.lit(False).alias("is_name"), F.col("name").alias("text"))
    asked = names.select(every(blocks).alias("block"), F.pmod(F.xxhash64("_raw"), F.lit(shares)).alias("share"), F.lit(True).alias("is_name"), F.col("_raw").alias("text"))
    dealt = entries.union(asked).select((F.col("block") * shares + F.col("share")).cast("int").alias("cell"), "is_name", "text")
    cells = dealt.repartition(blocks * shares, "cell").sortWithinPartitions("cell", "is_name")
    return cells.mapInPandas(_best_of_cells(k), "_raw string, name string, score double")


def _fuzzy_table(keys: DataFrame, clean: DataFrame, cfg: Settings) -> DataFrame:
    """Best match and suggestions for each distinct name: the best of every block, merged."""
    k = max(cfg.suggestions, 1)
    found = closest_names(keys, clean, k)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("lower"), "name", "score")))
    top = found.groupBy("_raw").agg(F.slice(ranked, 1, k).alias("top"))
    best = F.try_element_at("top", F.lit(1))
    good = best["score"] >= cfg.fuzzy_cutoff
    return top.select(
        "_raw",
        F.when(good, best["name"]).alias("fuzzy_name"),
        F.when(good, best["score"]).alias("fuzzy_score"),
        F.transform(F.slice("top", 1, cfg.suggestions), lambda t: F.struct(t["name"].alias("name"), t["score"].alias("score"))).alias("suggestions"),
    )


def screen_names(df: DataFrame, column: str, clean: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Adds ``is_legitimate``, ``match_type``, ``matched_name``, ``score``, ``reason`` and ``suggestions``.

    The cascade runs on distinct trimmed names only; results join back to
    every row.  Suggestions are filled only for names that matched nothing.
    """
    require_names(clean)
    keys = clean.groupBy("name_key").agg(F.min("name").alias("_exact_name"))
    distinct = df.select(trimmed(column).alias("_raw")).filter(F.col("_raw").isNotNull()).distinct()
    staged = distinct.withColumn("_key", F.lower("_raw")).join(keys, F.col("_key") == F.col("name_key"), "left")
    staged = staged.withColumn("_prefix", F.col("_key").startswith(PREFIX))
    need_fuzzy = staged.filter(F.col("_exact_name").isNull() & ~F.col("_prefix")).select("_raw")
    fuzzy = _fuzzy_table(need_fuzzy, clean, cfg)
    verdicts = staged.join(fuzzy, "_raw", "left")
    match_type = (
        F.when(F.col("_exact_name").isNotNull(), "exact")
        .when(F.col("_prefix"), "prefix")
        .when(F.col("fuzzy_name").isNotNull(), "fuzzy")
        .otherwise("none")
    )
    rounded = F.round(F.col("fuzzy_score")).cast("int").cast("string")
    reason = (
        F.when(match_type == "exact", F.lit("on the allow-list"))
        .when(match_type == "prefix", F.lit(f"starts with {PREFIX}"))
        .when(match_type == "fuzzy", F.concat(F.lit("close to an allow-list name, score "), rounded))
        .otherwise(F.lit("not on the allow-list"))
    )
    verdicts = verdicts.select(
        "_raw",
        match_type.alias("match_type"),
        F.coalesce(F.col("_exact_name"), F.col("fuzzy_name")).alias("matched_name"),
        F.col("fuzzy_score").alias("score"),
        reason.alias("reason"),
        F.when(match_type == "none", F.col("suggestions")).alias("suggestions"),
    ).withColumn("is_legitimate", F.col("match_type").isin("exact", "fuzzy"))
    out = df.withColumn("_raw", trimmed(column)).join(verdicts, "_raw", "left").drop("_raw")
    # A null name has no verdict row: it is suspicious with its own reason.
    return (
        out.withColumn("is_legitimate", F.coalesce(F.col("is_legitimate"), F.lit(False)))
        .withColumn("match_type", F.coalesce(F.col("match_type"), F.lit("none")))
        .withColumn("reason", F.coalesce(F.col("reason"), F.lit(NO_NAME)))
    )


def fuzzy_only(df: DataFrame, column: str, clean: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Best allow-list entry scoring at least the cut-off, for names with no exact or prefix hit."""
    screened = screen_names(df, column, clean, cfg)
    return screened.filter(F.col("match_type").isin("fuzzy", "none"))


__all__ = [
    "clean_allowlist", "exact_matches", "prefix_flag", "screen_names", "fuzzy_only", "weighted_ratio", "name_key",
]
