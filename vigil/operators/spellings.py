"""Brings the spellings of a merchant together under its most used name.

Two names are one edit apart only if they have an equal variant: the name
itself, or the name without one of its characters.  Names therefore meet through
hashes of their variants and never all pairs; each pair that meets is verified.
"""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import written


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


def plain_names(texts: DataFrame, column: str = "merchant") -> DataFrame:
    """Adds ``name``: case, padding, composition and one ``fraud_`` prefix don't count; texts without a name go."""
    spaced = F.regexp_replace(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")), " +", " ")
    named = texts.filter(F.col(column).isNotNull()).withColumn("name", F.pandas_udf(_composed, "string")(spaced))
    return named.withColumn("name", F.regexp_replace("name", "^fraud_ *", "")).filter("name <> ''")


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing a character, or swapping two neighbours, turns one text into the other."""
    swapped = lambda i: a == F.concat(F.substr(b, F.lit(1), i - 1), F.substr(b, i + 1, F.lit(1)), F.substr(b, i, F.lit(1)), F.substr(b, i + 2))
    apart = F.levenshtein(a, b)
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return F.when(apart <= 1, a != b).otherwise((apart == 2) & (F.length(a) == F.length(b)) & F.exists(places, swapped))


def misspellings(names: DataFrame, times: int = 10) -> DataFrame:
    """``name, better``: each name one edit from one that is at least ``times`` as frequent (``size``); the largest counts."""
    without = lambda i: F.xxhash64(F.concat(F.substr(F.col("name"), F.lit(1), i - 1), F.substr(F.col("name"), i + 1)))
    variants = F.array_union(F.array(F.xxhash64("name")), F.transform(F.sequence(F.lit(1), F.length("name")), without))
    met = names.select("name", "size", F.explode(variants).alias("variant"))
    more = met.select(F.col("name").alias("better"), F.col("size").alias("more"), "variant").filter(F.col("more") >= times)
    pairs = met.join(more, "variant").filter(F.col("more") >= times * F.col("size")).select("name", "better", "more").distinct()
    pairs = pairs.filter(one_edit_apart(F.col("name"), F.col("better")))
    return pairs.groupBy("name").agg(F.min(F.struct((-F.col("more")).alias("less"), "better"))["better"].alias("better"))


def unify_names(merchants: DataFrame, times: int = 10) -> DataFrame:
    """``merchant, unified_name, transactions`` for rows ``merchant, transactions``, one per text as written.

    A misspelling takes the name that it misspells, and so on to one that
    misspells none.  Each step leads to a name ``times`` as frequent, so a few
    rounds, each doubling the steps taken, reach the end.
    """
    named = written(plain_names(merchants), "merchant-names")
    names = named.groupBy("name").agg(F.sum("transactions").alias("size"))
    better = written(misspellings(names, times), "misspellings")
    steps = math.log(max(named.agg(F.sum("transactions")).first()[0] or 1, 1), times) + 1
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = better.select(F.col("name").alias("better"), F.col("better").alias("best"))
        better = better.join(further, "better", "left").select("name", F.coalesce("best", "better").alias("better"))
    return named.join(better, "name", "left").select("merchant", F.coalesce("better", "name").alias("unified_name"), "transactions")
