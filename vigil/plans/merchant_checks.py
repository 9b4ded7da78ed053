"""Merchant-name screening jobs over check requests and transaction merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import merchants as m
from vigil.operators.prepare import deduplicate_transactions
from vigil.operators.spellings import unify_names
from vigil.session import load_table


def _allow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.clean_allowlist(load_table(spark, tables_dir, "allowlist"))


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "merchant_checks")


def clean_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, non-blank, distinct allow-list names; an empty result is an error."""
    clean = _allow(spark, tables_dir)
    m.require_names(clean)
    return clean


def merchant_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = m.exact_matches(_checks(spark, tables_dir), _allow(spark, tables_dir), "merchant_name")
    return out.select("check_id", "merchant_name", "exact_match", "matched_name")


def merchant_prefix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checks(spark, tables_dir).select("check_id", "merchant_name", m.prefix_flag("merchant_name").alias("suspicious_prefix"))


def check_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict, reason and (for names that match nothing) three suggestions per request."""
    out = m.screen_names(_checks(spark, tables_dir), "merchant_name", _allow(spark, tables_dir))
    return out.select("check_id", "merchant_name", "is_legitimate", "match_type", "matched_name", "score", "reason", "suggestions")


def merchant_fuzzy_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without an exact or prefix hit, with the best entry scoring at least the cut-off."""
    out = m.fuzzy_only(_checks(spark, tables_dir), "merchant_name", _allow(spark, tables_dir))
    return out.select(
        "check_id", "merchant_name", (F.col("match_type") == "fuzzy").alias("fuzzy_match"),
        F.when(F.col("match_type") == "fuzzy", F.col("matched_name")).alias("matched_name"),
        F.when(F.col("match_type") == "fuzzy", F.col("score")).alias("score"),
    )


def merchant_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three closest allow-list entries, with scores, for each request that matched nothing."""
    out = m.screen_names(_checks(spark, tables_dir), "merchant_name", _allow(spark, tables_dir))
    none = out.filter((F.col("match_type") == "none") & F.col("suggestions").isNotNull())
    return none.select("check_id", "merchant_name", F.posexplode("suggestions").alias("pos", "s")).select(
        "check_id", "merchant_name", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("s.name").alias("suggestion"), F.col("s.score").alias("score"),
    )


def screen_transaction_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every distinct merchant name, attached to each transaction."""
    tx = deduplicate_transactions(load_table(spark, tables_dir, "card_txns"), ["merchant"])
    out = m.screen_names(tx, "merchant", _allow(spark, tables_dir))
    return out.select("trans_num", "merchant", "is_legitimate", "match_type", "matched_name", "reason")


def unify_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name that each merchant text stands for, misspellings of frequent names included."""
    tx = deduplicate_transactions(load_table(spark, tables_dir, "card_txns"), ["merchant"])
    return unify_names(tx.filter("merchant is not null").groupBy("merchant").agg(F.count(F.lit(1)).alias("transactions")))


# The same results stated as DuckDB SQL, for the tests.
CLEAN_ALLOWLIST_SQL = """
SELECT DISTINCT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key
FROM allowlist WHERE regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> ''
"""

MERCHANT_PREFIX_CHECK_SQL = """
SELECT check_id, merchant_name,
       coalesce(starts_with(lower(regexp_replace(merchant_name, '^\\s+|\\s+$', '', 'g')), 'fraud_'), false) AS suspicious_prefix
FROM merchant_checks
"""

MERCHANT_EXACT_MATCH_SQL = """
WITH allow AS (
  SELECT lower(n) AS name_key, min(n) AS matched_name
  FROM (SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS n FROM allowlist) WHERE n <> '' GROUP BY 1
)
SELECT c.check_id, c.merchant_name, a.matched_name IS NOT NULL AS exact_match, a.matched_name
FROM merchant_checks c LEFT JOIN allow a ON lower(regexp_replace(c.merchant_name, '^\\s+|\\s+$', '', 'g')) = a.name_key
"""
