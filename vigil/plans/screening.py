"""Rule screening jobs and the aggregations over their flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import activity, flags, history, rules
from vigil.operators.prepare import attach_accounts, deduplicate_transactions
from vigil.operators.prepare import row_index
from vigil.plans.common import accounts, inputs, transactions
from vigil.session import cut_lineage, load_table, run_dir, written
from vigil.sources.files import write_ordered_csv


REPORT_COLUMNS = ["merchant", "category", "is_fraud"]


def flagged_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule results with the columns the reports need; the scan reads only those."""
    tx, current = inputs(spark, tables_dir)
    return rules.flag_detail(tx, current, columns=REPORT_COLUMNS)


def flag_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the four rules to every distinct transaction; the table of flags and notes, as written to the shared folder."""
    tx, current = inputs(spark, tables_dir)
    return written(rules.flag_transactions(tx, current), "flags")


def rule_far_from_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    return rules.rule_far_from_home(tx, current)


def rule_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    return rules.rule_velocity(tx, current)


def data_quality_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, current = inputs(spark, tables_dir)
    return rules.data_quality_notes(tx, current)


def extract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.extract_violations(flagged_detail(spark, tables_dir))


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.flag_summary(flagged_detail(spark, tables_dir))


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.violation_counts(extract_violations(spark, tables_dir)).select("rule", "violations", "share_pct", "rank")


def daily_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.daily_flag_counts(flagged_detail(spark, tables_dir))


def amount_by_flag_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.amount_by_flag_status(flagged_detail(spark, tables_dir))


def top_flagged_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.top_flagged_merchants(flagged_detail(spark, tables_dir))


def unique_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.unique_merchants(transactions(spark, tables_dir))


def flags_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.flags_by_label(flagged_detail(spark, tables_dir))


def rule_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.rule_cooccurrence(flagged_detail(spark, tables_dir)).select("pair", "transactions", "rank")


def merchant_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.merchant_flag_rates(flagged_detail(spark, tables_dir))


def category_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.category_fraud_rates(flagged_detail(spark, tables_dir))


def account_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.account_flag_profile(flagged_detail(spark, tables_dir))


def rule_label_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = cut_lineage(flagged_detail(spark, tables_dir).select("trans_num", "rule_flags", "is_fraud"))
    return flags.rule_label_precision(rules.extract_violations(detail, ["is_fraud"]), detail)


def transaction_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.transaction_gaps(transactions(spark, tables_dir)).drop("_s")


def quick_successions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.quick_successions(activity.transaction_gaps(transactions(spark, tables_dir)))


def velocity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = transactions(spark, tables_dir)
    distinct = tx.select("trans_num").distinct().count()
    return activity.velocity_stats(activity.transaction_gaps(tx), distinct)


def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.account_sessions(transactions(spark, tables_dir))


def find_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used at two places too far apart for their holder to have travelled between the purchases."""
    return activity.impossible_travel(transactions(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_arrival_profile(transactions(spark, tables_dir))


def attach_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its current account's home and creation time."""
    tx, current = inputs(spark, tables_dir)
    return attach_accounts(deduplicate_transactions(tx, ["account_id"]), current).select(
        "trans_num", "account_id", "home_lat", "home_long", "created_at", "creation_valid", "account_found"
    )


def current_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account dimension, as written to the shared folder."""
    return written(accounts(spark, tables_dir), "accounts")


def score_against_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's amount and merchant against the account's earlier spending."""
    return history.account_history(transactions(spark, tables_dir))


def find_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where many cards were used shortly before their first fraud."""
    return history.compromise_points(transactions(spark, tables_dir))


def review_moved_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose distance verdict depends on which of the account's homes is used."""
    return history.moved_homes(transactions(spark, tables_dir), load_table(spark, tables_dir, "accounts"))


def _flagged_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transaction columns with their flags, numbered in event-time order, invalid times last, ties by ``trans_num``."""
    tx, current = inputs(spark, tables_dir)
    detail = rules.flag_detail(tx, current).withColumn("_null_t", F.col("t").isNull())
    numbered = row_index(detail, ["_null_t", "t", "trans_num"], "seq")
    return numbered.select((F.col("seq") + 1).alias("seq"), *tx.columns, "rule_flags", "rule_triggered")


def export_flagged_csv(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Overwrite ``path`` with the flagged rows as CSV (header, quoted fields, empty nulls) in event-time order."""
    write_ordered_csv(_flagged_by_time(spark, tables_dir), path, ["seq"])


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagged rows as a CSV folder in the shared folder, and return their main columns."""
    rows = _flagged_by_time(spark, tables_dir)  # stored already, as the rows were numbered
    write_ordered_csv(rows, run_dir(spark, "flagged-csv"), ["seq"])
    return rows.select("seq", "trans_num", "trans_date_trans_time", "account_id", "merchant", "amt", "rule_flags", "rule_triggered")


# The same results stated as DuckDB SQL, for the tests.
_ACCOUNT_TIMES_SQL = """
WITH timed AS (
  SELECT trans_num, account_id, amt,
         CASE WHEN regexp_full_match(trans_date_trans_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM (SELECT DISTINCT * FROM card_txns)
), ordered AS (
  SELECT *, lag(t) OVER (PARTITION BY account_id ORDER BY t, trans_num) AS prev_t
  FROM timed WHERE account_id IS NOT NULL AND t IS NOT NULL
)
"""

UNIQUE_MERCHANTS_SQL = "SELECT count(DISTINCT merchant) AS unique_merchants FROM card_txns"

TRANSACTION_GAPS_SQL = _ACCOUNT_TIMES_SQL + """
SELECT trans_num, account_id, t AS event_time, date_diff('second', prev_t, t) / 60.0 AS gap_minutes FROM ordered
"""

ACCOUNT_SESSIONS_SQL = _ACCOUNT_TIMES_SQL + """
, marked AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR date_diff('second', prev_t, t) > 3600 THEN 1 ELSE 0 END)
           OVER (PARTITION BY account_id ORDER BY t, trans_num ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT account_id, min(t) AS session_start, max(t) AS session_end, count(*) AS transactions, sum(amt) AS total_amt
FROM marked GROUP BY account_id, session_no
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH timed AS (
  SELECT received_at,
         CASE WHEN regexp_full_match(trans_date_trans_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM (SELECT DISTINCT * FROM card_txns)
), d AS (
  SELECT t, CAST(floor(date_diff('microsecond', t, received_at) / 1e6) AS BIGINT) AS delay FROM timed WHERE t IS NOT NULL
)
SELECT CAST(t AS DATE) AS event_date, count(*) AS transactions, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay < 0) AS negative_rows
FROM d GROUP BY 1
"""

CURRENT_ACCOUNTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM accounts)
  ) WHERE rn = 1
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(account_creation_date,
                                        '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                 THEN try_cast(replace(account_creation_date, 'T', ' ') AS TIMESTAMP) END AS created_at
  FROM latest
)
SELECT account_id, cc_num, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job, dob,
       account_creation_date, email, updated_at, created_at,
       CASE WHEN account_creation_date IS NULL OR account_creation_date = '' THEN NULL
            ELSE created_at IS NOT NULL END AS creation_valid
FROM parsed
"""

_EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(trans_date_trans_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END"
)

ATTACH_ACCOUNTS_SQL = f"""
WITH acc AS ({CURRENT_ACCOUNTS_SQL}),
tx AS (SELECT DISTINCT trans_num, account_id FROM card_txns)
SELECT tx.trans_num, tx.account_id, a.lat AS home_lat, a.long AS home_long, a.created_at, a.creation_valid,
       a.account_id IS NOT NULL AS account_found
FROM tx LEFT JOIN acc a ON tx.account_id = a.account_id
"""

RULE_VELOCITY_SQL = f"""
WITH acc AS ({CURRENT_ACCOUNTS_SQL}),
tx AS (SELECT DISTINCT trans_num, account_id, {_EVENT_TIME_SQL} AS t FROM card_txns),
timed AS (
  SELECT tx.trans_num, tx.account_id, tx.t, a.created_at
  FROM tx JOIN acc a ON tx.account_id = a.account_id
  WHERE tx.t IS NOT NULL AND a.created_at IS NOT NULL
),
counted AS (
  SELECT x.trans_num, x.account_id,
         CAST(floor(date_diff('microsecond', x.created_at, x.t) / 86400000000.0) AS BIGINT) AS age_days,
         1 + (SELECT count(*) FROM tx y WHERE y.account_id = x.account_id AND y.t >= x.t - INTERVAL 1 DAY AND y.t < x.t)
           AS trans_24h
  FROM timed x
)
SELECT trans_num, account_id, age_days, trans_24h,
       'RULE_VIOLATION:HIGH_VELOCITY_RECENT_ACCOUNT (' || trans_24h || ' trans in 24h > 5)' AS flag
FROM counted WHERE age_days <= 30 AND trans_24h > 5
"""

DATA_QUALITY_NOTES_SQL = f"""
WITH acc AS ({CURRENT_ACCOUNTS_SQL}),
j AS (
  SELECT tx.trans_num, tx.trans_date_trans_time, tx.amt, a.account_id IS NOT NULL AS found, a.lat, a.long,
         a.creation_valid, {_EVENT_TIME_SQL} AS t
  FROM (SELECT DISTINCT trans_num, account_id, trans_date_trans_time, amt FROM card_txns) tx
  LEFT JOIN acc a ON tx.account_id = a.account_id
)
SELECT trans_num, 'INVALID_TIMESTAMP' AS note FROM j
  WHERE trans_date_trans_time IS NOT NULL AND trans_date_trans_time <> '' AND t IS NULL
UNION ALL SELECT trans_num, 'INVALID_ACCOUNT_DATE_FORMAT' FROM j WHERE creation_valid = false
UNION ALL SELECT trans_num, 'INFO:Missing_Account_Coordinates_For_Location_Check' FROM j
  WHERE NOT found OR lat IS NULL OR long IS NULL
UNION ALL SELECT trans_num, 'INFO:Missing_Amount_For_Check' FROM j WHERE amt IS NULL
"""

_VISITS_SQL = f"""
WITH timed AS (
  SELECT trans_num, account_id, amt, is_fraud, {_EVENT_TIME_SQL} AS t,
         nullif(lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')), '') AS merchant
  FROM (SELECT DISTINCT trans_num, account_id, amt, is_fraud, trans_date_trans_time, merchant FROM card_txns)
), visits AS (SELECT * FROM timed WHERE account_id IS NOT NULL AND t IS NOT NULL)
"""

ACCOUNT_HISTORY_SQL = _VISITS_SQL + """
SELECT x.trans_num, x.account_id, count(y.trans_num) AS prior_transactions, avg(y.amt) AS prior_mean, stddev_samp(y.amt) AS prior_sd,
       CASE WHEN min(y.amt) < max(y.amt) THEN (any_value(x.amt) - avg(y.amt)) / stddev_samp(y.amt) END AS amt_z,
       CASE WHEN x.merchant IS NOT NULL THEN coalesce(NOT bool_or(y.merchant = x.merchant), true) END AS new_merchant
FROM visits x LEFT JOIN visits y ON y.account_id = x.account_id AND y.t < x.t
GROUP BY x.trans_num, x.account_id, x.merchant
"""

COMPROMISE_POINTS_SQL = _VISITS_SQL + """
, frauds AS (SELECT account_id, min(t) AS fraud FROM visits WHERE is_fraud = 1 GROUP BY account_id)
SELECT merchant, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (WHERE t < fraud AND t >= fraud - INTERVAL 30 DAY) AS exposed_accounts,
       exposed_accounts / accounts AS exposed_share
FROM visits LEFT JOIN frauds USING (account_id) WHERE merchant IS NOT NULL
GROUP BY merchant HAVING exposed_accounts > 0
"""
