"""The four fraud rules and the data-quality notes raised while checking them.

Flags of one transaction are joined with ``'; '`` in a fixed order: invalid
time, invalid account date, account-creation rule, location rule (or missing
home note), amount rule (or missing amount note), velocity rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.functions.geo import surely_within_km, with_geodesic_km
from vigil.functions.times import epoch_seconds, event_time
from vigil.operators.prepare import attach_accounts, deduplicate_transactions
from vigil.operators.windows import trailing_counts

BEFORE_CREATION = "TRANSACTION_BEFORE_ACCOUNT_CREATION"
FAR_FROM_HOME = "LOCATION_FAR_FROM_HOME"
HIGH_AMOUNT = "HIGH_AMOUNT"
HIGH_VELOCITY = "HIGH_VELOCITY_RECENT_ACCOUNT"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
INVALID_ACCOUNT_DATE = "INVALID_ACCOUNT_DATE_FORMAT"
MISSING_HOME = "INFO:Missing_Account_Coordinates_For_Location_Check"
MISSING_AMOUNT = "INFO:Missing_Amount_For_Check"
VIOLATION_PATTERN = r"RULE_VIOLATION:([^(;]+)"
DAY_MICROS = 86_400_000_000
#: Stands for the second of transactions without a valid time; before any that can be written.
_NO_TIME = -(10**12)


def _num(value: float) -> str:
    """Threshold as written in flag text: ``500``, not ``500.0``."""
    return str(int(value)) if float(value).is_integer() else str(value)


RULE_INPUTS = ["trans_num", "account_id", "trans_date_trans_time", "amt", "merch_lat", "merch_long"]


def prepare_rule_inputs(
    tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT, columns: list[str] | None = None
) -> DataFrame:
    """Distinct transactions with account, parsed time, age, distance and 24-hour count.

    Adds ``t``, ``_s`` (epoch seconds), ``age_days``, ``distance_km``,
    ``home_known`` and ``trans_24h`` (null where the velocity rule does not
    apply).  The 24-hour count is only computed for transactions on accounts
    at most ``recent_account_days`` old: every row inside such a
    transaction's look-back is younger still, so older accounts never enter
    the window.

    Whole transactions move once: they are dealt by account and second, which
    serves both to remove re-deliveries and to join what belongs to that
    account and second.  The accounts and the 24-hour counts meet in a narrow
    table of these pairs first.  A busy account is spread over its seconds.
    """
    wanted = RULE_INPUTS + list(columns) if columns is not None else tx.columns
    second = F.coalesce(epoch_seconds(event_time("trans_date_trans_time")), F.lit(_NO_TIME))
    dealt = lambda names: deduplicate_transactions(
        tx.select(*[c for c in dict.fromkeys(names) if c in tx.columns], second.alias("_second")).repartition("account_id", "_second")
    )
    pairs = dealt(["trans_num", "account_id"]).filter("account_id is not null").groupBy("account_id", "_second").agg(F.count(F.lit(1)).alias("at"))
    pairs = attach_accounts(pairs, current)
    age = F.floor((F.col("_second") * 1_000_000 - F.unix_micros(F.col("created_at").cast("timestamp"))) / F.lit(DAY_MICROS))
    recent = pairs.filter(F.col("_second") != _NO_TIME).filter(age <= cfg.recent_account_days)
    counts = trailing_counts(recent.select("account_id", "_second", "at"), "account_id", "_second", cfg.velocity_span_seconds, counted=True).select(
        "account_id", "_second", (F.col("before") + 1).alias("trans_24h")
    )
    known = pairs.drop("at").join(counts, ["account_id", "_second"], "left")
    base = (
        dealt(wanted).join(known, ["account_id", "_second"], "left")
        .withColumn("account_found", F.coalesce("account_found", F.lit(False)))
        .withColumn("t", event_time("trans_date_trans_time"))
        .withColumn("_s", epoch_seconds("t"))
        .withColumn(
            "age_days",
            F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("t")) / F.lit(DAY_MICROS)).cast("bigint"),
        )
        .withColumn("home_known", F.col("account_found") & F.col("home_lat").isNotNull() & F.col("home_long").isNotNull())
    )
    recent_row = F.col("age_days").isNotNull() & (F.col("age_days") <= cfg.recent_account_days)
    joined = base.withColumn("trans_24h", F.when(recent_row, F.col("trans_24h"))).drop("_second")
    return with_geodesic_km(joined, "distance_km", "merch_lat", "merch_long", "home_lat", "home_long")


def far_from_home_fired(cfg: Settings = DEFAULT) -> Column:
    return F.col("home_known") & (F.col("distance_km").isNull() | (F.col("distance_km") > cfg.far_from_home_km))


def far_from_home_text(cfg: Settings = DEFAULT) -> Column:
    km = F.when(F.col("distance_km").isNull(), F.lit("inf")).otherwise(F.format_string("%.0f", F.col("distance_km")))
    return F.concat(F.lit(f"RULE_VIOLATION:{FAR_FROM_HOME} ("), km, F.lit(f"km > {_num(cfg.far_from_home_km)}km)"))


def velocity_fired(cfg: Settings = DEFAULT) -> Column:
    return F.col("trans_24h").isNotNull() & (F.col("trans_24h") > cfg.velocity_limit)


def velocity_text(cfg: Settings = DEFAULT) -> Column:
    return F.concat(
        F.lit(f"RULE_VIOLATION:{HIGH_VELOCITY} ("),
        F.col("trans_24h").cast("string"),
        F.lit(f" trans in 24h > {_num(cfg.velocity_limit)})"),
    )


def apply_rules(prepared: DataFrame, cfg: Settings = DEFAULT, extra_rules: list[tuple[str, Column, Column]] = ()) -> DataFrame:
    """Add ``rule_flags``, ``violations`` and ``rule_triggered`` to prepared rows.

    ``extra_rules`` are ``(name, fired, text)`` triples appended after the
    built-in rules, for site-specific checks.
    """
    text = F.col("trans_date_trans_time")
    invalid_time = text.isNotNull() & (text != "") & F.col("t").isNull()
    before_creation = F.col("t").isNotNull() & F.col("created_at").isNotNull() & (F.col("t") < F.col("created_at"))
    far = far_from_home_fired(cfg)
    high_amount = F.col("amt") > cfg.high_amount
    velocity = velocity_fired(cfg)

    before_text = F.concat(
        F.lit(f"RULE_VIOLATION:{BEFORE_CREATION} ("),
        F.to_date("t").cast("string"),
        F.lit(" vs "),
        F.to_date("created_at").cast("string"),
        F.lit(")"),
    )
    amount_text = F.concat(
        F.lit(f"RULE_VIOLATION:{HIGH_AMOUNT} ($"), F.format_string("%.2f", F.col("amt")), F.lit(f" > ${_num(cfg.high_amount)})")
    )
    flags = [
        F.when(invalid_time, F.lit(INVALID_TIMESTAMP)),
        F.when(F.col("creation_valid") == F.lit(False), F.lit(INVALID_ACCOUNT_DATE)),
        F.when(before_creation, before_text),
        F.when(~F.col("home_known"), F.lit(MISSING_HOME)).when(far, far_from_home_text(cfg)),
        F.when(F.col("amt").isNull(), F.lit(MISSING_AMOUNT)).when(high_amount, amount_text),
        F.when(velocity, velocity_text(cfg)),
    ]
    fired = [
        F.when(before_creation, F.lit(BEFORE_CREATION)),
        F.when(far, F.lit(FAR_FROM_HOME)),
        F.when(F.coalesce(high_amount, F.lit(False)), F.lit(HIGH_AMOUNT)),
        F.when(velocity, F.lit(HIGH_VELOCITY)),
    ]
    for name, cond, txt in extra_rules:
        flags.append(F.when(cond, txt))
        fired.append(F.when(cond, F.lit(name)))
    return (
        prepared.withColumn("rule_flags", F.array_join(F.array_compact(F.array(*flags)), "; "))
        .withColumn("violations", F.array_compact(F.array(*fired)))
        .withColumn("rule_triggered", (F.size("violations") > 0).cast("int"))
    )


def flag_detail(tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Every distinct transaction with account fields and rule results.

    All transaction columns are kept unless ``columns`` names the extra ones
    to keep besides the rule inputs.
    """
    return apply_rules(prepare_rule_inputs(tx, current, cfg, columns), cfg)


FLAG_COLUMNS = [
    "trans_num", "account_id", "trans_date_trans_time", "amt", "merchant", "is_fraud",
    "rule_flags", "violations", "rule_triggered",
]


def flag_transactions(tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The flagged-transaction table: one row per ``trans_num``."""
    return flag_detail(tx, current, cfg, ["merchant", "is_fraud"]).select(*FLAG_COLUMNS)


def rule_far_from_home(tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Transactions whose merchant is beyond the distance limit from a known home."""
    base = attach_accounts(deduplicate_transactions(tx, RULE_INPUTS), current)
    base = base.filter(F.col("home_lat").isNotNull() & F.col("home_long").isNotNull())
    places = ("merch_lat", "merch_long", "home_lat", "home_long")
    base = base.filter(~F.coalesce(surely_within_km(cfg.far_from_home_km, *places), F.lit(False)))  # most rows end here
    base = with_geodesic_km(base, "distance_km", "merch_lat", "merch_long", "home_lat", "home_long")
    hit = F.col("distance_km").isNull() | (F.col("distance_km") > cfg.far_from_home_km)
    return base.filter(hit).select("trans_num", "account_id", "distance_km", far_from_home_text(cfg).alias("flag"))


def rule_velocity(tx: DataFrame, current: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Sixth-or-later transaction within 24 hours on an account at most 30 days old."""
    prepared = prepare_rule_inputs(tx, current, cfg, [])
    return prepared.filter(velocity_fired(cfg)).select(
        "trans_num", "account_id", "age_days", F.col("trans_24h").cast("bigint").alias("trans_24h"),
        velocity_text(cfg).alias("flag"),
    )


def data_quality_notes(tx: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (transaction, non-triggering note)."""
    base = attach_accounts(deduplicate_transactions(tx, RULE_INPUTS), current)
    text = F.col("trans_date_trans_time")
    notes = F.array_compact(
        F.array(
            F.when(text.isNotNull() & (text != "") & event_time(text).isNull(), F.lit(INVALID_TIMESTAMP)),
            F.when(F.col("creation_valid") == F.lit(False), F.lit(INVALID_ACCOUNT_DATE)),
            F.when(~F.col("account_found") | F.col("home_lat").isNull() | F.col("home_long").isNull(), F.lit(MISSING_HOME)),
            F.when(F.col("amt").isNull(), F.lit(MISSING_AMOUNT)),
        )
    )
    return base.select("trans_num", F.explode(notes).alias("note"))


def extract_violations(flags: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Rule names recovered from flag text, one row per violation with its 1-based position and the ``carry`` columns."""
    names = F.regexp_extract_all(F.col("rule_flags"), F.lit(VIOLATION_PATTERN), 1)
    return flags.select("trans_num", *carry, F.posexplode(names).alias("position", "rule")).select(
        "trans_num", (F.col("position") + 1).cast("int").alias("position"), F.trim("rule").alias("rule"), *carry
    )
