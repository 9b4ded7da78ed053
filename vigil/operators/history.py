"""Transactions seen against the past: an account's own spending, its earlier homes, and where its card may have been stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT, Settings
from vigil.functions.geo import coordinates_valid, with_geodesic_km
from vigil.functions.times import DAY_SECONDS, epoch_seconds, event_time
from vigil.operators.merchants import name_key
from vigil.operators.prepare import current_accounts, deduplicate_transactions
from vigil.session import cut_lineage


def _timed(tx: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct transactions with an account and a valid event time ``t``."""
    rows = deduplicate_transactions(tx, ["account_id", "trans_date_trans_time", *columns])
    return rows.withColumn("t", event_time("trans_date_trans_time")).filter(F.col("account_id").isNotNull() & F.col("t").isNotNull())


def _merchant() -> Column:
    """Merchant names compare without case and surrounding blanks; blank ones are null."""
    return F.nullif(name_key("merchant"), F.lit(""))


def account_history(tx: DataFrame) -> DataFrame:
    """Each transaction against the account's earlier ones: their number, mean and deviation, and whether the merchant is new.

    Transactions at the same second do not see each other.  They are first
    summed up by second; totals then run within an (account, day) and add those
    of the days before, so no task holds a busy account.  Amounts count from the
    account's first one, which keeps sums of squares exact enough for any level.
    The distinct rows are stored, so that each step moves only what it needs of them.
    """
    timed = _timed(tx, ["amt", "merchant"])
    rows = cut_lineage(timed.select("trans_num", "account_id", "amt", epoch_seconds("t").alias("_s"), _merchant().alias("_m")))
    first_amount = rows.filter(F.col("amt").isNotNull()).groupBy("account_id").agg(
        F.min_by("amt", F.struct("_s", "trans_num")).alias("_base")
    )
    amounts = rows.select("account_id", "_s", "amt").join(first_amount, "account_id", "left")
    over = F.col("amt") - F.col("_base")
    sums = ["_n", "_k", "_d", "_dd"]
    seconds = amounts.repartition("account_id", "_s").groupBy("account_id", "_s").agg(
        F.max("_base").alias("_base"), F.count(F.lit(1)).alias("_n"), F.count("amt").alias("_k"),
        F.coalesce(F.sum(over), F.lit(0.0)).alias("_d"), F.coalesce(F.sum(over * over), F.lit(0.0)).alias("_dd"),
    ).withColumn("_day", F.floor(F.col("_s") / DAY_SECONDS)).repartition("account_id", "_day")

    def before(keys: list[str], order: str) -> list[Column]:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{keys[-1]}{c}") for c in sums]

    days = seconds.groupBy("account_id", "_day").agg(*[F.sum(c).alias(c) for c in sums])
    days = days.select("account_id", "_day", *before(["account_id"], "_day"))
    earlier = seconds.select("account_id", "_day", "_s", "_base", *before(["account_id", "_day"], "_s")).join(days, ["account_id", "_day"])
    n, k, d, dd = (F.col(f"_day{c}") + F.col(f"account_id{c}") for c in sums)
    variance = F.greatest((dd - d * d / k) / (k - 1), F.lit(0.0))
    earlier = earlier.select(
        "account_id", "_s", n.alias("prior_transactions"), (F.col("_base") + F.when(k > 0, d / k)).alias("prior_mean"), F.when(k > 1, F.sqrt(variance)).alias("prior_sd")
    )
    firsts = rows.filter(F.col("_m").isNotNull()).groupBy("account_id", "_m").agg(F.min("_s").alias("_first"))
    out = rows.join(earlier, ["account_id", "_s"]).join(firsts, ["account_id", "_m"], "left")
    return out.select(
        "trans_num", "account_id", F.col("prior_transactions").cast("bigint").alias("prior_transactions"), "prior_mean", "prior_sd",
        F.when(F.col("prior_sd") > 0, (F.col("amt") - F.col("prior_mean")) / F.col("prior_sd")).alias("amt_z"),
        (F.col("_first") == F.col("_s")).alias("new_merchant"),
    )


def compromise_points(tx: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where accounts bought within ``days`` before their first fraud, and what share of the merchant's accounts that is."""
    rows = _timed(tx, ["merchant", "is_fraud"]).select("account_id", "t", "is_fraud", _merchant().alias("merchant"))
    frauds = rows.filter(F.col("is_fraud") == 1).groupBy("account_id").agg(F.min("t").alias("_fraud"))
    exposed = (F.col("t") < F.col("_fraud")) & (F.col("t") >= F.col("_fraud") - F.expr(f"INTERVAL {days} DAYS"))
    visits = rows.filter(F.col("merchant").isNotNull()).join(frauds, "account_id", "left").groupBy("merchant", "account_id").agg(
        F.max(F.coalesce(exposed, F.lit(False))).alias("_exposed")
    )
    per = visits.groupBy("merchant").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("_exposed").alias("exposed_accounts"))
    return per.filter(F.col("exposed_accounts") > 0).withColumn("exposed_share", F.col("exposed_accounts") / F.col("accounts"))


def moved_homes(tx: DataFrame, accounts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Transactions that are far from the home at purchase time but not from the current one, or the other way round.

    ``accounts`` holds all versions of the accounts.  The home at a time is that
    of the newest version by then, or of the earliest version before all of them.
    Only accounts with more than one home are looked at.
    """
    homes = accounts.select("account_id", "lat", "long", "updated_at").distinct()
    moved = homes.groupBy("account_id").agg(F.count_distinct(F.struct("lat", "long")).alias("_homes")).filter(F.col("_homes") > 1)
    order = Window.partitionBy("account_id").orderBy("updated_at", "lat", "long")
    then = homes.join(moved.select("account_id"), "account_id", "left_semi").select(
        "account_id", F.col("lat").alias("lat_then"), F.col("long").alias("long_then"),
        F.when(F.row_number().over(order) > 1, F.col("updated_at")).alias("_from"), F.lead("updated_at").over(order).alias("_to"),
    )
    now = current_accounts(accounts, ["lat", "long"]).select("account_id", F.col("lat").alias("lat_now"), F.col("long").alias("long_now"))
    in_force = (F.col("_from").isNull() | (F.col("t") >= F.col("_from"))) & (F.col("_to").isNull() | (F.col("t") < F.col("_to")))
    rows = _timed(tx, ["merch_lat", "merch_long"]).join(then.join(now, "account_id"), "account_id").filter(in_force)
    for side in ("then", "now"):
        rows = rows.filter(coordinates_valid(f"lat_{side}", f"long_{side}"))
        rows = with_geodesic_km(rows, f"km_{side}", "merch_lat", "merch_long", f"lat_{side}", f"long_{side}")
    far_then, far_now = F.col("km_then") > cfg.far_from_home_km, F.col("km_now") > cfg.far_from_home_km
    return rows.select("trans_num", "account_id", "km_then", "km_now", far_now.alias("far_now"), far_then.alias("_far_then")).filter(
        F.col("far_now") != F.col("_far_then")
    ).drop("_far_then")
