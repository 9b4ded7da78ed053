"""Preparation of landing data: dedup, account dimension, conforming and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.geo import coordinates_valid
from vigil.functions.times import event_time, iso_time, iso_time_valid

TRANSACTION_COLUMNS = [
    "trans_num", "account_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
    "unix_time", "merch_lat", "merch_long", "is_fraud", "received_at",
]
#: Copies of one row that are written out together.
_COPIES = 10_000
REQUIRED_COLUMNS = ("trans_num", "trans_date_trans_time", "amt", "merchant", "category")


def deduplicate_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``trans_num``; re-deliveries are exact copies, so any copy will do.

    Because copies are equal in every column, ``distinct`` over any
    projection that keeps ``trans_num`` leaves exactly one row per
    transaction.  Projecting first (``columns``) lets the Parquet scan read
    only those columns and keeps the shuffle narrow; the distinct runs as a
    hash aggregate with map-side combine, so copies collapse before the
    shuffle.
    """
    if columns:
        keep = ["trans_num"] + [c for c in dict.fromkeys(columns) if c != "trans_num" and c in tx.columns]
        tx = tx.select(*keep)
    return tx.distinct()


def current_accounts(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every account, with its creation time parsed and validated.

    ``columns`` limits the carried fields (``updated_at`` and the creation
    date are always kept), so the scan of the account table stays narrow.
    """
    keep = set(columns or accounts.columns) | {"updated_at", "account_creation_date"}
    others = [c for c in accounts.columns if c != "account_id" and c in keep]
    latest = (
        accounts.groupBy("account_id")
        .agg(F.max_by(F.struct(*others), F.coalesce("updated_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("_v"))
        .select("account_id", *[F.col(f"_v.{c}").alias(c) for c in others])
    )
    return latest.withColumn("created_at", iso_time("account_creation_date")).withColumn(
        "creation_valid", iso_time_valid("account_creation_date")
    )


def upsert_accounts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge account versions: a newer version replaces the stored one, an older one is ignored."""
    cols = [c for c in stored.columns if c not in ("created_at", "creation_valid")]
    return current_accounts(stored.select(cols).unionByName(incoming.select(cols)))


def attach_accounts(tx: DataFrame, current: DataFrame) -> DataFrame:
    """Left-join each transaction to its current account by exact ``account_id``.

    Adds ``home_lat``, ``home_long``, ``created_at``, ``creation_valid`` and
    ``account_found``.  Catalyst picks a broadcast when the account dimension
    is small enough at run time (AQE), and a skew-split sort-merge join
    otherwise, so a hot account does not pin one task.
    """
    side = current.select(
        "account_id",
        F.col("lat").alias("home_lat"),
        F.col("long").alias("home_long"),
        "created_at",
        "creation_valid",
        F.lit(True).alias("account_found"),
    )
    return tx.join(side, "account_id", "left").withColumn(
        "account_found", F.coalesce(F.col("account_found"), F.lit(False))
    )


def conform(df: DataFrame, required=REQUIRED_COLUMNS, label: str = "is_fraud") -> DataFrame:
    """Fail on missing required columns, naming them; add an absent label as 0."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if label not in df.columns:
        df = df.withColumn(label, F.lit(0).cast("int"))
    return df


def with_row_keys(df: DataFrame, key: str = "trans_num") -> DataFrame:
    """Give rows without a key a lasting one, and an ``occurrence`` that numbers equal rows from 1.

    The key is a digest of the row's other values and its occurrence.  It stays
    the same in every run, partitioning and column order, and whatever other
    rows there are.  Rows that have a key keep it; their occurrence is null.

    Equal rows are counted, which combines them before the shuffle, and written
    out again in two steps, so that no task holds or expands all copies of a
    row that repeats very often.
    """
    values = [c for c in df.columns if c != key]
    copies = (df.filter(F.col(key).isNull()) if key in df.columns else df).groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
    parts = copies.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / _COPIES).cast("int"))))
    first = F.col("_part").cast("bigint") * _COPIES + 1
    many = parts.filter(F.col("_n") > _COPIES).repartition(F.xxhash64(*values), "_part")
    numbered = parts.filter(F.col("_n") <= _COPIES).unionByName(many).withColumn(
        "occurrence", F.explode(F.sequence(first, F.least(first + _COPIES - 1, F.col("_n"))))
    )
    instants = {f.name for f in df.schema if f.dataType.typeName() == "timestamp"}  # whose text depends on the session's zone
    nested = {f.name for f in df.schema if f.dataType.typeName() in ("array", "map", "struct")}
    exact = [(F.unix_micros(c) if c in instants else F.col(c) if c in nested else F.col(c).cast("string")).alias(c) for c in sorted(values)]
    content = F.to_json(F.struct(F.struct(*exact).alias("row"), "occurrence"), {"ignoreNullFields": "false"})
    found = numbered.select(F.sha2(content, 256).alias(key), "occurrence", *values)
    if key not in df.columns:
        return found
    kept = df.filter(F.col(key).isNotNull()).select(F.col(key).cast("string").alias(key), F.lit(None).cast("bigint").alias("occurrence"), *values)
    return kept.unionByName(found)


def coerce_types(tx: DataFrame) -> DataFrame:
    """Malformed event times and out-of-range merchant coordinates become null."""
    lat_ok = F.abs(F.col("merch_lat")) <= 90
    lon_ok = F.abs(F.col("merch_long")) <= 180
    return tx.select(
        "trans_num",
        event_time("trans_date_trans_time").alias("event_time"),
        "amt",
        F.when(lat_ok, F.col("merch_lat")).alias("merch_lat"),
        F.when(lon_ok, F.col("merch_long")).alias("merch_long"),
    ).withColumn("time_ok", F.col("event_time").isNotNull())


def row_index(df: DataFrame, order: list[str], name: str = "row_idx", partitions: int | None = None) -> DataFrame:
    """Dense 0-based position of every row in ``order`` without a single-task window.

    Rows are range-partitioned, sorted and numbered within their part as they
    are stored in the shared folder (so every later read sees the same split);
    each part then adds the number of rows before it, from a table of one row
    per part.  The stored rows don't move again.
    """
    from vigil.session import cut_lineage

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the part in its upper bits and the place there in the lower 33.
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + place).drop("_part", "_off", "_at")


def smallest_hashes(df: DataFrame, n: int, hashed: str, key: str) -> DataFrame:
    """The ``n`` rows with the smallest 64-bit hashes, ties by ``key``.

    One count per leading 16 bits shows below which of them the ``n``-th hash
    lies.  All rows with lower ones are in; only those that share its leading
    bits, one in 65,536, have to be put in order.
    """
    lead = F.shiftright(hashed, 48)
    taken, edge = 0, None
    for r in df.groupBy(lead.alias("lead")).count().orderBy("lead").collect():
        edge = r["lead"]
        if taken + r["count"] >= n:
            break
        taken += r["count"]
    if edge is None:
        return df.limit(0)
    return df.filter(lead < edge).unionByName(df.filter(lead == edge).orderBy(hashed, key).limit(max(0, n - taken)))


def sample_rows(tx: DataFrame, n: int, seed: int, key: str = "trans_num") -> DataFrame:
    """Exactly ``n`` rows, reproducible for ``seed`` whatever the partitioning.

    Without replacement when ``n`` fits the population: the ``n`` smallest
    seeded hashes, numbered in their order.  Otherwise ``n`` independent draws,
    each a seeded uniform position joined to a distributed row index.  Neither
    way do all sampled rows pass one task.
    """
    pop = deduplicate_transactions(tx)
    total = pop.count()
    if total == 0 or n <= 0:
        return pop.limit(0).withColumn("draw", F.lit(0).cast("bigint"))
    hashed = pop.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    if n <= total:
        picked = row_index(smallest_hashes(hashed, n, "_h", key), ["_h", key], "draw")
        return picked.withColumn("draw", (F.col("draw") + 1).cast("bigint")).drop("_h")
    indexed = row_index(hashed, ["_h", key]).drop("_h")
    draws = df_range(pop, n).withColumn(
        "row_idx", F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col("draw")), F.lit(total))
    )
    return draws.join(indexed, "row_idx").drop("row_idx")


def df_range(like: DataFrame, n: int) -> DataFrame:
    return like.sparkSession.range(1, n + 1).withColumnRenamed("id", "draw")


def align_by_position(frames: dict[str, DataFrame], order: dict[str, list[str]]) -> DataFrame:
    """Pair rows of outputs that share no key by their position in each one's ``order``.

    Each output becomes a struct column named after it; the shorter outputs
    are padded with nulls.  Positions come from :func:`row_index`, so no
    single task numbers a whole output.
    """
    aligned = None
    for name, df in frames.items():
        indexed = row_index(df, order[name], "position").select("position", F.struct(*df.columns).alias(name))
        aligned = indexed if aligned is None else aligned.join(indexed, "position", "full_outer")
    return aligned
