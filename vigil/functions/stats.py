"""Distribution summaries computed as distributed aggregates.

Every summary first reduces the data with a grouped aggregate (partial
aggregation on the map side); only bounded results such as a min/max pair
or a fixed number of bins reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import cut_lineage

#: Accuracy of the sketches that :func:`exact_quantiles` starts from; results don't depend on it.
_ACCURACY = 10_000
#: Terms of the kernel's expansion around a cell, and how far it reaches: beyond, it is below 1e-18.
_MOMENTS, _REACH = 16, 6.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_range(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(value), F.max(value)).first()
    return row[0], row[1]


def widened(lo: float, hi: float) -> tuple[float, float]:
    """A single distinct value gets the range ``[v - 0.5, v + 0.5]``."""
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def bin_index(value: Column, lo: Column | float, width: Column | float, bins: int) -> Column:
    """Equal-width bin of ``value``; the last bin is closed on the right."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    w_c = width if isinstance(width, Column) else F.lit(width)
    raw = F.floor((value - lo_c) / w_c).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bin, lower, upper, count`` for every bin from min to max; no rows for no values."""
    vals = df.select(_col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = value_range(vals, "v")
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = widened(lo, hi)
    w = (hi - lo) / bins
    counts = vals.groupBy(bin_index(F.col("v"), lo, w, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def grouped_histogram(df: DataFrame, group: str, value: str, bins: int = 20) -> DataFrame:
    """A histogram per group value, each over its own min to max, empty bins kept."""
    vals = df.select(group, _col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    ranges = vals.groupBy(group).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        group,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    counts = (
        vals.join(ranges, group)
        .groupBy(group, bin_index(F.col("v"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, [group, "bin"], "left").select(
        group,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 20, by: list[str] = ()) -> DataFrame:
    """Non-empty 2-D cells ``x_bin, y_bin`` (with lower edges) of rows where both values exist."""
    vals = df.select(*by, _col(x).cast("double").alias("_x"), _col(y).cast("double").alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    row = vals.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if row[0] is None:
        return vals.limit(0).select(*by, F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"),
                                    F.lit(0.0).alias("x_lower"), F.lit(0.0).alias("y_lower"),
                                    F.lit(0).cast("bigint").alias("count"))
    xlo, xhi = widened(row[0], row[1])
    ylo, yhi = widened(row[2], row[3])
    xw, yw = (xhi - xlo) / bins, (yhi - ylo) / bins
    cells = vals.groupBy(
        *by, bin_index(F.col("_x"), xlo, xw, bins).alias("x_bin"), bin_index(F.col("_y"), ylo, yw, bins).alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("count"))
    return cells.select(
        *by, "x_bin", "y_bin",
        (F.lit(xlo) + F.col("x_bin") * F.lit(xw)).alias("x_lower"),
        (F.lit(ylo) + F.col("y_bin") * F.lit(yw)).alias("y_lower"),
        "count",
    )


def ranked_values(df: DataFrame, by: str, value: str) -> DataFrame:
    """``by, v, n, before, total``: each distinct value of a group with how many rows have it, how many less, and all.

    Quantiles follow from it without any task holding all values of a group.
    """
    vals = df.select(by, _col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    return ranked_counts(vals.groupBy(by, "v").agg(F.count(F.lit(1)).alias("n")), by)


def ranked_counts(counts: DataFrame, by: str) -> DataFrame:
    """:func:`ranked_values` from rows ``by, v, n`` that are counted already."""
    counts = descending_running_totals(counts, by, "v", ["n"])
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    return counts.join(totals, by).select(
        by, "v", "n", (F.col("total") - F.col("cum_n")).alias("before"), "total"
    )


def quantile(q: float) -> Column:
    """Aggregate over :func:`ranked_values`: the exact quantile by linear interpolation at rank ``(total - 1) * q``."""
    at = (F.col("total") - 1) * F.lit(q)

    def ranked(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("v")))

    low, high = ranked(F.floor(at)), ranked(F.ceil(at))
    return low + (high - low) * F.max(at - F.floor(at))


def _whiskers(low: Column, high: Column, rows: Column) -> list[Column]:
    """Last values within the fences ``low`` and ``high``, and how many ``rows`` lie beyond them."""
    v = F.col("v")
    return [
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < low) | (v > high), rows)), F.lit(0)).cast("bigint").alias("outliers"),
    ]


def box_stats(df: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Quartiles by linear interpolation, whiskers at the last values within 1.5 IQR, outliers.

    A value lies below the low whisker exactly when it lies below the lower
    fence (and likewise above), so whiskers and outliers come from one pass.
    """
    if not by:
        vals = cut_lineage(df.select(_col(value).cast("double").alias("v")).filter(F.col("v").isNotNull()))
        q1, median, q3 = (quantiles["v"] for quantiles in exact_quantile_sets(vals, ["v"], (0.25, 0.5, 0.75)))
        if median is None:
            return vals.select(F.lit(0).cast("bigint").alias("n"), *[F.col("v").alias(c) for c in ("q1", "median", "q3", "whisker_low", "whisker_high")],
                               F.lit(0).cast("bigint").alias("outliers"))
        fences = F.lit(q1 - 1.5 * (q3 - q1)), F.lit(q3 + 1.5 * (q3 - q1))
        quartiles = [F.lit(q).alias(name) for q, name in ((q1, "q1"), (median, "median"), (q3, "q3"))]
        return vals.agg(F.count(F.lit(1)).alias("n"), *_whiskers(*fences, F.lit(1))).select(
            "n", *quartiles, "whisker_low", "whisker_high", "outliers"
        )
    values = ranked_values(df, by, value)
    q = values.groupBy(by).agg(quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    return values.join(q, by).groupBy(by, F.col("total").alias("n"), "q1", "median", "q3").agg(*_whiskers(F.col("_lo"), F.col("_hi"), F.col("n")))


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid from min to max.

    A fast Gauss transform: values are summed into cells narrower than the
    kernel, each with the moments of its values around its centre.  A cell then
    acts on the grid points near it through the Hermite expansion of the kernel,
    which equals the sum over single values to about 1e-12.  The work after the
    one aggregate depends on the range in bandwidths, not on how many values there are.
    """
    vals = df.select(_col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = row["n"], row["s"], row["lo"], row["hi"]
    empty = "point int, x double, density double"
    if n is None or n < 2 or not s or lo == hi:
        return df.sparkSession.createDataFrame([], empty)
    scale = math.sqrt(2) * s * n ** (-0.2)  # the kernel is exp(-u * u) for u in this unit
    step = (hi - lo) / (points - 1)
    width = scale / 2
    cell = F.floor((F.col("v") - lo) / width)
    apart = (F.col("v") - (lo + (F.col("_cell") + 0.5) * width)) / scale
    cells = vals.withColumn("_cell", cell).withColumn("_d", apart).groupBy("_cell").agg(
        F.array(*[F.sum(F.pow("_d", F.lit(k))) / math.factorial(k) for k in range(_MOMENTS)]).alias("_moments")
    ).withColumn("_centre", lo + (F.col("_cell") + 0.5) * width)
    reach = _REACH * scale
    first = F.greatest(F.ceil((F.col("_centre") - reach - lo) / step), F.lit(0))
    last = F.least(F.floor((F.col("_centre") + reach - lo) / step), F.lit(points - 1))
    near = cells.filter(first <= last).withColumn("point", F.explode(F.sequence(first, last)))
    near = near.withColumn("_u", (lo + F.col("point") * step - F.col("_centre")) / scale)

    def add_term(acc: Column, moment: Column) -> Column:
        """Adds a moment times its Hermite polynomial, and finds the next one: H(k+1) = 2 u H(k) - 2 k H(k-1)."""
        after = 2 * F.col("_u") * acc["h"] - 2 * acc["k"] * acc["before"]
        return F.struct((acc["sum"] + moment * acc["h"]).alias("sum"), after.alias("h"), acc["h"].alias("before"), (acc["k"] + 1).alias("k"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("h"), F.lit(0.0).alias("before"), F.lit(0.0).alias("k"))
    part = F.exp(-F.col("_u") * F.col("_u")) * F.aggregate("_moments", start, add_term, lambda acc: acc["sum"])
    sums = near.groupBy("point").agg(F.sum(part).alias("_sum"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    return grid.join(sums, "point", "left").select(
        "point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.coalesce("_sum", F.lit(0.0)) / (n * scale * math.sqrt(math.pi))).alias("density"),
    )


def descending_running_totals(df: DataFrame, group: str, order: str, sums: list[str]) -> DataFrame:
    """Adds ``cum_<c>``, the running total of each ``c`` in ``sums`` in descending ``order`` within ``group``.

    ``df`` holds one row per (group, order value).  Rows are range-partitioned,
    so that crowded values spread over as many tasks as they need; the split is
    pinned in the shared folder.  Totals within a part come from a window, and
    each part adds those of the parts before it.
    """
    parts = cut_lineage(df.repartitionByRange(F.col(group), F.desc(order)).withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy(group, "_part").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(group, "_part").agg(*[F.sum(c).alias(f"_in_{c}") for c in sums]).select(
        group, "_part", *[F.coalesce(F.sum(f"_in_{c}").over(above), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    within = parts.select("*", *[F.sum(c).over(inner).alias(f"_in_{c}") for c in sums])
    return within.join(offsets, [group, "_part"]).select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums]
    )


def exact_quantiles(df: DataFrame, columns: list[str], q: float = 0.5) -> dict[str, float | None]:
    """Exact quantile of each column (linear interpolation at rank ``(n - 1) * q``), without gathering values."""
    return exact_quantile_sets(df, columns, (q,))[0]


def exact_quantile_sets(df: DataFrame, columns: list[str], shares: tuple[float, ...]) -> list[dict[str, float | None]]:
    """:func:`exact_quantiles` for several ``shares`` at once.

    Narrows an open interval around each wanted rank: a mergeable sketch picks
    two values near the rank, and counts below and up to them tell whether one
    of them is the answer or between which values it lies.  Two or three rounds
    of two aggregates do for any number of rows and columns.
    """
    if not columns:
        return [{} for _ in shares]
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    counts = vals.agg(*[F.count(c).alias(c) for c in columns]).first()
    places = {(c, q): (counts[c] - 1) * q for c in columns for q in shares if counts[c]}
    # (column, rank) -> lower bound, upper bound, values up to the lower bound, values between the bounds
    open_ = {(c, r): (None, None, 0, counts[c]) for (c, _), at in places.items() for r in (math.floor(at), math.ceil(at))}
    found: dict[tuple[str, int], float] = {}
    while open_:
        wanted = list(open_.items())
        sketches: dict[tuple, list[float]] = {}  # one per column and interval, for all ranks in it
        for (c, r), (low, high, before, inside) in wanted:
            share, slack = (r - before + 0.5) / inside, 2.0 / _ACCURACY
            sketches.setdefault((c, low, high), []).extend([max(0.0, share - slack), min(1.0, share + slack)])
        picks = []
        for (c, low, high), near in sketches.items():
            v = F.col(c)
            within = (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)
            picks.append(F.percentile_approx(F.when(within, v), near, _ACCURACY))
        values = {k: iter(v) for k, v in zip(sketches, vals.agg(*[p.alias(f"p{i}") for i, p in enumerate(picks)]).first())}
        pairs = [(next(values[c, low, high]), next(values[c, low, high])) for (c, _), (low, high, _, _) in wanted]
        tried = list({(c, x): None for ((c, _), _), pair in zip(wanted, pairs) for x in pair})
        sums = [F.count_if(test) for c, x in tried for test in (F.col(c) < x, F.col(c) <= x)]
        counted = vals.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        below = {at: counted[2 * i : 2 * i + 2] for i, at in enumerate(tried)}
        for (key, (low, high, before, inside)), (x, y) in zip(wanted, pairs):
            (under_x, to_x), (under_y, to_y) = below[key[0], x], below[key[0], y]
            if under_x <= key[1] < to_x:
                found[key] = x
            elif under_y <= key[1] < to_y:
                found[key] = y
            elif key[1] < under_x:
                open_[key] = (low, x, before, under_x - before)
            elif key[1] < under_y:
                open_[key] = (x, y, to_x, under_y - to_x)
            else:
                open_[key] = (y, high, to_y, before + inside - to_y)
            if key in found:
                del open_[key]
    out: list[dict[str, float | None]] = []
    for q in shares:
        ends = {c: (found[c, math.floor(at)], found[c, math.ceil(at)], at % 1) for (c, own), at in places.items() if own == q}
        out.append({c: ends[c][0] + (ends[c][1] - ends[c][0]) * ends[c][2] if c in ends else None for c in columns})
    return out
