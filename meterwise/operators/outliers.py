"""The fare cutoff (a global percentile) and the upper-tail trim.

Two modes:

* approximate: Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
  per-partition summaries merge in a tree; the value has a bounded rank error.
* exact: the lower discrete percentile, found without sorting the data or
  holding every distinct value in one task.  A sketch first brackets the
  target rank; one aggregate then counts the rows below the bracket and the
  rows of each distinct value inside it; only that bracket histogram (its
  size checked before it is collected) reaches the driver.  If the bracket is
  too wide, the sketch is refined and the step repeats.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of distinct values a bracket may hold before it is collected.
MAX_BRACKET_VALUES = 100_000


def _finite_values(df: DataFrame, col: str) -> DataFrame:
    c = F.col(col).cast("double")
    return df.select(c.alias("v")).where(c.isNotNull() & ~F.isnan(c))


def _accuracy(relative_error: float) -> int:
    return max(1, int(math.ceil(1.0 / relative_error)))


def approx_quantile(
    df: DataFrame, col: str = "fare_amount", p: float = 0.95, relative_error: float = 0.01
) -> tuple[int, float | None]:
    """(count, value) where value's rank is within ``relative_error * count`` of ``p * count``.

    NULL and NaN are ignored.  One pass: partial sketches per partition,
    merged in the final aggregate.
    """
    vals = _finite_values(df, col)
    row = vals.agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", p, _accuracy(relative_error)).alias("q"),
    ).first()
    n = int(row["n"])
    return n, (float(row["q"]) if n else None)


def target_rank(n: int, p: float) -> int:
    """Rank of the lower discrete percentile: the smallest k with k >= p * n."""
    return max(1, math.ceil(Fraction(str(p)) * n))


BRACKET_ACCURACY = 1000
BRACKET_WIDTH = 3.0 / BRACKET_ACCURACY


def bracket_probabilities(p: float) -> tuple[float, float]:
    """Probabilities of the sketch bracket around ``p``."""
    return max(0.0, p - BRACKET_WIDTH), min(1.0, p + BRACKET_WIDTH)


def quantile_stats(col: str, p: float, relative_error: float) -> list:
    """Aggregates that give (count, sketch values) for a cutoff; usable in ``DataFrame.observe``.

    With ``relative_error`` 0 the sketch values are the exact search's bracket;
    otherwise the single approximate percentile.
    """
    v = F.col(col).cast("double")
    finite = F.when(~F.isnan(v), v)
    if relative_error <= 0:
        sketch = F.percentile_approx(finite, list(bracket_probabilities(p)), BRACKET_ACCURACY)
    else:
        sketch = F.percentile_approx(finite, [p], _accuracy(relative_error))
    return [F.count(finite).alias("n"), sketch.alias("b")]


def exact_quantile(
    df: DataFrame, col: str = "fare_amount", p: float = 0.95,
    max_bracket_values: int = MAX_BRACKET_VALUES, buckets: int = 1000,
    materialize_values: bool = True, stats: tuple[int, list | None] | None = None,
) -> tuple[int, float | None]:
    """(count, value): the smallest value f with at least ``p`` of the values <= f.

    NULL and NaN are ignored; ties count with their multiplicity.  The
    bracket (lo, hi] always satisfies count(v <= lo) < k <= count(v <= hi)
    for the target rank k.  When it holds too many distinct values, one
    aggregate splits it into ``buckets`` value ranges and the bracket shrinks
    to the range holding rank k, so every round makes progress.

    With ``materialize_values`` the value column is written once to the
    scratch folder, so the passes re-read one column instead of recomputing
    the input's plan; pass False when ``df`` is already a stored table.
    ``stats`` is (count, bracket) when already gathered, e.g. observed while
    ``df`` was written (see ``quantile_stats``); it saves the sketch pass.
    """
    vals = _finite_values(df, col)
    if materialize_values:
        from meterwise.session import materialize

        if stats is None:
            vals, seen = materialize(vals, "quantile-values", observe=quantile_stats("v", p, 0.0))
            stats = (seen["n"], seen["b"])
        else:
            vals = materialize(vals, "quantile-values")
    lo_p, hi_p = bracket_probabilities(p)
    if stats is None:
        row = vals.agg(*quantile_stats("v", p, 0.0)).first()
        stats = (row["n"], row["b"])
    n = int(stats[0])
    if n == 0:
        return 0, None
    k = target_rank(n, p)
    lo = float(stats[1][0]) if lo_p > 0 else None
    hi = float(stats[1][1]) if hi_p < 1 else None
    while True:
        above_lo = F.lit(True) if lo is None else (F.col("v") > lo)
        inside = F.lit(True) if hi is None else (F.col("v") <= hi)
        # The rows at or below lo are counted apart, so the limit on the values
        # inside (lo, hi] can only tell that there are too many of them.
        below = 0 if lo is None else vals.where(F.col("v") <= lo).count()
        hist = vals.where(above_lo & inside).groupBy("v").agg(F.count("*").alias("c"))
        rows = hist.limit(max_bracket_values + 1).collect()
        band = sorted((r["v"], r["c"]) for r in rows)
        if below >= k:
            # Ties at lo reach the target rank: the answer is at or below lo.
            hi, lo = lo, None
            continue
        if len(rows) <= max_bracket_values:
            total = below + sum(c for _, c in band)
            if total < k:
                # The sketch's upper edge fell short of the target rank.
                lo, hi = hi, None
                continue
            running = below
            for value, count in band:
                running += count
                if running >= k:
                    return n, float(value)
        # Too many distinct values in (lo, hi]: split it into value ranges.
        rng = vals.where(above_lo & inside).agg(F.min("v"), F.max("v")).first()
        vmin, vmax = float(rng[0]), float(rng[1])
        width = (vmax - vmin) / buckets
        bucket = F.least(F.floor((F.col("v") - F.lit(vmin)) / F.lit(width)), F.lit(buckets - 1))
        counts = vals.where(above_lo & inside).groupBy(bucket.alias("b")).agg(
            F.count("*").alias("c"), F.max("v").alias("m")
        ).collect()
        running, prev_max = below, lo
        for r in sorted(counts, key=lambda r: r["b"]):
            if running + r["c"] >= k:
                lo, hi = prev_max, float(r["m"])
                break
            running += r["c"]
            prev_max = float(r["m"])
        else:
            lo, hi = prev_max, None


def fare_quantile(
    df: DataFrame, col: str = "fare_amount", p: float = 0.95, relative_error: float = 0.01,
    materialize_values: bool = True, stats: tuple[int, list | None] | None = None,
) -> float | None:
    """The fare cutoff: exact when ``relative_error`` is 0, else approximate.

    ``stats`` are the ``quantile_stats`` aggregates when already gathered.
    """
    if relative_error <= 0:
        return exact_quantile(df, col, p, materialize_values=materialize_values, stats=stats)[1]
    if stats is not None:
        return float(stats[1][0]) if stats[0] else None
    return approx_quantile(df, col, p, relative_error)[1]


def filter_fare_outliers(
    df: DataFrame, cutoff: float | None, col: str = "fare_amount"
) -> DataFrame:
    """Keep rows at or below the cutoff; NaN and NULL fares leave; no cutoff keeps nothing."""
    if cutoff is None:
        return df.limit(0)
    c = F.col(col)
    return df.filter((c <= F.lit(cutoff).cast(df.schema[col].dataType)) & ~F.isnan(c))


def grouped_exact_quantile(
    df: DataFrame, group: str, col: str = "fare_amount", p: float = 0.95, name: str = "cutoff",
) -> DataFrame:
    """Per group: the smallest value f with at least ``p`` of the group's values <= f.

    NULL and NaN are ignored.  A per-group sketch brackets the target rank;
    one aggregate then counts each group's rows below its bracket and groups
    the rows inside it by value, and a window over those few bracket rows per
    group finds the exact value.  Groups whose bracket misses the rank (ties
    at an edge) are redone with an open bracket.  No group's full value set is
    sorted or held by one task unless its bracket has to be opened.
    """
    v = F.col(col).cast("double")
    vals = df.select(F.col(group).alias("g"), v.alias("v")).where(v.isNotNull() & ~F.isnan(v))
    eps = 0.001
    lo_p, hi_p = max(0.0, p - 3 * eps), min(1.0, p + 3 * eps)
    frac = Fraction(str(p))
    brackets = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_p, hi_p], 1000).alias("b"),
    ).select(
        "g", "n",
        F.ceil(F.col("n") * F.lit(frac.numerator) / F.lit(frac.denominator)).cast("bigint").alias("k"),
        F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"),
    )

    def solve(brk: DataFrame) -> DataFrame:
        from meterwise.operators.zones import broadcast_if_small

        joined = vals.join(broadcast_if_small(brk), "g")
        inside = F.col("hi").isNull() | (F.col("v") <= F.col("hi"))
        key = F.when(F.col("lo").isNull() | (F.col("v") > F.col("lo")), F.col("v"))
        hist = joined.where(inside).groupBy("g", key.alias("val")).agg(F.count(F.lit(1)).alias("c"))
        below = hist.where(F.col("val").isNull()).select("g", F.col("c").alias("below"))
        band = hist.where(F.col("val").isNotNull())
        w = Window.partitionBy("g").orderBy("val")
        ranked = band.join(below, "g", "left").join(brk.select("g", "k"), "g").withColumn(
            "cum", F.coalesce("below", F.lit(0)) + F.sum("c").over(w)
        ).withColumn("prev", F.col("cum") - F.col("c"))
        return ranked.where((F.col("prev") < F.col("k")) & (F.col("cum") >= F.col("k"))).select(
            "g", F.col("val").alias(name)
        )

    first = solve(brackets)
    missing = brackets.join(first, "g", "left_anti").select(
        "g", "n", "k", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")
    )
    found = first.unionByName(solve(missing))
    return found.withColumnRenamed("g", group)
