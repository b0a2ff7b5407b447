"""Exact, linearly interpolated quantiles that never hold all distinct values in one task.

Spark's ``percentile`` aggregate merges a map of every distinct value into a single
final task. Here the work is split by value range instead:

1. a histogram ``(column, value, count)`` is built with map-side partial aggregation;
   its three readers below share one shuffle (Spark reuses the identical exchange);
2. ``percentile_approx`` over the distinct values (a bounded sketch) gives bucket bounds,
   so each bucket holds about the same number of distinct values;
3. per-bucket totals (at most ``buckets`` rows per column) give each bucket's first rank;
4. only the one or two buckets holding the ranks around the wanted position are sorted,
   each in its own window partition.

The result equals ``percentile``: position ``q * (n - 1)`` over the non-null values,
interpolated between the values at the ranks below and above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128
_SKETCH_ACCURACY = 10000


def exact_quantiles(df: DataFrame, columns: dict[str, str], q: float,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row with the exact ``q`` quantile of each column, as double.

    ``columns`` maps each input column to the name of its quantile in the result. A
    column with no non-null value gives null.
    """
    return values_at(df, {out: (c, quantile_position(q)) for c, out in columns.items()}, buckets)


def quantile_position(q: float) -> Callable[[Column], Column]:
    """Where the ``q`` quantile lies among n sorted values: ``q * (n - 1)``."""
    return lambda n: (n - 1).cast("double") * F.lit(q)


def values_at(df: DataFrame, wanted: dict[str, tuple[str, Callable[[Column], Column]]],
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row with, per result name, a column's value at a position in its sorted order.

    ``wanted`` maps the result name to the input column and a function from the number of
    non-null values to the 0-based position; between two ranks the value is interpolated.
    """
    names = sorted({c for c, _ in wanted.values()})
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")) for i, c in enumerate(names)
    ])).alias("e")).select("e.k", "e.v").where(F.col("v").isNotNull())
    hist = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))

    fractions = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy("k").agg(F.percentile_approx("v", fractions, _SKETCH_ACCURACY).alias("bounds"))
    # Bucket = number of bounds below the value: non-decreasing in the value, so buckets
    # are ordered ranges. ``bounds`` has one row per column and is broadcast.
    bucketed = hist.join(F.broadcast(bounds), "k").select(
        "k", "v", "n", F.size(F.filter("bounds", lambda b: b < F.col("v"))).alias("bucket"))

    by_col = Window.partitionBy("k")
    totals = bucketed.groupBy("k", "bucket").agg(F.sum("n").alias("n")).withColumns({
        "end": F.sum("n").over(by_col.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("n").over(by_col),
    })
    # One row per wanted value (w) and bucket of its column.
    places = F.explode(F.array(*[
        F.struct(F.lit(w).alias("w"), F.lit(names.index(c)).alias("of"), at(F.col("total")).cast("double").alias("pos"))
        for w, (c, at) in enumerate(wanted.values())]))
    totals = totals.select("k", "bucket", "end", (F.col("end") - F.col("n")).alias("start"), places.alias("p")).where(
        F.col("k") == F.col("p.of")).select("k", "bucket", "start", "end", "p.w", "p.pos").withColumns({
            "lo": F.floor("pos"), "hi": F.ceil("pos")})

    def holds(rank: str, start: str, end: str):
        return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(end))

    # At most two buckets per wanted value hold its two ranks.
    targets = totals.where(holds("lo", "start", "end") | holds("hi", "start", "end")).select(
        "k", "bucket", "start", "w", "pos", "lo", "hi")
    within = Window.partitionBy("w", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.join(F.broadcast(targets), ["k", "bucket"]).withColumn(
        "r_end", F.col("start") + F.sum("n").over(within)).withColumn("r_start", F.col("r_end") - F.col("n"))
    # One global aggregate picks, per wanted value, the values at the two ranks.
    def of(i: int, c):
        return F.when(F.col("w") == i, c)

    picked = ranked.agg(*[agg for i in range(len(wanted)) for agg in (
        F.min(of(i, F.when(holds("lo", "r_start", "r_end"), F.col("v")))).alias(f"v_lo{i}"),
        F.min(of(i, F.when(holds("hi", "r_start", "r_end"), F.col("v")))).alias(f"v_hi{i}"),
        F.max(of(i, F.col("pos"))).alias(f"pos{i}"), F.max(of(i, F.col("lo"))).alias(f"lo{i}"),
        F.max(of(i, F.col("hi"))).alias(f"hi{i}"))])

    def value(i: int):
        v_lo, v_hi, p, lo, hi = (F.col(f"{n}{i}") for n in ("v_lo", "v_hi", "pos", "lo", "hi"))
        return (F.when((lo == hi) | (v_lo == v_hi), v_lo)
                .otherwise((hi - p) * v_lo + (p - lo) * v_hi))

    return picked.select(*[value(i).alias(name) for i, name in enumerate(wanted)])
