"""Exact and approximate rank statistics per group.

Exact percentiles come from a value histogram: rows are first counted per
(group, value) with map-side partial aggregation, so even a group holding a
third of all rows shrinks to one row per distinct value before any shuffle.
A running count over that small histogram then finds the value at 1-based
position ``ceil(p * n)``. This is exact for the integer hour values the
reports rank, whose distinct count is small.

Approximate percentiles use Spark's mergeable quantile sketch
(``percentile_approx``), whose rank error is ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numeric import ceil_rank

# Rank error of the approximate sketches: n / APPROX_ACCURACY.
APPROX_ACCURACY = 1000


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value) for non-null values."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))


def exact_rank_stats(df: DataFrame, keys: Sequence[str], value: str,
                     percents: Mapping[str, int], count_name: str | None = None,
                     mean_sum_name: str | None = None) -> DataFrame:
    """Per group: the value at position ``ceil(p * n)`` for each named percent.

    ``percents`` maps output names to whole percents (50 for the median).
    Optionally also returns the group's row count and the sum of values (for a
    mean), both computed from the same histogram.
    """
    hist = value_histogram(df, keys, value)
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = hist.withColumns({
        "_cum": F.sum("_n").over(ordered),
        "_tot": F.sum("_n").over(whole),
    })
    aggs = [
        F.min(F.when(F.col("_cum") >= ceil_rank(F.col("_tot"), pct), F.col(value))).alias(name)
        for name, pct in percents.items()
    ]
    if count_name:
        aggs.append(F.sum("_n").alias(count_name))
    if mean_sum_name:
        aggs.append(F.sum(F.col(value).cast("long") * F.col("_n")).alias(mean_sum_name))
    return hist.groupBy(*keys).agg(*aggs)


def rank_stats_from_histogram(hist: DataFrame, keys: Sequence[str], value: str, weight: str,
                              percents: Mapping[str, int], extra_sums: Sequence[str] = ()) -> DataFrame:
    """Per group: the value at position ``ceil(p * n)`` from a weighted histogram.

    ``hist`` holds one row per (keys, value) standing for ``weight`` rows. A
    null value is a bucket of rows without a value: it counts in
    ``extra_sums`` but not in the ranks, ``_n`` (rows with a value) or ``_s``
    (sum of values, for a mean).
    """
    w = F.when(F.col(value).isNotNull(), F.col(weight)).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumns({"_w": w, "_cum": F.sum(w).over(ordered), "_tot": F.sum(w).over(Window.partitionBy(*keys))})
    aggs = [
        F.min(F.when(F.col(value).isNotNull() & (F.col("_cum") >= ceil_rank(F.col("_tot"), pct)),
                     F.col(value))).alias(name)
        for name, pct in percents.items()
    ]
    aggs += [F.sum("_w").alias("_n"), F.sum(F.col(value).cast("long") * F.col(weight)).alias("_s")]
    aggs += [F.sum(c).alias(c) for c in extra_sums]
    return h.groupBy(*keys).agg(*aggs)


def approx_rank_stats(df: DataFrame, keys: Sequence[str], value: str,
                      percents: Mapping[str, int], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: sketch estimates of the named percentiles and the exact count."""
    names = list(percents)
    probs = [percents[n] / 100.0 for n in names]
    est = F.percentile_approx(F.col(value), probs, accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), est.alias("_est"))
    return out.select(*keys, "n", *[F.col("_est")[i].alias(n) for i, n in enumerate(names)])
