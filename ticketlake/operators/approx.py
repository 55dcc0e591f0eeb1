"""Approximate reports for very large tables: sketches with stated error.

* Percentiles use Spark's quantile sketch (``percentile_approx``) with rank
  error ``n / accuracy``; the sketch merges per task, so a dealer holding a
  tenth of all rows is summarised map-side like any other.
* Distinct customers use HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation, far inside a 5% bound.
* Heavy dealers: the per-dealer counts are pre-aggregated in every task and
  merged once, which is exact and still a single pass over the table; the
  share threshold uses the grand total as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.time import whole_hours
from ticketlake.operators.percentiles import APPROX_ACCURACY, approx_rank_stats
from ticketlake.session import checkpointed

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_resolution_percentiles(tickets: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per severity: exact row count, sketch median and 95th percentile of resolution hours."""
    hours = tickets.select("severity", whole_hours("created_at", "resolved_at").alias("h"))
    out = approx_rank_stats(hours, ["severity"], "h", {"median_res_hrs": 50, "p95_res_hrs": 95}, accuracy)
    return out.select("severity", "n", F.col("median_res_hrs").cast("long"), F.col("p95_res_hrs").cast("long"))


def approx_dealer_resolution_median(tickets: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per dealer: exact row count and sketch median of resolution hours."""
    hours = tickets.select("dealer_id", whole_hours("created_at", "resolved_at").alias("h"))
    out = approx_rank_stats(hours, ["dealer_id"], "h", {"median_res_hrs": 50}, accuracy)
    return out.select("dealer_id", "n", F.col("median_res_hrs").cast("long"))


def approx_distinct_customers_by_market(tickets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per market: exact rows and an estimate of distinct non-null customers."""
    return tickets.groupBy("market").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers"),
    )


def approx_top_dealers(tickets: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Dealers holding at least ``min_share`` of all rows with a dealer, with counts."""
    rows = tickets.where(F.col("dealer_id").isNotNull())
    counts = checkpointed(rows.groupBy("dealer_id").agg(F.count("*").alias("est_tickets")))
    total = counts.select(F.sum("est_tickets")).scalar()
    return counts.where(F.col("est_tickets") >= F.lit(min_share) * total)
