"""Dealer analytics: scorecard and breach ranking within each market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numeric import mean_tenths, pct_tenths
from ticketlake.functions.sla import is_open
from ticketlake.functions.time import week_start, whole_hours
from ticketlake.operators.percentiles import rank_stats_from_histogram


def dealer_scorecard(tickets: DataFrame) -> DataFrame:
    """Per dealer: volume, stored breaches and rate, open backlog, mean and median resolution hours.

    One scan builds a (dealer, whole resolution hours) histogram that also
    carries row, breach and backlog counts (unresolved rows form the null-hour
    bucket). Every figure, the median included, is read from that histogram,
    so the hot dealer holding a tenth of all tickets is reduced map-side like
    every other one.
    """
    hist = tickets.groupBy("dealer_id", whole_hours("created_at", "resolved_at").alias("h")).agg(
        F.count("*").alias("tickets"),
        F.count_if(F.col("sla_breached")).alias("breached"),
        F.count_if(is_open()).alias("open_tickets"),
    )
    stats = rank_stats_from_histogram(hist, ["dealer_id"], "h", "tickets", {"median_res_hrs": 50},
                                      extra_sums=("tickets", "breached", "open_tickets"))
    return stats.select(
        "dealer_id", F.col("tickets").cast("long"), F.col("breached").cast("long"),
        pct_tenths(F.col("breached"), F.col("tickets")).alias("breach_pct"),
        F.col("open_tickets").cast("long"),
        F.when(F.col("_n") > 0, mean_tenths(F.col("_s"), F.col("_n"))).alias("avg_res_hrs"),
        F.col("median_res_hrs").cast("long"),
    )


DEALER_SCORECARD_SQL = """
WITH h AS (SELECT dealer_id, CAST(trunc((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS h
           FROM tickets WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL),
k AS (SELECT dealer_id, h, row_number() OVER (PARTITION BY dealer_id ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY dealer_id) AS n FROM h),
s AS (SELECT dealer_id, sign(sum(h)) * ((20 * abs(sum(h)) + count(*)) // (2 * count(*))) / 10.0 AS avg_res_hrs,
             min(h) FILTER (WHERE rn >= (n + 1) // 2) AS median_res_hrs FROM k GROUP BY 1),
m AS (SELECT dealer_id, count(*) AS tickets, count(*) FILTER (WHERE sla_breached) AS breached,
             count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Resolved', 'Closed')) AS open_tickets
      FROM tickets GROUP BY 1)
SELECT m.dealer_id, tickets, breached, ((2000 * breached + tickets) // (2 * tickets)) / 10.0 AS breach_pct,
       open_tickets, avg_res_hrs, median_res_hrs
FROM m LEFT JOIN s ON m.dealer_id IS NOT DISTINCT FROM s.dealer_id
"""


def dealer_breach_rank_in_market(tickets: DataFrame) -> DataFrame:
    """Dealers ranked within their market by stored breach rate, worst first.

    Ties share a rank and the next rank skips. Rates are compared unrounded as
    high-precision decimals, so different fractions never tie by rounding.
    """
    pairs = tickets.groupBy("market", "dealer_id").agg(
        F.count("*").alias("tickets"), F.count_if(F.col("sla_breached")).alias("breached"))
    ratio = F.col("breached").cast("decimal(20,0)") / F.col("tickets").cast("decimal(20,0)")
    w = Window.partitionBy("market").orderBy(ratio.desc())
    return pairs.select(
        "market", "dealer_id", "tickets", "breached",
        pct_tenths(F.col("breached"), F.col("tickets")).alias("breach_pct"),
        F.rank().over(w).cast("long").alias("breach_rank"),
    )


DEALER_BREACH_RANK_IN_MARKET_SQL = """
WITH p AS (SELECT market, dealer_id, count(*) AS tickets, count(*) FILTER (WHERE sla_breached) AS breached
           FROM tickets GROUP BY 1, 2)
SELECT a.market, a.dealer_id, a.tickets, a.breached, ((2000 * a.breached + a.tickets) // (2 * a.tickets)) / 10.0 AS breach_pct,
       1 + (SELECT count(*) FROM p b WHERE b.market IS NOT DISTINCT FROM a.market
              AND b.breached * a.tickets > a.breached * b.tickets) AS breach_rank
FROM p a
"""


def dealer_weekly_breach_rate(tickets: DataFrame) -> DataFrame:
    """Stored breach rate per dealer and creation week (Monday 00:00 UTC), to
    see whether a dealer's breaches grow with its backlog."""
    return (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy("dealer_id", week_start("created_at").alias("week_start"))
        .agg(F.count("*").alias("total"), F.count_if(F.col("sla_breached")).alias("breached"))
        .withColumn("breach_pct", pct_tenths(F.col("breached"), F.col("total")))
    )


DEALER_WEEKLY_BREACH_RATE_SQL = """
SELECT dealer_id,
       to_timestamp(((epoch_us(created_at) // 86400000000) - ((epoch_us(created_at) // 86400000000 + 3) % 7)) * 86400)
           AS week_start,
       count(*) AS total, count(*) FILTER (WHERE sla_breached) AS breached,
       ((2000 * count(*) FILTER (WHERE sla_breached) + count(*)) // (2 * count(*))) / 10.0 AS breach_pct
FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
