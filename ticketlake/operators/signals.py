"""Signals for product and service quality: resolution survival, emerging issues and status history."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import lit_instant, whole_hours
from ticketlake.operators.conform import conform_values
from ticketlake.operators.ordered import consecutive_pairs
from ticketlake.schema import FINISHED_STATUSES
from ticketlake.session import checkpointed


def resolution_survival_curve(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Share of tickets still unresolved after each hour, by severity (Kaplan-Meier).

    Open tickets count as at risk up to their age at ``as_of``. Finished ones
    without a resolution time are left out, as their end is unknown. The windows
    run over one row per severity and hour.
    """
    resolved = F.col("resolved_at").isNotNull()
    end_unknown = ~resolved & F.coalesce(F.col("status").isin(*FINISHED_STATUSES), F.lit(False))
    hours = F.greatest(whole_hours("created_at", F.coalesce("resolved_at", lit_instant(as_of))), F.lit(0))
    by_hour = tickets.where(F.col("created_at").isNotNull() & ~end_unknown).groupBy("severity", hours.alias("hours")).agg(
        F.count("*").alias("n"), F.count_if(resolved).alias("resolved"))
    later = Window.partitionBy("severity").orderBy(F.desc("hours"))
    earlier = Window.partitionBy("severity").orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = by_hour.withColumn("at_risk", F.sum("n").over(later)).where("resolved > 0")
    return steps.select("severity", "hours", "at_risk", "resolved",
                        F.product(1 - F.col("resolved") / F.col("at_risk")).over(earlier).alias("unresolved_share"))


# Reference SQL (DuckDB) at 2024-03-31 01:00:00 UTC.
RESOLUTION_SURVIVAL_CURVE_SQL = """
WITH t AS (
  SELECT severity, resolved_at IS NOT NULL AS done, greatest(0, CAST(trunc(
           (coalesce(epoch_us(resolved_at), 1711846800000000) - epoch_us(created_at)) / 3600000000.0) AS BIGINT)) AS hours
  FROM tickets
  WHERE created_at IS NOT NULL AND (resolved_at IS NOT NULL OR status IS NULL OR status NOT IN ('Resolved', 'Closed'))),
h AS (SELECT severity, hours, count(*) AS n, count(*) FILTER (WHERE done) AS resolved FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY severity ORDER BY hours DESC) AS BIGINT) AS at_risk FROM h)
SELECT severity, hours, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY severity ORDER BY hours) AS unresolved_share
FROM r WHERE resolved > 0
"""


def chance_of_at_least(recent: int, n: int, share: float) -> float:
    """Probability that at least ``recent`` of ``n`` events fall into a part that each falls into with chance ``share``."""
    if recent <= 0:
        return 1.0
    odds = share / (1 - share)

    def one(k: int) -> float:
        ways = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        return math.exp(ways + k * math.log(share) + (n - k) * math.log1p(-share))

    # Terms shrink away from the mean, so the sum runs outwards from ``recent`` until they no longer matter.
    above = recent > n * share
    k = recent if above else recent - 1
    term = total = one(k)
    while term > total * 1e-17 and (k < n if above else k > 0):
        term *= (n - k) / (k + 1) * odds if above else k / (n - k + 1) / odds
        total += term
        k += 1 if above else -1
    return min(total, 1.0) if above else max(1.0 - total, 0.0)


def emerging_issue_signals(tickets: DataFrame, weights: DataFrame, as_of: datetime, recent_days: int = 7,
                           earlier_days: int = 28) -> DataFrame:
    """Tickets per vehicle model, year and issue in the last days, against the weeks before.

    ``chance`` is how likely so many recent tickets are if nothing has changed;
    the smallest come first. A ticket stored repeatedly counts once.
    """
    keys = ("model_series", "model_year", "category")
    since = as_of - timedelta(days=recent_days)
    created = F.col("created_at")
    window = tickets.where((created >= lit_instant(since - timedelta(days=earlier_days))) & (created < lit_instant(as_of)))
    conformed = conform_values(window.select("ticket_id", "created_at", *keys), weights).dropna(subset=list(keys))
    is_recent = created >= lit_instant(since)
    per_ticket = conformed.groupBy(*keys, "ticket_id").agg(
        F.max(is_recent.cast("long")).alias("recent"), F.max((~is_recent).cast("long")).alias("earlier"))
    counts = per_ticket.where("ticket_id is not null").groupBy(*keys).agg(
        F.sum("recent").alias("recent"), F.sum("earlier").alias("earlier"))
    share = recent_days / (recent_days + earlier_days)

    @F.pandas_udf("double")
    def chance(recent: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_least(r, m, share) for r, m in zip(recent.tolist(), n.tolist())], dtype="float64")

    return counts.withColumn("chance", chance("recent", F.col("recent") + F.col("earlier"))).orderBy("chance", *keys)


def ticket_status_history(tickets: DataFrame, raw_states: DataFrame, weights: DataFrame) -> DataFrame:
    """Which status each ticket held, from when to when.

    Both inputs hold ``ticket_id, status, updated_at``. If a ticket has several
    statuses at one instant, the one furthest on in the domain table counts.
    ``valid_to`` is null for a ticket's last status.
    """
    names = ("ticket_id", "status", "updated_at")
    states = checkpointed(tickets.select(*names).unionByName(raw_states.select(*names)).dropna())
    positions = weights.where("column_name = 'status'").groupBy(F.col("value").alias("status")).agg(F.max("position").alias("position"))
    ranked = conform_values(states, weights).join(positions, "status", "left")
    states = ranked.groupBy("ticket_id", "updated_at").agg(F.max(F.struct("position", "status")).alias("_last")).select(
        "ticket_id", "updated_at", F.struct(F.col("_last.status").alias("status"), "updated_at").alias("state"))
    states = checkpointed(states)
    # Most tickets have one state, which lasts. Only the others are put in order.
    per_ticket = checkpointed(states.groupBy("ticket_id").agg(F.count("*").alias("n"), F.min_by("state", "updated_at").alias("only")))
    lasting = per_ticket.where("n = 1").select(
        "ticket_id", "only.status", F.col("only.updated_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    states = checkpointed(states.join(per_ticket.where("n > 1"), "ticket_id", "left_semi"))
    # A status starts at a ticket's first state and wherever the state before it had another status.
    first = states.groupBy("ticket_id").agg(F.min_by("state", "updated_at").alias("current"))
    changes = consecutive_pairs(states, "ticket_id", ["updated_at"], "state").where("previous.status <> current.status")
    starts = checkpointed(first.unionByName(changes.select("ticket_id", "current")).select(
        "ticket_id", F.col("current.updated_at").alias("valid_from"), "current"))
    spans = consecutive_pairs(starts, "ticket_id", ["valid_from"], "current").select(
        "ticket_id", "previous.status", F.col("previous.updated_at").alias("valid_from"), F.col("current.updated_at").alias("valid_to"))
    last = starts.groupBy("ticket_id").agg(F.max_by("current", "valid_from").alias("last")).select(
        "ticket_id", "last.status", F.col("last.updated_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return spans.unionByName(last).unionByName(lasting)
