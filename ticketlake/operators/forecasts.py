"""Forecast of the open backlog and the days on which a market's ticket volume changed its level."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, instant_micros, lit_instant, micros, utc_date
from ticketlake.operators.conform import conform_values
from ticketlake.schema import FINISHED_STATUSES

# Daily snapshots of the backlog that the forecast learns from.
SNAPSHOTS = 28
# Tickets at the severity's share that are added to each age group.
SHRINKAGE = 20


def _age_group(created: Column, at: Column) -> Column:
    """Age on a scale that doubles from one group to the next, from an hour on."""
    return F.floor(F.log2((at - created) / MICROS_PER_HOUR + 1)).cast("int")


def backlog_clearance_forecast(tickets: DataFrame, at: datetime, days: int = 7) -> DataFrame:
    """``ticket_id, created_at, resolved_in_week, probability`` for each ticket open at ``at``.

    The forecast is the share of like tickets that were resolved within ``days``
    days of earlier snapshots of the backlog, the last of them ``days`` before
    ``at``. Like means of one severity and about the same age. A ticket still open
    at ``at`` counts in every snapshot as one that was not resolved, so long waits
    are not left out. Nothing that happened from ``at`` on is used. Tickets without
    a creation time, and finished ones without a resolution time, are left out.
    """
    now, span = instant_micros(at), days * MICROS_PER_DAY
    finished = F.coalesce(F.col("status").isin(*FINISHED_STATUSES), F.lit(False))
    rows = tickets.where(F.col("created_at").isNotNull() & (F.col("resolved_at").isNotNull() | ~finished) & (F.col("created_at") < lit_instant(at)))
    rows = rows.select("ticket_id", "created_at", "severity", micros("created_at").alias("created"), micros("resolved_at").alias("resolved"))
    # What was known then: a later resolution is none yet.
    known = rows.withColumn("resolved", F.when(F.col("resolved") < now, F.col("resolved")))
    snapshots = F.array(*(F.lit(now - span - i * MICROS_PER_DAY) for i in range(SNAPSHOTS)))
    was_open = F.filter(snapshots, lambda s: (s > F.col("created")) & F.coalesce(F.col("resolved") >= s, F.lit(True)))
    seen = known.select("severity", "created", "resolved", F.explode(was_open).alias("snapshot"))
    cleared = F.coalesce(F.col("resolved") < F.col("snapshot") + span, F.lit(False))
    groups = seen.groupBy("severity", _age_group(F.col("created"), F.col("snapshot")).alias("age")).agg(
        F.count("*").alias("n"), F.count_if(cleared).alias("cleared"))
    severities = groups.groupBy("severity").agg((F.sum("cleared") / F.sum("n")).alias("share"))
    overall = groups.agg(F.sum("cleared") / F.sum("n")).first()[0] or 0.0

    waiting = rows.where(F.col("resolved").isNull() | (F.col("resolved") >= now)).withColumn("age", _age_group(F.col("created"), F.lit(now)))
    scored = waiting.join(groups.withColumnsRenamed({"severity": "_severity", "age": "_age"}),
                          waiting["severity"].eqNullSafe(F.col("_severity")) & (waiting["age"] == F.col("_age")), "left")
    scored = scored.join(severities.withColumnRenamed("severity", "_of"), scored["severity"].eqNullSafe(F.col("_of")), "left")
    share = F.coalesce("share", F.lit(overall))
    return scored.select(
        "ticket_id", "created_at", F.coalesce(F.col("resolved") < now + span, F.lit(False)).alias("resolved_in_week"),
        ((F.coalesce("cleared", F.lit(0)) + SHRINKAGE * share) / (F.coalesce("n", F.lit(0)) + SHRINKAGE)).alias("probability"))


def level_runs(counts: list[int], penalty: float = 3.0) -> list[tuple[int, int]]:
    """First and last place of each run of a series that stays at one level.

    The runs have the least sum of squared distances from their means, plus
    ``penalty * ln(n)`` times the noise for each run. The noise is half the mean
    square of changes from one place to the next. Of equal splits that with fewest
    runs wins, then the one with the longest first run, and so on.
    """
    n, sums = len(counts), [0]
    for x in counts:
        sums.append(sums[-1] + x)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / 2 / max(n - 1, 1)
    # Squared distances are the squares less sum * sum / length of each run. Whole multiples keep ties exact.
    unit = math.lcm(*range(1, n + 1))
    gain = lambda a, b: (sums[b] - sums[a]) ** 2 * (unit // (b - a))
    squares, price = sum(x * x for x in counts) * unit, penalty * math.log(n) * noise
    # For each start, the most that runs to the end can gain, and where the first of them ends.
    best, split, least = [(gain(a, n), n) for a in range(n)], [], math.inf
    tables = []
    for runs in range(1, n + 1):
        tables.append(best)
        cost = (squares - best[0][0]) / unit + price * runs
        if cost < least:
            least, split = cost, [0]
            for table in reversed(tables):
                split.append(table[split[-1]][1])
        if price * (runs + 1) >= least or runs == n:
            break
        best = [max((gain(a, b) + best[b][0], b) for b in range(a + 1, n - runs + 1)) for a in range(n - runs)]
    return [(a, b - 1) for a, b in zip(split, split[1:])]


def volume_shift_days(tickets: DataFrame, weights: DataFrame, first: date, last: date) -> DataFrame:
    """``market, from_day, to_day, tickets, per_day``: the periods in which a market's daily volume kept its level.

    A ticket counts once a day, after its values are repaired. A market without a
    ticket in the period has no row, one without a shift has one.
    """
    day = utc_date("created_at")
    repaired = conform_values(tickets.select("ticket_id", "market", "created_at"), weights)
    daily = repaired.where(day.between(first, last)).groupBy("market", F.date_diff(day, F.lit(first)).alias("day")).agg(
        F.count_distinct("ticket_id").alias("n")).where("n > 0")

    def runs(market: pd.DataFrame) -> pd.DataFrame:
        """One row per day with tickets, so at most as many as the period has days."""
        counts = market.set_index("day")["n"].reindex(range((last - first).days + 1), fill_value=0).tolist()
        found = [(market["market"].iloc[0], first + timedelta(days=a), first + timedelta(days=b), sum(counts[a : b + 1]), sum(counts[a : b + 1]) / (b - a + 1))
                 for a, b in level_runs(counts)]
        return pd.DataFrame(found, columns=["market", "from_day", "to_day", "tickets", "per_day"])

    return daily.groupBy("market").applyInPandas(runs, "market string, from_day date, to_day date, tickets long, per_day double")
