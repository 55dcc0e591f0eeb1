"""Tickets that are open at the same time: peak backlog of a dealer, and parallel tickets of one issue.

A dealer or a placeholder vehicle can hold a large share of all tickets, so
running values are computed day by day and carried over from one day to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import MICROS_PER_DAY, floor_div, instant_micros, micros
from ticketlake.operators.customers import VEHICLE_COLUMNS
from ticketlake.schema import FINISHED_STATUSES
from ticketlake.session import checkpointed


def ticket_end() -> Column:
    """When a ticket ended: resolved, or last changed if finished without a resolution time; null if it is still open."""
    finished = F.col("status").isin(*FINISHED_STATUSES)
    return F.coalesce("resolved_at", F.when(finished, F.coalesce("updated_at", "created_at")))


def dealer_peak_backlog(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """``dealer_id, peak_open, peak_at, open_now``: most tickets open at one instant up to ``as_of``, and those open then.

    ``tickets`` has one row per ticket; those without a creation time are left
    out. A ticket is open from its creation until just before its end. Changes of
    one instant count together. ``peak_at`` is the first instant with the peak,
    null if nothing was ever open. A null dealer is a dealer.
    """
    now = instant_micros(as_of)
    start, end = micros("created_at"), micros(ticket_end())
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("long").alias("change"))
    opened = F.coalesce(end > start, F.lit(True)) & (start <= now)
    # The change of 0 keeps dealers whose tickets were never open.
    changes = F.array_compact(F.array(
        change(F.least(start, F.lit(now)), 0), F.when(opened, change(start, 1)), F.when(opened & (end <= now), change(end, -1))))
    by_instant = tickets.where("created_at is not null").select("dealer_id", F.inline(changes)).groupBy("dealer_id", "at").agg(
        F.sum("change").alias("change")).withColumn("day", floor_div(F.col("at"), MICROS_PER_DAY))
    running = Window.partitionBy("dealer_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = by_instant.withColumn("open", F.sum("change").over(running)).groupBy("dealer_id", "day").agg(
        F.sum("change").alias("change"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    earlier = Window.partitionBy("dealer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    peak = F.max(F.struct((F.col("carried") + F.col("peak.open")).alias("open"), F.col("peak.before").alias("before")))
    return carried.groupBy("dealer_id").agg(peak.alias("peak"), F.sum("change").alias("open_now")).select(
        "dealer_id", F.col("peak.open").alias("peak_open"),
        F.when(F.col("peak.open") > 0, F.timestamp_micros(-F.col("peak.before"))).alias("peak_at"), "open_now")


def _with_earlier(rows: DataFrame, key: Sequence[str], order: Sequence[str], aggregate: Callable[[str], Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the aggregate of ``value`` over all earlier rows of a key, whose columns are not null."""
    rows = rows.withColumn("_day", floor_div(micros(order[0]), MICROS_PER_DAY))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "_day").agg(aggregate(value).alias("_of_day")).select(
        *key, "_day", aggregate("_of_day").over(before(*key).orderBy("_day")).alias("_carried"))
    today = rows.withColumn("_today", aggregate(value).over(before(*key, "_day").orderBy(*order)))
    return today.join(days, [*key, "_day"]).withColumn(name, F.greatest("_today", "_carried")).drop("_day", "_today", "_carried")


def parallel_tickets(tickets: DataFrame) -> DataFrame:
    """``ticket_id, merge_into`` and vehicle, category and creation time of tickets opened while an earlier one was open.

    ``tickets`` has one row per ticket. Those of one vehicle and category are
    ordered by creation and id. One created before the end of any ticket ahead of
    it belongs to the group of the one just ahead, and ``merge_into`` is the first
    of that group. Rows without a vehicle, category or creation time are left out.
    """
    key, order = [*VEHICLE_COLUMNS, "category"], ["created_at", "ticket_id"]
    never = F.lit(2**63 - 1)
    rows = tickets.select("ticket_id", *key, "created_at", F.coalesce(micros(ticket_end()), never).alias("end")).dropna(subset=[*key, "created_at"])
    rows = _with_earlier(checkpointed(rows), key, order, F.max, "end", "busy_until")
    parallel = F.coalesce(micros("created_at") < F.col("busy_until"), F.lit(False))
    rows = checkpointed(rows.select("ticket_id", *key, "created_at", parallel.alias("parallel"), F.when(
        ~parallel, F.struct(micros("created_at").alias("at"), "ticket_id")).alias("first")))
    found = _with_earlier(rows, key, order, F.max, "first", "group").where("parallel")
    return found.select("ticket_id", F.col("group.ticket_id").alias("merge_into"), *key, "created_at")
