"""SLA time that stops while a ticket waits on the customer, and how much of it fell into service hours.

Service time up to an instant is a formula of that instant, so the service time
of any interval is a difference of two values. No row per hour or day is made.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.sla import with_target_hours
from ticketlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_WEEK, floor_div, lit_instant, micros

# Statuses in which the clock stands still.
PAUSED_STATUSES = ("Waiting on Customer", "Resolved", "Closed")
# The service desk is staffed on the first five days of a week, between these UTC hours.
SERVICE_DAYS = 5
SERVICE_HOURS = (8, 18)
# Monday 5 January 1970.
_FIRST_MONDAY = 4 * MICROS_PER_DAY


def service_micros(at: Column) -> Column:
    """Service time from the first Monday of 1970 until an instant, both in microseconds."""
    opens, closes = (hour * MICROS_PER_HOUR for hour in SERVICE_HOURS)
    since = at - _FIRST_MONDAY
    day = floor_div(F.pmod(since, F.lit(MICROS_PER_WEEK)), MICROS_PER_DAY)
    today = F.least(F.greatest(F.pmod(since, F.lit(MICROS_PER_DAY)) - opens, F.lit(0)), F.lit(closes - opens))
    full_days = floor_div(since, MICROS_PER_WEEK) * SERVICE_DAYS + F.least(day, F.lit(SERVICE_DAYS))
    return full_days * (closes - opens) + F.when(day < SERVICE_DAYS, today).otherwise(0)


def sla_clock_with_pauses(tickets: DataFrame, history: DataFrame, targets: DataFrame, as_of: datetime) -> DataFrame:
    """``ticket_id, severity, market, running_hours, staffed_hours, breached`` for each ticket.

    ``tickets`` has one row per ticket, ``history`` its statuses as
    ``ticket_id, status, valid_from, valid_to``. Time before the first status
    counts. A ticket that ends before it starts has 0 hours, one without a
    creation time null, and one without a target no ``breached``.
    """
    spans = tickets.select("ticket_id", "severity", "market", micros("created_at").alias("start"),
                           micros(F.coalesce("resolved_at", lit_instant(as_of))).alias("end"))
    pauses = history.where(F.col("status").isin(*PAUSED_STATUSES)).select(
        "ticket_id", micros("valid_from").alias("paused"), micros("valid_to").alias("resumed"))
    begin, finish = F.greatest("start", "paused"), F.least("end", "resumed")
    inside = F.col("paused").isNotNull() & (begin < finish)
    lost = lambda amount: F.coalesce(F.sum(F.when(inside, amount)), F.lit(0))
    clock = spans.join(pauses, "ticket_id", "left").groupBy("ticket_id", "severity", "market", "start", "end").agg(
        lost(finish - begin).alias("lost"), lost(service_micros(finish) - service_micros(begin)).alias("lost_service"))
    # From the start to the end, less the pauses; nothing if the end comes first.
    end = F.greatest("start", "end")
    hours = lambda amount: F.when(F.col("start").isNotNull(), amount / MICROS_PER_HOUR)
    running = end - F.col("start") - F.col("lost")
    clock = with_target_hours(clock, targets)
    return clock.select(
        "ticket_id", "severity", "market", hours(running).alias("running_hours"),
        hours(service_micros(end) - service_micros(F.col("start")) - F.col("lost_service")).alias("staffed_hours"),
        (running > F.col("target_hours") * MICROS_PER_HOUR).alias("breached"))
