"""Which issue tends to follow which on the same vehicle.

A placeholder vehicle can hold a large share of all tickets, so tickets are never
paired with each other. What can follow a case within the window is settled by a
few events for each vehicle, category and day: on the window's first and last day
its two earliest and two latest tickets, and on the whole days between any two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import MICROS_PER_DAY, floor_div, micros
from ticketlake.operators.customers import VEHICLE_COLUMNS
from ticketlake.session import checkpointed


def _telling_events(cases: DataFrame) -> DataFrame:
    """Per vehicle, category and day: ``events``, the two earliest and the two latest of different tickets."""
    key = [*VEHICLE_COLUMNS, "category", "_day"]
    # A vehicle's cases of a day are brought together once, for all the steps below.
    per_ticket = cases.repartition(*VEHICLE_COLUMNS, "_day").groupBy(*key, "ticket_id").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    place = lambda order: F.row_number().over(Window.partitionBy(*key).orderBy(order, "ticket_id"))
    ends = per_ticket.withColumn("_early", place(F.asc("_first")) <= 2).withColumn("_late", place(F.desc("_last")) <= 2)
    chosen = lambda end, at: F.collect_set(F.when(F.col(end), F.struct(F.col(at).alias("at"), "ticket_id")))
    return ends.where("_early or _late").groupBy(*key).agg(
        F.array_union(chosen("_early", "_first"), chosen("_late", "_last")).alias("events"),
        F.min("ticket_id").alias("_low"), F.max("ticket_id").alias("_high"))


def follow_on_issues(tickets: DataFrame, days: int = 30) -> DataFrame:
    """How often a case of ``category`` is followed by one of ``next_category`` within ``days`` days.

    A case is a distinct ticket id, vehicle, category and creation time; rows
    lacking one of them are left out. It is followed by a category when another
    ticket of that category is created later for the same vehicle, at most
    ``days`` times 24 hours later. ``lift`` compares the share followed with the
    same share over the cases of all categories.
    """
    needed = [*VEHICLE_COLUMNS, "ticket_id", "category", "created_at"]
    cases = tickets.select(*needed).dropna().withColumn("_at", micros("created_at")).withColumn(
        "_day", floor_div(F.col("_at"), MICROS_PER_DAY)).drop("created_at")
    cases = checkpointed(cases.distinct())
    # Nothing follows on a vehicle with a single ticket.
    of_vehicle = Window.partitionBy(*VEHICLE_COLUMNS)
    events = _telling_events(cases).withColumn("_several", F.min("_low").over(of_vehicle) != F.max("_high").over(of_vehicle))
    events = checkpointed(events.where("_several").drop("_several"))
    # Every day with a case meets every category of its vehicle.
    days_seen = events.select(*VEHICLE_COLUMNS, "_day").distinct()
    grid = days_seen.join(events.select(*VEHICLE_COLUMNS, "category").distinct(), list(VEHICLE_COLUMNS)).join(
        events, [*VEHICLE_COLUMNS, "category", "_day"], "left")
    by_day = Window.partitionBy(*VEHICLE_COLUMNS, "category").orderBy("_day")
    between = by_day.rangeBetween(1, days - 1)
    ahead = grid.select(
        *VEHICLE_COLUMNS, "_day", F.col("category").alias("next_category"), F.col("events").alias("_today"),
        F.max(F.array_sort("events")).over(by_day.rangeBetween(days, days)).alias("_last_day"),
        F.min("_low").over(between).alias("_low"), F.max("_high").over(between).alias("_high"),
    ).where("_today is not null or _last_day is not null or _low is not null")

    def in_reach(events_of_day: str):
        return F.coalesce(F.exists(events_of_day, lambda e: (e["at"] > F.col("_at")) & (
            e["at"] <= F.col("_at") + days * MICROS_PER_DAY) & (e["ticket_id"] != F.col("ticket_id"))), F.lit(False))

    other_between = F.coalesce((F.col("_low") != F.col("ticket_id")) | (F.col("_high") != F.col("ticket_id")), F.lit(False))
    followed = cases.join(ahead, [*VEHICLE_COLUMNS, "_day"]).where(
        other_between | in_reach("_today") | in_reach("_last_day")).groupBy("category", "next_category").agg(
        F.count("*").alias("followed"))
    totals = cases.groupBy("category").agg(F.count("*").alias("cases")).withColumn(
        "_all_cases", F.sum("cases").over(Window.partitionBy()))
    usual = F.sum("followed").over(Window.partitionBy("next_category")) / F.col("_all_cases")
    return followed.join(totals, "category").select(
        "category", "next_category", "cases", "followed", (F.col("followed") / F.col("cases") / usual).alias("lift"))


FOLLOW_ON_ISSUES_SQL = """
WITH c AS (SELECT DISTINCT ticket_id, vin_last6, model_series, model_year, category, created_at FROM tickets
           WHERE ticket_id IS NOT NULL AND vin_last6 IS NOT NULL AND model_series IS NOT NULL AND model_year IS NOT NULL
             AND category IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT DISTINCT a.*, b.category AS next_category FROM c a JOIN c b
        ON a.vin_last6 = b.vin_last6 AND a.model_series = b.model_series AND a.model_year = b.model_year
       AND a.ticket_id <> b.ticket_id AND b.created_at > a.created_at AND b.created_at <= a.created_at + INTERVAL 720 HOUR),
n AS (SELECT category, count(*) AS cases FROM c GROUP BY 1),
p AS (SELECT category, next_category, count(*) AS followed FROM f GROUP BY 1, 2),
u AS (SELECT next_category, sum(followed) / (SELECT count(*) FROM c) AS usual FROM p GROUP BY 1)
SELECT category, next_category, cases, followed, followed / cases / usual AS lift
FROM p JOIN n USING (category) JOIN u USING (next_category)
"""
