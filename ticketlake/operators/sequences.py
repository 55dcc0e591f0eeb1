"""Chains of issues that many vehicles go through, in order of their visits.

Sequences grow by one category at a time, and only those that enough vehicles
show are grown further. For each vehicle and sequence it is enough to know the
earliest instant at which the sequence can be complete. What can follow is looked
up by vehicle and instant, so a placeholder vehicle with a large share of all
tickets is spread over as many tasks as it has instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import MICROS_PER_DAY, floor_div, micros
from ticketlake.operators.customers import VEHICLE_COLUMNS
from ticketlake.session import checkpointed

_SHORTEST = 3


def _next_cases(cases: DataFrame, categories: list[str]) -> DataFrame:
    """Per vehicle and instant ``end``: ``steps``, the first later instant of each category that has one.

    Later cases of the same day are found within that day, others from one row
    per vehicle and day.
    """
    names = [f"_c{i}" for i in range(len(categories))]
    firsts = [F.min(F.when(F.col("category") == c, F.col("_at"))).alias(n) for n, c in zip(names, categories)]
    instants = cases.withColumn("_day", floor_div(F.col("_at"), MICROS_PER_DAY)).groupBy(*VEHICLE_COLUMNS, "_day", "_at").agg(*firsts)
    rest_of_day = Window.partitionBy(*VEHICLE_COLUMNS, "_day").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*VEHICLE_COLUMNS).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy(*VEHICLE_COLUMNS, "_day").agg(*(F.min(n).alias(n) for n in names)).select(
        *VEHICLE_COLUMNS, "_day", *(F.min(n).over(later_days).alias(f"{n}_later") for n in names))
    same_day = instants.select(*VEHICLE_COLUMNS, "_day", "_at", *(F.min(n).over(rest_of_day).alias(n) for n in names))
    steps = [F.struct(F.lit(c).alias("category"), F.coalesce(n, f"{n}_later").alias("at")) for n, c in zip(names, categories)]
    return same_day.join(days, [*VEHICLE_COLUMNS, "_day"]).select(
        *VEHICLE_COLUMNS, F.col("_at").alias("end"), F.filter(F.array(*steps), lambda s: s["at"].isNotNull()).alias("steps"))


def issue_sequences(tickets: DataFrame, min_percent: int = 5) -> DataFrame:
    """``categories, vehicles``: sequences of three or more issues, and how many vehicles show them.

    A case is a distinct ticket id, vehicle, category and creation time; rows
    lacking one of them are left out. A vehicle shows a sequence when it has
    cases of these categories, each created later than the one before; others
    may lie between them. Sequences of any length are returned that at least
    ``min_percent`` percent of the vehicles with three or more cases show.
    """
    cases = tickets.select(*VEHICLE_COLUMNS, "ticket_id", "category", "created_at").dropna().distinct()
    busy = checkpointed(cases.groupBy(*VEHICLE_COLUMNS).agg(F.count("*").alias("n")).where(F.col("n") >= _SHORTEST).drop("n"))
    enough = F.col("vehicles") * 100 >= min_percent * busy.count()
    cases = checkpointed(cases.join(busy, list(VEHICLE_COLUMNS)).select(*VEHICLE_COLUMNS, "category", micros("created_at").alias("_at")))

    reached = cases.groupBy(*VEHICLE_COLUMNS, "category").agg(F.min("_at").alias("end")).select(
        *VEHICLE_COLUMNS, F.array("category").alias("categories"), "end")
    common = reached.groupBy("categories").agg(F.count("*").alias("vehicles")).where(enough)
    # At most 100 / min_percent times as many as a vehicle has on average.
    names = sorted(r["categories"][0] for r in common.collect())
    found = tickets.sparkSession.createDataFrame([], "categories array<string>, vehicles long")
    if not names:
        return found
    following = checkpointed(_next_cases(cases.where(F.col("category").isin(names)), names))
    length = 1
    while not common.isEmpty():
        if length >= _SHORTEST:
            found = found.unionByName(common)
        kept = reached.join(common.select("categories"), "categories", "left_semi")
        reached = checkpointed(kept.join(following, [*VEHICLE_COLUMNS, "end"]).select(
            *VEHICLE_COLUMNS, "categories", F.inline("steps")).select(
            *VEHICLE_COLUMNS, F.concat("categories", F.array("category")).alias("categories"), F.col("at").alias("end")))
        common = checkpointed(reached.groupBy("categories").agg(F.count("*").alias("vehicles")).where(enough))
        length += 1
    return found
