"""SLA clock, backlog peaks, parallel tickets, stored summaries and lookups, against plain Python and reference SQL."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import backlog, kpis, sla_clock
from ticketlake.plans import jobs, lookups, summaries
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA
from ticketlake.sources import tables

from conftest import data_dir
from oracle import compare

AS_OF = datetime(2024, 3, 11, 12, 0)
REFERENCES = {
    "dashboard_filter_totals": kpis.DASHBOARD_FILTER_TOTALS_SQL,
    "resolution_percentiles_by_range": summaries.RESOLUTION_PERCENTILES_BY_RANGE_SQL,
    "service_desk_lookups": lookups.SERVICE_DESK_LOOKUPS_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_reference(spark, scale, name):
    tables_dir = data_dir(scale)
    compare(getattr(jobs, name)(spark, tables_dir), tables_dir, REFERENCES[name])


def test_sla_clock_equals_counting_minutes(spark):
    rnd, minute = random.Random(1), timedelta(minutes=1)
    tickets, history, want = [], [], {}
    for i in range(40):
        start = AS_OF - minute * rnd.randint(0, 12_000)
        end = rnd.choice([None, start + minute * rnd.randint(-50, 9000)])
        times = sorted(start + minute * m for m in rnd.sample(range(-200, 9000), rnd.randint(0, 5)))
        spans = [(rnd.choice(["Open", "Waiting on Customer", "Resolved", "Closed"]), a, b) for a, b in zip(times, [*times[1:], None])]
        tickets.append((str(i), rnd.choice(["P1", "P4", "P7", None]), "DE", start, end))
        history += [(str(i), *span) for span in spans]
        running = staffed = 0
        at = start
        while at < (end or AS_OF):
            if not any(status != "Open" and a <= at and (b is None or at < b) for status, a, b in spans):
                running += 1
                staffed += at.weekday() < 5 and 8 <= at.hour < 18
            at += minute
        target = {"P1": 4, "P4": 120}.get(tickets[-1][1])
        want[str(i)] = (running, staffed, None if target is None else running > 60 * target)
    tickets.append(("no start", "P1", "DE", None, None))
    want["no start"] = (None, None, None)
    got = sla_clock.sla_clock_with_pauses(
        spark.createDataFrame(tickets, "ticket_id string, severity string, market string, created_at timestamp, resolved_at timestamp"),
        spark.createDataFrame(history, "ticket_id string, status string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame([("P1", 4), ("P4", 120)], "severity string, target_hours int"), AS_OF).collect()
    in_minutes = lambda hours: None if hours is None else round(hours * 60, 6)
    assert {r.ticket_id: (in_minutes(r.running_hours), in_minutes(r.staffed_hours), r.breached) for r in got} == want


def made_up_tickets(spark):
    """Tickets of three dealers and two vehicles, with ties, missing times and ends before starts."""
    rnd, rows = random.Random(8), []
    for i in range(400):
        start = rnd.choice([None, *[AS_OF - timedelta(hours=rnd.randint(-30, 400))] * 20])
        end = rnd.choice([None, start and start + timedelta(hours=rnd.randint(-5, 40))])
        rows.append({
            "ticket_id": f"{i:03}", "created_at": start, "resolved_at": end, "updated_at": rnd.choice([None, start]),
            "status": rnd.choice(["Open", "Closed", None]), "dealer_id": rnd.choice(["a", "b", None]), "category": rnd.choice(["x", "y", None]),
            "vin_last6": rnd.choice(["1", "2"]), "model_series": "m", "model_year": 2020})
    rows.append({**rows[0], "ticket_id": "late", "created_at": AS_OF + timedelta(days=9), "resolved_at": None, "dealer_id": "never open"})
    for row in rows:
        start, end = row["created_at"], row["resolved_at"]
        row["end"] = end or ((row["updated_at"] or start) if row["status"] == "Closed" else None) or datetime.max
    return rows, spark.createDataFrame([tuple(r.get(c) for c in CURATED_COLUMNS) for r in rows], CURATED_SCHEMA)


def test_peak_backlog_equals_counting_at_every_change(spark):
    rows, tickets = made_up_tickets(spark)
    by_dealer, want = defaultdict(list), {}
    for row in rows:
        if row["created_at"]:
            by_dealer[row["dealer_id"]].append((row["created_at"], row["end"]))
    for dealer, spans in by_dealer.items():
        count = lambda at: sum(a <= at < b for a, b in spans)
        instants = sorted(at for span in spans for at in span if at <= AS_OF)
        peak = max(map(count, instants), default=0)
        want[dealer] = (peak, next(at for at in instants if count(at) == peak) if peak else None, count(AS_OF))
    got = backlog.dealer_peak_backlog(tickets, AS_OF).collect()
    assert len(got) == 4 and {r.dealer_id: (r.peak_open, r.peak_at, r.open_now) for r in got} == want


def test_parallel_tickets_equal_a_plain_walk(spark):
    rows, tickets = made_up_tickets(spark)
    groups, want = defaultdict(list), {}
    for row in sorted((r for r in rows if r["created_at"] and r["category"]), key=lambda r: (r["created_at"], r["ticket_id"])):
        ahead = groups[row["vin_last6"], row["category"]]
        if any(row["created_at"] < other["end"] for other in ahead):
            row["first"] = want[row["ticket_id"]] = ahead[-1]["first"]
        else:
            row["first"] = row["ticket_id"]
        ahead.append(row)
    got = backlog.parallel_tickets(tickets).collect()
    assert len(got) == len(want) > 20 and {r.ticket_id: r.merge_into for r in got} == want


def test_a_new_day_leaves_earlier_summaries_alone(spark, small_dir, scratch):
    tickets, path = tables.read_tickets(spark, small_dir), f"{scratch}/summaries"
    whole = f"{scratch}/whole"
    summaries.store_resolution_summaries(tickets, whole)
    summaries.store_resolution_summaries(tickets, path, last=date(2024, 3, 14))
    files = {f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    summaries.store_resolution_summaries(tickets, path, date(2024, 3, 15), date(2024, 12, 31))
    assert files < {f for _, _, names in os.walk(path) for f in names}
    ranges = summaries.week_ranges(spark, date(2024, 3, 4), 3)
    answer = lambda where: sorted(map(tuple, summaries.resolution_percentiles(spark, where, ranges).collect()), key=repr)
    assert answer(path) == answer(whole) != []


def rows_and_scan(df):
    """The rows of a lookup, and how many files and rows its scan gave."""
    rows, metrics = df.collect(), df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return rows, metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def test_lookups_read_a_fifth_of_the_files_or_less(spark, mid_dir, scratch):
    tickets, path = tables.read_tickets(spark, mid_dir), f"{scratch}/lookups"
    lookups.write_lookup_table(tickets, path)
    files = sum(f.endswith(".parquet") for _, _, names in os.walk(path) for f in names)
    row = tickets.where("customer_id is not null and dealer_id is not null and created_at is not null").first()
    day = tickets.limit(1).select(F.lit(row.created_at).cast("date")).first()[0]
    assert files >= 200
    for found in (lookups.tickets_of_customer(spark, path, row.customer_id), lookups.tickets_of_dealer_day(spark, path, row.dealer_id, day),
                  lookups.tickets_with_id(spark, path, row.ticket_id)):
        rows, files_read, _ = rows_and_scan(found)
        assert row in rows and 0 < files_read <= files / 5
    # An id that lies between stored ones, made up for the test: Bloom filters skip nearly all rows of its slice.
    rows, _, rows_read = rows_and_scan(lookups.tickets_with_id(spark, path, row.ticket_id[:-1] + "-"))
    assert not rows and rows_read < tickets.count() / 100
