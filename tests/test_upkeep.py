"""Archive, compaction, loss check, the nightly mart and follow-on issues."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from oracle import compare
from pyspark.sql import functions as F

from ticketlake.operators import follow_on
from ticketlake.operators.conform import conform_values
from ticketlake.operators.enrich import enrich
from ticketlake.operators.quality import flag_sla_breach
from ticketlake.plans import jobs, upkeep
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA, LINES_SCHEMA, REPORTING_AS_OF
from ticketlake.sources import intake, tables

DUE = REPORTING_AS_OF - timedelta(days=30)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def line(ticket, updated, market="DE", **more):
    """A made-up intake line for the tests."""
    return json.dumps({"ticket_id": ticket, "updated_at": updated, "market": market, **more})


def ticket(ticket_id, updated, market="DE", severity="P1", status="Open"):
    return (ticket_id, updated, updated, None, severity, status, *[None] * 8, market)


def test_archive_keeps_each_expiring_line_once(spark, scratch):
    old, edge, young = DUE - timedelta(days=1), DUE, DUE + timedelta(microseconds=1)
    # Made-up deliveries: a repeated line, one that is not JSON, a blank one, a stray file and a young file.
    rows = [("a.jsonl", 1, old, "x "), ("b.json", 1, edge, "x "), ("b.json", 2, edge, "x"), ("b.json", 3, edge, " \t"),
            ("c.txt", 1, old, "note"), ("d.jsonl", 1, young, "x "), ("d.jsonl", 2, young, "y")]
    lines, path = spark.createDataFrame(rows, LINES_SCHEMA), os.path.join(scratch, "archive")
    for _ in range(2):
        got = upkeep.archive_expiring_lines(lines, path).select("source_file", "line_no", "line").collect()
        assert sorted(map(tuple, got)) == [("b.json", 1, "x "), ("b.json", 2, "x")]
    later = upkeep.archive_expiring_lines(lines, path, REPORTING_AS_OF + timedelta(days=1))
    assert sorted(r.line for r in later.collect()) == ["x", "x ", "y"]


def test_compaction_leaves_one_file_a_market_and_every_row(spark, small_dir, scratch):
    path = os.path.join(scratch, "curated")
    rows = tables.read_tickets(spark, small_dir)
    odd = spark.createDataFrame([ticket("t", None, ""), ticket("t", None, ""), ticket("t", None, "De")], CURATED_SCHEMA)
    rows = rows.unionByName(odd)
    for part in range(3):
        rows.where(f"pmod(xxhash64(ticket_id), 3) = {part}").write.mode("append").partitionBy("market").parquet(path)
    first = {r.market: r for r in upkeep.compact_curated(spark, path).collect()}
    assert same(tables.read_curated(spark, path), rows)
    assert {m: r.row_count for m, r in first.items()} == {r.market: r["count"] for r in rows.groupBy("market").count().collect()}
    assert all(r.files_after == 1 for r in first.values()) and max(r.files_before for r in first.values()) >= 3
    second = upkeep.compact_curated(spark, path).collect()
    assert all(r.files_before == r.files_after == 1 for r in second)


def test_large_markets_get_files_of_about_the_given_size(spark, mid_dir, scratch):
    path = os.path.join(scratch, "curated")
    rows = tables.read_tickets(spark, mid_dir)
    rows.repartition(40).write.partitionBy("market").parquet(path)
    got = {r.market: r for r in upkeep.compact_curated(spark, path, file_bytes=100_000).collect()}
    assert same(tables.read_curated(spark, path), rows)
    assert 1 < got["DE"].files_after < got["DE"].files_before


def test_mart_equals_its_steps_one_by_one(spark):
    folder = data_dir("odd")
    weights, targets = tables.read_value_weights(spark, folder), tables.read_sla_targets(spark, folder)
    repaired = conform_values(tables.read_tickets(spark, folder), weights).drop("unmatched")
    raw = conform_values(intake.curated_from_lines(tables.read_ticket_lines(spark, folder), keep_lineage=True), weights)
    want = enrich(flag_sla_breach(jobs.state.upsert_latest(repaired, raw), targets, REPORTING_AS_OF), REPORTING_AS_OF)
    got = jobs.refresh_ticket_mart(spark, folder)
    assert got.columns == want.columns and same(got, want)


def test_mart_is_written_where_its_tickets_were_merged(spark, mid_dir, scratch):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        mart = jobs.refresh_ticket_mart(spark, mid_dir, f"{scratch}/mart")
    finally:
        for name in small:
            spark.conf.unset(name)
    # A task that merges tickets writes those of all markets; dealt out again by market, they would come from different tasks.
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    writers = spark.read.parquet(f"{scratch}/mart").where("market in ('DE', 'US', 'CN')").groupBy("market").agg(
        F.sort_array(F.collect_set(task)).alias("tasks")).collect()
    assert len(writers) == 3 and len({tuple(r.tasks) for r in writers}) == 1 and len(writers[0].tasks) > 1
    assert mart.count() == mart.select("ticket_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_follow_on_issues_match_reference(spark, scale):
    folder = data_dir(scale)
    compare(jobs.follow_on_issues(spark, folder), folder, follow_on.FOLLOW_ON_ISSUES_SQL)


def test_follow_on_issues_of_one_busy_vehicle(spark):
    """Many tickets of one vehicle around the edges of the window, against every pair."""
    start, month = datetime(2024, 1, 1, tzinfo=timezone.utc), timedelta(days=30)
    rows = []
    for n in range(240):
        at = start + timedelta(hours=n * 7 % 50) + month * (n % 3) + timedelta(microseconds=n % 2)
        rows.append((f"t{n % 37}", at, "000000", "Model 01", 2020, "ABCDE"[n * n % 5]))
    rows += [("solo", start + timedelta(days=200), "000000", "Model 01", 2020, "F"), ("solo", start + timedelta(days=201), "000000", "Model 01", 2020, "G")]
    got = follow_on.follow_on_issues(spark.createDataFrame(
        rows, "ticket_id string, created_at timestamp, vin_last6 string, model_series string, model_year int, category string"))
    cases, want = set(rows), {}
    for a in cases:
        for after in {b[5] for b in cases if b[0] != a[0] and a[1] < b[1] <= a[1] + month}:
            want[a[5], after] = want.get((a[5], after), 0) + 1
    assert {(r.category, r.next_category): r.followed for r in got.collect()} == want


def test_follow_on_issues_move_the_cases_of_a_day_once(spark):
    cases = spark.createDataFrame([], "ticket_id string, vin_last6 string, model_series string, model_year int, category string, _at long, _day long")
    plan = follow_on._telling_events(cases)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_bring_the_earlier_mart_up_to_date(spark, scale, scratch):
    tables_dir = data_dir(scale)
    tickets, lines = tables.read_tickets(spark, tables_dir), tables.read_ticket_lines(spark, tables_dir)
    fixed = tables.read_sla_targets(spark, tables_dir), tables.read_value_weights(spark, tables_dir)
    before = upkeep.refresh_mart(tickets, lines.limit(0), *fixed, f"{scratch}/before", REPORTING_AS_OF - timedelta(days=1))
    after = upkeep.refresh_mart(tickets, lines, *fixed, f"{scratch}/after", REPORTING_AS_OF)
    changes = upkeep.publish_changes(before, after, f"{scratch}/changes").collect()
    rows = lambda mart: {r.ticket_id: r.asDict() for r in mart.select(*CURATED_COLUMNS).collect()}
    old, new = rows(before), rows(after)
    assert 0 < len(changes) == len({r.ticket_id for r in changes}) < len(new) and {r.change for r in changes} == {"new", "changed"}
    for r in changes:
        now = {c: r[c] for c in CURATED_COLUMNS}
        then = old.get(r.ticket_id)
        assert (r.change == "new") == (then is None)
        assert r.changed_columns == (sorted(c for c in now if now[c] != then[c]) if then else [])
        old[r.ticket_id] = now
    assert old == new
