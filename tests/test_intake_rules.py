"""Intake lines that only look like one JSON object, and values that a load must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import intake_audit, kpis
from ticketlake.plans import jobs
from ticketlake.schema import CURATED_SCHEMA, LINES_SCHEMA
from ticketlake.sources import intake, tables

LANDED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def lines_frame(spark, lines):
    return spark.createDataFrame([("a.jsonl", i, LANDED, line) for i, line in enumerate(lines, 1)], LINES_SCHEMA)


# Lines made up for the test.
@pytest.mark.parametrize("line, ok", [
    ('{"ticket_id": "a"}', True),
    ('  {"ticket_id": "a", "extra": {"b": [1]}}  ', True),
    ("{}", True),
    ('{"ticket_id": "a"} trailing', False),
    ('{"ticket_id": "a"}{"ticket_id": "b"}', False),
    ('{"ticket_id": "a"},{"ticket_id": "b"}', False),
    ('{"ticket_id": "a"}] x', False),
    ("{'ticket_id': 'a'}", False),
    ('{"model_year": NaN}', False),
    ('["a"]', False),
    ('[{"ticket_id": "a"}]', False),
    ("null", False),
    ("5", False),
    ('{"ticket_id": "a"', False),
])
def test_only_one_json_object_is_accepted(spark, line, ok):
    frame = lines_frame(spark, [line])
    assert intake.parsed_lines(frame).select("is_object").first()[0] is ok
    assert (intake_audit.schema_drift_by_file(frame).count() > 0) is ok


def test_timestamp_with_a_newline_is_null(spark):
    frame = lines_frame(spark, ['{"ticket_id": "a", "market": "DE", "created_at": "2024-03-01T10:00:00Z\\n"}'])
    assert intake.curated_from_lines(frame).first()["created_at"] is None


def test_empty_intake_gives_an_empty_table(spark, scratch):
    lines_frame(spark, []).write.parquet(f"{scratch}/ticket_lines.parquet")
    got = jobs.curate_tickets(spark, scratch)
    assert got.count() == 0 and got.columns == CURATED_SCHEMA.names


def test_backlog_counts_a_ticket_resolved_before_it_was_created(spark):
    rows = [(dt.datetime(2024, 4, 2), dt.datetime(2024, 3, 15)), (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 15))]
    tickets = spark.createDataFrame(rows, "created_at timestamp, resolved_at timestamp")
    day = kpis.backlog_by_day(tickets).where(F.col("day") == "2024-03-15").first()
    assert (day["created"], day["resolved"], day["open_at_end"]) == (0, 2, 0)


def test_transitions_do_not_depend_on_exchange_reuse(spark, mid_dir):
    lines = tables.read_ticket_lines(spark, mid_dir)
    # One ticket id for a third of all lines, made up for the test.
    hot = F.regexp_replace("line", r'"ticket_id": *"[0-9a-f-]+"', '"ticket_id": "hot"')
    lines = lines.withColumn("line", F.when(F.crc32("line") % 3 == 0, hot).otherwise(F.col("line")))
    results = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        results.append(sorted(map(tuple, intake_audit.status_transition_counts(lines).collect())))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert results[0] == results[1] and results[0]
