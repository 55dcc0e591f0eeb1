"""Hand-computed edge rows: hour and day truncation, SLA boundaries, buckets, ordering."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import enrich, kpis, quality
from ticketlake.schema import CURATED_SCHEMA, REPORTING_AS_OF

UTC = timezone.utc


def ts(text):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


# Made-up tickets for the test, with hand-computed expectations:
# (id, severity, status, created_at, resolved_at, hours, resolution_hours, days_open, bucket, breach)
EDGE_ROWS = [
    ("e01", "P1", "Resolved", "2024-03-01 10:50:00", "2024-03-01 11:10:00", 0, 0, None, None, False),
    ("e02", "P1", "Closed", "2024-03-01 10:00:00", "2024-03-01 14:00:17", 4, 4, None, None, False),
    ("e03", "P1", "Resolved", "2024-03-01 10:00:00", "2024-03-01 14:00:19", 4, 4, None, None, True),
    ("e04", "P3", "Resolved", "2024-03-30 23:50:00", "2024-03-30 23:10:00", 0, 0, None, None, False),
    ("e05", "P1", "Open", "2024-03-30 21:00:00", None, 4, None, 0, "0-1 day", False),
    ("e06", "P1", "In Progress", "2024-03-30 20:59:59", None, 4, None, 0, "0-1 day", True),
    ("e07", "P3", "Open", "2024-03-29 01:00:01", None, 47, None, 1, "0-1 day", False),
    ("e08", "P3", "Waiting on Customer", "2024-03-29 01:00:00", None, 48, None, 2, "2-3 days", False),
    ("e09", "P4", "Open", "2024-03-27 01:00:00", None, 96, None, 4, "4-7 days", False),
    ("e10", "P4", "Open", "2024-03-23 01:00:01", None, 191, None, 7, "4-7 days", True),
    ("e11", "P4", "Open", "2024-03-23 01:00:00", None, 192, None, 8, "7+ days", True),
    ("e12", "P2", "Open", "2024-03-10 00:00:00", "2024-03-11 00:00:00", 24, 24, None, "7+ days", True),
    ("e13", "P2", "Resolved", "2024-03-01 01:00:00", None, 720, None, 30, None, False),
    ("e14", "P2", None, "2024-03-01 00:59:59", None, 720, None, 30, None, False),
]


@pytest.fixture(scope="module")
def edge_tickets(spark):
    rows = []
    for r in EDGE_ROWS:
        rid, sev, status, created, resolved = r[:5]
        rows.append((rid, ts(created), ts(resolved or created), ts(resolved), sev, status, "Other", "Phone",
                     "DLR-DE-001", "CUST-0000000001", "000123", "Model 01", 2020, None, "DE"))
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def test_enrich_truncates_elapsed_time(edge_tickets):
    got = {r.ticket_id: r for r in enrich.enrich(edge_tickets, REPORTING_AS_OF).collect()}
    for rid, *_, hours, res_hours, days_open, _bucket, _breach in EDGE_ROWS:
        assert got[rid].hours_since_created == hours, rid
        assert got[rid].resolution_hours == res_hours, rid
        assert got[rid].days_open == days_open, rid


def test_breach_rule_boundaries(spark, edge_tickets):
    got = {r.ticket_id: r.sla_breached for r in quality.flag_sla_breach(edge_tickets, None, REPORTING_AS_OF).collect()}
    for rid, *_, breach in EDGE_ROWS:
        assert got[rid] == breach, rid


def test_unknown_severity_gives_null_flag(spark, edge_tickets):
    odd = edge_tickets.limit(1).withColumn("severity", F.lit("p1"))
    assert quality.flag_sla_breach(odd, None, REPORTING_AS_OF).first().sla_breached is None


def test_open_aging_buckets_and_order(edge_tickets):
    got = [(r.age_bucket, r.open_tickets) for r in kpis.open_ticket_aging(edge_tickets, REPORTING_AS_OF).collect()]
    expected = {}
    for rid, sev, status, *_, bucket, _b in EDGE_ROWS:
        if status is not None and status not in ("Resolved", "Closed"):
            expected[bucket] = expected.get(bucket, 0) + 1
    assert dict(got) == expected
    assert [b for b, _ in got] == ["0-1 day", "2-3 days", "4-7 days", "7+ days"]


def test_daily_volume_window_is_inclusive(edge_tickets):
    total = sum(r.ticket_count for r in kpis.daily_volume(edge_tickets, REPORTING_AS_OF).collect())
    assert total == len(EDGE_ROWS) - 1  # every row but e14


def test_critical_lists_order_and_scope(edge_tickets):
    open_ids = [r.ticket_id for r in kpis.critical_open_tickets(edge_tickets, REPORTING_AS_OF).collect()]
    assert open_ids == ["e06", "e05"]
    unclosed = [r.ticket_id for r in kpis.critical_unclosed_tickets(edge_tickets, REPORTING_AS_OF).collect()]
    assert unclosed == ["e03", "e01", "e06", "e05"]


def test_results_do_not_depend_on_session_time_zone(spark, edge_tickets):
    before = kpis.daily_volume_all(edge_tickets).collect()
    weekly = kpis.weekly_status_trend(edge_tickets).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = {r.ticket_id: r.hours_since_created for r in enrich.enrich(edge_tickets, REPORTING_AS_OF).collect()}
        assert hours["e12"] == 24
        after = kpis.daily_volume_all(edge_tickets).collect()
        weekly_after = kpis.weekly_status_trend(edge_tickets).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r.cnt for r in weekly] == [r.cnt for r in weekly_after]
    assert {r.week_start.timestamp() for r in weekly} == {r.week_start.timestamp() for r in weekly_after}


def test_percentiles_are_discrete_positions(spark):
    rows = [("P1", ts("2024-03-01 00:00:00"), ts(f"2024-03-01 0{h}:30:00")) for h in (1, 2, 3, 4)]
    df = spark.createDataFrame(
        [(f"t{i}", c, r, r, s, "Resolved", None, None, None, None, None, None, None, None, "DE")
         for i, (s, c, r) in enumerate(rows)], CURATED_SCHEMA)
    got = kpis.resolution_time_by_severity(df).first()
    assert (got.median_res_hrs, got.p95_res_hrs, got.avg_res_hrs) == (2, 4, 2.5)


def test_rounding_is_half_up_on_exact_ratios(spark):
    # 1 of 8 is exactly 12.5%; 1 of 16 is 6.25%, an exact half that rounds up.
    rows = [(f"t{i}", None, None, None, "P1", "Open", None, None, None, None, None, None, None, i == 0, "DE")
            for i in range(8)]
    got = kpis.sla_breach_overall(spark.createDataFrame(rows, CURATED_SCHEMA)).first()
    assert got.breach_pct == 12.5
    rows = [(f"t{i}", None, None, None, "P1", "Open", None, None, None, None, None, None, None, i < 1, "DE")
            for i in range(16)]
    assert kpis.sla_breach_overall(spark.createDataFrame(rows, CURATED_SCHEMA)).first().breach_pct == 6.3
