"""Physical plans (pruning, pushdown, no Python in reports), the SQL catalog and the dashboard tiles."""

from __future__ import annotations

import os
from datetime import timedelta

from ticketlake.operators import enrich, kpis
from ticketlake.plans import catalog, dashboard, jobs
from ticketlake.schema import REPORTING_AS_OF
from ticketlake.sources import tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_market_drill_reads_only_its_partition(spark, small_dir, scratch):
    path = os.path.join(scratch, "curated")
    tables.write_curated(tables.read_tickets(spark, small_dir), path)
    df = kpis.single_market_daily_severity(tables.read_curated(spark, path), "DE")
    text = plan_text(df)
    assert "PartitionFilters: [(coalesce(market" in text and "= DE)" in text
    assert "ReadSchema: struct<created_at:timestamp,severity:string>" in text
    want = kpis.single_market_daily_severity(tables.read_tickets(spark, small_dir), "DE")
    assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.critical_open_tickets(spark, small_dir))
    assert "PushedFilters: [IsNotNull(severity), EqualTo(severity,P1)" in text
    assert "ReadSchema: struct<ticket_id:string,created_at:timestamp,resolved_at:timestamp,severity:string," \
           "status:string,category:string,dealer_id:string,model_series:string,market:string>" in text


def test_time_windows_reach_the_scan(spark, small_dir):
    assert "GreaterThanOrEqual(created_at,2024-03-01 01:00:00.0)" in plan_text(jobs.daily_volume(spark, small_dir))
    assert "LessThan(created_at,2024-03-31 00:00:00.0)" in plan_text(jobs.backlog_by_day(spark, small_dir))


def test_reports_stay_in_the_jvm(spark, small_dir):
    for name in ("resolution_time_by_severity", "dealer_scorecard", "backlog_by_day", "repeat_contacts",
                 "parse_ticket_lines", "file_ingest_audit", "duplicate_ticket_report", "domain_share_drift"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_catalog_registration_is_idempotent(spark, small_dir, scratch):
    curated = os.path.join(scratch, "curated")
    tables.write_curated(tables.read_tickets(spark, small_dir), curated)
    lines = tables.table_path(small_dir, "ticket_lines")
    first = {r.relation: r.row_count for r in catalog.register_catalog(spark, lines, curated, db="cat_test").collect()}
    second = {r.relation: r.row_count for r in catalog.register_catalog(spark, lines, curated, db="cat_test").collect()}
    assert first == second
    n = tables.read_tickets(spark, small_dir).count()
    assert first["tickets"] == n and first["tickets_enriched"] == n
    via_sql = spark.sql("SELECT * FROM cat_test.tickets_enriched")
    direct = enrich.enrich(tables.read_curated(spark, curated), REPORTING_AS_OF)
    assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0
    pruned = spark.sql("SELECT count(*) FROM cat_test.tickets_enriched WHERE market = 'DE'")
    assert "PartitionFilters: [isnotnull(market" in plan_text(pruned)


def test_catalog_counts_the_present_table_on_a_rerun(spark, small_dir, scratch):
    lines = tables.table_path(small_dir, "ticket_lines")
    for name, rows in (("first", tables.read_tickets(spark, small_dir)), ("second", tables.read_tickets(spark, small_dir).limit(10))):
        curated = os.path.join(scratch, name)
        tables.write_curated(rows, curated)
        got = {r.relation: r.row_count for r in catalog.register_catalog(spark, lines, curated, db="cat_rerun").collect()}
        assert got["tickets"] == got["tickets_enriched"] == rows.count()


def test_dashboard_tiles_equal_direct_reports(spark, mid_dir, scratch):
    tickets = tables.read_tickets(spark, mid_dir)
    manifest = {r.tile: r for r in dashboard.refresh_dashboard(tickets, os.path.join(scratch, "dash")).collect()}
    assert len(manifest) == 10
    direct = {
        "daily_volume": kpis.daily_volume_all(tickets),
        "severity_distribution": kpis.severity_distribution(tickets),
        "sla_breach_rate": kpis.sla_breach_overall(tickets),
        "resolution_time": kpis.resolution_time_overall(tickets),
        "market_counts": kpis.market_counts(tickets),
        "top_categories": kpis.top_categories(tickets),
        "weekly_status_trend": kpis.weekly_status_trend(tickets),
        "critical_tickets": kpis.critical_unclosed_tickets(tickets, REPORTING_AS_OF),
        "resolution_by_severity": kpis.resolution_time_by_severity(tickets),
        "market_severity_matrix": kpis.market_severity_matrix(tickets),
    }
    for name, want in direct.items():
        got = spark.read.parquet(manifest[name].path)
        assert got.columns == want.columns, name
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_readers_get_the_refresh_published_last(spark, small_dir, scratch):
    tickets, root = tables.read_tickets(spark, small_dir), os.path.join(scratch, "dash")
    dashboard.refresh_dashboard(tickets, root, REPORTING_AS_OF)
    second = dashboard.refresh_dashboard(tickets, root, REPORTING_AS_OF - timedelta(days=1))
    # A refresh that stops midway leaves tiles without a manifest.
    tickets.limit(1).write.parquet(os.path.join(root, "run=stopped", "daily_volume"))
    latest = dashboard.latest_refresh(spark, root)
    assert {r.path for r in latest.collect()} == {r.path for r in second.collect()}
    assert latest.select("published_at", "as_of").distinct().count() == 1
    rows = {r.dataset: r.row_count for r in dashboard.latest_reports(spark, root).collect()}
    assert rows == {name: getattr(jobs, name)(spark, small_dir).count() for name in rows} and len(rows) == 10


def test_live_view_shows_ages_at_the_time_of_each_query(spark, small_dir, scratch):
    curated = os.path.join(scratch, "curated")
    tables.write_curated(tables.read_tickets(spark, small_dir), curated)
    catalog.create_database(spark, "live_test")
    catalog.register_curated(spark, curated, "live_test")
    catalog.register_enriched(spark, None, "live_test")
    clocks = []
    for _ in range(2):
        live = catalog.live_tickets(spark, "live_test").collect()
        clocks.append({r.queried_at for r in live})
        now = max(clocks[-1])
        for r in live:
            if r.created_at and not r.resolved_at:
                assert r.days_open == int((now - r.created_at).total_seconds() / 86400)
    assert len(clocks[0]) == len(clocks[1]) == 1 and max(clocks[0]) < min(clocks[1])
