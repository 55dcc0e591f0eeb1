"""Reports against their reference SQL on the small and medium table sets."""

from __future__ import annotations

import pytest

from ticketlake.operators import enrich as en
from ticketlake.operators import kpis
from ticketlake.plans import jobs

from conftest import data_dir
from oracle import compare

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "enrich_tickets": (jobs.enrich_tickets, en.ENRICHED_TICKETS_SQL, False),
    "daily_volume": (jobs.daily_volume, kpis.DAILY_VOLUME_SQL, True),
    "daily_volume_all": (jobs.daily_volume_all, kpis.DAILY_VOLUME_ALL_SQL, True),
    "severity_distribution": (jobs.severity_distribution, kpis.SEVERITY_DISTRIBUTION_SQL, True),
    "sla_breach_by_severity": (jobs.sla_breach_by_severity, kpis.SLA_BREACH_BY_SEVERITY_SQL, True),
    "sla_breach_overall": (jobs.sla_breach_overall, kpis.SLA_BREACH_OVERALL_SQL, False),
    "resolution_time_by_severity": (jobs.resolution_time_by_severity, kpis.RESOLUTION_TIME_BY_SEVERITY_SQL, True),
    "resolution_time_overall": (jobs.resolution_time_overall, kpis.RESOLUTION_TIME_OVERALL_SQL, False),
    "resolution_hours_histogram": (jobs.resolution_hours_histogram, kpis.RESOLUTION_HOURS_HISTOGRAM_SQL, False),
    "tickets_by_market": (jobs.tickets_by_market, kpis.TICKETS_BY_MARKET_SQL, ["market"]),
    "market_counts": (jobs.market_counts, kpis.MARKET_COUNTS_SQL, ["market"]),
    "top_categories": (jobs.top_categories, kpis.TOP_CATEGORIES_SQL, True),
    "open_ticket_aging": (jobs.open_ticket_aging, kpis.OPEN_TICKET_AGING_SQL, ["age_bucket"]),
    "open_aging_by_market_severity": (jobs.open_aging_by_market_severity, kpis.OPEN_AGING_BY_MARKET_SEVERITY_SQL, False),
    "market_severity_counts": (jobs.market_severity_counts, kpis.MARKET_SEVERITY_COUNTS_SQL, True),
    "market_severity_matrix": (jobs.market_severity_matrix, kpis.MARKET_SEVERITY_MATRIX_SQL, True),
    "weekly_status_trend": (jobs.weekly_status_trend, kpis.WEEKLY_STATUS_TREND_SQL, True),
    "weekly_volume_change": (jobs.weekly_volume_change, kpis.WEEKLY_VOLUME_CHANGE_SQL, False),
    "weekly_breach_trend_by_severity": (jobs.weekly_breach_trend_by_severity, kpis.WEEKLY_BREACH_TREND_BY_SEVERITY_SQL, False),
    "rolling_7day_volume_by_market": (jobs.rolling_7day_volume_by_market, kpis.ROLLING_7DAY_VOLUME_BY_MARKET_SQL, False),
    "hourly_intake_heatmap": (jobs.hourly_intake_heatmap, kpis.HOURLY_INTAKE_HEATMAP_SQL, False),
    "single_market_daily_severity": (jobs.single_market_daily_severity, kpis.SINGLE_MARKET_DAILY_SEVERITY_SQL, False),
    "backlog_by_day": (jobs.backlog_by_day, kpis.BACKLOG_BY_DAY_SQL, True),
    "critical_open_tickets": (jobs.critical_open_tickets, kpis.CRITICAL_OPEN_TICKETS_SQL, ["created_at", "ticket_id"]),
    "critical_unclosed_tickets": (jobs.critical_unclosed_tickets, kpis.CRITICAL_UNCLOSED_TICKETS_SQL, ["created_at", "ticket_id"]),
    "channel_mix_by_market": (jobs.channel_mix_by_market, kpis.CHANNEL_MIX_BY_MARKET_SQL, False),
    "model_category_matrix": (jobs.model_category_matrix, kpis.MODEL_CATEGORY_MATRIX_SQL, False),
    "batch_summary": (jobs.batch_summary, kpis.BATCH_SUMMARY_SQL, False),
    "sla_at_risk_open_tickets": (jobs.sla_at_risk_open_tickets, kpis.SLA_AT_RISK_OPEN_TICKETS_SQL, ["due_at", "ticket_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference(spark, scale, name):
    tables_dir = data_dir(scale)
    job, sql, ordered = CASES[name]
    compare(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


from ticketlake.operators import customers, dealers, intake_audit, quality
from ticketlake.sources import intake

MORE_CASES = {
    "flag_sla_breach": (jobs.flag_sla_breach, quality.FLAG_SLA_BREACH_SQL, False),
    "stale_breach_flags": (jobs.stale_breach_flags, quality.STALE_BREACH_FLAGS_SQL, False),
    "domain_share_drift": (jobs.domain_share_drift, quality.DOMAIN_SHARE_DRIFT_SQL, False),
    "unknown_domain_values": (jobs.unknown_domain_values, quality.UNKNOWN_DOMAIN_VALUES_SQL, False),
    "timestamp_anomalies": (jobs.timestamp_anomalies, quality.TIMESTAMP_ANOMALIES_SQL, False),
    "duplicate_ticket_report": (jobs.duplicate_ticket_report, quality.DUPLICATE_TICKET_REPORT_SQL, False),
    "reconcile_raw_curated_counts": (jobs.reconcile_raw_curated_counts, quality.RECONCILE_RAW_CURATED_COUNTS_SQL, False),
    "dealer_scorecard": (jobs.dealer_scorecard, dealers.DEALER_SCORECARD_SQL, False),
    "dealer_breach_rank_in_market": (jobs.dealer_breach_rank_in_market, dealers.DEALER_BREACH_RANK_IN_MARKET_SQL, False),
    "repeat_contacts": (jobs.repeat_contacts, customers.REPEAT_CONTACTS_SQL, False),
    "customer_contact_episodes": (jobs.customer_contact_episodes, customers.CUSTOMER_CONTACT_EPISODES_SQL, False),
    "vehicle_repeat_issues": (jobs.vehicle_repeat_issues, customers.VEHICLE_REPEAT_ISSUES_SQL, False),
    "top_customers": (jobs.top_customers, customers.TOP_CUSTOMERS_SQL, True),
    "customer_vehicle_groups": (jobs.customer_vehicle_groups, customers.CUSTOMER_VEHICLE_GROUPS_SQL, False),
    "parse_ticket_lines": (jobs.parse_ticket_lines, intake.PARSED_TICKET_LINES_SQL, False),
    "curate_load_report": (jobs.curate_load_report, intake.CURATE_LOAD_REPORT_SQL, ["market"]),
    "file_ingest_audit": (jobs.file_ingest_audit, intake_audit.FILE_INGEST_AUDIT_SQL, False),
    "schema_drift_by_file": (jobs.schema_drift_by_file, intake_audit.SCHEMA_DRIFT_BY_FILE_SQL, False),
    "late_arrival_report": (jobs.late_arrival_report, intake_audit.LATE_ARRIVAL_REPORT_SQL, False),
    "hourly_updates_late_cutoff": (jobs.hourly_updates_late_cutoff, intake_audit.HOURLY_UPDATES_LATE_CUTOFF_SQL, False),
    "status_transition_counts": (jobs.status_transition_counts, intake_audit.STATUS_TRANSITION_COUNTS_SQL, False),
    "reopened_tickets": (jobs.reopened_tickets, intake_audit.REOPENED_TICKETS_SQL, False),
    "first_response_hours": (jobs.first_response_hours, intake_audit.FIRST_RESPONSE_HOURS_SQL, False),
    "dealer_weekly_breach_rate": (jobs.dealer_weekly_breach_rate, dealers.DEALER_WEEKLY_BREACH_RATE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_reports_match_reference(spark, scale, name):
    tables_dir = data_dir(scale)
    job, sql, ordered = MORE_CASES[name]
    compare(job(spark, tables_dir), tables_dir, sql, ordered=ordered)
