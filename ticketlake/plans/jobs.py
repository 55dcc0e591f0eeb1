"""Named jobs: each reads a tables folder and returns its report as a DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``. The tables
folder holds ``tickets.parquet`` (curated tickets), ``ticket_lines.parquet``
(the intake lines table), ``sla_targets.parquet`` and ``value_weights.parquet``.
Reports run at the reporting clock ``as_of`` (by default the clock of the
shipped extracts) so that results are reproducible.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import approx, backlog, conform, customers, dealers, follow_on, forecasts, intake_audit, kpis, models, quality, sequences, signals, sla_clock, state
from ticketlake.functions.time import parse_iso_instant
from ticketlake.operators import enrich as en
from ticketlake.schema import CURATED_SCHEMA, REPORTING_AS_OF
from ticketlake.plans import dashboard, load, lookups, summaries, upkeep
from ticketlake.session import checkpoint_root, checkpointed, configure_session, scratch_path
from ticketlake.sources import intake, synthetic, tables


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_tickets(spark, tables_dir)


def enrich_tickets(spark: SparkSession, tables_dir: str, as_of: datetime = REPORTING_AS_OF) -> DataFrame:
    return en.enrich(_tickets(spark, tables_dir), as_of)


def daily_volume(spark, tables_dir, as_of: datetime = REPORTING_AS_OF, days: int = 30):
    return kpis.daily_volume(_tickets(spark, tables_dir), as_of, days)


def daily_volume_all(spark, tables_dir):
    return kpis.daily_volume_all(_tickets(spark, tables_dir))


def severity_distribution(spark, tables_dir):
    return kpis.severity_distribution(_tickets(spark, tables_dir))


def sla_breach_by_severity(spark, tables_dir):
    return kpis.sla_breach_by_severity(_tickets(spark, tables_dir))


def sla_breach_overall(spark, tables_dir):
    return kpis.sla_breach_overall(_tickets(spark, tables_dir))


def resolution_time_by_severity(spark, tables_dir):
    return kpis.resolution_time_by_severity(_tickets(spark, tables_dir))


def resolution_time_overall(spark, tables_dir):
    return kpis.resolution_time_overall(_tickets(spark, tables_dir))


def resolution_hours_histogram(spark, tables_dir):
    return kpis.resolution_hours_histogram(_tickets(spark, tables_dir))


def tickets_by_market(spark, tables_dir):
    return kpis.tickets_by_market(_tickets(spark, tables_dir))


def market_counts(spark, tables_dir):
    return kpis.market_counts(_tickets(spark, tables_dir))


def top_categories(spark, tables_dir, k: int = 5):
    return kpis.top_categories(_tickets(spark, tables_dir), k)


def open_ticket_aging(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return kpis.open_ticket_aging(_tickets(spark, tables_dir), as_of)


def open_aging_by_market_severity(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return kpis.open_aging_by_market_severity(_tickets(spark, tables_dir), as_of)


def market_severity_counts(spark, tables_dir):
    return kpis.market_severity_counts(_tickets(spark, tables_dir))


def market_severity_matrix(spark, tables_dir):
    return kpis.market_severity_matrix(_tickets(spark, tables_dir))


def weekly_status_trend(spark, tables_dir):
    return kpis.weekly_status_trend(_tickets(spark, tables_dir))


def weekly_volume_change(spark, tables_dir):
    return kpis.weekly_volume_change(_tickets(spark, tables_dir))


def weekly_breach_trend_by_severity(spark, tables_dir):
    return kpis.weekly_breach_trend_by_severity(_tickets(spark, tables_dir))


def rolling_7day_volume_by_market(spark, tables_dir):
    return kpis.rolling_7day_volume_by_market(_tickets(spark, tables_dir))


def hourly_intake_heatmap(spark, tables_dir):
    return kpis.hourly_intake_heatmap(_tickets(spark, tables_dir))


def single_market_daily_severity(spark, tables_dir, market: str = "DE"):
    return kpis.single_market_daily_severity(_tickets(spark, tables_dir), market)


def backlog_by_day(spark, tables_dir, first_day: str = "2024-01-01", last_day: str = "2024-03-30"):
    return kpis.backlog_by_day(_tickets(spark, tables_dir), first_day, last_day)


def critical_open_tickets(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return kpis.critical_open_tickets(_tickets(spark, tables_dir), as_of)


def critical_unclosed_tickets(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return kpis.critical_unclosed_tickets(_tickets(spark, tables_dir), as_of)


def channel_mix_by_market(spark, tables_dir):
    return kpis.channel_mix_by_market(_tickets(spark, tables_dir))


def model_category_matrix(spark, tables_dir):
    return kpis.model_category_matrix(_tickets(spark, tables_dir))


def batch_summary(spark, tables_dir):
    return kpis.batch_summary(_tickets(spark, tables_dir))


def sla_at_risk_open_tickets(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return kpis.sla_at_risk_open_tickets(
        _tickets(spark, tables_dir), tables.read_sla_targets(spark, tables_dir), as_of)


# --------------------------------------------------------------------------
# Data quality

def _targets(spark, tables_dir):
    return tables.read_sla_targets(spark, tables_dir)


def flag_sla_breach(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return quality.flag_sla_breach(_tickets(spark, tables_dir), _targets(spark, tables_dir), as_of)


def stale_breach_flags(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return quality.stale_breach_flags(_tickets(spark, tables_dir), _targets(spark, tables_dir), as_of)


def domain_share_drift(spark, tables_dir):
    return quality.domain_share_drift(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir))


def unknown_domain_values(spark, tables_dir):
    return quality.unknown_domain_values(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir))


def timestamp_anomalies(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return quality.timestamp_anomalies(_tickets(spark, tables_dir), as_of)


def duplicate_ticket_report(spark, tables_dir):
    return quality.duplicate_ticket_report(_tickets(spark, tables_dir))


def dedupe_curated_tickets(spark, tables_dir):
    return state.dedupe_latest(_tickets(spark, tables_dir))


def reconcile_raw_curated_counts(spark, tables_dir):
    raw = intake.curated_from_lines(_lines(spark, tables_dir), strict=False)
    return quality.reconcile_raw_curated_counts(raw, _tickets(spark, tables_dir))


# --------------------------------------------------------------------------
# Dealers and sketches

def dealer_scorecard(spark, tables_dir):
    return dealers.dealer_scorecard(_tickets(spark, tables_dir))


def dealer_breach_rank_in_market(spark, tables_dir):
    return dealers.dealer_breach_rank_in_market(_tickets(spark, tables_dir))


def dealer_weekly_breach_rate(spark, tables_dir):
    return dealers.dealer_weekly_breach_rate(_tickets(spark, tables_dir))


def approx_resolution_percentiles(spark, tables_dir):
    return approx.approx_resolution_percentiles(_tickets(spark, tables_dir))


def approx_dealer_resolution_median(spark, tables_dir):
    return approx.approx_dealer_resolution_median(_tickets(spark, tables_dir))


def approx_distinct_customers_by_market(spark, tables_dir):
    return approx.approx_distinct_customers_by_market(_tickets(spark, tables_dir))


def approx_top_dealers(spark, tables_dir):
    return approx.approx_top_dealers(_tickets(spark, tables_dir))


# --------------------------------------------------------------------------
# Customers and vehicles

def repeat_contacts(spark, tables_dir):
    return customers.repeat_contacts(_tickets(spark, tables_dir))


def customer_contact_episodes(spark, tables_dir):
    return customers.customer_contact_episodes(_tickets(spark, tables_dir))


def vehicle_repeat_issues(spark, tables_dir):
    return customers.vehicle_repeat_issues(_tickets(spark, tables_dir))


def top_customers(spark, tables_dir):
    return customers.top_customers(_tickets(spark, tables_dir))


def follow_on_issues(spark, tables_dir):
    return follow_on.follow_on_issues(_tickets(spark, tables_dir))


def issue_sequences(spark, tables_dir):
    return sequences.issue_sequences(_tickets(spark, tables_dir))


def customer_vehicle_groups(spark, tables_dir):
    return customers.customer_vehicle_groups(_tickets(spark, tables_dir))


# --------------------------------------------------------------------------
# Intake

def _lines(spark, tables_dir):
    configure_session(spark)
    return tables.read_ticket_lines(spark, tables_dir)


def parse_ticket_lines(spark, tables_dir):
    """The raw table's view of the intake: lineage and fifteen text fields.

    Fails when a selected line is not a JSON object.
    """
    raw = intake.raw_records(_lines(spark, tables_dir), strict=True)
    return raw.drop("landed_at")


def curate_load_report(spark, tables_dir):
    """Load the intake into a new curated table and count the rows written per market, largest first."""
    return kpis.market_counts(curate_tickets(spark, tables_dir))


def ticket_status_history(spark, tables_dir):
    """Which status each ticket held, from when to when, from the curated table and all intake states."""
    raw = intake.raw_records(_lines(spark, tables_dir), strict=False)
    states = raw.select("ticket_id", "status", parse_iso_instant("updated_at").alias("updated_at"))
    return signals.ticket_status_history(_tickets(spark, tables_dir), states, tables.read_value_weights(spark, tables_dir))


def sla_clock_with_pauses(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    """SLA time of every ticket without the time it waited on the customer, and its part in service hours."""
    incoming = checkpointed(intake.curated_from_lines(_lines(spark, tables_dir), keep_lineage=True))
    current = state.current_tickets(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir), incoming)
    return sla_clock.sla_clock_with_pauses(current, ticket_status_history(spark, tables_dir), _targets(spark, tables_dir), as_of)


def _current_tickets(spark, tables_dir):
    return state.current_tickets(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir))


def dealer_peak_backlog(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return backlog.dealer_peak_backlog(_current_tickets(spark, tables_dir), as_of)


def merge_parallel_tickets(spark, tables_dir):
    return backlog.parallel_tickets(_current_tickets(spark, tables_dir))


def dashboard_filter_totals(spark, tables_dir):
    return kpis.dashboard_filter_totals(_tickets(spark, tables_dir))


def emerging_issue_signals(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return signals.emerging_issue_signals(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir), as_of)


def resolution_survival_curve(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return signals.resolution_survival_curve(_tickets(spark, tables_dir), as_of)


def file_ingest_audit(spark, tables_dir):
    return intake_audit.file_ingest_audit(_lines(spark, tables_dir))


def schema_drift_by_file(spark, tables_dir):
    return intake_audit.schema_drift_by_file(_lines(spark, tables_dir))


def late_arrival_report(spark, tables_dir):
    return intake_audit.late_arrival_report(_lines(spark, tables_dir))


def hourly_updates_late_cutoff(spark, tables_dir):
    return intake_audit.hourly_updates_late_cutoff(_lines(spark, tables_dir))


def status_transition_counts(spark, tables_dir):
    return intake_audit.status_transition_counts(_lines(spark, tables_dir))


def reopened_tickets(spark, tables_dir):
    return intake_audit.reopened_tickets(_lines(spark, tables_dir))


def first_response_hours(spark, tables_dir):
    return intake_audit.first_response_hours(_lines(spark, tables_dir))


def validate_ticket_lines(spark, tables_dir, quarantine_path: str | None = None):
    """Problems of every selected intake line; lines with any problem are
    appended, with their codes, text and landing time, to a quarantine folder."""
    checked = checkpointed(intake_audit.validate_ticket_lines(_lines(spark, tables_dir), keep_line=True))
    target = quarantine_path or scratch_path(spark, "quarantine")
    checked.where(F.size("problems") > 0).write.mode("append").parquet(target)
    return checked.drop("landed_at", "line")


# --------------------------------------------------------------------------
# Write pipelines: each writes to the given location (a fresh folder under the
# shared checkpoint folder by default) and returns what it stored.

def curate_tickets(spark, tables_dir, curated_path: str | None = None):
    """Load the intake into a market-partitioned curated table and return its rows."""
    target = curated_path or scratch_path(spark, "curated")
    if not load.curate(_lines(spark, tables_dir), target) and curated_path is None:
        return spark.createDataFrame([], CURATED_SCHEMA)
    return tables.read_curated(spark, target)


def conform_ticket_values(spark, tables_dir, path: str | None = None):
    """Write the curated tickets with repaired values, by repaired market, and return them with what stays unmatched."""
    target = path or scratch_path(spark, "conformed")
    conformed = conform.conform_values(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir))
    tables.write_curated(conformed, target, extra=["unmatched"])
    return tables.read_curated(spark, target, extra="unmatched array<string>")


def refresh_ticket_mart(spark, tables_dir, path: str | None = None, as_of: datetime = REPORTING_AS_OF):
    """The nightly job: merge, repair, flag, age and publish one row per ticket."""
    return upkeep.refresh_mart(
        _tickets(spark, tables_dir), _lines(spark, tables_dir), _targets(spark, tables_dir),
        tables.read_value_weights(spark, tables_dir), path or scratch_path(spark, "mart"), as_of)


def archive_expiring_intake(spark, tables_dir, path: str | None = None, as_of: datetime = REPORTING_AS_OF):
    """Archive the ticket lines of expiring intake files and return the archive."""
    return upkeep.archive_expiring_lines(_lines(spark, tables_dir), path or scratch_path(spark, "intake-archive"), as_of)


def overwrite_loss_check(spark, tables_dir):
    """Curated tickets that loading the whole intake over its markets would lose or set back."""
    return upkeep.overwrite_losses(_tickets(spark, tables_dir), _lines(spark, tables_dir))


def export_tickets_jsonl(spark, tables_dir, folder: str | None = None):
    """Export the curated tickets as intake JSON Lines and return the lines written."""
    target = folder or scratch_path(spark, "export")
    load.export_jsonl(_tickets(spark, tables_dir), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def resolution_percentiles_by_range(spark, tables_dir, path: str | None = None, first_monday: date = date(2024, 1, 1), weeks: int = 13):
    """Store daily summaries of resolution times and answer every run of whole weeks from them."""
    target = path or scratch_path(spark, "resolution-summaries")
    summaries.store_resolution_summaries(_tickets(spark, tables_dir), target)
    return summaries.resolution_percentiles(spark, target, summaries.week_ranges(spark, first_monday, weeks))


def service_desk_lookups(spark, tables_dir, path: str | None = None):
    """Write the lookup table and look up the busiest customer, dealer day and the last ticket in it."""
    target = path or scratch_path(spark, "lookups")
    lookups.write_lookup_table(_tickets(spark, tables_dir), target)
    return lookups.busiest_lookups(_tickets(spark, tables_dir), target)


def write_dashboard_snapshot(spark, tables_dir, path: str | None = None, as_of: datetime = REPORTING_AS_OF):
    target = path or scratch_path(spark, "snapshot")
    return load.write_snapshot(_tickets(spark, tables_dir), target, as_of)


def refresh_dashboard_datasets(spark, tables_dir, out_root: str | None = None, as_of: datetime = REPORTING_AS_OF):
    target = out_root or scratch_path(spark, "dashboard")
    return dashboard.refresh_dashboard(_tickets(spark, tables_dir), target, as_of)


# --------------------------------------------------------------------------
# Models

def sla_breach_risk_model(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return models.sla_breach_risk_model(_tickets(spark, tables_dir), as_of)


def resolution_time_model(spark, tables_dir, as_of: datetime = REPORTING_AS_OF):
    return models.resolution_time_model(_tickets(spark, tables_dir), as_of)


def daily_volume_forecast(spark, tables_dir):
    checkpoint_root(spark)
    return models.daily_volume_forecast(_tickets(spark, tables_dir))


def backlog_clearance_forecast(spark, tables_dir, at: datetime = datetime(2024, 3, 16, tzinfo=timezone.utc)):
    return forecasts.backlog_clearance_forecast(_tickets(spark, tables_dir), at)


def volume_shift_days(spark, tables_dir, first: date = date(2024, 1, 1), last: date = date(2024, 3, 30)):
    return forecasts.volume_shift_days(_tickets(spark, tables_dir), tables.read_value_weights(spark, tables_dir), first, last)


# --------------------------------------------------------------------------
# Synthetic batches

def generate_tickets(spark, tables_dir, count: int | None = None, seed: int = 42, days_back: int = 90,
                     folder: str | None = None, as_of: datetime = REPORTING_AS_OF, batch_size: int = 1000):
    """Generate a synthetic batch from the value domains and SLA targets, land
    it as JSON Lines files of at most ``batch_size`` lines, and return it as
    read back by the load.

    The run report (total, stored breach rate and severity mix) is written
    beside the files as ``_batch_summary``, which the intake reader skips. By
    default the batch is as large as the curated table, for load tests at the
    table's own scale.
    """
    configure_session(spark)
    n = count if count is not None else _tickets(spark, tables_dir).count()
    batch = synthetic.generate_tickets(
        spark, tables.read_value_weights(spark, tables_dir), _targets(spark, tables_dir),
        count=n, days_back=days_back, seed=seed, as_of=as_of)
    target = folder or scratch_path(spark, "generated")
    load.export_jsonl(batch, target, max_lines_per_file=batch_size)
    landed = intake.curate_records(intake.read_intake_folder(spark, target))
    kpis.batch_summary(landed).coalesce(1).write.mode("overwrite").json(f"{target.rstrip('/')}/_batch_summary")
    return landed
