"""Dashboard datasets: the ten tiles, recomputed at one reporting time and
published together.

The tiles are derived from two small aggregates computed in one pass each:

* a *daily cube*: rows and stored breaches per (UTC creation date, severity,
  status, market, category), whose size is bounded by the value domains and
  the number of days, not by the number of tickets;
* a *resolution histogram*: rows per (severity, whole resolution hours).

Both are checkpointed, and every tile except the critical-ticket list (a
filtered scan that reads only P1 row groups) is computed from them, so a
refresh scans the ticket table three times whatever the number of tiles.
Tiles are written under a new run folder and a manifest with the time of
publication is written last. ``latest_refresh`` opens the newest manifest, so a
refresh is published all at once and one that stopped midway is never read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.numeric import ceil_rank, mean_tenths, pct_tenths
from ticketlake.functions.time import MICROS_PER_DAY, utc_day_number, whole_hours
from ticketlake.operators.kpis import critical_unclosed_tickets
from ticketlake.schema import REPORTING_AS_OF, SEVERITIES
from ticketlake.session import checkpoint_root, configure_session


def daily_cube(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy(
        utc_day_number("created_at").alias("day"), "severity", "status", "market", "category",
    ).agg(F.count("*").alias("n"), F.count_if(F.col("sla_breached")).alias("breached"))


def resolution_histogram(tickets: DataFrame) -> DataFrame:
    h = whole_hours("created_at", "resolved_at")
    return tickets.where(h.isNotNull()).groupBy("severity", h.alias("h")).agg(F.count("*").alias("n"))


def _histogram_stats(hist: DataFrame) -> DataFrame:
    """Mean, median and 95th percentile per severity from the weighted histogram."""
    ordered = Window.partitionBy("severity").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns({"_cum": F.sum("n").over(ordered), "_tot": F.sum("n").over(Window.partitionBy("severity"))})
    return cum.groupBy("severity").agg(
        mean_tenths(F.sum(F.col("h") * F.col("n")), F.sum("n")).alias("avg_res_hrs"),
        F.min(F.when(F.col("_cum") >= ceil_rank(F.col("_tot"), 50), F.col("h"))).cast("long").alias("median_res_hrs"),
        F.min(F.when(F.col("_cum") >= ceil_rank(F.col("_tot"), 95), F.col("h"))).cast("long").alias("p95_res_hrs"),
    ).orderBy(F.col("severity").asc_nulls_last())


def tiles_from_aggregates(cube: DataFrame, hist: DataFrame, critical: DataFrame) -> dict[str, DataFrame]:
    """The ten tile datasets from the cube, the histogram and the critical list."""
    date = F.date_from_unix_date(F.col("day").cast("int"))
    monday = F.col("day") - F.pmod(F.col("day") + 3, F.lit(7))
    sev = cube.groupBy("severity").agg(F.sum("n").cast("long").alias("cnt"))
    return {
        "daily_volume": cube.groupBy(date.alias("ticket_date")).agg(F.sum("n").cast("long").alias("ticket_count"))
        .orderBy(F.col("ticket_date").asc_nulls_last()),
        "severity_distribution": sev.select("severity", "cnt", pct_tenths(F.col("cnt"), F.sum("cnt").over(
            Window.partitionBy())).alias("pct")).orderBy(F.col("severity").asc_nulls_last()),
        "sla_breach_rate": cube.agg(F.sum("n").cast("long").alias("total"),
                                    F.sum("breached").cast("long").alias("breached"))
        .withColumn("breach_pct", pct_tenths(F.col("breached"), F.col("total"))),
        "resolution_time": hist.agg(mean_tenths(F.sum(F.col("h") * F.col("n")), F.sum("n")).alias("avg_res_hrs")),
        "market_counts": cube.groupBy("market").agg(F.sum("n").cast("long").alias("tickets"))
        .orderBy(F.desc("tickets"), "market"),
        "top_categories": cube.groupBy("category").agg(F.sum("n").cast("long").alias("cnt"))
        .orderBy(F.desc("cnt"), F.col("category").asc_nulls_last()).limit(5),
        "weekly_status_trend": cube.groupBy(
            F.timestamp_micros(monday * F.lit(MICROS_PER_DAY)).alias("week_start"), "status")
        .agg(F.sum("n").cast("long").alias("cnt"))
        .orderBy(F.col("week_start").asc_nulls_last(), F.col("status").asc_nulls_last()),
        "critical_tickets": critical,
        "resolution_by_severity": _histogram_stats(hist),
        "market_severity_matrix": cube.groupBy("market").agg(
            *[F.sum(F.when(F.col("severity") == s, F.col("n")).otherwise(0)).cast("long").alias(s) for s in SEVERITIES]
        ).orderBy("market"),
    }


# Tiles that go by another name than the report they show.
REPORT_OF_TILE = {
    "daily_volume": "daily_volume_all",
    "sla_breach_rate": "sla_breach_overall",
    "resolution_time": "resolution_time_overall",
    "critical_tickets": "critical_unclosed_tickets",
    "resolution_by_severity": "resolution_time_by_severity",
}

MANIFEST_SCHEMA = "tile string, rows long, path string, as_of string, published_at string"


def refresh_dashboard(tickets: DataFrame, out_root: str, as_of: datetime = REPORTING_AS_OF) -> DataFrame:
    """Recompute all tiles at ``as_of`` and publish them under ``out_root``.

    Tiles go to ``<out_root>/run=<id>/<tile>/``; the manifest
    ``<out_root>/_manifests/run=<id>/`` (tile, rows, path, as_of, published_at) is written
    only after every tile, which is what makes the refresh visible. Returns
    the manifest.
    """
    spark = configure_session(tickets.sparkSession)
    checkpoint_root(spark)
    cube = daily_cube(tickets).checkpoint(eager=True)
    hist = resolution_histogram(tickets).checkpoint(eager=True)
    critical = critical_unclosed_tickets(tickets, as_of)
    run = uuid.uuid4().hex[:12]
    root = out_root.rstrip("/")
    rows = []
    for name, df in tiles_from_aggregates(cube, hist, critical).items():
        path = f"{root}/run={run}/{name}"
        # Aggregated tiles are small and bounded; the critical list is row-level.
        out = df if name == "critical_tickets" else df.coalesce(1)
        out.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path, as_of.isoformat()))
    published_at = datetime.now(timezone.utc).isoformat(timespec="microseconds")
    manifest = spark.createDataFrame([(*row, published_at) for row in rows], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(f"{root}/_manifests/run={run}")
    return spark.read.json(f"{root}/_manifests/run={run}").select("tile", "rows", "path", "as_of")


def latest_refresh(spark: SparkSession, out_root: str) -> DataFrame:
    """``tile, rows, path, as_of, published_at`` of the refresh published last, whatever its ``as_of``."""
    manifests = spark.read.schema(f"{MANIFEST_SCHEMA}, run string").json(f"{out_root.rstrip('/')}/_manifests")
    newest = manifests.agg(F.max(F.struct("published_at", "run")).alias("newest")).first()["newest"]
    return manifests.where(F.col("run") == newest["run"]).select(
        "tile", "rows", "path", F.to_timestamp("as_of").alias("as_of"), F.to_timestamp("published_at").alias("published_at"))


def latest_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """``dataset, as_of, published_at, row_count`` of the newest refresh, each dataset named for its report."""
    return latest_refresh(spark, out_root).replace(REPORT_OF_TILE, subset=["tile"]).select(
        F.col("tile").alias("dataset"), "as_of", "published_at", F.col("rows").alias("row_count"))
