"""Upkeep of the stored tables: archive expiring intake, merge small files, check a load's losses, publish the mart and its changes."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import lit_instant
from ticketlake.operators.enrich import enrich
from ticketlake.operators.quality import flag_sla_breach
from ticketlake.operators.state import current_tickets
from ticketlake.plans.load import record_as_of, swap_in
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA, ENRICHED_EXTRA, LINES_SCHEMA, REPORTING_AS_OF
from ticketlake.session import checkpointed, configure_session, path_exists
from ticketlake.sources import intake
from ticketlake.sources.tables import read_curated, write_curated

FILE_BYTES = 128 * 1024 * 1024


def archive_expiring_lines(lines: DataFrame, archive_path: str, as_of: datetime = REPORTING_AS_OF, keep_days: int = 30) -> DataFrame:
    """Add to the archive the ticket lines that landed at least ``keep_days`` days before ``as_of``.

    The archive holds each distinct line once, as last delivered, whether or not
    it can be parsed. Lines it has already are not added again, so a rerun adds
    nothing. The intake is only read. Returns the archive.
    """
    spark = configure_session(lines.sparkSession)
    expiring = intake.selected_lines(lines).where(F.col("landed_at") <= lit_instant(as_of - timedelta(days=keep_days)))
    due = expiring.groupBy("line").agg(F.max(F.struct("landed_at", "source_file", "line_no")).alias("last")).select(
        "last.source_file", "last.line_no", "last.landed_at", "line")
    if path_exists(spark, archive_path):
        due = due.join(spark.read.schema(LINES_SCHEMA).parquet(archive_path).select("line"), "line", "left_anti")
    due.select(*LINES_SCHEMA.names).write.mode("append").parquet(archive_path)
    return spark.read.schema(LINES_SCHEMA).parquet(archive_path)


def _market_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes of each market, from file metadata alone."""
    rows = spark.read.schema(CURATED_SCHEMA).parquet(path).select(
        F.coalesce("market", F.lit("")).alias("market"), "_metadata.file_path", "_metadata.file_size")
    return rows.groupBy("market", "file_path", "file_size").agg(F.count("*").alias("n")).groupBy("market").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_curated(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of a market-partitioned table without changing a row.

    A market below ``file_bytes`` gets one file, a larger one files of about that
    size; a larger one whose files have half that size or more is left alone. New
    files are complete before a market's folder changes names with the old one,
    which stays under ``<path>.replaced-<id>``. Stop loads while this runs. A table
    with a stream's commit log is refused, as its readers go by that log. Returns
    ``market, row_count, files_before, files_after``.
    """
    configure_session(spark)
    root = path.rstrip("/")
    if path_exists(spark, f"{root}/_spark_metadata"):
        raise ValueError(f"{path} belongs to a stream; copy it to a table of its own first")
    before = checkpointed(_market_files(spark, root))
    wanted = F.greatest(F.lit(1), F.round(F.col("bytes") / file_bytes)).cast("long")
    plan = before.withColumn("_files", wanted).where("files > 1 and (_files = 1 or files > 2 * _files)")
    plan = checkpointed(plan.select("market", "_files", (
        F.sum("_files").over(Window.orderBy("market")) - F.col("_files")).alias("_offset")))
    files = plan.agg(F.sum("_files")).first()[0]
    if files:
        run = uuid.uuid4().hex[:12]
        new, kept = f"{root}.new-{run}", f"{root}.replaced-{run}"
        slot = F.col("_offset") + F.pmod(F.xxhash64(*CURATED_COLUMNS), F.col("_files"))
        read_curated(spark, root).join(plan, "market").repartitionById(files, slot.cast("int")).select(
            *CURATED_COLUMNS).write.partitionBy("market").parquet(new)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)
        for status in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("market="):
                swap_in(spark, f"{new}/{name}", f"{root}/{name}", f"{kept}/{name}")
        spark.catalog.refreshByPath(root)
    after = _market_files(spark, root).select("market", "row_count", F.col("files").alias("files_after"))
    return after.join(before.select("market", F.col("files").alias("files_before")), "market").select(
        "market", "row_count", "files_before", "files_after")


def overwrite_losses(tickets: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Tickets that replacing the batch's markets would lose or set back to an older state.

    ``lost`` tickets would have no row left; of ``outdated`` ones the latest update
    left would be older than now, or unknown. Ids are compared without regard to case. Nothing is
    written. A line that is not a JSON object fails the check, as it would the load.
    """
    batch = checkpointed(intake.curated_from_lines(batch_lines, strict=True).select("ticket_id", "updated_at", "market"))
    replaced = batch.select("market").distinct().withColumn("_replaced", F.lit(True))
    now = tickets.select("ticket_id", "updated_at", "market").join(replaced, "market", "left").select(
        "ticket_id", "updated_at", F.lit(True).alias("_before"), F.col("_replaced").isNull().alias("_after"))
    loaded = batch.select("ticket_id", "updated_at", F.lit(False).alias("_before"), F.lit(True).alias("_after"))
    states = now.unionByName(loaded).where("ticket_id is not null").groupBy(F.lower("ticket_id").alias("ticket_id")).agg(
        F.bool_or("_before").alias("_before"), F.bool_or("_after").alias("_after"),
        F.max(F.when(F.col("_before"), F.col("updated_at"))).alias("latest_before"),
        F.max(F.when(F.col("_after"), F.col("updated_at"))).alias("latest_after"))
    older = F.col("latest_before").isNotNull() & (
        F.col("latest_after").isNull() | (F.col("latest_after") < F.col("latest_before")))
    problem = F.when(~F.col("_after"), "lost").when(older, "outdated")
    return states.where("_before").select("ticket_id", problem.alias("problem"), "latest_before", "latest_after").where(
        "problem is not null")


def refresh_mart(tickets: DataFrame, lines: DataFrame, targets: DataFrame, weights: DataFrame, path: str,
                 as_of: datetime = REPORTING_AS_OF) -> DataFrame:
    """Publish one row per ticket: its latest state with repaired values, breach flag and ages at ``as_of``.

    Values are repaired before states are compared, so variants of an id are one
    ticket. The table is partitioned by market and takes the place of the one
    published before only when complete, with its ``as_of`` recorded in it.
    """
    spark = configure_session(tickets.sparkSession)
    incoming = checkpointed(intake.curated_from_lines(lines, keep_lineage=True, strict=True))
    mart = enrich(flag_sla_breach(current_tickets(tickets, weights, incoming), targets, as_of), as_of)
    new = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    # Merging has spread the tickets evenly by id; moving each one again would double the shuffle.
    write_curated(mart, new, extra=ENRICHED_EXTRA, rebalanced=False)
    record_as_of(spark, new, as_of)
    swap_in(spark, new, path)
    return read_curated(spark, path, extra=", ".join(f"{c} long" for c in ENRICHED_EXTRA))


def publish_changes(before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Write to the new folder ``path``, and return, what changed from one published mart to the next.

    One row per ticket that is ``new`` or ``changed``, with the names of its
    changed columns in alphabetical order and all columns as they are now. Ages,
    which change with the clock, are not compared. Copies of the mart that take
    these rows in place of those with the same id are up to date.
    """
    others = sorted(set(CURATED_COLUMNS) - {"ticket_id"})
    # Texts of varied length come last: rows then look more alike and compress better on their way to the join.
    varied = ["model_series", "channel", "category", "status"]
    moved = [c for c in CURATED_COLUMNS[1:] if c not in varied] + varied
    old = before.select("ticket_id", F.struct(*moved).alias("_old"))
    joined = after.select("ticket_id", *moved).join(old, "ticket_id", "left")
    differs = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in others)))
    is_new = F.col("_old").isNull()
    changes = joined.select(
        "ticket_id", F.when(is_new, "new").otherwise("changed").alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"), *CURATED_COLUMNS[1:])
    changes.where("change = 'new' or size(changed_columns) > 0").write.parquet(path)
    return after.sparkSession.read.parquet(path)
