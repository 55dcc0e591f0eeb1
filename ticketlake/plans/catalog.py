"""SQL catalog of the ticket tables: database, raw table, curated table, enriched view.

Registration is idempotent: the database and tables are created only when
absent, partitions found on storage are (re)registered, and the enriched view
is replaced. After it, ad-hoc SQL (``spark.sql``) works on the three
relations, and Catalyst prunes market partitions and unused columns through
the view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.functions.time import instant_micros
from ticketlake.schema import CURATED_FILE_SCHEMA, RAW_FIELDS, REPORTING_AS_OF
from ticketlake.session import configure_session

DEFAULT_DATABASE = "ticket_service"

_RAW_DDL = ", ".join(f"{c} STRING" for c in RAW_FIELDS)
_CURATED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in CURATED_FILE_SCHEMA.fields)


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _forget_moved(spark: SparkSession, table: str, path: str) -> None:
    """Drop the entry of a table over files elsewhere; its files stay."""
    if not spark.catalog.tableExists(table):
        return
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    known = described.get("Location", "").removeprefix("file:").lstrip("/")
    if described.get("Type") == "EXTERNAL" and known != path.removeprefix("file:").lstrip("/").rstrip("/"):
        spark.sql(f"DROP TABLE {table}")


def create_database(spark: SparkSession, db: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def register_raw_folder(spark: SparkSession, folder: str, db: str = DEFAULT_DATABASE) -> None:
    """``tickets_raw`` over a landing folder of JSON Lines files, in place.

    Every field is text, and only ``.jsonl``/``.json`` files are read.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.tickets_raw ({_RAW_DDL}) USING json "
        f"OPTIONS (pathGlobFilter '*.{{jsonl,json}}', mode 'FAILFAST') LOCATION {_quote(folder)}"
    )


def register_raw_lines(spark: SparkSession, lines_path: str, db: str = DEFAULT_DATABASE) -> None:
    """``tickets_raw`` over an intake lines table, in place.

    The lines table is registered as ``ticket_lines``; ``tickets_raw`` is a
    view exposing its selected lines (``.jsonl``/``.json`` files, non-blank)
    with the fifteen fields as text, as the raw JSON table would.
    """
    _forget_moved(spark, f"{db}.ticket_lines", lines_path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.ticket_lines USING parquet LOCATION {_quote(lines_path)}")
    fields = ", ".join(f"j.{c} AS {c}" for c in RAW_FIELDS)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {db}.tickets_raw AS "
        f"SELECT source_file, line_no, {fields} FROM ("
        f"  SELECT source_file, line_no, from_json(line, '{_RAW_DDL}') AS j FROM {db}.ticket_lines"
        f"  WHERE (endswith(source_file, '.jsonl') OR endswith(source_file, '.json'))"
        f"    AND NOT (line RLIKE '^\\\\s*$'))"
    )


def register_curated(spark: SparkSession, curated_path: str, db: str = DEFAULT_DATABASE) -> None:
    """``tickets`` over the market-partitioned Parquet table, with its partitions."""
    _forget_moved(spark, f"{db}.tickets", curated_path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.tickets ({_CURATED_DDL}, market STRING) USING parquet "
        f"PARTITIONED BY (market) LOCATION {_quote(curated_path)}"
    )
    refresh_partitions(spark, f"{db}.tickets")


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders found on storage (new markets included)."""
    spark.catalog.recoverPartitions(table)


def enriched_view_sql(db: str, as_of: datetime | None) -> str:
    """The view's definition; without ``as_of`` ages are those at the time of each query."""
    now = "current_timestamp()" if as_of is None else f"timestamp_micros({instant_micros(as_of)})"
    return (
        f"CREATE OR REPLACE VIEW {db}.tickets_enriched AS SELECT *, "
        f"(unix_micros(coalesce(resolved_at, {now})) - unix_micros(created_at)) div 3600000000 AS hours_since_created, "
        f"(unix_micros(resolved_at) - unix_micros(created_at)) div 3600000000 AS resolution_hours, "
        f"CASE WHEN resolved_at IS NULL THEN (unix_micros({now}) - unix_micros(created_at)) div 86400000000 END "
        f"AS days_open FROM {db}.tickets"
    )


def register_enriched(spark: SparkSession, as_of: datetime | None = REPORTING_AS_OF, db: str = DEFAULT_DATABASE) -> None:
    spark.sql(enriched_view_sql(db, as_of))


def live_tickets(spark: SparkSession, db: str = DEFAULT_DATABASE) -> DataFrame:
    """Tickets with their ages at ``queried_at``, the time at which the query runs.

    Reads the enriched view, which must be registered with ``as_of=None``.
    """
    return spark.sql(
        f"SELECT ticket_id, created_at, resolved_at, current_timestamp() AS queried_at, "
        f"hours_since_created, resolution_hours, days_open FROM {db}.tickets_enriched")


def register_catalog(spark: SparkSession, lines_path: str, curated_path: str,
                     as_of: datetime | None = REPORTING_AS_OF, db: str = DEFAULT_DATABASE) -> DataFrame:
    """Register all relations and return each one's row count."""
    configure_session(spark)
    create_database(spark, db)
    register_raw_lines(spark, lines_path, db)
    register_curated(spark, curated_path, db)
    register_enriched(spark, as_of, db)
    return spark.sql(
        f"SELECT 'tickets_raw' AS relation, count(*) AS row_count FROM {db}.tickets_raw "
        f"UNION ALL SELECT 'tickets', count(*) FROM {db}.tickets "
        f"UNION ALL SELECT 'tickets_enriched', count(*) FROM {db}.tickets_enriched"
    )
