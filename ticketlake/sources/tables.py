"""Readers and writers of the ticket tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: ``tickets`` (curated tickets), ``ticket_lines`` (the intake
lines table), ``sla_targets`` and ``value_weights``. The curated table can also
live in its own market-partitioned folder (``market=XX/``), which
``read_curated`` and ``write_curated`` handle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA
from ticketlake.session import configure_session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated tickets of a tables folder, columns in curated order."""
    return read_table(spark, tables_dir, "tickets").select(*CURATED_COLUMNS)


def read_ticket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_lines").select("source_file", "line_no", "landed_at", "line")


def read_sla_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sla_targets").select("severity", "target_hours")


def read_value_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "value_weights").select("column_name", "value", "weight", "position")


def read_curated(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """Scan a market-partitioned curated table with its fixed schema.

    A filter on ``market`` prunes partitions, so a one-market report reads
    only that market's files. Spark files an empty market under its partition
    for nulls; curated rows never lack a market, so that one is the empty text.
    ``extra`` declares further columns that the table was written with.
    """
    added = StructType.fromDDL(extra) if extra else StructType()
    rows = spark.read.schema(StructType([*CURATED_SCHEMA, *added])).parquet(path)
    return rows.withColumn("market", F.coalesce("market", F.lit(""))).select(*CURATED_COLUMNS, *added.names)


def write_curated(df: DataFrame, path: str, mode: str = "overwrite", extra: Sequence[str] = (),
                  rebalanced: bool = True) -> None:
    """Write curated rows as Snappy Parquet partitioned by market.

    In ``overwrite`` mode only the market partitions present in ``df`` are
    replaced (dynamic partition overwrite); every other market is kept.
    Rows are spread over tasks by a rebalance on market so that a large
    market is split across many writers instead of one. Rows that are spread
    evenly already, as after grouping them by ticket, need not move again: with
    ``rebalanced=False`` each task writes its own rows, one file a market.
    Timestamps are written as microseconds.
    """
    configure_session(df.sparkSession)
    out = df.select(*CURATED_COLUMNS, *extra).where(F.col("market").isNotNull())
    (
        (out.hint("rebalance", "market") if rebalanced else out)
        .sortWithinPartitions("market", "created_at")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("market")
        .parquet(path)
    )
