"""Resolution times kept as daily summaries, from which any range of days is answered without reading tickets.

Resolution times are whole hours, so a day's tickets of one severity shrink to a
short list of hours and counts. Lists add up, and percentiles of their sum are
exact however many days it covers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.time import day_start, utc_date, whole_hours
from ticketlake.operators.percentiles import rank_stats_from_histogram, value_histogram
from ticketlake.session import configure_session


def store_resolution_summaries(tickets: DataFrame, path: str, first: date | None = None, last: date | None = None) -> None:
    """Write one summary per creation date and severity: ``created_date, severity, hours``.

    With ``first`` and ``last`` only those days are read and replaced, so a new day is
    added without touching earlier ones. Tickets without a resolution time are left out.
    """
    configure_session(tickets.sparkSession)
    if first is not None:
        tickets = tickets.where(F.col("created_at") >= day_start(F.lit(first)))
    if last is not None:
        tickets = tickets.where(F.col("created_at") < day_start(F.lit(last + timedelta(days=1))))
    rows = tickets.select(utc_date("created_at").alias("created_date"), "severity", whole_hours("created_at", "resolved_at").alias("value"))
    summaries = value_histogram(rows, ["created_date", "severity"], "value").groupBy("created_date", "severity").agg(
        F.sort_array(F.collect_list(F.struct("value", F.col("_n").alias("n")))).alias("hours"))
    summaries.repartition("created_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "created_date").parquet(path)


def week_ranges(spark: SparkSession, first_monday: date, weeks: int) -> DataFrame:
    """``from_day, to_day`` of every run of whole weeks within ``weeks`` weeks."""
    monday = lambda week: first_monday + timedelta(weeks=week)
    runs = [(monday(a), monday(b) - timedelta(days=1)) for a in range(weeks) for b in range(a + 1, weeks + 1)]
    return spark.createDataFrame(runs, "from_day date, to_day date")


def resolution_percentiles(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """``from_day, to_day, severity, n, median_res_hrs, p95_res_hrs`` for each range, from the stored summaries alone.

    ``ranges`` has ``from_day, to_day``, both included. A range and severity
    without a resolved ticket has no row. A null severity is a group.
    """
    summaries = spark.read.schema("severity string, hours array<struct<value: long, n: long>>, created_date date").parquet(path)
    days = ranges.select("from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("created_date"))
    keys = ["from_day", "to_day", "severity"]
    hours = summaries.join(days, "created_date").select(*keys, F.inline("hours")).groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    return rank_stats_from_histogram(hours, keys, "value", "n", {"median_res_hrs": 50, "p95_res_hrs": 95}).select(
        *keys, F.col("_n").alias("n"), "median_res_hrs", "p95_res_hrs")


# Reference SQL (DuckDB) for all runs of whole weeks from 2024-01-01 to 2024-03-31.
RESOLUTION_PERCENTILES_BY_RANGE_SQL = """
WITH w AS (SELECT DATE '2024-01-01' + CAST(7 * i AS INTEGER) AS from_day, DATE '2024-01-01' + CAST(7 * j + 6 AS INTEGER) AS to_day
           FROM range(13) a(i), range(13) b(j) WHERE i <= j),
t AS (SELECT severity, DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS day,
             CAST(trunc((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS h FROM tickets),
r AS (SELECT from_day, to_day, severity, h, count(*) OVER g AS n, row_number() OVER (g ORDER BY h) AS place
      FROM w JOIN t ON day BETWEEN from_day AND to_day WHERE h IS NOT NULL WINDOW g AS (PARTITION BY from_day, to_day, severity))
SELECT from_day, to_day, severity, any_value(n) AS n, min(h) FILTER (WHERE 2 * place >= n) AS median_res_hrs,
       min(h) FILTER (WHERE 100 * place >= 95 * n) AS p95_res_hrs
FROM r GROUP BY 1, 2, 3
"""
