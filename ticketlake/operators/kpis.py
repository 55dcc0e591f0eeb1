"""Service KPIs over the curated ticket table.

Every report takes the curated tickets (``DataFrame``) and returns a small
``DataFrame``. All of them plan as a Parquet scan of the few columns they need,
a partial aggregate in each task, one exchange of the partial results and a
final aggregate, so their shuffle is bounded by the number of groups, not by
the number of tickets. Text keys compare exactly (``P1`` and ``p1`` are
different severities; a null is a group of its own). Percentages and means
are rounded half away from zero to one place from exact integer ratios.

Each report has its reference SQL (DuckDB, over views named after the tables)
beside it, at the default reporting time 2024-03-31 01:00:00 UTC
(1711846800000000 microseconds after the epoch).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numeric import mean_tenths, pct_tenths
from ticketlake.functions.sla import age_bucket, created_within, is_open, resolution_band, with_target_hours
from ticketlake.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, iso_weekday, lit_instant, micros, plus_micros, utc_date,
    utc_day_number, utc_hour, week_start, whole_days, whole_hours, whole_minutes,
)
from ticketlake.operators.percentiles import exact_rank_stats
from ticketlake.schema import SEVERITIES


def _asc(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _days_open(as_of: datetime):
    return F.when(F.col("resolved_at").isNull(), whole_days("created_at", lit_instant(as_of)))


def _resolution_hours():
    return whole_hours("created_at", "resolved_at")


# --------------------------------------------------------------------------
# Volume

def daily_volume(tickets: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Tickets per UTC date created in the trailing ``days`` before ``as_of``.

    The cut-off is the instant ``as_of - days`` (inclusive), so the first
    date is partial; there is no upper bound and empty dates are absent.
    """
    return (
        tickets.where(created_within(days, as_of))
        .groupBy(utc_date("created_at").alias("ticket_date"))
        .agg(F.count("*").alias("ticket_count"))
        .orderBy("ticket_date")
    )


DAILY_VOLUME_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS ticket_date,
       count(*) AS ticket_count
FROM tickets
WHERE epoch_us(created_at) >= 1711846800000000 - 30 * 86400000000
GROUP BY 1 ORDER BY 1
"""


def daily_volume_all(tickets: DataFrame) -> DataFrame:
    """Tickets per UTC creation date over the whole table; null dates are one row."""
    return (
        tickets.groupBy(utc_date("created_at").alias("ticket_date"))
        .agg(F.count("*").alias("ticket_count"))
        .orderBy(*_asc("ticket_date"))
    )


DAILY_VOLUME_ALL_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS ticket_date,
       count(*) AS ticket_count
FROM tickets GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def weekly_status_trend(tickets: DataFrame) -> DataFrame:
    """Tickets per creation week (Monday 00:00 UTC) and current status."""
    return (
        tickets.groupBy(week_start("created_at").alias("week_start"), "status")
        .agg(F.count("*").alias("cnt"))
        .orderBy(*_asc("week_start", "status"))
    )


_WEEK_START_SQL = (
    "to_timestamp(((epoch_us(created_at) // 86400000000) "
    "- ((epoch_us(created_at) // 86400000000 + 3) % 7)) * 86400)"
)

WEEKLY_STATUS_TREND_SQL = f"""
SELECT {_WEEK_START_SQL} AS week_start, status, count(*) AS cnt
FROM tickets GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def weekly_volume_change(tickets: DataFrame) -> DataFrame:
    """Tickets per market and creation week, against the week before.

    ``prev_week_tickets`` is the market's count in the week starting seven
    days earlier (0 if none); ``change_pct`` is null when that is 0. The
    previous week comes from a lag over the market's weekly counts (one row
    per week), used only when it is exactly seven days earlier.
    """
    weekly = (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy("market", week_start("created_at").alias("week_start"))
        .agg(F.count("*").alias("tickets"))
    )
    by_week = Window.partitionBy("market").orderBy("week_start")
    prev_start = F.lag("week_start").over(by_week)
    exactly_prior = micros(prev_start) == micros("week_start") - F.lit(7 * MICROS_PER_DAY)
    prev_n = F.when(exactly_prior, F.lag("tickets").over(by_week)).otherwise(F.lit(0)).cast("long")
    with_prev = weekly.withColumn("prev_week_tickets", F.coalesce(prev_n, F.lit(0)).cast("long"))
    return with_prev.select(
        "market", "week_start", "tickets", "prev_week_tickets",
        F.when(F.col("prev_week_tickets") != 0,
               pct_tenths(F.col("tickets") - F.col("prev_week_tickets"), F.col("prev_week_tickets"))).alias("change_pct"),
    )


WEEKLY_VOLUME_CHANGE_SQL = f"""
WITH w AS (
  SELECT market, {_WEEK_START_SQL} AS week_start, count(*) AS tickets
  FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT a.market, a.week_start, a.tickets, coalesce(b.tickets, 0) AS prev_week_tickets,
       CASE WHEN coalesce(b.tickets, 0) = 0 THEN NULL
            ELSE sign(a.tickets - b.tickets) * ((2000 * abs(a.tickets - b.tickets) + b.tickets) // (2 * b.tickets)) / 10.0
       END AS change_pct
FROM w a LEFT JOIN w b ON a.market = b.market AND epoch_us(b.week_start) = epoch_us(a.week_start) - 7 * 86400000000
"""


def rolling_7day_volume_by_market(tickets: DataFrame) -> DataFrame:
    """Daily tickets per market with the total of that date and the six before."""
    daily = (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy("market", utc_day_number("created_at").alias("_day"))
        .agg(F.count("*").alias("tickets_on_day"))
    )
    trailing = Window.partitionBy("market").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "market",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("ticket_date"),
        "tickets_on_day",
        F.sum("tickets_on_day").over(trailing).alias("tickets_7d"),
    )


ROLLING_7DAY_VOLUME_BY_MARKET_SQL = """
WITH d AS (
  SELECT market, epoch_us(created_at) // 86400000000 AS day, count(*) AS tickets_on_day
  FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT market, DATE '1970-01-01' + CAST(day AS INTEGER) AS ticket_date, tickets_on_day,
       CAST(sum(tickets_on_day) OVER (PARTITION BY market ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS tickets_7d
FROM d
"""


def hourly_intake_heatmap(tickets: DataFrame) -> DataFrame:
    """Tickets per UTC weekday (1 = Monday) and hour of creation."""
    return (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy(iso_weekday("created_at").alias("weekday"), utc_hour("created_at").alias("hour"))
        .agg(F.count("*").alias("tickets"))
    )


HOURLY_INTAKE_HEATMAP_SQL = """
SELECT CAST((epoch_us(created_at) // 86400000000 + 3) % 7 + 1 AS INTEGER) AS weekday,
       CAST((epoch_us(created_at) // 3600000000) % 24 AS INTEGER) AS hour, count(*) AS tickets
FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def single_market_daily_severity(tickets: DataFrame, market: str = "DE") -> DataFrame:
    """Daily tickets by severity for one market.

    The market filter is a plain equality on the partition column, so on a
    market-partitioned table only that market's files are read.
    """
    return (
        tickets.where((F.col("market") == market) & F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("ticket_date"), "severity")
        .agg(F.count("*").alias("cnt"))
    )


SINGLE_MARKET_DAILY_SEVERITY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS ticket_date,
       severity, count(*) AS cnt
FROM tickets WHERE market = 'DE' AND created_at IS NOT NULL GROUP BY 1, 2
"""


def backlog_by_day(tickets: DataFrame, first_day: str = "2024-01-01", last_day: str = "2024-03-30") -> DataFrame:
    """Created, resolved and still-open tickets for every UTC date in a range.

    A ticket is open at the end of a date when it was created before the end
    and is not resolved before it. In day numbers that is
    ``day(created) <= d < day(max(created, resolved))``, so each ticket adds
    +1 at its creation day and -1 at the day of ``max(created, resolved)``;
    a running sum over dates gives the backlog. Days before the range fold
    into one opening balance. Only one small row per date is shuffled.
    """
    spark = tickets.sparkSession
    first = F.unix_date(F.to_date(F.lit(first_day)))
    last = F.unix_date(F.to_date(F.lit(last_day)))
    c = utc_day_number("created_at")
    r = utc_day_number("resolved_at")
    closed = F.when(F.col("resolved_at").isNotNull(), F.greatest(c, r))
    # Tickets neither created nor resolved by the end of the range add nothing;
    # comparing the columns with a literal lets the scan skip their row groups.
    after_range = datetime.combine(date.fromisoformat(last_day) + timedelta(days=1), time.min, timezone.utc)
    known_by_then = (F.col("created_at") < lit_instant(after_range)) | (F.col("resolved_at") < lit_instant(after_range))
    base = tickets.where(F.col("created_at").isNotNull() & known_by_then)
    events = base.select(F.inline(F.array(
        F.struct(c.alias("day"), F.lit(1).alias("created"), F.lit(0).alias("resolved"), F.lit(1).alias("delta")),
        F.struct(r.alias("day"), F.lit(0).alias("created"), F.lit(1).alias("resolved"), F.lit(0).alias("delta")),
        F.struct(closed.alias("day"), F.lit(0).alias("created"), F.lit(0).alias("resolved"), F.lit(-1).alias("delta")),
    )))
    events = events.where(F.col("day").isNotNull() & (F.col("day") <= last)).select(
        F.greatest(F.col("day"), first - 1).alias("day"),
        F.when(F.col("day") >= first, F.col("created")).otherwise(0).alias("created"),
        F.when(F.col("day") >= first, F.col("resolved")).otherwise(0).alias("resolved"),
        "delta",
    )
    per_day = events.groupBy("day").agg(
        F.sum("created").cast("long").alias("created"),
        F.sum("resolved").cast("long").alias("resolved"),
        F.sum("delta").cast("long").alias("delta"),
    )
    bounds = spark.range(1).select((first - 1).alias("lo"), last.alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = spine.join(per_day, "day", "left").na.fill(0, ["created", "resolved", "delta"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.withColumn("open_at_end", F.sum("delta").over(running).cast("long"))
    return out.where(F.col("day") >= first).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "created", "resolved", "open_at_end"
    ).orderBy("day")


BACKLOG_BY_DAY_SQL = """
WITH days AS (
  SELECT DATE '1970-01-01' + CAST(n AS INTEGER) AS day, n * 86400000000 AS s, (n + 1) * 86400000000 AS e
  FROM range(CAST(DATE '2024-01-01' - DATE '1970-01-01' AS BIGINT), CAST(DATE '2024-03-31' - DATE '1970-01-01' AS BIGINT)) t(n)),
t AS (SELECT epoch_us(created_at) AS c, epoch_us(resolved_at) AS r FROM tickets WHERE created_at IS NOT NULL)
SELECT day,
  (SELECT count(*) FROM t WHERE c >= s AND c < e) AS created,
  (SELECT count(*) FROM t WHERE r >= s AND r < e) AS resolved,
  (SELECT count(*) FROM t WHERE c < e AND (r IS NULL OR r >= e)) AS open_at_end
FROM days ORDER BY day
"""


# --------------------------------------------------------------------------
# Mix and distribution

def severity_distribution(tickets: DataFrame) -> DataFrame:
    """Rows and share of all rows per severity.

    The grand total is a window over the handful of aggregated rows, so the
    table is scanned once.
    """
    counts = tickets.groupBy("severity").agg(F.count("*").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.select("severity", "cnt", pct_tenths(F.col("cnt"), total).alias("pct")).orderBy(*_asc("severity"))


SEVERITY_DISTRIBUTION_SQL = """
SELECT severity, count(*) AS cnt,
       ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 10.0 AS pct
FROM tickets GROUP BY severity ORDER BY severity NULLS LAST
"""


def sla_breach_by_severity(tickets: DataFrame) -> DataFrame:
    """Stored breach flags per severity: rows, breaches and breach rate."""
    return (
        tickets.groupBy("severity")
        .agg(F.count("*").alias("total"), F.count_if(F.col("sla_breached")).alias("breached"))
        .withColumn("breach_pct", pct_tenths(F.col("breached"), F.col("total")))
        .orderBy(*_asc("severity"))
    )


_BREACHED_SQL = "count(*) FILTER (WHERE sla_breached)"

SLA_BREACH_BY_SEVERITY_SQL = f"""
SELECT severity, count(*) AS total, {_BREACHED_SQL} AS breached,
       ((2000 * {_BREACHED_SQL} + count(*)) // (2 * count(*))) / 10.0 AS breach_pct
FROM tickets GROUP BY severity ORDER BY severity NULLS LAST
"""


def sla_breach_overall(tickets: DataFrame) -> DataFrame:
    """One row: rows, stored breaches and breach rate (null for no rows)."""
    return tickets.agg(
        F.count("*").alias("total"), F.count_if(F.col("sla_breached")).alias("breached")
    ).withColumn("breach_pct", pct_tenths(F.col("breached"), F.col("total")))


SLA_BREACH_OVERALL_SQL = f"""
SELECT count(*) AS total, {_BREACHED_SQL} AS breached,
       CASE WHEN count(*) > 0 THEN ((2000 * {_BREACHED_SQL} + count(*)) // (2 * count(*))) / 10.0 END AS breach_pct
FROM tickets
"""


def tickets_by_market(tickets: DataFrame) -> DataFrame:
    """Rows and stored breaches per market, largest market first."""
    return (
        tickets.groupBy("market")
        .agg(F.count("*").alias("tickets"), F.count_if(F.col("sla_breached")).alias("sla_breaches"))
        .orderBy(F.desc("tickets"), F.col("market").asc_nulls_last())
    )


TICKETS_BY_MARKET_SQL = f"""
SELECT market, count(*) AS tickets, {_BREACHED_SQL} AS sla_breaches
FROM tickets GROUP BY market ORDER BY tickets DESC, market
"""


def market_counts(tickets: DataFrame) -> DataFrame:
    """Rows per market, largest first: the post-load check."""
    return (
        tickets.groupBy("market").agg(F.count("*").alias("tickets"))
        .orderBy(F.desc("tickets"), F.col("market").asc_nulls_last())
    )


MARKET_COUNTS_SQL = """
SELECT market, count(*) AS tickets FROM tickets GROUP BY market ORDER BY tickets DESC, market
"""


def top_categories(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent categories; ties by category, nulls last."""
    return (
        tickets.groupBy("category").agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), F.col("category").asc_nulls_last())
        .limit(k)
    )


TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS cnt FROM tickets GROUP BY category
ORDER BY cnt DESC, category NULLS LAST LIMIT 5
"""


def market_severity_counts(tickets: DataFrame) -> DataFrame:
    """Rows per observed (market, severity) pair, the heatmap in long form."""
    return (
        tickets.groupBy("market", "severity").agg(F.count("*").alias("cnt"))
        .orderBy(*_asc("market", "severity"))
    )


MARKET_SEVERITY_COUNTS_SQL = """
SELECT market, severity, count(*) AS cnt FROM tickets GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def market_severity_matrix(tickets: DataFrame, severities=SEVERITIES) -> DataFrame:
    """The heatmap as a grid: one row per market, one count column per severity.

    Conditional counts in one aggregate (rather than a pivot) keep it to one
    pass; markets whose rows all have other severities show zeros.
    """
    return (
        tickets.groupBy("market")
        .agg(*[F.count_if(F.col("severity") == s).alias(s) for s in severities])
        .orderBy(*_asc("market"))
    )


MARKET_SEVERITY_MATRIX_SQL = """
SELECT market,
       count(*) FILTER (WHERE severity = 'P1') AS "P1", count(*) FILTER (WHERE severity = 'P2') AS "P2",
       count(*) FILTER (WHERE severity = 'P3') AS "P3", count(*) FILTER (WHERE severity = 'P4') AS "P4"
FROM tickets GROUP BY market ORDER BY market
"""


def batch_summary(tickets: DataFrame) -> DataFrame:
    """One row: size, stored breach rate and rows per severity P1 to P4."""
    return tickets.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("sla_breached")).alias("_b"),
        *[F.count_if(F.col("severity") == s).alias(s.lower()) for s in SEVERITIES],
    ).select("total", pct_tenths(F.col("_b"), F.col("total")).alias("breach_pct"), *[s.lower() for s in SEVERITIES])


BATCH_SUMMARY_SQL = f"""
SELECT count(*) AS total,
       CASE WHEN count(*) > 0 THEN ((2000 * {_BREACHED_SQL} + count(*)) // (2 * count(*))) / 10.0 END AS breach_pct,
       count(*) FILTER (WHERE severity = 'P1') AS p1, count(*) FILTER (WHERE severity = 'P2') AS p2,
       count(*) FILTER (WHERE severity = 'P3') AS p3, count(*) FILTER (WHERE severity = 'P4') AS p4
FROM tickets
"""


def channel_mix_by_market(tickets: DataFrame) -> DataFrame:
    """Rows per (market, channel) and their share of the market's rows."""
    counts = tickets.groupBy("market", "channel").agg(F.count("*").alias("cnt"))
    market_total = F.sum("cnt").over(Window.partitionBy("market"))
    return counts.select("market", "channel", "cnt", pct_tenths(F.col("cnt"), market_total).alias("pct"))


CHANNEL_MIX_BY_MARKET_SQL = """
SELECT market, channel, count(*) AS cnt,
       ((2000 * count(*) + sum(count(*)) OVER (PARTITION BY market)) // (2 * sum(count(*)) OVER (PARTITION BY market))) / 10.0 AS pct
FROM tickets GROUP BY 1, 2
"""


def model_category_matrix(tickets: DataFrame) -> DataFrame:
    """Rows and stored breach rate per (model_series, category)."""
    return (
        tickets.groupBy("model_series", "category")
        .agg(F.count("*").alias("cnt"), F.count_if(F.col("sla_breached")).alias("_b"))
        .select("model_series", "category", "cnt", pct_tenths(F.col("_b"), F.col("cnt")).alias("breach_pct"))
    )


MODEL_CATEGORY_MATRIX_SQL = f"""
SELECT model_series, category, count(*) AS cnt,
       ((2000 * {_BREACHED_SQL} + count(*)) // (2 * count(*))) / 10.0 AS breach_pct
FROM tickets GROUP BY 1, 2
"""


def weekly_breach_trend_by_severity(tickets: DataFrame) -> DataFrame:
    """Stored breach rate per creation week and severity."""
    return (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy(week_start("created_at").alias("week_start"), "severity")
        .agg(F.count("*").alias("total"), F.count_if(F.col("sla_breached")).alias("breached"))
        .withColumn("breach_pct", pct_tenths(F.col("breached"), F.col("total")))
    )


WEEKLY_BREACH_TREND_BY_SEVERITY_SQL = f"""
SELECT {_WEEK_START_SQL} AS week_start, severity, count(*) AS total, {_BREACHED_SQL} AS breached,
       ((2000 * {_BREACHED_SQL} + count(*)) // (2 * count(*))) / 10.0 AS breach_pct
FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Resolution time

def resolution_time_by_severity(tickets: DataFrame) -> DataFrame:
    """Mean, median and 95th percentile of whole resolution hours per severity.

    Rows without both timestamps are left out; negative durations count.
    Percentiles are exact: the value at position ``ceil(p * n)``.
    """
    resolved = tickets.select("severity", _resolution_hours().alias("h"))
    stats = exact_rank_stats(resolved, ["severity"], "h", {"median_res_hrs": 50, "p95_res_hrs": 95},
                             count_name="_n", mean_sum_name="_s")
    return stats.select(
        "severity", mean_tenths(F.col("_s"), F.col("_n")).alias("avg_res_hrs"),
        F.col("median_res_hrs").cast("long"), F.col("p95_res_hrs").cast("long"),
    ).orderBy(*_asc("severity"))


_RESOLUTION_HOURS_SQL = "CAST(trunc((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT)"

RESOLUTION_TIME_BY_SEVERITY_SQL = f"""
WITH r AS (
  SELECT severity, {_RESOLUTION_HOURS_SQL} AS h FROM tickets
  WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL),
k AS (SELECT severity, h, row_number() OVER (PARTITION BY severity ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY severity) AS n FROM r)
SELECT severity,
       sign(sum(h)) * ((20 * abs(sum(h)) + count(*)) // (2 * count(*))) / 10.0 AS avg_res_hrs,
       min(h) FILTER (WHERE rn >= (n + 1) // 2) AS median_res_hrs,
       min(h) FILTER (WHERE rn >= (95 * n + 99) // 100) AS p95_res_hrs
FROM k GROUP BY severity ORDER BY severity NULLS LAST
"""


def resolution_time_overall(tickets: DataFrame) -> DataFrame:
    """One row: mean whole resolution hours over rows with both timestamps."""
    h = _resolution_hours()
    return tickets.agg(mean_tenths(F.sum(h), F.count(h)).alias("avg_res_hrs"))


RESOLUTION_TIME_OVERALL_SQL = f"""
SELECT CASE WHEN count(h) > 0 THEN sign(sum(h)) * ((20 * abs(sum(h)) + count(h)) // (2 * count(h))) / 10.0 END AS avg_res_hrs
FROM (SELECT {_RESOLUTION_HOURS_SQL} AS h FROM tickets)
"""


def dashboard_filter_totals(tickets: DataFrame) -> DataFrame:
    """The dashboard's figures for every choice of market, severity and category.

    A column that a filter leaves free is null, and its ``all_...`` flag true; a
    null with a false flag is the value null. Tickets are read once, and the
    subtotals add up the counts of the finest groups.
    """
    keys = {"market": "all_markets", "severity": "all_severities", "category": "all_categories"}
    h = _resolution_hours()
    finest = tickets.groupBy(*keys).agg(
        F.count("*").alias("tickets"), F.count_if("sla_breached").alias("breached"), F.count_if(is_open()).alias("open_tickets"),
        F.coalesce(F.sum(h), F.lit(0)).alias("_hours"), F.count(h).alias("_resolved"))
    counts = ("tickets", "breached", "open_tickets", "_hours", "_resolved")
    totals = finest.cube(*keys).agg(*((F.grouping(k) == 1).alias(flag) for k, flag in keys.items()), *(F.sum(c).alias(c) for c in counts))
    return totals.where("tickets > 0").select(
        *keys, *keys.values(), "tickets", "breached", pct_tenths(F.col("breached"), F.col("tickets")).alias("breach_pct"),
        "open_tickets", mean_tenths(F.col("_hours"), F.col("_resolved")).alias("avg_res_hrs"))


DASHBOARD_FILTER_TOTALS_SQL = f"""
SELECT market, severity, category, grouping(market) = 1 AS all_markets, grouping(severity) = 1 AS all_severities,
       grouping(category) = 1 AS all_categories, count(*) AS tickets, count(*) FILTER (WHERE sla_breached) AS breached,
       (2000 * count(*) FILTER (WHERE sla_breached) + count(*)) // (2 * count(*)) / 10.0 AS breach_pct,
       count(*) FILTER (WHERE status NOT IN ('Resolved', 'Closed')) AS open_tickets,
       CASE WHEN count(h) > 0 THEN sign(sum(h)) * ((20 * abs(sum(h)) + count(h)) // (2 * count(h))) / 10.0 END AS avg_res_hrs
FROM (SELECT *, {_RESOLUTION_HOURS_SQL} AS h FROM tickets) GROUP BY CUBE (market, severity, category) HAVING count(*) > 0
"""


def resolution_hours_histogram(tickets: DataFrame) -> DataFrame:
    """Rows per severity and resolution-time band (``<0``, ``0-3`` ... ``240+``)."""
    return (
        tickets.select("severity", resolution_band(_resolution_hours()).alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("severity", "band").agg(F.count("*").alias("cnt"))
    )


RESOLUTION_HOURS_HISTOGRAM_SQL = f"""
SELECT severity,
       CASE WHEN h < 0 THEN '<0' WHEN h <= 3 THEN '0-3' WHEN h <= 7 THEN '4-7' WHEN h <= 23 THEN '8-23'
            WHEN h <= 47 THEN '24-47' WHEN h <= 119 THEN '48-119' WHEN h <= 239 THEN '120-239' ELSE '240+' END AS band,
       count(*) AS cnt
FROM (SELECT severity, {_RESOLUTION_HOURS_SQL} AS h FROM tickets) WHERE h IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Backlog and action lists

def open_ticket_aging(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Open tickets per age bucket, youngest bucket first."""
    aged = tickets.where(is_open()).select(_days_open(as_of).alias("days_open"))
    return (
        aged.groupBy(age_bucket("days_open").alias("age_bucket"))
        .agg(F.count("*").alias("open_tickets"), F.min("days_open").alias("_youngest"))
        .orderBy(F.col("_youngest").asc_nulls_last(), "age_bucket")
        .drop("_youngest")
    )


_DAYS_OPEN_SQL = (
    "CASE WHEN resolved_at IS NULL THEN CAST(trunc((1711846800000000 - epoch_us(created_at)) / 86400000000.0) AS BIGINT) END"
)
_AGE_BUCKET_SQL = (
    "CASE WHEN days_open <= 1 THEN '0-1 day' WHEN days_open <= 3 THEN '2-3 days' "
    "WHEN days_open <= 7 THEN '4-7 days' ELSE '7+ days' END"
)

OPEN_TICKET_AGING_SQL = f"""
SELECT {_AGE_BUCKET_SQL} AS age_bucket, count(*) AS open_tickets
FROM (SELECT {_DAYS_OPEN_SQL} AS days_open FROM tickets
      WHERE status IS NOT NULL AND status NOT IN ('Resolved', 'Closed'))
GROUP BY 1 ORDER BY min(days_open) NULLS LAST, 1
"""


def open_aging_by_market_severity(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Open tickets per market, severity and age bucket."""
    aged = tickets.where(is_open()).select("market", "severity", _days_open(as_of).alias("days_open"))
    return aged.groupBy("market", "severity", age_bucket("days_open").alias("age_bucket")).agg(
        F.count("*").alias("open_tickets"))


OPEN_AGING_BY_MARKET_SEVERITY_SQL = f"""
SELECT market, severity, {_AGE_BUCKET_SQL} AS age_bucket, count(*) AS open_tickets
FROM (SELECT market, severity, {_DAYS_OPEN_SQL} AS days_open FROM tickets
      WHERE status IS NOT NULL AND status NOT IN ('Resolved', 'Closed'))
GROUP BY 1, 2, 3
"""

_ACTION_COLUMNS = ("ticket_id", "created_at", "category", "market", "dealer_id", "model_series")


def critical_open_tickets(tickets: DataFrame, as_of: datetime, severity: str = "P1") -> DataFrame:
    """Open tickets of one severity with their age in days, oldest first."""
    return (
        tickets.where((F.col("severity") == severity) & is_open())
        .select(*_ACTION_COLUMNS, _days_open(as_of).alias("days_open"))
        .orderBy(*_asc("created_at", "ticket_id"))
    )


CRITICAL_OPEN_TICKETS_SQL = f"""
SELECT ticket_id, created_at, category, market, dealer_id, model_series, {_DAYS_OPEN_SQL} AS days_open
FROM tickets WHERE severity = 'P1' AND status IS NOT NULL AND status NOT IN ('Resolved', 'Closed')
ORDER BY created_at NULLS LAST, ticket_id
"""


def critical_unclosed_tickets(tickets: DataFrame, as_of: datetime, severity: str = "P1") -> DataFrame:
    """Tickets of one severity that are not Closed (Resolved ones included)."""
    return (
        tickets.where((F.col("severity") == severity) & F.col("status").isNotNull() & (F.col("status") != "Closed"))
        .select(*_ACTION_COLUMNS, _days_open(as_of).alias("days_open"))
        .orderBy(*_asc("created_at", "ticket_id"))
    )


CRITICAL_UNCLOSED_TICKETS_SQL = f"""
SELECT ticket_id, created_at, category, market, dealer_id, model_series, {_DAYS_OPEN_SQL} AS days_open
FROM tickets WHERE severity = 'P1' AND status IS NOT NULL AND status <> 'Closed'
ORDER BY created_at NULLS LAST, ticket_id
"""


def sla_at_risk_open_tickets(tickets: DataFrame, targets: DataFrame | None, as_of: datetime) -> DataFrame:
    """Active tickets that used 75% to 100% of their SLA time, soonest due first."""
    now = micros(lit_instant(as_of))
    t = with_target_hours(tickets, targets, "_t")
    target_us = F.col("_t").cast("long") * F.lit(MICROS_PER_HOUR)
    age = now - micros("created_at")
    due = plus_micros("created_at", target_us)
    qualifies = (
        F.col("status").isin("Open", "In Progress", "Waiting on Customer")
        & F.col("resolved_at").isNull() & F.col("created_at").isNotNull() & F.col("_t").isNotNull()
        & (age * 4 >= target_us * 3) & (age <= target_us)
    )
    return (
        t.where(qualifies)
        .select("ticket_id", "severity", "market", "dealer_id", "created_at",
                due.alias("due_at"), whole_minutes(lit_instant(as_of), due).alias("minutes_left"))
        .orderBy(*_asc("due_at", "ticket_id"))
    )


SLA_AT_RISK_OPEN_TICKETS_SQL = """
WITH t AS (
  SELECT k.*, epoch_us(k.created_at) + CAST(s.target_hours AS BIGINT) * 3600000000 AS due_us,
         CAST(s.target_hours AS BIGINT) * 3600000000 AS t_us, 1711846800000000 - epoch_us(k.created_at) AS age
  FROM tickets k JOIN sla_targets s ON k.severity = s.severity
  WHERE k.status IN ('Open', 'In Progress', 'Waiting on Customer') AND k.resolved_at IS NULL AND k.created_at IS NOT NULL)
SELECT ticket_id, severity, market, dealer_id, created_at, make_timestamptz(due_us) AS due_at,
       CAST(trunc((due_us - 1711846800000000) / 60000000.0) AS BIGINT) AS minutes_left
FROM t WHERE 4 * age >= 3 * t_us AND age <= t_us ORDER BY due_us, ticket_id
"""
