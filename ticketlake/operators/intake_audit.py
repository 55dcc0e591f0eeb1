"""Audits of the raw intake: files, schema drift, latency, workflow moves, validation.

All audits take the intake lines table (``source_file, line_no, landed_at,
line``). They never fail on a bad line: lines that are not JSON objects are
counted or flagged instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import intake as fi
from ticketlake.functions.time import (
    MICROS_PER_HOUR, hour_start, micros, parse_iso_instant, trunc_div, utc_date, whole_hours,
)
from ticketlake.schema import ACTIVE_STATUSES, FINISHED_STATUSES, RAW_FIELDS, SEVERITIES
from ticketlake.operators.ordered import consecutive_pairs
from ticketlake.operators.percentiles import rank_stats_from_histogram
from ticketlake.sources.intake import parse_into_columns, parsed_lines, selected_lines

# Reference SQL fragments (DuckDB) shared by the audits below.
SELECTED_LINES_SQL = """
SELECT * FROM ticket_lines
WHERE (suffix(source_file, '.jsonl') OR suffix(source_file, '.json')) AND NOT regexp_matches(line, '^\\s*$')
"""
_IS_OBJECT_SQL = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"
_ISO_PATTERN_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"


def _parse_ts_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, {_ISO_PATTERN_SQL}) THEN try_cast(CASE WHEN regexp_matches({expr}, "
        f"'(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} ELSE {expr} || 'Z' END AS TIMESTAMPTZ) END"
    )


def file_ingest_audit(lines: DataFrame) -> DataFrame:
    """One row per landed file: landing time, whether the load reads it, line counts.

    ``bad_lines`` are non-blank lines that are not JSON objects;
    ``distinct_tickets`` counts distinct non-null ticket ids among object lines.
    Counts are computed for every file, selected or not.
    """
    blank = fi.is_blank("line")
    parsed = parse_into_columns(lines.select("source_file", "landed_at", "line", blank.alias("_blank")))
    per_line = parsed.select(
        "source_file", "landed_at", "_blank",
        (~F.col("_blank") & ~F.col("is_object")).alias("_bad"),
        F.when(~F.col("_blank") & F.col("is_object"), F.col("ticket_id")).alias("_tid"),
    )
    return per_line.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if("_bad").alias("bad_lines"),
        F.count_distinct("_tid").alias("distinct_tickets"),
    ).select("source_file", "landed_at", fi.is_intake_file("source_file").alias("selected"),
             "lines", "blank_lines", "bad_lines", "distinct_tickets")


FILE_INGEST_AUDIT_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at,
       suffix(source_file, '.jsonl') OR suffix(source_file, '.json') AS selected,
       count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS blank_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$') AND NOT {_IS_OBJECT_SQL}) AS bad_lines,
       count(DISTINCT CASE WHEN NOT regexp_matches(line, '^\\s*$') AND {_IS_OBJECT_SQL}
                           THEN json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.ticket_id') END)
           AS distinct_tickets
FROM ticket_lines GROUP BY source_file
"""


def schema_drift_by_file(lines: DataFrame, expected=RAW_FIELDS) -> DataFrame:
    """Per selected file: expected keys missing from some lines, and extra keys.

    ``lines`` counts the file's object lines lacking the key (``missing``) or
    holding it (``extra``). A key with a null value is present.
    """
    obj = selected_lines(lines).select("source_file", F.inline(fi.json_keys("line"))).where(F.col("keys").isNotNull())
    # A file's writer sends few different lists of keys, so lines are counted by list first.
    obj = obj.groupBy("source_file", "keys").agg(F.count("*").alias("lines"))
    # A line counts once for each of its keys, once without a key for itself,
    # and adds nothing to each expected key, so that absent ones are listed.
    seen = F.transform("keys", lambda k: F.struct(k.alias("key_name"), F.col("lines").alias("n")))
    rest = F.array(F.struct(F.lit(None).cast("string").alias("key_name"), F.col("lines").alias("n")),
                   *(F.struct(F.lit(k).alias("key_name"), F.lit(0).cast("long").alias("n")) for k in expected))
    counts = obj.select("source_file", F.inline(F.concat(seen, rest))).groupBy("source_file", "key_name").agg(
        F.sum("n").alias("present"))
    all_lines = F.max(F.when(F.col("key_name").isNull(), F.col("present"))).over(Window.partitionBy("source_file"))
    counts = counts.withColumn("absent", all_lines - F.col("present")).where(F.col("key_name").isNotNull())
    is_expected = F.col("key_name").isin(*expected)
    return counts.where(~is_expected | (F.col("absent") > 0)).select(
        "source_file", "key_name", F.when(is_expected, "missing").otherwise("extra").alias("kind"),
        F.when(is_expected, F.col("absent")).otherwise(F.col("present")).alias("lines"))


_EXPECTED_KEYS_SQL = ", ".join(f"'{k}'" for k in RAW_FIELDS)

SCHEMA_DRIFT_BY_FILE_SQL = f"""
WITH o AS (SELECT source_file, line FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
n AS (SELECT source_file, count(*) AS lines FROM o GROUP BY 1),
k AS (SELECT source_file, key_name, count(*) AS present FROM
        (SELECT source_file, unnest(list_distinct(json_keys(line))) AS key_name FROM o) GROUP BY 1, 2),
e AS (SELECT n.source_file, x.key_name, n.lines FROM n, (SELECT unnest([{_EXPECTED_KEYS_SQL}]) AS key_name) x)
SELECT e.source_file, e.key_name, 'missing' AS kind, e.lines - coalesce(k.present, 0) AS lines
FROM e LEFT JOIN k ON e.source_file = k.source_file AND e.key_name = k.key_name
WHERE e.lines - coalesce(k.present, 0) > 0
UNION ALL
SELECT source_file, key_name, 'extra', present FROM k WHERE key_name NOT IN ({_EXPECTED_KEYS_SQL})
"""


def _object_lines_with_update(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).where("is_object").select(
        "source_file", "line_no", "landed_at", "ticket_id", "status",
        parse_iso_instant("updated_at").alias("updated"),
    )


def late_arrival_report(lines: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC landing date: lines, lines landed over a day after their update,
    lines with an unknown update time, and the largest delay in whole hours."""
    rows = _object_lines_with_update(lines)
    delay = micros("landed_at") - micros("updated")
    return rows.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count("*").alias("lines"),
        F.count_if(delay > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("late_lines"),
        F.count_if(F.col("updated").isNull()).alias("unknown_lines"),
        F.max(trunc_div(delay, MICROS_PER_HOUR)).alias("max_delay_hours"),
    )


_UPDATED_SQL = _parse_ts_sql("json_extract_string(line, '$.updated_at')")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH o AS (SELECT landed_at, {_UPDATED_SQL} AS upd FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
d AS (SELECT landed_at, upd, epoch_us(landed_at) - epoch_us(upd) AS delay FROM o)
SELECT DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INTEGER) AS landed_date, count(*) AS lines,
       count(*) FILTER (WHERE delay > 86400000000) AS late_lines, count(*) FILTER (WHERE upd IS NULL) AS unknown_lines,
       max(CAST(trunc(delay / 3600000000.0) AS BIGINT)) AS max_delay_hours
FROM d GROUP BY 1
"""


def hourly_updates_late_cutoff(lines: DataFrame, close_after_hours: int = 48) -> DataFrame:
    """Updates per UTC hour, split by whether they landed before the hour's
    report closed (``close_after_hours`` after the hour ends)."""
    rows = _object_lines_with_update(lines).where(F.col("updated").isNotNull())
    hour = hour_start("updated")
    deadline = micros(hour) + F.lit((close_after_hours + 1) * MICROS_PER_HOUR)
    on_time = micros("landed_at") <= deadline
    return rows.groupBy(hour.alias("update_hour")).agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"))


HOURLY_UPDATES_LATE_CUTOFF_SQL = f"""
WITH o AS (SELECT landed_at, {_UPDATED_SQL} AS upd FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
h AS (SELECT landed_at, (epoch_us(upd) // 3600000000) * 3600000000 AS hour_us FROM o WHERE upd IS NOT NULL)
SELECT to_timestamp(hour_us // 1000000) AS update_hour,
       count(*) FILTER (WHERE epoch_us(landed_at) <= hour_us + 49 * 3600000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(landed_at) > hour_us + 49 * 3600000000) AS late
FROM h GROUP BY hour_us
"""


def status_transition_counts(lines: DataFrame) -> DataFrame:
    """Status changes between successive intake states of each ticket.

    States of a ticket are ordered by update time, then landing time, file and
    line; each consecutive pair with different status texts is one move. The
    pairs are found day by day, so a ticket with a huge number of states is
    spread over many tasks.
    """
    rows = _object_lines_with_update(lines).where(
        F.col("ticket_id").isNotNull() & F.col("status").isNotNull() & F.col("updated").isNotNull())
    pairs = consecutive_pairs(rows, "ticket_id", ["updated", "landed_at", "source_file", "line_no"], "status")
    return (
        pairs.where(F.col("previous") != F.col("current"))
        .groupBy(F.col("previous").alias("from_status"), F.col("current").alias("to_status"))
        .agg(F.count("*").alias("transitions"))
    )


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH o AS (SELECT source_file, line_no, landed_at, json_extract_string(line, '$.ticket_id') AS ticket_id,
                  json_extract_string(line, '$.status') AS status, {_UPDATED_SQL} AS upd
           FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
m AS (SELECT lag(status) OVER (PARTITION BY ticket_id ORDER BY upd, landed_at, source_file, line_no) AS from_status,
             status AS to_status
      FROM o WHERE ticket_id IS NOT NULL AND status IS NOT NULL AND upd IS NOT NULL)
SELECT from_status, to_status, count(*) AS transitions FROM m
WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2
"""

def reopened_tickets(lines: DataFrame) -> DataFrame:
    """Tickets whose intake states move from a finished status back to an
    active one, with the number of such reopenings (exact status texts)."""
    rows = _object_lines_with_update(lines).where(
        F.col("ticket_id").isNotNull() & F.col("status").isNotNull() & F.col("updated").isNotNull())
    pairs = consecutive_pairs(rows, "ticket_id", ["updated", "landed_at", "source_file", "line_no"], "status")
    return (
        pairs.where(F.col("previous").isin(*FINISHED_STATUSES) & F.col("current").isin(*ACTIVE_STATUSES))
        .groupBy("ticket_id").agg(F.count("*").alias("reopens"))
    )


REOPENED_TICKETS_SQL = f"""
WITH o AS (SELECT source_file, line_no, landed_at, json_extract_string(line, '$.ticket_id') AS ticket_id,
                  json_extract_string(line, '$.status') AS status, {_UPDATED_SQL} AS upd
           FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
m AS (SELECT ticket_id, lag(status) OVER (PARTITION BY ticket_id ORDER BY upd, landed_at, source_file, line_no) AS prev,
             status FROM o WHERE ticket_id IS NOT NULL AND status IS NOT NULL AND upd IS NOT NULL)
SELECT ticket_id, count(*) AS reopens FROM m
WHERE prev IN ('Resolved', 'Closed') AND status IN ('Open', 'In Progress', 'Waiting on Customer') GROUP BY 1
"""

def first_response_hours(lines: DataFrame) -> DataFrame:
    """Hours from creation to the first intake state that is no longer Open,
    per severity: tickets with such a state, exact median and 90th percentile.

    Per ticket id (exact text): created is the earliest parsed created_at of
    its states; the first response is the earliest parsed updated_at of a
    state whose status is known and not exactly ``Open``; the severity is
    the one of its latest state (by update, landing, file, line). Whole hours
    are truncated toward zero. Tickets without a response or a creation time
    are left out. Per-ticket values are partial aggregates, and percentiles
    come from a (severity, hours) histogram, so no ticket or severity is
    gathered in one task.
    """
    p = parsed_lines(lines).where(F.col("is_object") & F.col("ticket_id").isNotNull())
    rows = p.select(
        "ticket_id", "severity", "status", "landed_at", "source_file", "line_no",
        parse_iso_instant("created_at").alias("_created"), parse_iso_instant("updated_at").alias("_updated"),
    )
    responded = F.col("status").isNotNull() & (F.col("status") != "Open")
    per_ticket = rows.groupBy("ticket_id").agg(
        F.min("_created").alias("_created"),
        F.min(F.when(responded, F.col("_updated"))).alias("_first_response"),
        F.max(F.struct("_updated", "landed_at", "source_file", "line_no", "severity")).alias("_latest"),
    )
    hours = per_ticket.select(
        F.col("_latest.severity").alias("severity"),
        whole_hours("_created", "_first_response").alias("h"),
    ).where(F.col("h").isNotNull())
    hist = hours.groupBy("severity", "h").agg(F.count("*").alias("_rows"))
    stats = rank_stats_from_histogram(hist, ["severity"], "h", "_rows", {"median_hours": 50, "p90_hours": 90})
    return stats.select("severity", F.col("_n").cast("long").alias("tickets"),
                        F.col("median_hours").cast("long"), F.col("p90_hours").cast("long"))


FIRST_RESPONSE_HOURS_SQL = f"""
WITH o AS (SELECT source_file, line_no, landed_at, json_extract_string(line, '$.ticket_id') AS ticket_id,
                  json_extract_string(line, '$.severity') AS severity, json_extract_string(line, '$.status') AS status,
                  {_parse_ts_sql("json_extract_string(line, '$.created_at')")} AS created,
                  {_UPDATED_SQL} AS upd
           FROM ({SELECTED_LINES_SQL}) WHERE {_IS_OBJECT_SQL}),
r AS (SELECT ticket_id, severity, row_number() OVER (PARTITION BY ticket_id
             ORDER BY upd DESC NULLS LAST, landed_at DESC, source_file DESC, line_no DESC) AS rn
      FROM o WHERE ticket_id IS NOT NULL),
t AS (SELECT o.ticket_id, min(created) AS created,
             min(upd) FILTER (WHERE status IS NOT NULL AND status <> 'Open') AS first_response,
             any_value(r.severity) AS severity
      FROM o JOIN r ON o.ticket_id = r.ticket_id AND r.rn = 1 GROUP BY 1),
h AS (SELECT severity, CAST(trunc((epoch_us(first_response) - epoch_us(created)) / 3600000000.0) AS BIGINT) AS h
      FROM t WHERE first_response IS NOT NULL AND created IS NOT NULL),
k AS (SELECT severity, h, row_number() OVER (PARTITION BY severity ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY severity) AS n FROM h)
SELECT severity, count(*) AS tickets, min(h) FILTER (WHERE rn >= (n + 1) // 2) AS median_hours,
       min(h) FILTER (WHERE rn >= (90 * n + 99) // 100) AS p90_hours
FROM k GROUP BY severity
"""

# Problem codes of a raw line, in the order they are listed.
PROBLEM_CODES = (
    "not_json", "no_ticket_id", "bad_created_at", "bad_severity", "bad_status",
    "no_market", "bad_model_year", "bad_sla_breached",
)


def validate_ticket_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every selected line with the list of rules it breaks (empty when clean).

    A line that is not a JSON object gets only ``not_json``. Other codes:
    missing or empty ticket id, invalid created_at, severity or status outside
    the domain, null market, a model year that is not an integer, a flag that
    is not a boolean word. With ``keep_line`` the landing time and the line
    text are kept too, for a quarantine.
    """
    p = parsed_lines(lines)
    checks = [
        ("no_ticket_id", F.col("ticket_id").isNull() | (F.col("ticket_id") == "")),
        ("bad_created_at", parse_iso_instant("created_at").isNull()),
        ("bad_severity", F.coalesce(~F.col("severity").isin(*SEVERITIES), F.lit(True))),
        ("bad_status", F.coalesce(~F.col("status").isin(*(ACTIVE_STATUSES + FINISHED_STATUSES)), F.lit(True))),
        ("no_market", F.col("market").isNull()),
        ("bad_model_year", F.col("model_year").isNotNull() & ~fi.is_integer_text("model_year")),
        ("bad_sla_breached", F.col("sla_breached").isNotNull() & ~fi.is_bool_text("sla_breached")),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    problems = F.when(F.col("is_object"), codes).otherwise(F.array(F.lit("not_json")))
    extra = ["landed_at", "line"] if keep_line else []
    return p.select("source_file", "line_no", F.col("ticket_id"), problems.alias("problems"), *extra)
