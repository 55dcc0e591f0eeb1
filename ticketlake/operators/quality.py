"""Data-quality checks on the curated table: SLA flags, domains, timestamps, copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.sla import breach_flag, with_target_hours
from ticketlake.functions.time import lit_instant
from ticketlake.schema import CURATED_COLUMNS, FINISHED_STATUSES


def flag_sla_breach(tickets: DataFrame, targets: DataFrame | None, as_of: datetime) -> DataFrame:
    """Every ticket row with ``sla_breached`` recomputed at ``as_of``.

    Rule, first match wins: no target for the exact severity or no creation
    time gives null; a resolved ticket breached when resolution took at least
    3600*T + 18 seconds; an Open, In Progress or Waiting on Customer ticket
    breached when its age exceeds 3600*T seconds; otherwise false.
    """
    t = with_target_hours(tickets.select(*CURATED_COLUMNS), targets, "_t")
    flag = breach_flag("created_at", "resolved_at", "status", "_t", as_of)
    return t.select(*[flag.alias(c) if c == "sla_breached" else F.col(c) for c in CURATED_COLUMNS])


_RECOMPUTED_SQL = """
CASE WHEN s.target_hours IS NULL OR k.created_at IS NULL THEN NULL
     WHEN k.resolved_at IS NOT NULL
       THEN epoch_us(k.resolved_at) - epoch_us(k.created_at) >= s.target_hours * 3600000000 + 18000000
     WHEN k.status IN ('Open', 'In Progress', 'Waiting on Customer')
       THEN 1711846800000000 - epoch_us(k.created_at) > s.target_hours * 3600000000
     ELSE false END
"""

FLAG_SLA_BREACH_SQL = f"""
SELECT k.ticket_id, k.created_at, k.updated_at, k.resolved_at, k.severity, k.status, k.category, k.channel,
       k.dealer_id, k.customer_id, k.vin_last6, k.model_series, k.model_year, {_RECOMPUTED_SQL} AS sla_breached, k.market
FROM tickets k LEFT JOIN sla_targets s ON k.severity = s.severity
"""


def stale_breach_flags(tickets: DataFrame, targets: DataFrame | None, as_of: datetime) -> DataFrame:
    """Rows whose stored breach flag differs from the flag recomputed at ``as_of``.

    A null and a non-null flag differ; two nulls are equal.
    """
    t = with_target_hours(tickets, targets, "_t")
    recomputed = breach_flag("created_at", "resolved_at", "status", "_t", as_of)
    out = t.select("ticket_id", "severity", "status", "created_at", "resolved_at",
                   F.col("sla_breached").alias("stored"), recomputed.alias("recomputed"))
    return out.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


STALE_BREACH_FLAGS_SQL = f"""
SELECT * FROM (
  SELECT k.ticket_id, k.severity, k.status, k.created_at, k.resolved_at, k.sla_breached AS stored,
         {_RECOMPUTED_SQL} AS recomputed
  FROM tickets k LEFT JOIN sla_targets s ON k.severity = s.severity)
WHERE stored IS DISTINCT FROM recomputed
"""


def domain_columns(tickets: DataFrame, weights: DataFrame) -> list[str]:
    """Ticket columns named by the domain table.

    Only names of ticket columns can come back, so the list read on the
    driver is bounded by the ticket schema, whatever the tables' sizes.
    """
    named = weights.select("column_name").where(F.col("column_name").isin(*tickets.columns)).distinct()
    return sorted(r[0] for r in named.collect())


def value_counts(tickets: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column_name, value text) for the named columns, in one scan."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return tickets.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def domain_share_drift(tickets: DataFrame, weights: DataFrame) -> DataFrame:
    """Observed share of each allowed value against its expected weight.

    One row per value-weight row (rows, expected_pct, observed_pct), plus one
    row per column with a null value for the rows matching no allowed value
    (nulls included). Values compare exactly as text. Shares are unrounded.

    The tickets are scanned once, in one pipeline: value counts per (column,
    value) are joined (full outer) with the domain, values outside it are
    folded into the column's null row, and since every ticket row gives one
    value per column, a column's counts also sum to the number of rows.
    """
    columns = domain_columns(tickets, weights)
    counts = value_counts(tickets, columns)
    w = weights.where(F.col("column_name").isin(columns)).select("column_name", "value", "weight")
    joined = counts.join(w, ["column_name", "value"], "full_outer").select(
        "column_name",
        F.when(F.col("weight").isNotNull(), F.col("value")).alias("value"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "weight",
    )
    # Every column gets its null row, even when no value falls outside the domain.
    zero = w.select("column_name").distinct().select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("rows"),
        F.lit(None).cast("int").alias("weight"))
    folded = joined.unionByName(zero).groupBy("column_name", "value").agg(
        F.sum("rows").cast("long").alias("rows"), F.max("weight").alias("weight"))
    per_column = Window.partitionBy("column_name")
    total, wsum = F.sum("rows").over(per_column), F.sum("weight").over(per_column)
    return folded.select(
        "column_name", "value", "rows",
        F.when(F.col("weight").isNull(), F.lit(0.0))
        .otherwise(F.try_divide(F.lit(100.0) * F.col("weight"), wsum)).alias("expected_pct"),
        F.try_divide(F.lit(100.0) * F.col("rows"), total).alias("observed_pct"),
    )


def _ticket_values_sql(columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM tickets" for c in columns
    )


_DOMAIN_COLUMNS = ("category", "channel", "market", "model_series", "model_year", "severity", "status")

DOMAIN_SHARE_DRIFT_SQL = f"""
WITH v AS ({_ticket_values_sql(_DOMAIN_COLUMNS)}),
n AS (SELECT count(*) AS total FROM tickets),
w AS (SELECT column_name, value, weight, sum(weight) OVER (PARTITION BY column_name) AS wsum FROM value_weights),
c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT w.column_name, w.value, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       100.0::DOUBLE * w.weight / w.wsum AS expected_pct,
       100.0::DOUBLE * coalesce(c.rows, 0) / n.total AS observed_pct
FROM w LEFT JOIN c ON w.column_name = c.column_name AND w.value = c.value, n
UNION ALL
SELECT d.column_name, NULL, CAST(n.total - coalesce(k.known, 0) AS BIGINT), 0.0,
       100.0::DOUBLE * (n.total - coalesce(k.known, 0)) / n.total
FROM (SELECT DISTINCT column_name FROM value_weights) d
LEFT JOIN (SELECT c.column_name, sum(c.rows) AS known FROM c
           WHERE EXISTS (SELECT 1 FROM value_weights x WHERE x.column_name = c.column_name AND x.value = c.value)
           GROUP BY 1) k ON d.column_name = k.column_name, n
"""


def unknown_domain_values(tickets: DataFrame, weights: DataFrame) -> DataFrame:
    """Field values outside their allowed domain (nulls included), with row counts."""
    columns = domain_columns(tickets, weights)
    counts = value_counts(tickets, columns)
    allowed = weights.select("column_name", "value")
    return counts.join(allowed, ["column_name", "value"], "left_anti").select("column_name", "value", "rows")


UNKNOWN_DOMAIN_VALUES_SQL = f"""
WITH v AS ({_ticket_values_sql(_DOMAIN_COLUMNS)})
SELECT column_name, value, count(*) AS rows FROM v
WHERE NOT EXISTS (SELECT 1 FROM value_weights w WHERE w.column_name = v.column_name AND w.value = v.value)
GROUP BY 1, 2
"""

# Timestamp anomalies in report order: (name, condition over curated columns).
ANOMALY_NAMES = (
    "created_null", "updated_null", "resolved_before_created", "updated_before_created",
    "resolved_not_finished", "finished_not_resolved", "updated_not_resolved",
    "created_after_as_of", "resolved_after_as_of",
)


def timestamp_anomalies(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Rows showing each timestamp anomaly, one output row per anomaly."""
    c, u, r, s = (F.col(x) for x in ("created_at", "updated_at", "resolved_at", "status"))
    finished = s.isin(*FINISHED_STATUSES)
    now = lit_instant(as_of)
    conds = {
        "created_null": c.isNull(),
        "updated_null": u.isNull(),
        "resolved_before_created": r < c,
        "updated_before_created": u < c,
        "resolved_not_finished": r.isNotNull() & (s.isNull() | ~finished),
        "finished_not_resolved": finished & r.isNull(),
        "updated_not_resolved": r.isNotNull() & u.isNotNull() & (r != u),
        "created_after_as_of": c > now,
        "resolved_after_as_of": r > now,
    }
    counts = tickets.agg(*[F.count_if(F.coalesce(conds[n], F.lit(False))).alias(n) for n in ANOMALY_NAMES])
    pairs = F.array(*[F.struct(F.lit(n).alias("anomaly"), F.col(n).alias("rows")) for n in ANOMALY_NAMES])
    return counts.select(F.inline(pairs))


TIMESTAMP_ANOMALIES_SQL = """
SELECT * FROM (SELECT
  count(*) FILTER (WHERE created_at IS NULL) AS created_null,
  count(*) FILTER (WHERE updated_at IS NULL) AS updated_null,
  count(*) FILTER (WHERE resolved_at < created_at) AS resolved_before_created,
  count(*) FILTER (WHERE updated_at < created_at) AS updated_before_created,
  count(*) FILTER (WHERE resolved_at IS NOT NULL AND (status IS NULL OR status NOT IN ('Resolved', 'Closed'))) AS resolved_not_finished,
  count(*) FILTER (WHERE status IN ('Resolved', 'Closed') AND resolved_at IS NULL) AS finished_not_resolved,
  count(*) FILTER (WHERE resolved_at <> updated_at) AS updated_not_resolved,
  count(*) FILTER (WHERE epoch_us(created_at) > 1711846800000000) AS created_after_as_of,
  count(*) FILTER (WHERE epoch_us(resolved_at) > 1711846800000000) AS resolved_after_as_of
FROM tickets) UNPIVOT (rows FOR anomaly IN (created_null, updated_null, resolved_before_created,
  updated_before_created, resolved_not_finished, finished_not_resolved, updated_not_resolved,
  created_after_as_of, resolved_after_as_of))
"""


def duplicate_ticket_report(tickets: DataFrame) -> DataFrame:
    """Ticket ids stored more than once: rows, distinct versions and markets.

    Ids stored more than once are found first by a narrow aggregate over the
    id alone; only their rows go on to the group-by over all fifteen columns
    (nulls equal) that collapses identical copies, so the wide shuffle is
    limited to duplicated tickets.
    """
    ids = tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.count("*").alias("_k"))
    repeated = tickets.join(ids.where(F.col("_k") > 1).select("ticket_id"), "ticket_id", "left_semi")
    versions = repeated.groupBy(*CURATED_COLUMNS).agg(F.count("*").alias("_n"))
    return (
        versions.groupBy("ticket_id")
        .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_versions"),
             F.count_distinct("market").alias("markets"))
        .select("ticket_id", F.col("rows").cast("long"), "distinct_versions", "markets")
    )


DUPLICATE_TICKET_REPORT_SQL = """
SELECT ticket_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_versions, count(DISTINCT market) AS markets
FROM (SELECT ticket_id, created_at, updated_at, resolved_at, severity, status, category, channel, dealer_id,
             customer_id, vin_last6, model_series, model_year, sla_breached, market, count(*) AS n
      FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ALL)
GROUP BY ticket_id HAVING sum(n) > 1
"""


def reconcile_raw_curated_counts(curated_from_raw: DataFrame, tickets: DataFrame) -> DataFrame:
    """Rows per market on the raw side (as the load would write them) and in the curated table."""
    raw = curated_from_raw.groupBy("market").agg(F.count("*").alias("raw_rows"))
    cur = tickets.groupBy("market").agg(F.count("*").alias("curated_rows"))
    joined = raw.join(cur, "market", "full_outer")
    r = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("curated_rows"), F.lit(0)).cast("long")
    return joined.select("market", r.alias("raw_rows"), c.alias("curated_rows"), (r - c).alias("difference"))


# Intake lines the load selects: .jsonl/.json files, non-blank, JSON objects.
SELECTED_OBJECT_LINES_SQL = """
SELECT * FROM ticket_lines
WHERE (suffix(source_file, '.jsonl') OR suffix(source_file, '.json'))
  AND NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

RECONCILE_RAW_CURATED_COUNTS_SQL = f"""
WITH r AS (SELECT json_extract_string(line, '$.market') AS market, count(*) AS raw_rows
           FROM ({SELECTED_OBJECT_LINES_SQL}) WHERE json_extract_string(line, '$.market') IS NOT NULL GROUP BY 1),
c AS (SELECT market, count(*) AS curated_rows FROM tickets GROUP BY 1)
SELECT coalesce(r.market, c.market) AS market, coalesce(raw_rows, 0) AS raw_rows, coalesce(curated_rows, 0) AS curated_rows,
       coalesce(raw_rows, 0) - coalesce(curated_rows, 0) AS difference
FROM r FULL OUTER JOIN c ON r.market = c.market
"""
