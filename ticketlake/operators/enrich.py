"""The enriched ticket view: age and duration columns every report reads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.time import lit_instant, whole_days, whole_hours
from ticketlake.schema import CURATED_COLUMNS


def enrich(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``hours_since_created``, ``resolution_hours`` and ``days_open``.

    * hours_since_created: whole hours from creation to resolution, or to
      ``as_of`` while unresolved.
    * resolution_hours: whole hours from creation to resolution; null while
      unresolved.
    * days_open: whole days from creation to ``as_of`` while unresolved;
      null once resolved.

    Whole units are elapsed time truncated toward zero (40 minutes and -40
    minutes are both 0 hours); status plays no part; a needed null timestamp
    gives null. One output row per input row.
    """
    now = lit_instant(as_of)
    return tickets.select(*CURATED_COLUMNS).withColumns({
        "hours_since_created": whole_hours("created_at", F.coalesce(F.col("resolved_at"), now)),
        "resolution_hours": whole_hours("created_at", "resolved_at"),
        "days_open": F.when(F.col("resolved_at").isNull(), whole_days("created_at", now)),
    })


# Reference SQL (DuckDB) for the enriched view at 2024-03-31 01:00:00 UTC,
# which is 1711846800000000 microseconds after the epoch.
ENRICHED_TICKETS_SQL = """
SELECT ticket_id, created_at, updated_at, resolved_at, severity, status, category, channel,
       dealer_id, customer_id, vin_last6, model_series, model_year, sla_breached, market,
       CAST(trunc((coalesce(epoch_us(resolved_at), 1711846800000000) - epoch_us(created_at)) / 3600000000.0) AS BIGINT)
           AS hours_since_created,
       CAST(trunc((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS resolution_hours,
       CASE WHEN resolved_at IS NULL
            THEN CAST(trunc((1711846800000000 - epoch_us(created_at)) / 86400000000.0) AS BIGINT) END AS days_open
FROM tickets
"""
