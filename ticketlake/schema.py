"""Record layouts and value domains of support tickets.

A ticket is a flat fifteen-field record. It arrives as one JSON object per
line of an intake file, is curated into Parquet partitioned by market, and is
enriched with age and duration columns at a reporting time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Keys of one intake JSON object, in the order a writer emits them.
RAW_FIELDS = (
    "ticket_id", "created_at", "updated_at", "resolved_at", "severity", "status",
    "category", "channel", "market", "dealer_id", "customer_id", "vin_last6",
    "model_series", "model_year", "sla_breached",
)

# Columns of the curated table; market is the partition column and comes last.
CURATED_COLUMNS = (
    "ticket_id", "created_at", "updated_at", "resolved_at", "severity", "status",
    "category", "channel", "dealer_id", "customer_id", "vin_last6",
    "model_series", "model_year", "sla_breached", "market",
)

TIMESTAMP_FIELDS = ("created_at", "updated_at", "resolved_at")

ENRICHED_EXTRA = ("hours_since_created", "resolution_hours", "days_open")

# Every intake key read as text: numbers and booleans keep their JSON text.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

_CURATED_TYPES = {
    "created_at": T.TimestampType(),
    "updated_at": T.TimestampType(),
    "resolved_at": T.TimestampType(),
    "model_year": T.IntegerType(),
    "sla_breached": T.BooleanType(),
}
CURATED_SCHEMA = T.StructType(
    [T.StructField(c, _CURATED_TYPES.get(c, T.StringType())) for c in CURATED_COLUMNS]
)
# Data files of the curated table hold every column but the partition column.
CURATED_FILE_SCHEMA = T.StructType([f for f in CURATED_SCHEMA.fields if f.name != "market"])

# One row per line of a landed intake file.
LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

SLA_TARGETS_SCHEMA = T.StructType([
    T.StructField("severity", T.StringType(), False),
    T.StructField("target_hours", T.IntegerType(), False),
])

VALUE_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
    T.StructField("position", T.IntegerType(), False),
])

# Severity codes, most critical first; text order is priority order.
SEVERITIES = ("P1", "P2", "P3", "P4")

# Statuses in which the SLA clock is still running.
ACTIVE_STATUSES = ("Open", "In Progress", "Waiting on Customer")
# Statuses of finished tickets.
FINISHED_STATUSES = ("Resolved", "Closed")

# Calendar hours allowed per severity, used when no target table is given.
DEFAULT_SLA_TARGET_HOURS = {"P1": 4, "P2": 8, "P3": 48, "P4": 120}

# Reporting clock of the shipped ticket extracts: every age and SLA figure is
# taken at this instant so that reports are reproducible.
REPORTING_AS_OF = datetime(2024, 3, 31, 1, 0, 0, tzinfo=timezone.utc)

# Intake files the load reads: JSON Lines under either extension.
INTAKE_EXTENSIONS = (".jsonl", ".json")
