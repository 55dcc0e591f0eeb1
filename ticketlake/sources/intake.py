"""Raw intake: JSON Lines files of ticket states, read as text then typed.

The intake can be read two ways that give the same records:

* ``read_intake_folder`` scans a landing folder of ``.jsonl``/``.json`` files
  with the fixed all-text schema (no inference).
* The ``*_lines`` functions take an intake *lines table* with one row per
  line of a landed file (``source_file, line_no, landed_at, line``). It keeps
  the line numbers and landing times the folder scan cannot see, which the
  audits, merges and streams need.

Fields are read as text; ``curate_records`` then types them: timestamps are
parsed to instants or null, ``model_year`` to int or null, ``sla_breached``
from boolean words or null. Other text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import intake as fi
from ticketlake.functions.time import parse_iso_instant
from ticketlake.schema import (
    CURATED_COLUMNS, INTAKE_EXTENSIONS, RAW_FIELDS, RAW_TEXT_SCHEMA,
    TIMESTAMP_FIELDS,
)

LINEAGE_COLUMNS = ("source_file", "line_no", "landed_at")


def selected_lines(lines: DataFrame) -> DataFrame:
    """Lines the load reads: from ``.jsonl``/``.json`` files and not blank."""
    return lines.where(fi.is_intake_file("source_file") & ~fi.is_blank("line"))


def parse_into_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """``df`` plus the fifteen ticket keys as text and ``is_object``.

    The line is parsed once, inside a generator (``inline`` of a list of one). As a plain projection, the optimizer would split ``from_json``
    into one pruned parse per field used and copy it into pushed-down
    filters, parsing every line many times.
    """
    return df.select("*", F.inline(fi.parse_json_fields(line)))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Selected lines with the fifteen keys as text and an ``is_object`` flag.

    Lines that are not JSON objects are kept with ``is_object`` false and all
    fields null, for audits that must count rather than fail.
    """
    parsed = parse_into_columns(selected_lines(lines).select(*LINEAGE_COLUMNS, "line"))
    return parsed.select(*LINEAGE_COLUMNS, "line", "is_object", *RAW_FIELDS)


def _fail_unless_object() -> Column:
    return F.when(F.col("is_object"), F.lit(True)).otherwise(
        F.raise_error(F.concat_ws(
            " ", F.lit("intake line is not a JSON object:"), F.col("source_file"), F.concat(F.lit("line "), F.col("line_no").cast("string")),
        ))
    )


def raw_records(lines: DataFrame, strict: bool = True) -> DataFrame:
    """One row per selected line: lineage, then the fifteen keys as text.

    With ``strict`` a line that is not a JSON object fails the job when the
    result is computed. Otherwise such lines are skipped.
    """
    p = parsed_lines(lines)
    p = p.where(_fail_unless_object()) if strict else p.where(F.col("is_object"))
    return p.select(*LINEAGE_COLUMNS, *RAW_FIELDS)


def curate_records(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Type text records into curated rows; rows with a null market are dropped.

    ``raw`` holds the fifteen keys as text. Extra columns named in
    ``LINEAGE_COLUMNS`` are kept (first) when ``keep_lineage`` is set.
    """
    typed = {c: F.col(c) for c in CURATED_COLUMNS}
    for c in TIMESTAMP_FIELDS:
        typed[c] = parse_iso_instant(c)
    typed["model_year"] = fi.text_to_int("model_year")
    typed["sla_breached"] = fi.text_to_bool("sla_breached")
    cols = [typed[c].alias(c) for c in CURATED_COLUMNS]
    if keep_lineage:
        cols = [F.col(c) for c in LINEAGE_COLUMNS if c in raw.columns] + cols
    return raw.where(F.col("market").isNotNull()).select(*cols)


def curated_from_lines(lines: DataFrame, keep_lineage: bool = False, strict: bool = True) -> DataFrame:
    """The load's output rows for an intake lines table."""
    return curate_records(raw_records(lines, strict=strict), keep_lineage=keep_lineage)


def list_intake_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.jsonl``/``.json`` files directly inside ``folder``.

    Only file metadata is listed on the driver; sub-folders and other files
    (notes, partial uploads) are not read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(INTAKE_EXTENSIONS) and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def read_intake_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scan an intake folder with the fixed all-text schema.

    Returns ``source_file`` and the fifteen keys as text, one row per
    non-blank line. A line that is not a JSON object fails the scan.
    """
    files = list_intake_files(spark, folder)
    if not files:
        return spark.createDataFrame([], RAW_TEXT_SCHEMA).select(
            F.lit(None).cast("string").alias("source_file"), *RAW_FIELDS)
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"))
    return raw_records(lines).select("source_file", *RAW_FIELDS)


# Reference SQL (DuckDB) over the intake lines table ``ticket_lines``.
SELECTED_OBJECT_LINES_SQL = """
SELECT * FROM ticket_lines
WHERE (suffix(source_file, '.jsonl') OR suffix(source_file, '.json')) AND NOT regexp_matches(line, '^\\s*$')
  AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

RAW_TEXT_FIELDS_SQL = ",\n       ".join(f"json_extract_string(line, '$.{c}') AS {c}" for c in RAW_FIELDS)

PARSED_TICKET_LINES_SQL = f"""
SELECT source_file, line_no,
       {RAW_TEXT_FIELDS_SQL}
FROM ({SELECTED_OBJECT_LINES_SQL})
"""

PARSED_LINES_WITH_LINEAGE_SQL = f"""
SELECT source_file, line_no, landed_at,
       {RAW_TEXT_FIELDS_SQL}
FROM ({SELECTED_OBJECT_LINES_SQL})
"""

_ISO_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"


def _ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_ISO_SQL}) THEN try_cast(CASE WHEN regexp_matches({c}, "
            f"'(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ) END AS {c}")


_TYPED_FIELDS_SQL = f"""ticket_id, {_ts_sql('created_at')}, {_ts_sql('updated_at')}, {_ts_sql('resolved_at')},
       severity, status, category, channel, dealer_id, customer_id, vin_last6, model_series,
       CASE WHEN regexp_matches(trim(model_year), '^[+-]?[0-9]+$') THEN try_cast(trim(model_year) AS INTEGER) END AS model_year,
       CASE WHEN lower(trim(sla_breached)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(sla_breached)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS sla_breached,
       market"""

CURATED_FROM_LINES_SQL = f"""
SELECT {_TYPED_FIELDS_SQL}
FROM ({PARSED_TICKET_LINES_SQL}) WHERE market IS NOT NULL
"""

CURATED_WITH_LINEAGE_FROM_LINES_SQL = f"""
SELECT source_file, line_no, landed_at, {_TYPED_FIELDS_SQL}
FROM ({PARSED_LINES_WITH_LINEAGE_SQL}) WHERE market IS NOT NULL
"""

CURATE_LOAD_REPORT_SQL = f"""
SELECT market, count(*) AS tickets FROM ({CURATED_FROM_LINES_SQL}) GROUP BY market ORDER BY tickets DESC, market
"""
