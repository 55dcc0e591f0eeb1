"""Latest state per ticket: deduplication and merge of intake into the curated table.

"Latest" is a maximum over an ordering struct, computed with ``max`` in a
hash/sort aggregate. Each task first keeps only its own best candidate per
ticket (partial aggregation), so a ticket id stored many times, or a hot key,
costs one row per task in the shuffle rather than all of its copies; and the
kept row is always one whole candidate, never a mix of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.conform import conform_values
from ticketlake.schema import CURATED_COLUMNS

# Ordering of candidates for one ticket, greatest wins: later updated_at
# (null lowest), then a raw intake row over a curated row, then later
# landed_at, source_file and line_no. The full row breaks remaining ties so the
# choice is deterministic.
LATEST_ORDER_FIELDS = ("updated_at", "_from_intake", "landed_at", "source_file", "line_no")


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """The latest of each ticket id's candidates, kept whole."""
    others = [c for c in CURATED_COLUMNS if c != "ticket_id"]
    payload = F.struct(*others).alias("_row")
    key = F.struct(*[F.col(c) for c in LATEST_ORDER_FIELDS], payload)
    best = (
        candidates.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.max(key).alias("_best"))
    )
    # The id is the grouped one, so that a join on it needn't move the rows again.
    return best.select("ticket_id", *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*CURATED_COLUMNS)


def _as_candidates(df: DataFrame, from_intake: bool) -> DataFrame:
    cols = [F.col(c) for c in CURATED_COLUMNS]
    if from_intake:
        lineage = [F.col("landed_at"), F.col("source_file"), F.col("line_no").cast("long")]
    else:
        lineage = [F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("source_file"),
                   F.lit(None).cast("long").alias("line_no")]
    return df.select(*cols, F.lit(from_intake).alias("_from_intake"), *lineage)


def dedupe_latest(tickets: DataFrame) -> DataFrame:
    """One row per ticket id (exact text; null ids dropped): its latest state."""
    return latest_candidates(_as_candidates(tickets, from_intake=False))


def merge_candidates(tickets: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Curated rows and intake rows (with lineage) together, with what orders them."""
    return _as_candidates(tickets, False).unionByName(_as_candidates(intake_rows, True))


def upsert_latest(tickets: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Merge curated intake rows (with lineage) into the curated table.

    ``intake_rows`` are curated rows carrying ``landed_at``, ``source_file`` and
    ``line_no``. One row per ticket id: the candidate with the greatest
    updated_at; on a tie an intake row beats a curated one, then the later
    landing, file and line.
    """
    return latest_candidates(merge_candidates(tickets, intake_rows))


def current_tickets(tickets: DataFrame, weights: DataFrame, intake_rows: DataFrame | None = None) -> DataFrame:
    """One row per ticket: its latest state, from both inputs, with repaired values.

    Values are repaired before states are compared, so variants of an id are one ticket.
    """
    candidates = _as_candidates(tickets, False) if intake_rows is None else merge_candidates(tickets, intake_rows)
    return latest_candidates(conform_values(candidates, weights))
