"""Repair text variants of ticket values, so that every report counts them together.

Writers send ``p1``, `` DE`` or a decomposed accent where the domain table allows
``P1``, ``DE`` and the composed letter. The spellings that occur are few, so they
are compared with the domain once each, and tickets then look their repair up.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.quality import domain_columns, value_counts
from ticketlake.session import scratch_path

# Other names that writers use for allowed values: (column, name, allowed value).
SYNONYMS = (
    ("severity", "Critical", "P1"),
    ("severity", "High", "P2"),
    ("severity", "Medium", "P3"),
    ("severity", "Low", "P4"),
    ("status", "Waiting", "Waiting on Customer"),
)


def _with_comparable(df: DataFrame, text: str) -> DataFrame:
    """Add ``comparable``: the text without regard to case, outer white space and Unicode form."""

    @F.pandas_udf("string")
    def comparable(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFD", t).casefold()).strip())

    return df.withColumn("comparable", comparable(text))


def value_repairs(tickets: DataFrame, weights: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, repaired`` for each value in ``tickets`` that is allowed or can be repaired.

    An allowed value stays. Another becomes the allowed value it equals when
    compared loosely, the first by position, or else the one it is a synonym of.
    """
    allowed = weights.where(F.col("column_name").isin(columns)).groupBy("column_name", "value").agg(
        F.min("position").alias("position"))
    synonyms = tickets.sparkSession.createDataFrame(SYNONYMS, "column_name string, spelling string, value string")
    spellings = allowed.select("column_name", F.col("value").alias("spelling"), "value", F.struct(F.lit(0), "position", "value").alias("rank"))
    spellings = spellings.unionByName(allowed.join(synonyms, ["column_name", "value"]).select(
        "column_name", "spelling", "value", F.struct(F.lit(1), "position", "value").alias("rank")))
    targets = _with_comparable(spellings, "spelling").groupBy("column_name", "comparable").agg(
        F.min_by("value", "rank").alias("target"))
    found = value_counts(tickets, columns).where("value is not null").join(
        allowed.withColumn("is_allowed", F.lit(True)), ["column_name", "value"], "left")
    return _with_comparable(found, "value").join(targets, ["column_name", "comparable"]).select(
        "column_name", "value", F.when(F.col("is_allowed"), F.col("value")).otherwise(F.col("target")).alias("repaired"))


def conform_values(tickets: DataFrame, weights: DataFrame) -> DataFrame:
    """``tickets`` with repaired values and ``unmatched``, the columns whose value is like no allowed one.

    Every column that the domain table names is repaired; the ticket id, a
    UUID, is put in lower case. Nulls stay and are not unmatched. Other columns
    are kept, and so is every row. Repairing the result again changes nothing.
    """
    spark, columns = tickets.sparkSession, domain_columns(tickets, weights)
    # Read back from storage, the repairs have a known size, by which the planner chooses the joins.
    path = scratch_path(spark, "value-repairs")
    value_repairs(tickets, weights, columns).write.parquet(path)
    repairs = spark.read.parquet(path)
    joined = tickets
    for c in columns:
        of_column = repairs.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("repaired").alias(f"_{c}_repaired"))
        joined = joined.join(of_column, F.col(c).cast("string") == F.col(f"_{c}_value"), "left")
    changed = {c: F.coalesce(F.col(f"_{c}_repaired").cast(tickets.schema[c].dataType), F.col(c)) for c in columns}
    if "ticket_id" in tickets.columns:
        changed["ticket_id"] = F.lower("ticket_id")
    unmatched = [F.when(F.col(c).isNotNull() & F.col(f"_{c}_repaired").isNull(), F.lit(c)) for c in columns]
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in tickets.columns),
                         F.array_compact(F.array(*unmatched)).cast("array<string>").alias("unmatched"))
