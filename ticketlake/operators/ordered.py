"""Ordered operations per key that stay balanced when one key is huge.

A window partitioned by key sends every row of a key to one task. Here a key's
rows are cut into *segments*, one per UTC day of the first order column, and
each segment is ordered on its own. The pairs that cross segments are stitched
from each segment's first and last row. A row's segment depends on the row
alone, so it is the same however often and wherever it is computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import utc_day_number


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``(key, previous, current)`` for every two consecutive rows of a key.

    Rows of a key are ordered by ``order``, whose first column is an instant.
    ``previous`` and ``current`` are the ``value`` of the earlier and the later
    row.
    """
    placed = df.select(key, *order, value, utc_day_number(order[0]).alias("_seg"))
    in_segment = Window.partitionBy(key, "_seg").orderBy(*order)
    inner = placed.select(
        key, F.lag(value).over(in_segment).alias("previous"), F.col(value).alias("current"),
        F.row_number().over(in_segment).alias("_pos"),
    ).where(F.col("_pos") > 1).drop("_pos")
    ends = placed.groupBy(key, "_seg").agg(
        F.min(F.struct(*order, value)).alias("_first"), F.max(F.struct(*order, value)).alias("_last"))
    by_segment = Window.partitionBy(key).orderBy("_seg")
    boundary = ends.select(
        key, F.lag(f"_last.{value}").over(by_segment).alias("previous"), F.col(f"_first.{value}").alias("current"),
        F.lag("_seg").over(by_segment).alias("_prev_seg"),
    ).where(F.col("_prev_seg").isNotNull()).drop("_prev_seg")
    return inner.unionByName(boundary)
