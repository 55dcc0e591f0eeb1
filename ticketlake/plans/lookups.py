"""A copy of the curated table for lookups by customer, dealer and day, or ticket.

Rows lie in a grid of folders with one axis for each kind of lookup. A value's
place on its axis follows from the value, so a lookup lists one slice of the
grid and nothing else. In the files it does open, Bloom filters tell which row
groups can't hold the ticket looked for.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ticketlake.functions.time import day_start, utc_date
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA
from ticketlake.session import configure_session

# Places on each axis: a lookup reads one part in so many. The grid has the third power of it as folders.
PLACES = 6
AXES = ("customer_place", "dealer_day_place", "ticket_place")
# Different ticket ids that a file's Bloom filter is made for.
FILTER_IDS = 100_000


def _place(*values: Column | str) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(PLACES)).cast("int")


def write_lookup_table(tickets: DataFrame, path: str) -> None:
    """Write the same rows in the lookup layout, in place of what ``path`` holds."""
    configure_session(tickets.sparkSession)
    places = _place("customer_id"), _place("dealer_id", utc_date("created_at")), _place("ticket_id")
    rows = tickets.select(*CURATED_COLUMNS, *(p.alias(axis) for p, axis in zip(places, AXES)))
    rows.hint("rebalance", *AXES).sortWithinPartitions(*AXES, "customer_id", "created_at").write.mode("overwrite").option(
        "parquet.bloom.filter.enabled#ticket_id", "true").option(
        "parquet.bloom.filter.expected.ndv#ticket_id", FILTER_IDS).partitionBy(*AXES).parquet(path)


def _slice(spark: SparkSession, path: str, axis: str, place: Column, wanted: Column) -> DataFrame:
    schema = StructType(list(CURATED_SCHEMA))
    for a in AXES:
        schema = schema.add(a, IntegerType())
    return spark.read.schema(schema).parquet(path).where((F.col(axis) == place) & wanted).select(*CURATED_COLUMNS)


def tickets_of_customer(spark: SparkSession, path: str, customer_id: str) -> DataFrame:
    return _slice(spark, path, AXES[0], _place(F.lit(customer_id)), F.col("customer_id") == customer_id)


def tickets_of_dealer_day(spark: SparkSession, path: str, dealer_id: str, day: date) -> DataFrame:
    """Tickets of one dealer created on one UTC date."""
    start, end = day_start(F.lit(day)), day_start(F.date_add(F.lit(day), 1))
    created = (F.col("created_at") >= start) & (F.col("created_at") < end)
    return _slice(spark, path, AXES[1], _place(F.lit(dealer_id), F.lit(day)), (F.col("dealer_id") == dealer_id) & created)


def tickets_with_id(spark: SparkSession, path: str, ticket_id: str) -> DataFrame:
    return _slice(spark, path, AXES[2], _place(F.lit(ticket_id)), F.col("ticket_id") == ticket_id)


def busiest_lookups(tickets: DataFrame, path: str) -> DataFrame:
    """``lookup`` and the rows found for the customer with most tickets, the busiest dealer and day, and the last ticket id.

    ``path`` holds the lookup table. Of equals, the smallest customer, or dealer and
    then day, is taken. Without such a value its lookup has no rows.
    """
    spark = tickets.sparkSession
    most = lambda rows, *by: rows.dropna(subset=list(by)).groupBy(*by).count().orderBy(F.desc("count"), *by).first()
    customer = most(tickets, "customer_id")
    dealer_day = most(tickets.select("dealer_id", utc_date("created_at").alias("day")), "dealer_id", "day")
    last = tickets.agg(F.max("ticket_id")).first()[0]
    found = {
        "customer": customer and tickets_of_customer(spark, path, customer["customer_id"]),
        "dealer_day": dealer_day and tickets_of_dealer_day(spark, path, dealer_day["dealer_id"], dealer_day["day"]),
        "ticket": tickets_with_id(spark, path, last) if last is not None else None,
    }
    result = spark.createDataFrame([], CURATED_SCHEMA).select(F.lit("").alias("lookup"), *CURATED_COLUMNS)
    for lookup, rows in found.items():
        if rows is not None:
            result = result.unionByName(rows.select(F.lit(lookup).alias("lookup"), "*"))
    return result


# Reference SQL (DuckDB).
SERVICE_DESK_LOOKUPS_SQL = f"""
WITH t AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS _day FROM tickets),
c AS (SELECT customer_id FROM t WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
d AS (SELECT dealer_id, _day FROM t WHERE dealer_id IS NOT NULL AND _day IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT 'customer' AS lookup, {", ".join(CURATED_COLUMNS)} FROM t JOIN c USING (customer_id)
UNION ALL SELECT 'dealer_day', {", ".join(CURATED_COLUMNS)} FROM t JOIN d USING (dealer_id, _day)
UNION ALL SELECT 'ticket', {", ".join(CURATED_COLUMNS)} FROM t WHERE ticket_id = (SELECT max(ticket_id) FROM t)
"""
