"""Customer and vehicle analytics: repeat contacts, contact episodes, repeat
repairs, top customers, and customer groups linked through shared vehicles.

Per-customer ordered logic runs over one row per customer and calendar day, so a customer with a huge share of all tickets
never puts more than one row per day into a single ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numeric import pct_tenths
from ticketlake.functions.time import MICROS_PER_DAY, floor_div, micros
from ticketlake.operators.components import connected_components

VEHICLE_COLUMNS = ("vin_last6", "model_series", "model_year")


def _contacts(tickets: DataFrame, *extra: str) -> DataFrame:
    """Rows per (customer, creation instant, extra keys) with the UTC day number."""
    return (
        tickets.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("customer_id", micros("created_at").alias("_t"), *extra)
        .agg(F.count("*").alias("_n"))
        .withColumn("_day", floor_div(F.col("_t"), MICROS_PER_DAY))
    )


def repeat_contacts(tickets: DataFrame, window_days: int = 30) -> DataFrame:
    """Per market: tickets, and those raised by a customer who had another
    ticket (any market) in the ``window_days`` strictly before.

    Only a day's first instant can lack an earlier contact on that day. For
    tickets at that instant, the last contact of the customer's previous
    contact day decides. So both windows run over one row per customer, day
    and market.
    """
    daily = _contacts(tickets, "market").groupBy("customer_id", "_day", "market").agg(
        F.sum("_n").alias("_n"), F.min(F.struct("_t", "_n")).alias("_first"), F.max("_t").alias("_last"))
    same_day = Window.partitionBy("customer_id", "_day")
    before = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    daily = daily.select("market", "_n", "_first", F.min("_first._t").over(same_day).alias("_start"), F.max("_last").over(before).alias("_previous"))
    recent = F.coalesce(F.col("_start") - F.col("_previous") <= window_days * MICROS_PER_DAY, F.lit(False))
    alone = F.when((F.col("_first._t") == F.col("_start")) & ~recent, F.col("_first._n")).otherwise(0)
    return daily.groupBy("market").agg(
        F.sum("_n").cast("long").alias("tickets"), F.sum(F.col("_n") - alone).cast("long").alias("repeat_tickets"),
    ).select("market", "tickets", "repeat_tickets", pct_tenths(F.col("repeat_tickets"), F.col("tickets")).alias("repeat_pct"))


REPEAT_CONTACTS_SQL = """
WITH r AS (SELECT market, count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(created_at)
                  RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS prior
           FROM tickets WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)
SELECT market, count(*) AS tickets, count(*) FILTER (WHERE prior > 0) AS repeat_tickets,
       ((2000 * count(*) FILTER (WHERE prior > 0) + count(*)) // (2 * count(*))) / 10.0 AS repeat_pct
FROM r GROUP BY market
"""


def customer_contact_episodes(tickets: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Each customer's tickets split into episodes by gaps of more than ``quiet_days``.

    Such a gap cannot fall inside one day, so one row per customer and day is
    enough to find and number the episodes.
    """
    t = micros("created_at")
    daily = tickets.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "customer_id", floor_div(t, MICROS_PER_DAY).alias("_day")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count("*").alias("_n"))
    in_order = Window.partitionBy("customer_id").orderBy("_day")
    gap = F.col("_first") - F.lag("_last").over(in_order)
    starts = daily.withColumn("_starts", F.when(gap <= quiet_days * MICROS_PER_DAY, 0).otherwise(1))
    numbered = starts.withColumn("episode_no", F.sum("_starts").over(in_order).cast("long"))
    return numbered.groupBy("customer_id", "episode_no").agg(
        F.timestamp_micros(F.min("_first")).alias("first_created"),
        F.timestamp_micros(F.max("_last")).alias("last_created"),
        F.sum("_n").cast("long").alias("tickets"),
    )


CUSTOMER_CONTACT_EPISODES_SQL = """
WITH t AS (SELECT customer_id, created_at, epoch_us(created_at) AS us FROM tickets
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY customer_id ORDER BY us) <= 604800000000 THEN 0 ELSE 1 END AS s FROM t),
e AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM g)
SELECT customer_id, CAST(episode_no AS BIGINT) AS episode_no, min(created_at) AS first_created, max(created_at) AS last_created,
       count(*) AS tickets
FROM e GROUP BY 1, 2
"""


def vehicle_repeat_issues(tickets: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Vehicles with at least ``min_tickets`` distinct tickets of one category."""
    rows = tickets.where(
        F.col("ticket_id").isNotNull() & F.col("vin_last6").isNotNull()
        & F.col("model_series").isNotNull() & F.col("model_year").isNotNull())
    per_ticket = rows.groupBy(*VEHICLE_COLUMNS, "category", "ticket_id").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    return (
        per_ticket.groupBy(*VEHICLE_COLUMNS, "category")
        .agg(F.count("*").alias("tickets"), F.min("_first").alias("first_created"), F.max("_last").alias("last_created"))
        .where(F.col("tickets") >= min_tickets)
    )


VEHICLE_REPEAT_ISSUES_SQL = """
SELECT vin_last6, model_series, model_year, category, count(DISTINCT ticket_id) AS tickets,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM tickets WHERE ticket_id IS NOT NULL AND vin_last6 IS NOT NULL AND model_series IS NOT NULL AND model_year IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT ticket_id) >= 3
"""


def top_customers(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most rows: dealers used, first and last contact."""
    per_dealer = (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "dealer_id")
        .agg(F.count("*").alias("_n"), F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    )
    return (
        per_dealer.groupBy("customer_id")
        .agg(F.sum("_n").cast("long").alias("tickets"), F.count("dealer_id").alias("distinct_dealers"),
             F.min("_first").alias("first_created"), F.max("_last").alias("last_created"))
        .orderBy(F.desc("tickets"), F.col("customer_id").asc())
        .limit(k)
    )


TOP_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS tickets, count(DISTINCT dealer_id) AS distinct_dealers,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM tickets WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY tickets DESC, customer_id LIMIT 10
"""


def customer_vehicle_groups(tickets: DataFrame) -> DataFrame:
    """Customers linked transitively through shared vehicles.

    Each customer is linked to the smallest customer of each of its vehicles.
    Those pairs connect the same customers as the vehicles do, so the groups are
    the connected components of the pairs; vehicles are not needed again. A
    group is named after its smallest customer id.
    """
    nodes = tickets.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    owned = tickets.where(F.col("customer_id").isNotNull() & F.col("vin_last6").isNotNull()
                          & F.col("model_series").isNotNull() & F.col("model_year").isNotNull()).select(
        F.col("customer_id").alias("id"), *VEHICLE_COLUMNS).distinct()
    # Only a vehicle with two or more customers links anyone.
    shared = owned.groupBy(*VEHICLE_COLUMNS).agg(F.min("id").alias("root"), F.count("*").alias("_k")).where(F.col("_k") >= 2)
    linked = connected_components(owned.join(shared, list(VEHICLE_COLUMNS)).select("id", "root"))
    sizes = linked.groupBy("component").agg(F.count("*").alias("group_size"))
    linked = linked.join(sizes, "component").select(F.col("id").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
    return nodes.join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


CUSTOMER_VEHICLE_GROUPS_SQL = """
WITH RECURSIVE
v AS (SELECT DISTINCT customer_id AS c, vin_last6, model_series, model_year FROM tickets
      WHERE customer_id IS NOT NULL AND vin_last6 IS NOT NULL AND model_series IS NOT NULL AND model_year IS NOT NULL),
e AS (SELECT DISTINCT a.c AS a, b.c AS b FROM v a JOIN v b USING (vin_last6, model_series, model_year)),
n AS (SELECT DISTINCT customer_id AS c FROM tickets WHERE customer_id IS NOT NULL),
r(c, m) AS (SELECT c, c FROM n UNION SELECT r.c, e.b FROM r JOIN e ON r.m = e.a),
g AS (SELECT c AS customer_id, min(m) AS group_id FROM r GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
