"""Latest-state merges, duplicate reports and approximate reports against exact answers."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from ticketlake.operators import quality, state
from ticketlake.plans import jobs
from ticketlake.schema import CURATED_SCHEMA
from ticketlake.sources import tables

UTC = timezone.utc


def row(tid, updated, status="Open", market="DE", severity="P1"):
    """A made-up ticket row for the tests."""
    u = None if updated is None else datetime(2024, 3, updated, tzinfo=UTC)
    return (tid, datetime(2024, 3, 1, tzinfo=UTC), u, None, severity, status, None, None, None, None, None, None,
            None, None, market)


def test_latest_states_stay_where_their_ids_are(spark, small_dir):
    latest = state.dedupe_latest(tables.read_tickets(spark, small_dir))
    plan = latest.groupBy("ticket_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_dedupe_keeps_latest_whole_row(spark):
    rows = [row("a", 2, "Open"), row("a", 5, "Resolved"), row("a", None, "Closed"), row("a", 5, "Resolved"),
            row("b", None, "Open"), row(None, 9), row("A", 1)]
    got = {r.ticket_id: r for r in state.dedupe_latest(spark.createDataFrame(rows, CURATED_SCHEMA)).collect()}
    assert set(got) == {"a", "b", "A"}
    assert got["a"].status == "Resolved" and got["a"].updated_at.day == 5
    assert got["b"].status == "Open"


def test_upsert_prefers_intake_on_ties_and_later_landing(spark):
    current = spark.createDataFrame([row("a", 5, "Open"), row("b", 7, "Resolved")], CURATED_SCHEMA)
    incoming = spark.createDataFrame([row("a", 5, "In Progress"), row("b", 6, "Closed"), row("c", 1, "Open")],
                                     CURATED_SCHEMA)
    landed = F.lit(datetime(2024, 3, 10, tzinfo=UTC)).cast("timestamp")
    incoming = incoming.select("*", landed.alias("landed_at"), F.lit("f.jsonl").alias("source_file"),
                               F.lit(1).cast("long").alias("line_no"))
    got = {r.ticket_id: r.status for r in state.upsert_latest(current, incoming).collect()}
    assert got == {"a": "In Progress", "b": "Resolved", "c": "Open"}


def test_dedupe_matches_brute_force(spark, mid_dir):
    df = tables.read_tickets(spark, mid_dir)
    got = state.dedupe_latest(df).toPandas()
    src = df.toPandas()
    src = src[src.ticket_id.notna()]
    latest = src.groupby("ticket_id").updated_at.max()
    assert len(got) == src.ticket_id.nunique()
    merged = got.set_index("ticket_id").updated_at
    both = pd.concat([merged, latest], axis=1, keys=["got", "want"])
    assert ((both.got == both.want) | (both.got.isna() & both.want.isna())).all()


def test_duplicate_report_counts_versions(spark):
    rows = [row("a", 2), row("a", 2), row("a", 3), row("b", 1), row("c", 1), row("c", 1, market="de")]
    got = {r.ticket_id: (r.rows, r.distinct_versions, r.markets)
           for r in quality.duplicate_ticket_report(spark.createDataFrame(rows, CURATED_SCHEMA)).collect()}
    assert got == {"a": (3, 2, 1), "c": (2, 2, 2)}


def _exact_hours(pdf):
    us = (pdf.resolved_at - pdf.created_at) / pd.Timedelta(microseconds=1)
    return (us / 3.6e9).apply(lambda x: math.trunc(x) if pd.notna(x) else None)


def _in_band(values, v, pct):
    vals = sorted(values)
    n = len(vals)
    k = math.ceil(pct * n)
    below = sum(1 for x in vals if x < v)
    at_most = sum(1 for x in vals if x <= v)
    return below <= k - 1 + 0.01 * n and at_most >= k - 0.01 * n


def test_approx_percentiles_within_rank_band(spark, mid_dir):
    pdf = tables.read_tickets(spark, mid_dir).toPandas()
    pdf["h"] = _exact_hours(pdf)
    groups = {k: g.h.dropna().tolist() for k, g in pdf.groupby(pdf.severity.fillna("<null>"))}
    got = jobs.approx_resolution_percentiles(spark, mid_dir).collect()
    for r in got:
        vals = groups[r.severity if r.severity is not None else "<null>"]
        assert r.n == len(vals)
        assert _in_band(vals, r.median_res_hrs, 0.5) and _in_band(vals, r.p95_res_hrs, 0.95)
    dealers = {k: g.h.dropna().tolist() for k, g in pdf.groupby(pdf.dealer_id.fillna("<null>"))}
    for r in jobs.approx_dealer_resolution_median(spark, mid_dir).collect():
        vals = dealers[r.dealer_id if r.dealer_id is not None else "<null>"]
        assert r.n == len(vals) and _in_band(vals, r.median_res_hrs, 0.5)


def test_approx_distinct_and_heavy_dealers(spark, mid_dir):
    pdf = tables.read_tickets(spark, mid_dir).toPandas()
    exact = pdf.groupby("market").customer_id.nunique()
    for r in jobs.approx_distinct_customers_by_market(spark, mid_dir).collect():
        want = exact[r.market]
        assert (r.distinct_customers == 0) if want == 0 else abs(r.distinct_customers - want) <= 0.05 * want
    dealers = pdf[pdf.dealer_id.notna()].dealer_id.value_counts()
    n = int(dealers.sum())
    got = {r.dealer_id: r.est_tickets for r in jobs.approx_top_dealers(spark, mid_dir).collect()}
    for d, c in dealers.items():
        if c >= 0.05 * n:
            assert d in got
        if c < 0.04 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - dealers[d]) <= 0.005 * n


def test_consecutive_pairs_across_segments_match_brute_force(spark):
    import random

    from ticketlake.operators.ordered import consecutive_pairs

    rnd = random.Random(5)
    # One ticket holds most rows, spread over many days.
    rows = [("hot", rnd.randint(0, 50), rnd.randint(0, 3), rnd.choice("ABC")) for _ in range(3000)]
    rows += [(f"t{i}", rnd.randint(0, 50), 0, rnd.choice("ABC")) for i in range(200) for _ in range(3)]
    rows = list({(k, a, b): (k, a, b, v) for k, a, b, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, a int, b int, v string").withColumn("a", F.timestamp_seconds(F.col("a") * 30_000))
    got = sorted((r.k, r.previous, r.current) for r in consecutive_pairs(df, "k", ["a", "b"], "v").collect())
    want = []
    by_key = {}
    for k, a, b, v in rows:
        by_key.setdefault(k, []).append((a, b, v))
    for k, items in by_key.items():
        items.sort()
        want += [(k, x[2], y[2]) for x, y in zip(items, items[1:])]
    assert got == sorted(want)
