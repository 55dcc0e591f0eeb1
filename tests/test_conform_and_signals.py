"""Value repairs, survival curves, emerging issues and status history."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from oracle import compare

from ticketlake.operators import signals
from ticketlake.operators.conform import conform_values
from ticketlake.plans import jobs
from ticketlake.schema import REPORTING_AS_OF
from ticketlake.sources import tables

WEIGHTS = [("severity", "P1", 1, 1), ("severity", "P2", 1, 2), ("status", "Open", 1, 1), ("status", "In Progress", 1, 2),
           ("status", "Waiting on Customer", 1, 3), ("status", "Closed", 1, 4), ("model_series", "Coupé 14", 1, 1),
           ("model_year", "2021", 1, 1), ("category", "Brakes", 1, 1)]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "column_name string, value string, weight int, position int")


def test_variants_are_repaired_and_others_named(spark, weights):
    rows = [("AB-1", " p1", "waiting", "Coupe\u0301 14", 2021), ("ab-1", "critical", "OPEN\t", "COUPÉ 14", 1999),
            (None, "P9", None, "Van", None), ("c", "P2", "Closed", None, 2021), ("c", "P2", "Closed", None, 2021)]
    tickets = spark.createDataFrame(rows, "ticket_id string, severity string, status string, model_series string, model_year int")
    once = conform_values(tickets, weights)
    want = [("ab-1", "P1", "Waiting on Customer", "Coupé 14", 2021, []), ("ab-1", "P1", "Open", "Coupé 14", 1999, ["model_year"]),
            (None, "P9", None, "Van", None, ["model_series", "severity"]), ("c", "P2", "Closed", None, 2021, []), ("c", "P2", "Closed", None, 2021, [])]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    twice = conform_values(once.drop("unmatched"), weights)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conforming_keeps_every_row_and_all_other_columns(spark, scale):
    folder = data_dir(scale)
    tickets, got = tables.read_tickets(spark, folder), jobs.conform_ticket_values(spark, folder)
    same = ["created_at", "updated_at", "resolved_at", "dealer_id", "customer_id", "vin_last6", "sla_breached"]
    assert got.select(same).exceptAll(tickets.select(same)).isEmpty() and got.count() == tickets.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_curve_matches_reference(spark, scale):
    folder = data_dir(scale)
    compare(jobs.resolution_survival_curve(spark, folder), folder, signals.RESOLUTION_SURVIVAL_CURVE_SQL)


def test_chance_is_the_binomial_tail():
    for n in (1, 2, 9, 60, 400):
        for recent in range(n + 1):
            exact = sum(math.comb(n, k) * 4 ** (n - k) for k in range(recent, n + 1)) / 5**n
            assert signals.chance_of_at_least(recent, n, 0.2) == pytest.approx(exact, rel=1e-9)


def test_emerging_issues_count_each_ticket_once(spark, weights):
    def row(ticket, days, category="brakes"):
        return ticket, REPORTING_AS_OF - timedelta(days=days), "Coupé 14", 2021, category

    rows = [row("a", 1), row("A", 1), row("b", 7), row("c", 8), row("d", 35), row("e", 36), row("f", 0), row("g", 3, None)]
    tickets = spark.createDataFrame(rows, "ticket_id string, created_at timestamp, model_series string, model_year int, category string")
    got = signals.emerging_issue_signals(tickets, weights, REPORTING_AS_OF).collect()
    assert [tuple(r)[:5] for r in got] == [("Coupé 14", 2021, "Brakes", 2, 2)]
    assert got[0].chance == pytest.approx(0.1808)


def test_status_history_orders_only_tickets_with_several_states(spark, weights, monkeypatch):
    ordered, pairs = set(), signals.consecutive_pairs
    monkeypatch.setattr(signals, "consecutive_pairs", lambda df, *more: ordered.update(
        r.ticket_id for r in df.select("ticket_id").collect()) or pairs(df, *more))
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [("one", "Open", start), ("one", "Open", start), ("two", "Open", start), ("two", "Closed", start + timedelta(hours=1))]
    states = spark.createDataFrame(rows, "ticket_id string, status string, updated_at timestamp")
    got = signals.ticket_status_history(states, states.limit(0), weights).select("ticket_id", "status").collect()
    assert ordered == {"two"} and sorted(map(tuple, got)) == [("one", "Open"), ("two", "Closed"), ("two", "Open")]


def test_status_history_has_no_gaps_and_matches_a_plain_walk(spark, weights):
    def at(hour):
        return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour)

    curated = [("T", "open", at(0)), ("t", "Open", at(5)), ("t", "Closed", at(60)), (None, "Open", at(1)), ("u", None, at(1))]
    raw = [("t", "In Progress", at(30)), ("t", "Open", at(30)), ("t", "In Progress", at(31)), ("t", "Open", at(90)), ("v", "Lost", at(2))]
    schema = "ticket_id string, status string, updated_at timestamp"
    got = signals.ticket_status_history(spark.createDataFrame(curated, schema), spark.createDataFrame(raw, schema), weights)
    start, end = (f"CAST(unix_seconds(valid_{x}) - {int(at(0).timestamp())} AS INT) / 3600" for x in ("from", "to"))
    assert sorted(map(tuple, got.selectExpr("ticket_id", "status", start, end).collect()), key=repr) == sorted(
        [("t", "Open", 0, 30), ("t", "In Progress", 30, 60), ("t", "Closed", 60, 90), ("t", "Open", 90, None), ("v", "Lost", 2, None)], key=repr)
