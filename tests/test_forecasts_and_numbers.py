"""Backlog forecast against its baseline, level shifts against every possible split, and numbers kept as written."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from ticketlake.operators import forecasts
from ticketlake.plans import jobs
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA, LINES_SCHEMA, RAW_FIELDS
from ticketlake.sources import intake, tables

from conftest import data_dir

AT, WEEK = datetime(2024, 3, 16), timedelta(days=7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clearance_forecast_beats_last_weeks_share(spark, scale):
    got = jobs.backlog_clearance_forecast(spark, data_dir(scale)).collect()
    rows = [r for r in tables.read_tickets(spark, data_dir(scale)).collect()
            if r.created_at and (r.resolved_at or r.status not in ("Resolved", "Closed"))]
    is_open = lambda at: [r for r in rows if r.created_at < at and (r.resolved_at is None or r.resolved_at >= at)]
    before = lambda r, at: r.resolved_at is not None and r.resolved_at < at
    earlier, now = is_open(AT - WEEK), is_open(AT)
    share = lambda some: sum(before(r, AT) for r in some) / len(some)
    by_severity = {s: share([r for r in earlier if r.severity == s]) for s in {r.severity for r in earlier}}
    baseline = [(by_severity.get(r.severity, share(earlier)) - before(r, AT + WEEK)) ** 2 for r in now]
    assert len(got) == len(now) and sum(r.resolved_in_week for r in got) == sum(before(r, AT + WEEK) for r in now)
    assert all(0 <= r.probability <= 1 for r in got)
    assert sum((r.probability - r.resolved_in_week) ** 2 for r in got) <= sum(baseline)


def test_clearance_forecast_uses_nothing_later(spark):
    """Made-up tickets that only differ in what happens after the forecast get equal chances."""
    rnd, rows = random.Random(1), []
    for i in range(300):
        start = AT - timedelta(hours=rnd.randint(-50, 900))
        rows.append({"ticket_id": str(i), "created_at": start, "resolved_at": rnd.choice([None, start + timedelta(hours=rnd.randint(1, 400))]),
                     "severity": rnd.choice(["P1", None]), "status": "Open", "market": "DE"})
    later = [{**r, "resolved_at": None if r["resolved_at"] and r["resolved_at"] >= AT else r["resolved_at"]} for r in rows]
    chances = [{r.ticket_id: r.probability for r in forecasts.backlog_clearance_forecast(
        spark.createDataFrame([tuple(r.get(c) for c in CURATED_COLUMNS) for r in some], CURATED_SCHEMA), AT.replace(tzinfo=timezone.utc)).collect()}
        for some in (rows, later)]
    assert chances[0] == chances[1] and len(chances[0]) > 50


def test_level_runs_equal_the_best_of_all_splits():
    rnd = random.Random(3)
    series = [[rnd.choice([2, 3, 9, 12]) for _ in range(rnd.randint(2, 9))] for _ in range(60)] + [[5] * 8, [0, 0, 7, 7], [1]]
    for x in series:
        n = len(x)
        price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / 2 / max(n - 1, 1)

        def cost(cuts):
            runs = [x[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            return round(sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + price * len(runs), 9)

        splits = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        best = min(splits, key=lambda cuts: (cost(cuts), len(cuts), [-c for c in cuts]))
        assert [a for a, _ in forecasts.level_runs(x)] == [0, *best]


def test_a_planted_shift_is_found(spark, small_dir):
    rnd, first = random.Random(4), date(2024, 1, 1)
    rows = [(f"{day}-{i}", "DE", datetime(2024, 1, 1, 9) + timedelta(days=day)) for day in range(90) for i in range(rnd.randint(18, 22) + 30 * (day >= 40))]
    tickets = spark.createDataFrame(rows + rows[:500] + [("x", "US", datetime(2023, 1, 1))], "ticket_id string, market string, created_at timestamp")
    got = forecasts.volume_shift_days(tickets, tables.read_value_weights(spark, small_dir), first, date(2024, 3, 30)).collect()
    assert {(r.market, r.from_day, r.to_day) for r in got} == {("DE", first, date(2024, 2, 9)), ("DE", date(2024, 2, 10), date(2024, 3, 30))}
    assert sum(r.tickets for r in got) == len(rows)


def test_numbers_keep_their_text(spark, scratch):
    numbers = ["1.50", "1e3", "123456789012345678901234567890", "-0", "-0.10E+05", "2021", "0.1"]
    # Made-up lines; notes and other keys hold what looks like ticket keys.
    lines = [f'{{"notes": "\\"severity\\": 2.50 \\\\", "other": {{"x": [1.50]}}, "severity" : {n} ,"market":{n}, "ticket_id": "id: {n}"}}' for n in numbers]
    want = [(n, n, f"id: {n}") for n in numbers]
    rows = spark.createDataFrame([("a.jsonl", i, datetime(2024, 3, 1), line) for i, line in enumerate(lines)], LINES_SCHEMA)
    parsed = intake.raw_records(rows).orderBy("line_no").select("severity", "market", "ticket_id").collect()
    assert [tuple(r) for r in parsed] == want
    with open(f"{scratch}/a.jsonl", "w") as file:
        file.write("\n".join([*lines, "", json.dumps({f: "x" for f in RAW_FIELDS})]))
    assert {tuple(r) for r in intake.read_intake_folder(spark, scratch).select("severity", "market", "ticket_id").collect()} == {*want, ("x", "x", "x")}
    with open(f"{scratch}/b.jsonl", "w") as file:
        file.write('{"severity": 01.5}')
    with pytest.raises(Exception, match="not a JSON object"):
        intake.read_intake_folder(spark, scratch).collect()
