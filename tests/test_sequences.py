"""Issue sequences against every subsequence of small histories, and against MLlib's pattern mining."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from conftest import data_dir
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from ticketlake.operators.customers import VEHICLE_COLUMNS
from ticketlake.operators.sequences import issue_sequences
from ticketlake.plans import jobs
from ticketlake.sources import tables

COLUMNS = "ticket_id string, created_at timestamp, vin_last6 string, model_series string, model_year int, category string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def found(df):
    rows = df.collect()
    result = {tuple(r.categories): r.vehicles for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("min_percent", [30, 50, 100])
def test_sequences_equal_all_subsequences(spark, min_percent):
    """Made-up vehicles with ties, repeated rows, several cases a day and rows lacking a value."""
    rows = []
    for v in range(10):
        for n in range(v % 8 + 1):
            at = START + timedelta(hours=(n * n * 5 + v) % 60)
            rows.append((f"{v}-{n}", at, f"{v:06}", "Model 01", 2020, "ABC"[(n * 7 + v * n) % 3]))
    rows += rows[:7] + [("x", START, None, "Model 01", 2020, "A"), ("y", None, "000001", "Model 01", 2020, "A"),
                        ("z", START, "000001", "Model 01", 2020, None)]
    cases = {}
    for r in set(rows):
        if None not in r:
            cases.setdefault(r[2], []).append((r[1], r[5]))
    cases = {v: sorted(c) for v, c in cases.items() if len(c) >= 3}
    counts = {}
    for history in cases.values():
        shown = {tuple(c for _, c in part) for k in range(3, len(history) + 1) for part in combinations(history, k)
                 if all(a[0] < b[0] for a, b in zip(part, part[1:]))}
        for s in shown:
            counts[s] = counts.get(s, 0) + 1
    want = {s: n for s, n in counts.items() if 100 * n >= min_percent * len(cases)}
    assert found(issue_sequences(spark.createDataFrame(rows, COLUMNS), min_percent)) == want
    assert want or min_percent == 100


def test_no_sequences_without_tickets(spark):
    assert found(issue_sequences(spark.createDataFrame([], COLUMNS))) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequences_equal_mllib(spark, scale):
    tables_dir = data_dir(scale)
    cases = tables.read_tickets(spark, tables_dir).select(*VEHICLE_COLUMNS, "ticket_id", "category", "created_at").dropna().distinct()
    visits = cases.groupBy(*VEHICLE_COLUMNS, "created_at").agg(F.collect_set("category").alias("issues"), F.count("*").alias("n"))
    histories = visits.groupBy(*VEHICLE_COLUMNS).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("created_at", "issues"))), lambda x: x["issues"]).alias("sequence"),
        F.sum("n").alias("n")).where("n >= 3").select("sequence").cache()
    total = histories.count()
    mined = PrefixSpan(minSupport=(math.ceil(total * 5 / 100) - 0.5) / total, maxPatternLength=100).findFrequentSequentialPatterns(histories)
    want = {tuple(s[0] for s in r.sequence): r.freq for r in mined.collect()
            if len(r.sequence) >= 3 and all(len(s) == 1 for s in r.sequence)}
    assert want and found(jobs.issue_sequences(spark, tables_dir)) == want
