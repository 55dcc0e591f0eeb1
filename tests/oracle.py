"""Compare a Spark report with its reference SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tickets", "ticket_lines", "sla_targets", "value_weights")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("num", round(float(v), 9))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((x[0], repr(x[1:])) for x in row)


def compare(spark_df, tables_dir: str, sql: str, ordered=False):
    """Equal rows as multisets; with ``ordered`` (a list of sort columns, or
    True for all) the sequence of sort-key values must match too."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got, want = normalized(got_rows), normalized(want_rows)
    if ordered:
        keys = cols if ordered is True else list(ordered)
        idx = [cols.index(k) for k in keys]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want], "row order differs"
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != reference {w}"
