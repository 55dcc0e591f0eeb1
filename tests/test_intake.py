"""Raw intake: parsing, typing, selection, failure on bad lines, and the load's writes."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from ticketlake.operators import intake_audit
from ticketlake.schema import LINES_SCHEMA
from ticketlake.sources import intake, tables

UTC = timezone.utc
LANDED = datetime(2024, 3, 2, tzinfo=UTC)


def line(**fields):
    """A made-up intake line for the tests; ``...`` omits a key."""
    import json
    base = {"ticket_id": "t1", "created_at": "2024-03-01T10:00:00+00:00", "updated_at": "2024-03-01T10:00:00+00:00",
            "resolved_at": None, "severity": "P1", "status": "Open", "category": "Other", "channel": "Phone",
            "market": "DE", "dealer_id": "DLR-DE-001", "customer_id": "CUST-0000000001", "vin_last6": "001234",
            "model_series": "Model 01", "model_year": 2021, "sla_breached": True}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...}, ensure_ascii=False)


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(f, i + 1, LANDED, text) for i, (f, text) in enumerate(rows)], LINES_SCHEMA)


def test_timestamps_offsets_and_junk(spark):
    df = lines_df(spark, [
        ("a.jsonl", line(ticket_id="t1", created_at="2024-03-01T10:00:00+02:00")),
        ("a.jsonl", line(ticket_id="t2", created_at="2024-03-01T10:00:00.000Z")),
        ("a.jsonl", line(ticket_id="t3", created_at="2024-03-01 10:00:00")),
        ("a.jsonl", line(ticket_id="t4", created_at="junk")),
        ("a.jsonl", line(ticket_id="t5", created_at="")),
        ("a.jsonl", line(ticket_id="t6", created_at=None)),
        ("a.jsonl", line(ticket_id="t7", created_at="2024-02-30T10:00:00+00:00")),
        ("a.jsonl", line(ticket_id="t8", created_at="31/03/2024 10:00")),
    ])
    got = {r.ticket_id: r.created_at for r in intake.curated_from_lines(df).collect()}
    assert got["t1"] == datetime(2024, 3, 1, 8, 0)
    assert got["t2"] == datetime(2024, 3, 1, 10, 0)
    assert got["t3"] == datetime(2024, 3, 1, 10, 0)
    assert all(got[k] is None for k in ("t4", "t5", "t6", "t7", "t8"))


def test_text_fields_kept_exactly_and_casts(spark):
    df = lines_df(spark, [
        ("a.jsonl", line(ticket_id="t1", vin_last6="001234", model_year="2021", sla_breached="false")),
        ("a.jsonl", line(ticket_id="t2", model_year="n/a", sla_breached=...)),
        ("a.jsonl", line(ticket_id="t3", market=" DE", severity="p1", model_series="Coupé 14",
                         sla_breached=" TRUE ")),
        ("a.jsonl", '{"ticket_id": "t4", "market": "DE", "model_series": "Coup\\u00e9 14", "model_year": " +7 "}'),
    ])
    got = {r.ticket_id: r for r in intake.curated_from_lines(df).collect()}
    assert got["t1"].vin_last6 == "001234" and got["t1"].model_year == 2021 and got["t1"].sla_breached is False
    assert got["t2"].model_year is None and got["t2"].sla_breached is None
    assert got["t3"].market == " DE" and got["t3"].severity == "p1" and got["t3"].sla_breached is True
    assert got["t3"].model_series == "Coupé 14"
    assert got["t4"].model_series == "Coupé 14" and got["t4"].model_year == 7


def test_selection_blank_lines_and_stray_files(spark):
    # Stray notes and a truncated partial upload, made up for the test.
    df = lines_df(spark, [
        ("a.jsonl", line(ticket_id="t1")),
        ("a.jsonl", ""),
        ("a.jsonl", "   "),
        ("b.json", line(ticket_id="t2")),
        ("notes.txt", "free text, not json"),
        ("c.jsonl.partial", '{"ticket_id": "t9", "crea'),
        ("d.JSONL", line(ticket_id="t3")),
        ("a.jsonl", line(ticket_id="t4", market=None)),
    ])
    parsed = intake.raw_records(df).select("ticket_id").collect()
    assert sorted(r.ticket_id for r in parsed) == ["t1", "t2", "t4"]
    curated = intake.curated_from_lines(df).select("ticket_id").collect()
    assert sorted(r.ticket_id for r in curated) == ["t1", "t2"]


def test_line_that_is_not_json_fails_the_load(spark):
    # A truncated upload inside a selected file, made up for the test.
    df = lines_df(spark, [("a.jsonl", line(ticket_id="t1")), ("a.jsonl", '{"ticket_id": "t2", "crea')])
    with pytest.raises(Exception, match="not a JSON object"):
        intake.curated_from_lines(df).collect()
    with pytest.raises(Exception, match="not a JSON object"):
        intake.raw_records(df).collect()
    # The audits count such lines instead of failing.
    audit = intake_audit.file_ingest_audit(df).first()
    assert (audit.lines, audit.bad_lines, audit.distinct_tickets) == (2, 1, 1)
    problems = {r.line_no: r.problems for r in intake_audit.validate_ticket_lines(df).collect()}
    assert problems[2] == ["not_json"] and problems[1] == []


def test_repeated_lines_are_kept(spark):
    df = lines_df(spark, [("a.jsonl", line(ticket_id="t1"))] * 3)
    assert intake.curated_from_lines(df).count() == 3


def test_validation_codes_in_order(spark):
    df = lines_df(spark, [
        ("a.jsonl", line(ticket_id="", created_at="n/a", severity="Critical", status="Waiting", market=None,
                         model_year="n/a", sla_breached="maybe")),
        ("a.jsonl", line(ticket_id="ok", model_year=" 2020 ", sla_breached="Y")),
    ])
    got = {r.line_no: r.problems for r in intake_audit.validate_ticket_lines(df).collect()}
    assert got[1] == ["no_ticket_id", "bad_created_at", "bad_severity", "bad_status", "no_market",
                      "bad_model_year", "bad_sla_breached"]
    assert got[2] == []


def _python_problems(text):
    """The validation rules written directly in Python, for comparison."""
    import json
    import re
    from datetime import datetime as _dt
    try:
        obj = json.loads(text)
    except ValueError:
        return None, ["not_json"]
    if not isinstance(obj, dict):
        return None, ["not_json"]

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v)

    f = {k: as_text(obj.get(k)) for k in ("ticket_id", "created_at", "severity", "status", "market",
                                           "model_year", "sla_breached")}
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

    def valid_ts(t):
        if t is None or not re.match(iso, t):
            return False
        try:
            _dt.fromisoformat(t if re.search(r"(Z|[+-][0-9]{2}:[0-9]{2})$", t) else t + "Z")
            return True
        except ValueError:
            return False

    out = []
    if f["ticket_id"] in (None, ""):
        out.append("no_ticket_id")
    if not valid_ts(f["created_at"]):
        out.append("bad_created_at")
    if f["severity"] not in ("P1", "P2", "P3", "P4"):
        out.append("bad_severity")
    if f["status"] not in ("Open", "In Progress", "Waiting on Customer", "Resolved", "Closed"):
        out.append("bad_status")
    if f["market"] is None:
        out.append("no_market")
    if f["model_year"] is not None and not re.match(r"^[+-]?[0-9]+$", f["model_year"].strip(" ")):
        out.append("bad_model_year")
    words = ("true", "t", "yes", "y", "1", "false", "f", "no", "n", "0")
    if f["sla_breached"] is not None and f["sla_breached"].strip(" ").lower() not in words:
        out.append("bad_sla_breached")
    return f["ticket_id"], out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_python_rules_on_the_intake(spark, scale):
    from conftest import data_dir

    lines = tables.read_ticket_lines(spark, data_dir(scale))
    got = {(r.source_file, r.line_no, r.ticket_id, tuple(r.problems))
           for r in intake_audit.validate_ticket_lines(lines).collect()}
    want = set()
    for r in lines.collect():
        selected = r.source_file.endswith((".jsonl", ".json")) and r.line.strip() != ""
        if selected:
            tid, problems = _python_problems(r.line)
            want.add((r.source_file, r.line_no, tid, tuple(problems)))
    assert got == want
