"""Held-out accuracy of the predictive jobs against the baselines they must match or beat."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np

from ticketlake.operators import models
from ticketlake.plans import jobs
from ticketlake.schema import CURATED_COLUMNS, CURATED_SCHEMA
from ticketlake.sources import tables

import model_baselines as mb


def test_breach_risk_beats_severity_rate(spark, mid_dir):
    scored = jobs.sla_breach_risk_model(spark, mid_dir).toPandas()
    tickets = tables.read_tickets(spark, mid_dir).toPandas()
    ev = tickets[tickets.ticket_id.notna() & tickets.sla_breached.notna()]
    ev = ev[~ev.ticket_id.str[-1].str.lower().isin(list("02468ace"))]
    assert len(scored) == len(ev)
    assert scored.breach_probability.between(0, 1).all()
    model_auc = mb.auc(scored.breach_probability.to_numpy(), scored.sla_breached.astype(bool).to_numpy())
    assert model_auc >= mb.breach_baseline_auc(tickets) - 1e-12


def test_resolution_model_beats_severity_median(spark, mid_dir):
    pred = jobs.resolution_time_model(spark, mid_dir).toPandas()
    tickets = tables.read_tickets(spark, mid_dir).toPandas()
    mae = float(np.abs(pred.predicted_hours - pred.resolution_hours).mean())
    assert mae <= mb.resolution_baseline_mae(tickets) + 1e-9


def test_forecast_beats_seasonal_naive(spark, mid_dir):
    fc = jobs.daily_volume_forecast(spark, mid_dir).toPandas()
    tickets = tables.read_tickets(spark, mid_dir).toPandas()
    assert (fc.forecast >= 0).all() and fc.groupby("market").size().eq(14).all()
    err = float((fc.forecast - fc.actual).abs().sum())
    assert err <= mb.forecast_baseline_error(tickets, fc)


def test_scoring_does_not_shuffle_the_scored_rows(spark, small_dir):
    for job in (jobs.sla_breach_risk_model, jobs.resolution_time_model):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 1 and "hashpartitioning" not in plan


def test_new_tickets_of_a_troubled_dealer_score_higher(spark):
    """Made-up tickets: one dealer breaches and takes long far more often, whatever the severity."""
    rnd, as_of, rows = random.Random(6), datetime(2024, 3, 31, 1), []
    for i in range(6000):
        dealer, age = f"d{rnd.randint(0, 5)}", rnd.randint(0, 80 * 24)
        slow = rnd.random() < (0.8 if dealer == "d3" else 0.2)
        start = as_of - timedelta(hours=age)
        row = {"ticket_id": f"{i:x}", "created_at": start, "resolved_at": start + timedelta(hours=90 if slow else 9), "severity": rnd.choice(["P1", "P3"]),
               "dealer_id": dealer, "market": "DE", "sla_breached": slow and age > 90}
        rows.append(tuple(row.get(c) for c in CURATED_COLUMNS))
    tickets = spark.createDataFrame(rows, CURATED_SCHEMA)
    new = {f"{i:x}": row[CURATED_COLUMNS.index("dealer_id")] for i, row in enumerate(rows) if row[1] > as_of - timedelta(hours=48)}
    for model, column in ((models.sla_breach_risk_model, "breach_probability"), (models.resolution_time_model, "predicted_hours")):
        scores = {r.ticket_id: r[column] for r in model(tickets, as_of.replace(tzinfo=timezone.utc)).collect() if r.ticket_id in new}
        assert min(s for t, s in scores.items() if new[t] == "d3") > max(s for t, s in scores.items() if new[t] != "d3") + 0.2
