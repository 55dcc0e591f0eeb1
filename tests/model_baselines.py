"""Baselines the predictive jobs must match or beat, computed independently in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

TRAIN_ENDINGS = set("02468ace")


def _is_train(ids: pd.Series) -> pd.Series:
    return ids.str[-1].str.lower().isin(TRAIN_ENDINGS)


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """ROC AUC with ties counted half (Mann-Whitney)."""
    order = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels.astype(bool)
    n_pos, n_neg = pos.sum(), (~pos).sum()
    if n_pos == 0 or n_neg == 0:
        return 0.5
    return float((order[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


def breach_baseline_auc(tickets: pd.DataFrame) -> float:
    rows = tickets[tickets.ticket_id.notna() & tickets.sla_breached.notna()]
    train = rows[_is_train(rows.ticket_id)]
    evaluation = rows[~_is_train(rows.ticket_id)]
    overall = train.sla_breached.astype(float).mean()
    rates = train.assign(b=train.sla_breached.astype(float)).groupby("severity", dropna=False).b.mean()
    rate_map = {(None if (isinstance(k, float) and math.isnan(k)) else k): v for k, v in rates.items()}
    scores = evaluation.severity.map(lambda s: rate_map.get(s, overall)).to_numpy(dtype=float)
    return auc(scores, evaluation.sla_breached.astype(bool).to_numpy())


def _hours(df: pd.DataFrame) -> pd.Series:
    us = (df.resolved_at - df.created_at) / pd.Timedelta(microseconds=1)
    return (us / 3_600_000_000).apply(lambda x: math.trunc(x) if pd.notna(x) else None)


def resolution_baseline_mae(tickets: pd.DataFrame) -> float:
    rows = tickets.assign(h=_hours(tickets))
    rows = rows[rows.ticket_id.notna() & rows.h.notna()]
    train = rows[_is_train(rows.ticket_id)]
    evaluation = rows[~_is_train(rows.ticket_id)]

    def med(values):
        v = np.sort(np.asarray(values, dtype=float))
        return v[math.ceil(len(v) / 2) - 1]

    overall = med(train.h)
    medians = {(None if (isinstance(k, float) and math.isnan(k)) else k): med(g.h)
               for k, g in train.groupby("severity", dropna=False)}
    pred = evaluation.severity.map(lambda s: medians.get(s, overall)).astype(float)
    return float((pred - evaluation.h.astype(float)).abs().mean())


def forecast_baseline_error(tickets: pd.DataFrame, forecast: pd.DataFrame) -> float:
    """Seasonal-naive error: each row forecast by the market's count on the
    latest training date (up to 2024-03-16) with the same weekday."""
    t = tickets[tickets.created_at.notna()].copy()
    t["date"] = t.created_at.dt.tz_convert("UTC").dt.date if t.created_at.dt.tz is not None else t.created_at.dt.date
    counts = t.groupby(["market", "date"]).size()
    total = 0.0
    last_train = pd.Timestamp("2024-03-16").date()
    for row in forecast.itertuples():
        d = row.forecast_date
        back = d
        while back > last_train:
            back = back - pd.Timedelta(days=7)
        total += abs(float(counts.get((row.market, back), 0)) - float(row.actual))
    return total
