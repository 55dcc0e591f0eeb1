"""Predictive models: SLA breach risk, resolution time, and daily volume forecasts.

Models use only what is known when a ticket is opened. Tickets are split into
training and evaluation by the last character of their id (even hex digits
train), so the split is stable and needs no shuffle.

Both ticket models start from what is usual for a ticket's severity: its breach
rate, or its median resolution time. To that they add the effect of one
feature: how far tickets with the same category, channel, market, dealer, model,
model year, weekday or hour of opening are from what is usual, less so where
there are few of them. Effects are learned from tickets opened long enough ago
for their outcome to be known. The feature is the one that helps most on a
validation slice of the training rows. If none helps beyond doubt, what is usual
for the severity is the prediction.

The forecast works on per-market daily counts (one row per market and day),
which is small whatever the ticket volume. Several seasonal and level
forecasts are backtested on the last two training weeks and the one with the
lowest absolute error is used.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.time import iso_weekday, lit_instant, utc_day_number, utc_hour, whole_hours
from ticketlake.operators.percentiles import exact_rank_stats
from ticketlake.schema import REPORTING_AS_OF
from ticketlake.session import checkpointed, scratch_path

TRAINING_ID_ENDINGS = ("0", "2", "4", "6", "8", "a", "c", "e")
# A row of the training split goes to validation when its id hash falls in
# this share; validation picks between the model and the baseline.
VALIDATION_SHARE = 0.2
# Tickets opened this many days before the reporting time have a known outcome.
OUTCOME_DAYS = 10
# Rows without an effect that are added to each group of tickets.
SHRINKAGE = 50
# A feature is used if its mean gain on the validation slice is this many standard errors above zero.
CERTAINTY = 4

_NULL_KEY = "\u0000null"


def is_training(ticket_id="ticket_id"):
    return F.lower(F.substring(F.col(ticket_id), -1, 1)).isin(*TRAINING_ID_ENDINGS)


def _validation_slice():
    return F.pmod(F.xxhash64("ticket_id"), F.lit(1000)) < int(VALIDATION_SHARE * 1000)


def _opened(tickets: DataFrame, outcome: Column) -> DataFrame:
    """``ticket_id, created_at, severity, y`` and the features known when a ticket is opened, as text."""
    features = {c: F.col(c).cast("string") for c in ("category", "channel", "market", "dealer_id", "model_series", "model_year")}
    features |= {"weekday": iso_weekday("created_at").cast("string"), "hour": utc_hour("created_at").cast("string")}
    known = F.create_map(*(x for name, value in features.items() for x in (F.lit(name), F.coalesce(value, F.lit(_NULL_KEY)))))
    return tickets.select("ticket_id", "created_at", F.coalesce("severity", F.lit(_NULL_KEY)).alias("_sev"), outcome.alias("y"), known.alias("features"))


def _mean(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.avg("y").alias("usual"), F.count("*").alias("n"))


def _median(rows: DataFrame, keys: list[str]) -> DataFrame:
    return exact_rank_stats(rows, keys, "y", {"usual": 50}, count_name="n")


def _effects(rows: DataFrame, centre: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``_sev, feature, value, usual, effect``: how far tickets with a feature's value are from what is usual for their severity."""
    groups = centre(rows.select("_sev", "y", F.explode("features").alias("feature", "value")), ["_sev", "feature", "value"])
    usual = centre(rows, ["_sev"]).select("_sev", F.col("usual").alias("_of_severity"))
    effect = (F.col("usual") - F.col("_of_severity")) * F.col("n") / (F.col("n") + SHRINKAGE)
    return groups.join(usual, "_sev").select("_sev", "feature", "value", F.col("_of_severity").alias("usual"), effect.alias("effect"))


def _best_feature(rows: DataFrame, centre, loss: Callable[[Column], Column]) -> str | None:
    """The feature whose effects lower the loss on the validation slice beyond doubt."""
    effects = _effects(rows.where(~_validation_slice()), centre)
    checked = rows.where(_validation_slice()).select("_sev", "y", F.explode("features").alias("feature", "value"))
    gain = loss(F.col("y") - F.col("usual")) - loss(F.col("y") - F.col("usual") - F.col("effect"))
    gains = checked.join(effects, ["_sev", "feature", "value"]).groupBy("feature").agg(
        F.avg(gain).alias("gain"), (F.stddev(gain) / F.sqrt(F.count("*"))).alias("error"))
    best = gains.where((F.col("gain") > 0) & (F.col("gain") >= CERTAINTY * F.col("error"))).orderBy(F.desc("gain"), "feature").first()
    return best["feature"] if best else None


def _predicted(rows: DataFrame, as_of: datetime, centre, loss: Callable[[Column], Column]) -> DataFrame:
    """The evaluation rows with a ``prediction`` learned from the training rows."""
    rows = checkpointed(rows)
    train = rows.where(is_training())
    settled = train.where(F.col("created_at") <= lit_instant(as_of - timedelta(days=OUTCOME_DAYS)))
    feature = _best_feature(settled, centre, loss)
    overall = centre(train.withColumn("_all", F.lit(1)), ["_all"]).first()
    of_feature = _effects(settled, centre).where(F.col("feature") == F.lit(feature)).groupBy("_sev").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "effect"))).alias("effects"))
    # Read back from storage, the table has a known size, so that scoring need not move the scored rows.
    path = scratch_path(rows.sparkSession, "fitted")
    centre(train, ["_sev"]).select("_sev", "usual").join(of_feature, "_sev", "left").coalesce(1).write.parquet(path)
    fitted = rows.sparkSession.read.parquet(path)
    effect = F.try_element_at("effects", F.try_element_at("features", F.lit(feature or "")))
    usual = F.coalesce("usual", F.lit(overall["usual"] if overall else 0))
    return rows.where(~is_training()).join(fitted, "_sev", "left").withColumn("prediction", (usual + F.coalesce(effect, F.lit(0.0))).cast("double"))


def sla_breach_risk_model(tickets: DataFrame, as_of: datetime = REPORTING_AS_OF) -> DataFrame:
    """Breach probability for every evaluation ticket row (see module notes)."""
    rows = _opened(tickets.where(F.col("ticket_id").isNotNull() & F.col("sla_breached").isNotNull()), F.col("sla_breached").cast("int"))
    scored = _predicted(rows, as_of, _mean, lambda error: error * error)
    return scored.select("ticket_id", F.col("y").cast("boolean").alias("sla_breached"),
                         F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("breach_probability"))


def resolution_time_model(tickets: DataFrame, as_of: datetime = REPORTING_AS_OF) -> DataFrame:
    """Predicted resolution hours for every evaluation ticket row (see module notes)."""
    rows = _opened(tickets, whole_hours("created_at", "resolved_at")).where("ticket_id is not null and y is not null")
    scored = _predicted(rows, as_of, _median, F.abs)
    return scored.select("ticket_id", F.col("y").cast("long").alias("resolution_hours"), F.col("prediction").alias("predicted_hours"))


# --------------------------------------------------------------------------
# Daily volume forecast

def daily_counts(tickets: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows per (market, UTC creation day number) for every day in the range,
    zeros included, for markets with a row created in the range."""
    lo = F.unix_date(F.to_date(F.lit(first_day)))
    hi = F.unix_date(F.to_date(F.lit(last_day)))
    day = utc_day_number("created_at")
    in_range = tickets.where(F.col("created_at").isNotNull()).select("market", day.alias("day")).where(
        (F.col("day") >= lo) & (F.col("day") <= hi))
    counts = in_range.groupBy("market", "day").agg(F.count("*").alias("n"))
    markets = counts.select("market").distinct()
    spine = markets.select("market", F.explode(F.sequence(lo, hi)).alias("day"))
    return spine.join(counts, ["market", "day"], "left").select(
        "market", "day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


# Candidate forecasts: (name, kind, span). ``weekday`` averages the same
# weekday over the last ``span`` training weeks; ``level`` averages the last
# ``span`` training days.
FORECAST_CANDIDATES = (
    ("same_weekday_last_week", "weekday", 1),
    ("same_weekday_4_weeks", "weekday", 4),
    ("same_weekday_8_weeks", "weekday", 8),
    ("level_7_days", "level", 7),
    ("level_14_days", "level", 14),
    ("level_28_days", "level", 28),
    ("level_56_days", "level", 56),
)


def _candidate_forecasts(counts: DataFrame, train_end: int, horizon: int) -> DataFrame:
    """Every candidate's forecast (one column each) for days ``train_end + 1 .. + horizon``.

    All candidates depend only on the market, the weekday and the training
    cut-off, so one conditional aggregate per (market, weekday) over the
    training days gives them all.
    """
    dow = F.pmod(F.col("day"), F.lit(7))
    history = counts.where(F.col("day") <= train_end).withColumn("_dow", dow)
    aggs = []
    for name, kind, span in FORECAST_CANDIDATES:
        window_days = span * 7 if kind == "weekday" else span
        recent = F.col("day") > train_end - window_days
        aggs += [F.sum(F.when(recent, F.col("n"))).alias(f"_{name}_s"), F.count(F.when(recent, 1)).alias(f"_{name}_c")]
    stats = history.groupBy("market", "_dow").agg(*aggs)
    per_market = Window.partitionBy("market")
    cols = []
    for name, kind, _ in FORECAST_CANDIDATES:
        s_, c_ = F.col(f"_{name}_s"), F.col(f"_{name}_c")
        if kind == "level":
            s_, c_ = F.sum(s_).over(per_market), F.sum(c_).over(per_market)
        cols.append(F.coalesce(F.try_divide(s_.cast("double"), c_.cast("double")), F.lit(0.0)).alias(name))
    forecasts = stats.select("market", "_dow", *cols)
    targets = counts.where((F.col("day") > train_end) & (F.col("day") <= train_end + horizon)).select(
        "market", "day", F.col("n").alias("actual"), dow.alias("_dow"))
    return targets.join(forecasts, ["market", "_dow"], "left").na.fill(0.0, [n for n, _, _ in FORECAST_CANDIDATES])


def daily_volume_forecast(tickets: DataFrame, train_first: str = "2024-01-01", train_last: str = "2024-03-16",
                          horizon: int = 14) -> DataFrame:
    """Per market, a forecast and the actual count for each of ``horizon``
    days after ``train_last``, using only counts up to ``train_last``.

    The method is chosen by backtesting every candidate on the last
    ``horizon`` training days (trained on the days before them).
    """
    last = date.fromisoformat(train_last)
    end_day = (last + timedelta(days=horizon)).isoformat()
    counts = checkpointed(daily_counts(tickets, train_first, end_day))
    train_end = (last - date(1970, 1, 1)).days
    backtest = _candidate_forecasts(counts.where(F.col("day") <= train_end), train_end - horizon, horizon)
    errors = backtest.agg(*[F.sum(F.abs(F.col(n) - F.col("actual"))).alias(n) for n, _, _ in FORECAST_CANDIDATES]).first()
    best = min((errors[n], n) for n, _, _ in FORECAST_CANDIDATES)[1]
    final = _candidate_forecasts(counts, train_end, horizon)
    return final.select(
        "market", F.date_from_unix_date(F.col("day").cast("int")).alias("forecast_date"),
        F.greatest(F.col(best), F.lit(0.0)).cast("double").alias("forecast"),
        F.col("actual").cast("long").alias("actual"))
