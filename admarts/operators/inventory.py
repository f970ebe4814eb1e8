"""Forecast of daily ad requests, the inventory that sales can promise.

A format's day is predicted by the mean of the same weekday in the weeks
before, older weeks weighing less. How much less is not fixed: each forecast
tries several weights on earlier spans of the same length, always with the days
before such a span alone, and takes the one with the smallest total error. So
a span never helps to choose its own forecast.

Requests are summed per day and format first; all further steps work on that
small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts.functions import sum_or_zero
from admarts.operators.dimensions import display_format

# A week counts as much as the week after it times one of these; 0 repeats the last week.
WEEK_WEIGHTS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
SPAN_DAYS = 28
# Earlier spans on which the weights are tried.
TRIALS = 4


def daily_inventory(requests: DataFrame, formats: DataFrame) -> DataFrame:
    """Requests per date and display format; NULL counts as 0."""
    return display_format(requests, formats).groupBy("date", "format").agg(sum_or_zero("requests").alias("requests"))


def _each(values) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in values]))


def weekday_means(daily: DataFrame, starts: list[dt.date], first: dt.date) -> DataFrame:
    """start, format, slot, week_weight, predicted_requests: the weighted mean of each weekday in the whole weeks
    before ``start``, ``slot`` days after it. Days without rows count as 0."""
    history = daily.where(F.col("date").isNotNull()).select("*", _each(starts).alias("start")).where("date < start")
    weeks = F.greatest(F.lit(1), F.floor(F.datediff("start", F.lit(first)) / 7))
    week = F.floor((F.datediff("start", "date") - 1) / 7)
    weight = F.col("week_weight")
    total = F.when(weight == 1, weeks).otherwise((1 - F.pow(weight, weeks)) / (1 - weight))
    return (
        history.where(week < weeks)
        .select("format", "start", "requests", week.alias("week"),
                F.pmod(F.datediff("date", "start"), F.lit(7)).alias("slot"), _each(WEEK_WEIGHTS).alias("week_weight"))
        .groupBy("start", "format", "slot", "week_weight")
        .agg(F.sum(F.col("requests") * F.pow(weight, F.col("week")) / total).alias("predicted_requests"))
    )


def spans(daily: DataFrame, starts: list[dt.date]) -> DataFrame:
    """start, date, slot, format, requests for the days after each start and all formats; 0 on days without rows."""
    days = F.explode(F.sequence("start", F.date_add("start", SPAN_DAYS - 1)))
    asked = daily.select("format").distinct().select("format", _each(starts).alias("start")).select("*", days.alias("date"))
    return asked.join(daily, ["date", "format"], "left").select(
        "start", "date", F.pmod(F.datediff("date", "start"), F.lit(7)).alias("slot"), "format",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))


def forecast_inventory(daily: DataFrame, start: dt.date) -> DataFrame:
    """date, format, requests, predicted_requests for the four weeks from ``start`` on."""
    first = daily.agg(F.min("date")).first()[0] or start
    trials = [start - dt.timedelta(days=SPAN_DAYS * k) for k in range(1, TRIALS + 1)]
    means = weekday_means(daily, [start, *trials], first)
    key = ["start", "format", "slot"]
    errors = spans(daily, trials).join(means, key).groupBy("week_weight").agg(
        F.sum(F.abs(F.col("predicted_requests") - F.col("requests"))).alias("error"))
    # without earlier days to try on, the last week is repeated
    chosen = F.coalesce(errors.agg(F.min_by("week_weight", F.struct("error", "week_weight"))).scalar(), F.lit(0.0))
    predicted = means.where(F.col("week_weight") == chosen).drop("week_weight")
    return spans(daily, [start]).join(predicted, key, "left").select(
        "date", "format", "requests", F.coalesce("predicted_requests", F.lit(0.0)).alias("predicted_requests"))
