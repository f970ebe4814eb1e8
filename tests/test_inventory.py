"""The request forecast on small made-up series, and against repeating the last week on the sample tables."""

import datetime as dt

import pytest

from admarts.operators import inventory
from admarts.plans import traffic as jobs
from tests.conftest import data_dir

START = dt.date(2024, 6, 3)


def series(spark, value, days=range(-120, 28), formats=("A",)):
    rows = [(START + dt.timedelta(days=d), f, value(d)) for d in days for f in formats if value(d) is not None]
    return spark.createDataFrame(rows, "date date, format string, requests long")


def test_means_equal_a_plain_loop(spark):
    value = lambda d: (d * 7919) % 101 if d % 5 else None  # some days have no rows
    daily = series(spark, value)
    got = {(r.slot, r.week_weight): r.predicted_requests for r in inventory.weekday_means(daily, [START], START - dt.timedelta(days=120)).collect()}
    for weight in inventory.WEEK_WEIGHTS:
        for slot in range(7):
            past = [value(slot - 7 * k) or 0 for k in range(1, 18)]
            weights = [weight**k for k in range(17)]
            want = sum(a * b for a, b in zip(past, weights)) / sum(weights)
            assert got[slot, weight] == pytest.approx(want)


def test_the_weight_is_chosen_before_the_span(spark):
    """A steady week with noise is averaged; after a lasting jump only the last week counts."""
    noisy = series(spark, lambda d: 100 * (d % 7) + (d * 7919) % 53)
    means = inventory.forecast_inventory(noisy, START).collect()
    assert len(means) == 28 and all(abs(r.predicted_requests - 100 * (((r.date - START).days) % 7) - 26) < 15 for r in means)
    jumping = series(spark, lambda d: 10 ** ((d + 140) // 28))  # each span is ten times the one before
    assert {r.predicted_requests for r in inventory.forecast_inventory(jumping, START).collect()} == {10.0**4}
    # what happens in the span changes no prediction
    other = series(spark, lambda d: 100 * (d % 7) + (d * 7919) % 53 if d < 0 else 10**6)
    same = inventory.forecast_inventory(other, START).select("date", "predicted_requests").collect()
    assert sorted(same) == sorted((r.date, r.predicted_requests) for r in means)


def test_short_and_empty_history(spark):
    young = inventory.forecast_inventory(series(spark, lambda d: 5, range(-3, 28)), START).collect()
    assert sorted({r.predicted_requests for r in young}) == [0.0, 5.0]
    assert inventory.forecast_inventory(series(spark, lambda d: 5).limit(0), START).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_beats_repeating_the_last_week(spark, scale):
    d = data_dir(scale)
    rows = jobs.request_inventory_forecast(spark, d).toPandas()
    daily = inventory.daily_inventory(*(spark.read.parquet(f"{d}/{t}.parquet") for t in ("requests_report", "adv_format_mapping"))).toPandas()
    formats, latest = set(daily["format"]), max(daily["date"])
    assert len(rows) == 2 * 28 * len(formats) and set(rows["format"]) == formats
    held, future = rows[rows["span"] == "holdout"], rows[rows["span"] == "future"]
    assert (min(future["date"]), max(future["date"])) == (latest + dt.timedelta(days=1), latest + dt.timedelta(days=28))
    assert future["requests"].isna().all() and (rows["predicted_requests"] >= 0).all()
    known = {(r.date, r.format): r.requests for r in daily.itertuples()}
    assert all(r.requests == known.get((r.date, r.format), 0) for r in held.itertuples())
    start = dt.date(2024, 11, 1)
    last_week = lambda r: known.get((start - dt.timedelta(days=7 - (r.date - start).days % 7), r.format), 0)
    assert (held["predicted_requests"] - held["requests"]).abs().sum() <= sum(abs(last_week(r) - r.requests) for r in held.itertuples())
