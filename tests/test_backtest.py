import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from admarts.plans import backtest as jobs
from admarts.sources import load_sources
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _replayed(spark, d):
    """Brute force: build the forecast on each cut ledger and view, month by
    month, and sum it per format."""
    src = load_sources(spark, d)
    last = jobs.ledger_months(src.payments)
    out = {}
    for m in jobs._months(jobs.BACKTEST_FIRST_MONTH, last):
        rows = jobs.forecast_as_of(src, m).where(F.col("datem") == F.lit(m))
        for fmt, g in spark_rows(rows.groupBy("format").agg(F.sum("gross_f"))):
            out[(m, fmt)] = g
    return out


def _close(a, b):
    return (a is None and b is None) or (
        a is not None and b is not None and abs(a - b) <= 1e-7 * max(1.0, abs(a), abs(b)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_forecasts_built_on_cut_ledgers(spark, scale):
    d = data_dir(scale)
    out = {(r[0], r[1]): r for r in spark_rows(jobs.forecast_backtest_rolling(spark, d))}
    want = _replayed(spark, d)
    assert set(want) <= set(out)
    for key, g in want.items():
        assert _close(out[key][2], g), (key, out[key][2], g)
    for key, r in out.items():
        if key not in want:
            assert r[2] is None
        if r[2] is not None and r[3] is not None:
            assert _close(r[4], abs(r[2] - r[3]))
        if r[5] is not None:
            assert r[3] not in (None, 0) and _close(r[5], r[4] / r[3])


def _mdape(pairs):
    return statistics.median(abs(p - a) / abs(a) for p, a in pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_beats_the_last_price_forecast_on_held_out_october(spark, scale):
    d = data_dir(scale)
    src = load_sources(spark, d)
    keys = jobs.campaign_months(src)
    october = dt.date(2024, 10, 1)
    labels = keys.where((F.col("month") == F.lit(october)) & F.col("gross_rk").isNotNull()
                        & (F.col("gross_rk") != 0) & F.col("has_paid_row"))
    prices, overall = jobs.fitted_model(keys, dt.date(2024, 9, 1))
    model = {
        (r.flight_id, r.adv_format_com): (r.predicted_gross, float(r.gross_rk))
        for r in jobs.predict_gross(labels, prices, overall).collect()
    }
    base_rows = jobs.forecast_as_of(src, october).where(F.col("datem") == F.lit(october))
    base = {
        (r.flight_id, r.adv_format_com): r.g
        for r in base_rows.groupBy("flight_id", "adv_format_com").agg(F.sum("gross_f").alias("g")).collect()
    }
    assert model
    baseline = [(base.get(k) or 0.0, a) for k, (_, a) in model.items()]
    assert _mdape([v for v in model.values()]) <= _mdape(baseline)


def test_model_output_rows(spark):
    d = data_dir("sf0.01")
    out = jobs.gross_forecast_model(spark, d)
    rows = spark_rows(out)
    assert rows and all(r[4] >= 0 for r in rows)
    assert out.columns == ["flight_id", "adv_format_com", "month", "units", "predicted_gross"]
    assert len({r[:3] for r in rows}) == len(rows)
