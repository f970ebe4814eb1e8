"""Money from daily totals equals money from delivery rows; what is built on it is checked by hand and against full builds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from admarts.operators import cells
from admarts.operators import forecast as fc
from admarts.plans import revenue as jobs
from admarts.sources import load_sources
from tests import cases
from tests.conftest import data_dir
from tests.test_plans import plan_text


def money_by(rows, *keys):
    out = rows.groupBy(*keys).agg(F.sum("gross_ff"), F.sum("revenue_ff"), F.sum("gross")).collect()
    return {tuple(r[: len(keys)]): tuple(r[len(keys) :]) for r in out}


def alike(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)) for a, b in zip(got[key], values)), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cells_add_up_to_the_rows(spark, scale):
    src = load_sources(spark, data_dir(scale))
    got = cells.with_money(jobs.delivery_cells(src), cells.one_ledger(src.payments))
    want = fc.revenue_rows(src.impressions, src.measures, src.devices, src.formats, src.payments)
    alike(money_by(got, "datem", "format"), money_by(want, "datem", "format"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("options", [{}, {"seller_share_by_measure": True, "gate_seller_forecast": True}])
def test_rows_priced_by_cells_equal_rows_priced_by_rows(spark, scale, options):
    src = load_sources(spark, data_dir(scale))
    columns = ["id", "date", "model2", "measure", "impressions", "count_imp", "paying_impressions", "impressions_by_format", "q", "coef_paying_impressions_last",
               "s", "sel", "av", "pct_seller", "coef_paying_impressions", "cpm", "pct_seller_last", "gross_ff", "revenue_ff", "developers_ff", "to_seller_ff"]
    got, want = (sorted(map(tuple, rows.select(columns).collect()), key=lambda r: [(v is not None, v or 0) if k != 2 and k != 3 else (True, v or "") for k, v in enumerate(r[:6])])
                 for rows in (jobs.mart_rows_of(src, **options),
                              fc.revenue_rows(src.impressions, src.measures, src.devices, src.formats, src.payments, **options)))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:10] == w[:10] and all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)) for a, b in zip(g[10:], w[10:])), (g, w)


def test_the_mart_scans_the_delivery_once_after_its_totals(spark):
    assert plan_text(jobs.revenue_mart(spark, data_dir("sf0.001"))).count("impressions_report.parquet]") == 1


def test_delivery_rows_are_shuffled_once_for_all_campaign_terms(spark):
    """Also where campaigns are too many to broadcast; the few rates are broadcast whatever their estimated size."""
    src = load_sources(spark, data_dir("sf0.001"))
    small, size = {k: F.broadcast(getattr(src, k)) for k in ("devices", "formats")}, "spark.sql.autoBroadcastJoinThreshold"
    totals, before = jobs.stored_cells(src), spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        rows = cells.revenue_rows(totals, src.impressions, src.measures, payments=src.payments, **small)
        lines = plan_text(fc.revenue_mart_columns(rows), "simple").splitlines()
    finally:
        spark.conf.set(size, before)
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "impressions_report" in line)
    depth, above = lines[at].index("FileScan"), []
    for line in reversed(lines[:at]):
        start = next((i for i, c in enumerate(line) if c.isalpha()), depth)
        if start < depth:
            depth, above = start, [*above, line[start:]]
    assert sum(line.startswith("Exchange") for line in above) == 1, above


@pytest.mark.parametrize("scale,since", [("sf0.01", "2024-10-29"), ("odd", "2024-06-25"), ("sf0.001", "2023-01-01"), ("sf0.001", "2030-01-01")])
def test_impact_equals_two_builds(spark, scale, since):
    src = load_sources(spark, data_dir(scale))
    old = src.payments.where(F.col("end_date") < since)
    builds = [{k[0]: v for k, v in money_by(fc.revenue_rows(src.impressions, src.measures, src.devices, src.formats, p), "datem").items()} for p in (old, src.payments)]
    cutoff = min((c for c in (fc.ledger_cutoffs(p).first().forecast_cutoff for p in (old, src.payments)) if c), default=dt.date.max)
    new = {r.month: r["count"] for r in src.payments.where(F.col("end_date") >= since).groupBy(F.trunc("period1", "month").alias("month")).count().collect()}
    got = {r.month: r for r in jobs.ledger_restatement_impact(spark, data_dir(scale), since).collect()}
    alike({m: (r.gross_before, r.revenue_before, r.gross_after, r.revenue_after) for m, r in got.items()},
          {m: sum((b.get(m, (None, None))[:2] for b in builds), ()) for m in {*new, *builds[0]}})
    for month, r in got.items():
        next_month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        assert (r.new_lines, r.restate) == (new.get(month, 0), month in new or next_month - dt.timedelta(days=1) > cutoff)
        assert r.restate or math.isclose(r.gross_before, r.gross_after)


def test_turnover_bridge_by_hand(spark):
    """Made-up months: volume doubles and the price of B falls; C is new; after a gap nothing is compared."""
    day = dt.date.fromisoformat
    rows = [("2024-01-01", "A", 100, 50.0), ("2024-01-01", "B", 100, 200.0), ("2024-01-01", "B", None, None), ("2024-02-01", "A", 100, 50.0),
            ("2024-02-01", "B", 200, 300.0), ("2024-02-01", "C", 100, 40.0), ("2024-04-01", "A", 5, 1.0), ("2024-05-01", "B", 0, None)]
    money = spark.createDataFrame([(day(m), *r) for m, *r in rows], "datem date, format string, units long, gross_ff double")
    got = sorted(map(tuple, cells.turnover_bridge(money).collect()))
    feb, may = day("2024-02-01"), day("2024-05-01")
    cases.same([r[2:] for r in got], [(50, 50, 50, -50, 0), (300, 200, 200, 0, -100), (40, 0, 0, 40, 0), (0, 1, -1, 0, 0), (0, 0, 0, 0, 0)])
    assert [r[:2] for r in got] == [(feb, "A"), (feb, "B"), (feb, "C"), (may, "A"), (may, "B")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effects_add_up(spark, scale):
    got = jobs.turnover_bridge_monthly(spark, data_dir(scale)).collect()
    rows = money_by(jobs.mart_rows(spark, data_dir(scale)), "datem", "format")
    assert len(got) > 50
    for r in got:
        change = r.gross_ff - r.prev_gross_ff
        assert math.isclose(r.volume_effect + r.mix_effect + r.price_effect, change, abs_tol=1e-6)
        assert math.isclose(r.gross_ff, rows.get((r.month, r.format), (0,))[0] or 0, rel_tol=1e-9, abs_tol=1e-6)
