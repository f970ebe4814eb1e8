import pytest

from admarts import schemas
from admarts.operators import forecast
from admarts.plans import revenue as jobs
from admarts.sources import load_sources
from tests import cases
from tests.conftest import data_dir
from tests.oracle import assert_same_bag

COLUMNS = ("id", "impressions", "count_imp", "paying_impressions", "av", "pct_seller", "cpm", "gross_ff", "to_seller_ff", "revenue_ff", "developers_ff")


def mart(spark, payments, *delivery):
    rows = cases.table(spark, schemas.IMPRESSIONS_REPORT, "id date pad_id block_id flight_id income_source impressions complete_views", *delivery)
    out = forecast.revenue_rows(rows, cases.measures(spark), cases.devices(spark), cases.formats(spark), payments)
    return sorted(map(tuple, out.select(*COLUMNS).collect()))


def test_payments_and_forecasts(spark):
    """January is paid, February is forecast from January's prices, and a placement without a format has no price."""
    got = mart(spark, cases.payments(spark, ("10", "BAN", 480, 600), ("10", "BAN", 320, 400), ("20", "VID", 450, 500), ("99", "BAN", 90, 100)),
               (1, "2024-01-10", 1, 1, 10, "Com", 3000, 0), (2, "2024-01-20", 1, 1, 10, "Com", 1000, 0), (3, "2024-01-31", 1, 1, 30, "Self-promo", 1000, 0),
               (4, "2024-01-15", 2, 1, 20, "Special projects", 2000, 1000), (5, "2024-02-05", 1, 1, 10, "Com", 2000, 0),
               (6, "2024-02-05", 1, 1, 30, "Self-promo", 400, 0), (7, "2024-02-06", 2, 1, 20, "Special projects", 500, 200), (8, "2024-02-06", 9, 9, 40, "Com", 100, 0))
    n = None
    cases.same(got, [
        (1, 3000, 4000, 3000, 0.25, 0.2, n, 750, 150, 600, 0), (2, 1000, 4000, 1000, 0.25, 0.2, n, 250, 50, 200, 0),
        (3, 1000, 1000, 0, 0.25, 0.2, n, n, n, n, n), (4, 1000, 1000, 1000, 0.5, 0.1, n, 500, 50, 90, 360),
        (5, 2000, 2000, 2000, n, n, 0.25, 500, 100, 400, 0), (6, 400, 400, 400, n, n, 0.25, 0, 20, 0, 0),
        (7, 200, 200, 200, n, n, 0.5, 100, 10, 18, 72), (8, 100, n, 100, n, n, n, n, n, n, n)])


def test_mixed_measures(spark):
    """Views and impressions of one format have their own prices and share one agency cut."""
    got = mart(spark, cases.payments(spark, ("20", "VID", 450, 500), ("21", "VID", 160, 200)),
               (1, "2024-01-15", 2, 1, 20, "Com", 2000, 1000), (2, "2024-01-15", 2, 1, 21, "Com", 2000, 500), (3, "2024-02-06", 2, 1, 21, "Com", 1000, 300))
    n = None
    cases.same(got, [
        (1, 1000, 1000, 1000, 0.5, 0.18, n, 500, 50, 90, 360), (2, 2000, 2000, 2000, 0.1, 0.45, n, 200, 40, 32, 128),
        (3, 1000, 1000, 1000, n, n, 0.5, 500, 90, 82, 328)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cutoffs_match_sql(spark, scale):
    assert_same_bag(jobs.ledger_cutoffs(spark, data_dir(scale)), jobs.LEDGER_CUTOFFS_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balanced_forecast_splits_turnover(spark, scale):
    from pyspark.sql import functions as F

    d = data_dir(scale)
    rows = jobs.revenue_forecast_rows_balanced(spark, d)
    parts = F.col("revenue_f") + F.col("developers_f") + F.col("to_seller_f")
    bad = rows.where(
        F.col("gross_f").isNotNull() & parts.isNotNull()
        & (F.abs(F.col("gross_f") - parts) > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("gross_f")))
    )
    assert bad.count() == 0
    unpaid = rows.where((F.col("coef_paying_impressions_last") == 0) & (F.col("to_seller_f") != 0))
    assert unpaid.count() == 0
    assert rows.where(F.col("gross_f").isNotNull()).count() > 0
    # the corrections change values, not rows
    plain = jobs.revenue_forecast_rows(spark, d)
    assert plain.count() == rows.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orphan_payments_meet_no_delivery(spark, scale):
    """Ledger totals without delivery of their campaign, format and month, found by plain sets."""
    src = load_sources(spark, data_dir(scale))
    codes = {(r.pad_id, r.block_id): r.adv_format_com for r in src.formats.collect()}
    delivered = {(str(r.flight_id), codes.get((r.pad_id, r.block_id)), r.date.replace(day=1)) for r in src.impressions.select("flight_id", "pad_id", "block_id", "date").distinct().collect()}
    campaigns = {key[0] for key in delivered}
    lines = {(r.id_im, r.number1, r.period1.replace(day=1)) for r in src.payments.collect()}
    want = {(*key, "no_delivery_for_key" if key[0] in campaigns else "unknown_campaign") for key in lines - delivered}
    got = jobs.orphan_payments(spark, data_dir(scale)).select("id_im", "number1", "month", "reason").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
