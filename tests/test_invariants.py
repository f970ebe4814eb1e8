"""Properties the marts must keep, checked on the sample tables."""

import pytest
from pyspark.sql import functions as F

from admarts.operators import forecast as fc
from admarts.plans import revenue, traffic
from admarts.sources import load_sources
from tests.conftest import data_dir


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_conserves_requests_on_days_with_one_reading(spark, scale):
    # a repeated audience reading repeats the split pair, as the mart keeps
    # repeats; on days with at most one reading the split only moves requests
    d = data_dir(scale)
    src = load_sources(spark, d)
    repeated = (
        src.audience.where((F.col("metric") == "dau") & (F.col("model") == "Model X"))
        .groupBy(F.col("server_received_date").alias("date")).count().where("count > 1").select("date")
    )
    before = traffic.daily_requests_by_model(spark, d).join(repeated, "date", "left_anti")
    after = traffic.requests_split_by_audience(spark, d).join(repeated, "date", "left_anti")
    b, a = _total(before, "requests"), _total(after, "requests")
    assert b > 0 and abs(b - a) <= 1e-6 * max(1.0, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_allocated_turnover_splits_into_its_parts(spark, scale):
    d = data_dir(scale)
    src = load_sources(spark, d)
    # ledger keys whose lines all carry both amounts
    complete = src.payments.groupBy("id_im", "number1", F.trunc("period1", "month").alias("datem")).agg(
        F.bool_and(F.col("amount").isNotNull() & F.col("gross_revenue").isNotNull()).alias("ok"))
    rows = revenue.actual_rows(spark, d).where(F.col("gross").isNotNull())
    keys = complete.where("ok").select(
        F.col("id_im").alias("_fid"), F.col("number1").alias("_afc"), F.col("datem").alias("_m"))
    rows = rows.join(keys, (rows.flight_id.cast("string") == keys._fid)
                     & (rows.adv_format_com == keys._afc) & (rows.datem == keys._m))
    parts = F.col("revenue") + F.col("developers") + F.col("to_seller")
    bad = rows.where(F.abs(F.col("gross") - parts) > F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("gross")))
    assert rows.count() > 0
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_forecast_up_to_the_cutoff(spark, scale):
    d = data_dir(scale)
    src = load_sources(spark, d)
    cutoff = fc.ledger_cutoffs(src.payments).first()["forecast_cutoff"]
    rows = revenue.mart_rows(spark, d)
    forecast = [F.col(c).isNotNull() for c in ("revenue_f", "developers_f", "gross_f", "to_seller_f")]
    early = rows.where((F.col("date") <= F.lit(cutoff)) & (forecast[0] | forecast[1] | forecast[2] | forecast[3]))
    assert early.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mart_rows_match_the_fanout_report(spark, scale):
    d = data_dir(scale)
    expected = _total(revenue.revenue_fanout_check(spark, d), "mart_rows")
    assert revenue.revenue_mart(spark, d).count() == expected
