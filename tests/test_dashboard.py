import pytest
from pyspark.sql import functions as F

from admarts.plans import dashboard as jobs
from admarts.plans.revenue import mart_rows
from admarts.plans.traffic import traffic_mart
from tests.conftest import data_dir
from tests.oracle import assert_same_bag
from tests.test_plans import plan_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_matches_sql(spark, scale):
    assert_same_bag(jobs.audience_by_period(spark, data_dir(scale)), jobs.AUDIENCE_BY_PERIOD_SQL, data_dir(scale))


def test_every_grain_adds_up_to_the_mart(spark):
    d = data_dir("sf0.001")
    want = traffic_mart(spark, d).agg(F.sum("clicks"), F.sum("im_imp")).first()
    for row in jobs.kpi_ctr(spark, d).groupBy("grain").agg(F.sum("clicks"), F.sum("impressions")).collect():
        assert tuple(row)[1:] == tuple(want)


@pytest.mark.parametrize("name,column", [("format_groups", "block_inventar1"), ("models", "model2"), ("apps", "app_name"), ("flight_ids", "flight_id")])
def test_slice_filters(spark, name, column):
    d = data_dir("sf0.001")
    rows = mart_rows(spark, d)
    value = rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count")).first()[0]
    open_slice = dict(date_from=None, date_to=None, formats=None, channel_name=None)
    got = jobs.kpi_slice(spark, d, **open_slice, **{name: [value]}).agg(F.sum("units")).first()[0]
    assert got == rows.where(F.col(column) == value).agg(F.sum("impressions")).first()[0]
    assert got < jobs.kpi_slice(spark, d, **open_slice).agg(F.sum("units")).first()[0]


def test_growth_prices_the_rows_once(spark):
    out = jobs.revenue_growth_monthly(spark, data_dir("sf0.001"))
    assert plan_text(out, "simple").count("impressions_report.parquet]") == 1
    rows = out.collect()
    gross = {(r.format, r.month.year * 12 + r.month.month): r.gross_ff for r in rows}
    assert any(r.prev_gross_ff for r in rows)
    for r in rows:
        assert r.prev_gross_ff == gross.get((r.format, r.month.year * 12 + r.month.month - 1))
