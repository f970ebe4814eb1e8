"""The stored summary answers the dashboard's requests like the revenue rows do."""

import math
import os

import pytest
from pyspark.sql import functions as F

from admarts.operators import metrics, summary
from admarts.plans import dashboard as jobs
from admarts.plans.revenue import mart_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    """Revenue rows and the summary made from them."""
    path = str(tmp_path_factory.mktemp("mart"))
    mart_rows(spark, data_dir("odd")).write.parquet(os.path.join(path, "rows"))
    rows = spark.read.parquet(os.path.join(path, "rows"))
    summary.store_summary(rows, os.path.join(path, "summary"))
    return rows, summary.read_summary(spark, os.path.join(path, "summary"))


def as_dict(df, keys):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}


def alike(got, want):
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)) for a, b in zip(got[key], values)), key


def test_default_request(mart):
    got = summary.slice_summary(mart[1], jobs.SLICE_DATE_FROM, jobs.SLICE_DATE_TO, format=jobs.SLICE_FORMATS, channel=[jobs.SLICE_CHANNEL])
    want = metrics.kpi_slice(mart[0], jobs.SLICE_DATE_FROM, jobs.SLICE_DATE_TO, jobs.SLICE_FORMATS, None, jobs.SLICE_CHANNEL)
    alike(as_dict(got, 3), as_dict(want, 3))


@pytest.mark.parametrize("column", ["flight_id", "app_name", "format_group", None])
def test_other_requests(mart, column):
    rows, stored = mart
    source = {"format_group": "block_inventar1"}.get(column, column)
    names = {"flight_id": "flight_ids", "app_name": "apps", "format_group": "format_groups"}
    values = [r[0] for r in rows.groupBy(source).count().orderBy(F.desc("count")).limit(2).collect()] if column else None
    got = summary.slice_summary(stored, "2024-03-05", None, ("date",), **({column: values} if column else {}))
    want = metrics.kpi_slice(rows, "2024-03-05", by=("date",), **({names[column]: values} if column else {}))
    alike(as_dict(got, 1), as_dict(want, 1))


def test_sets_and_sums(mart):
    """Eighteen sets of filters; each adds up to the row without filters on every day."""
    used = [F.col(c).isNotNull().alias(c) for c in summary.FILTERS]
    sets = mart[1].select("date", *used, *summary.TOTALS).groupBy("date", *summary.FILTERS).agg(
        *(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in summary.TOTALS)).collect()
    assert len({tuple(r)[1:7] for r in sets}) == 18
    whole = {r.date: tuple(r)[7:] for r in sets if not any(tuple(r)[1:7])}
    for r in sets:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(tuple(r)[7:], whole[r.date]))
    assert mart[1].groupBy("date", *summary.FILTERS).count().where("count > 1").count() == 0
    impressions = mart[0].agg(F.sum("tru_imp")).first()[0]
    assert sum(v[0] for v in whole.values()) == impressions


def test_requests_without_stored_totals(mart):
    with pytest.raises(ValueError, match="flight_id"):
        summary.slice_summary(mart[1], flight_id=[1])
