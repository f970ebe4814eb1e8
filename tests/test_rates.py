"""Refreshed unit prices equal a full build, and untouched months keep their files."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from admarts.plans import rates as jobs
from admarts.plans.revenue import monthly_unit_rates
from admarts.sources import load_sources
from tests.conftest import data_dir
from tests.test_storage import _files


def by_key(rows):
    return {tuple(r)[:3]: tuple(r)[3:10] for r in rows}


def alike(got, want):
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(got[key], values)), (key, got[key], values)


@pytest.mark.parametrize("scale,since", [("sf0.01", jobs.NEW_SINCE), ("odd", "2024-08-21"), ("sf0.001", "2024-01-01")])
def test_refresh_equals_a_full_build(spark, scale, since):
    out = jobs.unit_rates_refresh(spark, data_dir(scale), since)
    rows = out.collect()
    alike(by_key(rows), by_key(monthly_unit_rates(spark, data_dir(scale)).select(out.columns[:-1]).collect()))
    src = load_sources(spark, data_dir(scale))
    delivered = src.impressions.where(F.col("loaded_at") >= since).select(F.trunc("date", "month")).distinct().collect()
    booked = src.payments.where(F.col("end_date") >= since).select(F.trunc("period1", "month")).distinct().collect()
    old, full = (p.agg(F.max("month_end")).first()[0] for p in (src.payments.where(F.col("end_date") < since), src.payments))
    new = {r[0] for r in (*delivered, *booked)}
    for r in rows:
        days = [r.month + dt.timedelta(days=k) for k in range(31)]
        days = [d for d in days if d.month == r.month.month]
        assert r.reopened == (r.month in new or any((old is not None and d > old) != (full is not None and d > full) for d in days)), r


def test_other_months_keep_their_files(spark, scratch):
    src, path = load_sources(spark, data_dir("sf0.001")), os.path.join(scratch, "rates")
    jobs.build_unit_sums(src, path)
    before = _files(path)
    months = jobs.refresh_unit_sums(src, path, "2024-12-20")
    after = _files(path)
    untouched = {f for f in before if f.split(os.sep)[0] not in {f"datem={m}" for m in months}}
    assert months and untouched and all(after.get(f) == before[f] for f in untouched)
    assert jobs.refresh_unit_sums(src, path, "2030-01-01") == [] and _files(path) == after
