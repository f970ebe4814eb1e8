"""The physical plans stay on the JVM, broadcast the lookups, never pair all
rows, and push date filters into the scans."""

import contextlib
import io
import re

import pytest

from admarts.plans import dashboard, revenue, storage, traffic
from admarts.sources import load_sources
from tests.conftest import data_dir

JOBS = [
    traffic.traffic_mart, revenue.revenue_mart, dashboard.kpi_ctr, dashboard.kpi_cpm,
    dashboard.kpi_frequency, dashboard.kpi_daily_dashboard, dashboard.top_apps_by_revenue,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_no_pairs_no_global_window(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("PythonUDF", "EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    # every window has a partition key
    assert "windowspecdefinition(specifiedwindowframe" not in text
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert not spec.strip().startswith(("specifiedwindowframe", "date ASC")), spec


def test_lookups_are_broadcast(spark):
    text = plan_text(traffic.traffic_mart(spark, data_dir("sf0.001")))
    joins = re.findall(r"\) (BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", text)
    # device lookups on both sides, the audience share and the placement lookup
    assert joins.count("BroadcastHashJoin") >= 4
    # the one shuffle join is requests meeting delivery
    assert joins.count("SortMergeJoin") <= 1


def test_columns_pruned_at_the_scan(spark):
    text = plan_text(dashboard.kpi_ctr(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    imp = [s for s in schemas if "impressions:bigint" in s and "clicks" in s]
    assert imp and all("campaign" not in s and "viewable_impressions" not in s for s in imp)


def test_refresh_pushes_month_ranges_into_the_scans(spark):
    src = load_sources(spark, data_dir("sf0.001"))
    import datetime as dt

    mart = storage.traffic_mart_for_months(src, [dt.date(2024, 12, 1), dt.date(2025, 1, 1)])
    text = plan_text(mart)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    dated = [p for p in pushed if "GreaterThanOrEqual(date" in p or "GreaterThanOrEqual(server_received_date" in p]
    assert len(dated) >= 3, pushed
