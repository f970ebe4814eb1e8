import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from admarts.plans import storage as jobs
from admarts.sources import marts, read_table
from admarts.sources.tables import SchemaMismatch
from tests.conftest import TABLES, data_dir
from tests.oracle import spark_rows


def _files(path):
    """Every data file below ``path`` with its size and modification time."""
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                st = os.stat(full)
                out[os.path.relpath(full, path)] = (st.st_size, st.st_mtime_ns)
    return out


def test_refresh_touches_only_its_months_and_is_idempotent(spark, scratch):
    d = data_dir("sf0.01")
    path = os.path.join(scratch, "aggregated_report")
    jobs.build_traffic_mart(spark, d, path)
    before = _files(path)
    months = jobs.refresh_traffic_mart(spark, d, path)
    assert months, "the sample has late-loaded rows"
    touched = {f"{marts.TRAFFIC_PARTITION}={m.isoformat()}" for m in months}
    after_first = _files(path)
    kept = {k: v for k, v in before.items() if k.split(os.sep)[0] not in touched}
    assert kept and all(after_first.get(k) == v for k, v in kept.items())
    first = sorted(spark_rows(marts.read_traffic_mart(spark, path)), key=str)
    jobs.refresh_traffic_mart(spark, d, path)
    second = sorted(spark_rows(marts.read_traffic_mart(spark, path)), key=str)
    assert first == second
    # the refreshed table holds exactly one copy of the mart
    full = sorted(spark_rows(jobs.traffic_mart_of(jobs.load_sources(spark, d))), key=str)
    assert second == full


def folder_with(spark, scratch, name, **changed):
    """A source folder in which some tables are exchanged for the given rows."""
    folder = os.path.join(scratch, name)
    os.mkdir(folder)
    for table in TABLES:
        if table in changed:
            changed[table].write.parquet(os.path.join(folder, f"{table}.parquet"))
        else:
            os.symlink(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return folder


def test_restate_follows_late_payments(spark, scratch):
    """Two late months and a correction of an older one arrive after the first build."""
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "payment.parquet"))
    early = ledger.where("period1 < '2024-09-01'")
    fix = early.where("period1 >= '2024-03-01' AND period1 < '2024-04-01' AND amount > 0").limit(1)
    before = folder_with(spark, scratch, "before", payment=early)
    after = folder_with(spark, scratch, "after", payment=ledger.unionByName(fix))
    path = os.path.join(scratch, "com")
    jobs.build_revenue_mart(spark, before, path)
    assert jobs.restate_revenue_mart(spark, before, path) is None
    assert jobs.restate_revenue_mart(spark, after, path) == "2024-03-01"
    assert jobs.restate_revenue_mart(spark, after, path) is None
    whole = os.path.join(scratch, "whole")
    jobs.build_revenue_mart(spark, after, whole)
    columns = ["id", "date", "model2", "gross", "gross_ff", "revenue_ff", "cpm"]
    rows = [sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_rows(marts.read_revenue_mart(spark, p).select(columns))), key=str)
            for p in (path, whole)]
    assert rows[0] == rows[1]


def assert_same_mart(spark, path, folder, scratch):
    """The table at ``path`` holds what a new build from ``folder`` gives."""
    whole = os.path.join(scratch, "whole")
    jobs.build_revenue_mart(spark, folder, whole)
    columns = ["id", "date", "model2", "gross", "gross_ff", "revenue_ff", "cpm", "q"]
    rows = [sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_rows(marts.read_revenue_mart(spark, p).select(columns))), key=str)
            for p in (path, whole)]
    assert rows[0] == rows[1]


def test_restate_follows_moved_booking_dates(spark, scratch):
    """The amounts stay, but an old month's lines turn out to be booked last, so the forecast starts earlier."""
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "payment.parquet"))
    late = ledger.withColumn("end_date", F.when(F.col("month_end") == "2024-06-30", F.lit("2025-02-01").cast("date")).otherwise(F.col("end_date")))
    before, after = folder_with(spark, scratch, "before"), folder_with(spark, scratch, "after", payment=late)
    path = os.path.join(scratch, "com")
    jobs.build_revenue_mart(spark, before, path)
    assert jobs.restate_revenue_mart(spark, after, path) == "2024-07-01"
    assert jobs.restate_revenue_mart(spark, after, path) is None
    assert_same_mart(spark, path, after, scratch)


def test_restate_starts_from_an_empty_ledger(spark, scratch):
    """All lines are booked in one month, so the build before it has none."""
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "payment.parquet"))
    folder = folder_with(spark, scratch, "once", payment=ledger.withColumn("end_date", F.lit("2024-11-25").cast("date")))
    path = os.path.join(scratch, "com")
    jobs.build_revenue_mart(spark, folder, path, dt.date(2024, 11, 1))
    assert marts.read_revenue_mart(spark, path).where("gross IS NOT NULL").count() == 0
    assert jobs.restate_revenue_mart(spark, folder, path) == "2024-01-01"
    assert_same_mart(spark, path, folder, scratch)


def test_a_bad_file_is_refused_wherever_it_stands(spark, scratch):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "requests_report.parquet"))
    for name in ("a", "m", "z"):
        folder = os.path.join(scratch, name)
        table = os.path.join(folder, "requests_report.parquet")
        rows.repartition(3).write.parquet(table)
        assert read_table(spark, folder, "requests_report").count() == rows.count()
        rows.drop("requests").coalesce(1).write.parquet(os.path.join(folder, "more"))
        bad = next(f for f in os.listdir(os.path.join(folder, "more")) if f.endswith(".parquet"))
        os.link(os.path.join(folder, "more", bad), os.path.join(table, f"{name}.parquet"))
        with pytest.raises(SchemaMismatch, match="missing column requests"):
            read_table(spark, folder, "requests_report")


def test_restate_job_rewrites_months(spark, monkeypatch):
    """The latest bookings turn forecasts into actuals, so the job has months to rewrite."""
    restate, months = jobs.restate_revenue_mart, []
    monkeypatch.setattr(jobs, "restate_revenue_mart", lambda *args: months.append(restate(*args)))
    columns = ["id", "date", "model2", "gross", "gross_ff", "revenue_ff", "cpm"]
    out, whole = jobs.revenue_mart_restate(spark, data_dir("sf0.001")), jobs.revenue_mart_of(jobs.load_sources(spark, data_dir("sf0.001")))
    rows = [sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_rows(df.select(columns))), key=str) for df in (out, whole)]
    assert months[0] is not None and rows[0] == rows[1]


def test_restate_job_sums_the_delivery_once(spark, monkeypatch):
    """The daily totals don't depend on the ledger, so both builds share them."""
    from admarts.plans import revenue

    count, calls = revenue.delivery_cells, []
    monkeypatch.setattr(revenue, "delivery_cells", lambda src: calls.append(1) or count(src))
    jobs.revenue_mart_restate(spark, data_dir("sf0.001"))
    assert len(calls) == 1


def test_refresh_brings_in_late_rows(spark, scratch):
    """Rows loaded in December are missing from the first build."""
    early = {t: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")).where("loaded_at < '2024-12-01'") for t in ("requests_report", "impressions_report")}
    path = os.path.join(scratch, "aggregated_report")
    jobs.build_traffic_mart(spark, folder_with(spark, scratch, "early", **early), path)
    d = data_dir("sf0.001")
    want = sorted(spark_rows(jobs.traffic_mart_of(jobs.load_sources(spark, d))), key=str)
    assert sorted(spark_rows(marts.read_traffic_mart(spark, path)), key=str) != want
    jobs.refresh_traffic_mart(spark, d, path)
    assert sorted(spark_rows(marts.read_traffic_mart(spark, path)), key=str) == want


def test_date_range_reads_only_its_months(spark, scratch):
    import contextlib
    import io

    d = data_dir("sf0.001")
    path = os.path.join(scratch, "aggregated_report")
    jobs.build_traffic_mart(spark, d, path)
    ranged = marts.read_traffic_mart(spark, path, date_from="2024-12-10", date_to="2025-01-05")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ranged.explain()
    assert "PartitionFilters: [isnotnull(month" in out.getvalue()
    import datetime as dt

    whole = marts.read_traffic_mart(spark, path)
    want = sorted((r for r in spark_rows(whole) if dt.date(2024, 12, 10) <= r[0] <= dt.date(2025, 1, 5)), key=str)
    assert sorted(spark_rows(ranged), key=str) == want and want
