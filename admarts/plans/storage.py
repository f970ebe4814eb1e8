"""Jobs that maintain the stored marts.

* :func:`build_traffic_mart` appends the traffic mart to ``aggregated_report``
  (an append: rerunning it duplicates rows).
* :func:`refresh_traffic_mart` recomputes only the months touched by rows
  loaded since a given time and replaces exactly those month partitions; a
  second run with the same ``since`` rewrites identical rows, so it is
  harmless. The month list is small (bounded by the calendar), so it is turned
  into date-range predicates that reach the Parquet scans.
* :func:`restate_revenue_mart` rewrites the revenue mart from the first month
  that changed since the table was last built: by its ledger totals, or because
  a ledger cutoff moved. Totals and cutoffs are kept beside the table, one
  snapshot for each build.

The ``(spark, source_dir)`` jobs write into a new location below the shared
folder (``spark.checkpoint.dir``) and return what the table then holds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from admarts.functions import month_of
from admarts.operators import forecast as fc
from admarts.operators import revenue as rv
from admarts.operators import traffic as tr
from admarts.plans.revenue import mart_rows_of, stored_cells
from admarts.session import fresh_location
from admarts.sources import Sources, load_sources
from admarts.sources import marts

# Default start of the refresh window: rows loaded on or after it reopen months.
REFRESH_SINCE = "2024-12-01 00:00:00"


def traffic_mart_of(src: Sources) -> DataFrame:
    return tr.traffic_mart(src.requests, src.impressions, src.devices, src.formats, src.audience)


def build_traffic_mart(spark: SparkSession, source_dir: str, path: str) -> None:
    """Append the traffic mart over all source rows to the table at ``path``."""
    marts.append_traffic_mart(traffic_mart_of(load_sources(spark, source_dir)), path)


def touched_months(src: Sources, since: str) -> list[dt.date]:
    """Months holding a request or delivery row loaded at or after ``since``
    (UTC). The result has at most one entry per calendar month."""
    # read as UTC whatever the session time zone is
    since_ts = F.lit(f"{since}Z").cast("timestamp")
    late = (
        src.requests.where(F.col("loaded_at") >= since_ts).select(month_of("date").alias("m"))
        .unionByName(src.impressions.where(F.col("loaded_at") >= since_ts).select(month_of("date").alias("m")))
        .distinct()
    )
    return sorted(r.m for r in late.collect() if r.m is not None)


def in_months(date_col: str, months: list[dt.date]) -> Column:
    """``date_col`` lies in one of ``months``, as range predicates that can
    be pushed into a Parquet scan."""
    if not months:
        return F.lit(False)
    preds = []
    for m in months:
        start = F.lit(m)
        preds.append((F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1)))
    return reduce(lambda a, b: a | b, preds)


def traffic_mart_for_months(src: Sources, months: list[dt.date]) -> DataFrame:
    """Traffic mart rows of ``months`` only. Mart rows of a day depend only on
    that day's source rows and audience, so the sources are restricted first."""
    restricted = src.replaced(
        requests=src.requests.where(in_months("date", months)),
        impressions=src.impressions.where(in_months("date", months)),
        audience=src.audience.where(in_months("server_received_date", months)),
    )
    return traffic_mart_of(restricted)


def refresh_traffic_mart(spark: SparkSession, source_dir: str, path: str, since: str = REFRESH_SINCE) -> list[dt.date]:
    """Replace the touched month partitions of the table at ``path``; other
    partitions keep their files. Returns the months rewritten."""
    src = load_sources(spark, source_dir)
    months = touched_months(src, since)
    if months:
        marts.replace_traffic_months(traffic_mart_for_months(src, months), path)
    return months


def traffic_mart_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the traffic mart once into an empty location and read the whole
    table back with its declared schema, as the dashboard does."""
    path = fresh_location(spark, "aggregated_report")
    build_traffic_mart(spark, source_dir, path)
    return marts.read_traffic_mart(spark, path)


def traffic_mart_refresh(spark: SparkSession, source_dir: str, since: str = REFRESH_SINCE) -> DataFrame:
    """Build the table, refresh the months touched since ``since`` and return
    the rows the table now holds for those months."""
    path = fresh_location(spark, "aggregated_report")
    build_traffic_mart(spark, source_dir, path)
    months = refresh_traffic_mart(spark, source_dir, path, since)
    return marts.read_traffic_mart(spark, path).where(in_months("date1", months))


def revenue_mart_of(src: Sources, totals: DataFrame | None = None) -> DataFrame:
    return fc.revenue_mart_columns(mart_rows_of(src, totals))


# What the table's builds used: totals per campaign, format and service month, and one row of cutoffs.
LEDGER_TOTALS = ("id_im string, number1 string, month date, gross_revenue decimal(28,2), gross_rk decimal(28,2), "
                 "selleru decimal(28,2), lines long, build int")
LEDGER_CUTOFFS = "paid_cutoff date, forecast_cutoff date, build int"


def ledger_path(path: str, what: str) -> str:
    return f"{path.rstrip('/')}_{what}"


def store_ledger(payments: DataFrame, path: str, build: int) -> None:
    """Keep what build number ``build`` of the table at ``path`` takes from the ledger; the cutoffs last, as they name the build."""
    for what, rows in (("totals", rv.payment_rollup(payments)), ("cutoffs", fc.ledger_cutoffs(payments))):
        rows.withColumn("build", F.lit(build)).write.mode("append").parquet(ledger_path(path, what))


def build_revenue_mart(spark: SparkSession, source_dir: str, path: str, booked_before: dt.date | None = None,
                       totals: DataFrame | None = None) -> None:
    """Write the revenue mart once; with ``booked_before`` from the ledger lines booked before that day.
    ``totals`` are the stored daily totals of the delivery, if there are any."""
    src = load_sources(spark, source_dir)
    if booked_before is not None:
        src = src.replaced(payments=src.payments.where(F.col("end_date") < F.lit(booked_before)))
    marts.append_revenue_mart(revenue_mart_of(src, totals), path)
    store_ledger(src.payments, path, 0)


def first_changed_month(totals: DataFrame, before: DataFrame) -> dt.date | None:
    """The earliest service month with a campaign and format whose totals were
    added, changed or withdrawn since ``before``."""
    rows = totals.select(*before.columns)
    changed = rows.exceptAll(before).unionByName(before.exceptAll(rows))
    return changed.agg(F.min("month")).first()[0]


def first_month_after_moved_cutoff(now: Row, before: Row) -> dt.date | None:
    """The month of the first day that lies after only one of a cutoff's two dates."""
    moved = [min(filter(None, (new, old))) for new, old in zip(now, before) if new != old]
    return (min(moved) + dt.timedelta(days=1)).replace(day=1) if moved else None


def restate_revenue_mart(spark: SparkSession, source_dir: str, path: str,
                         from_month: str | dt.date | None = None, totals: DataFrame | None = None) -> str | None:
    """Rewrite the revenue mart partitions from ``from_month`` onward; by
    default from the first month that ledger changes touch. The cutoffs and
    last rates move when payments arrive, so every later month is rewritten
    too. Returns the first month rewritten, or None if nothing changed.
    ``totals`` are the stored daily totals of the delivery, if there are any."""
    src = load_sources(spark, source_dir)
    builds = spark.read.schema(LEDGER_CUTOFFS).parquet(ledger_path(path, "cutoffs"))
    *before, build = builds.orderBy(F.desc("build")).first()
    if from_month is None:
        kept = spark.read.schema(LEDGER_TOTALS).parquet(ledger_path(path, "totals")).where(F.col("build") == build).drop("build")
        months = (first_changed_month(rv.payment_rollup(src.payments), kept),
                  first_month_after_moved_cutoff(fc.ledger_cutoffs(src.payments).first(), before))
        from_month = min(filter(None, months), default=None)
        if from_month is None:
            return None
    start = str(from_month)
    marts.replace_revenue_months(revenue_mart_of(src, totals), path, start)
    store_ledger(src.payments, path, build + 1)
    return start


def revenue_mart_restate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the revenue mart as it was before the latest booking month, restate
    it with the whole ledger and return the whole table. Both use the same daily totals."""
    path, src = fresh_location(spark, "com"), load_sources(spark, source_dir)
    totals = stored_cells(src)
    latest = src.payments.agg(F.trunc(F.max("end_date"), "month")).first()[0]
    build_revenue_mart(spark, source_dir, path, latest, totals)
    restate_revenue_mart(spark, source_dir, path, None, totals)
    return marts.read_revenue_mart(spark, path)
