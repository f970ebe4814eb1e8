"""Monthly unit prices kept up to date.

The table at ``path`` holds, by month, the sums behind the prices: units,
turnover, paid units and agency cut. New delivery rows and ledger lines reopen
some months; a refresh recomputes the sums of just those, reading only their
delivery, and leaves the files of all other months alone. Prices are derived
from the sums when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.functions import month_of
from admarts.operators import cells
from admarts.operators import forecast as fc
from admarts.plans.storage import in_months
from admarts.session import fresh_location
from admarts.sources import Sources, load_sources, marts

# Delivery rows loaded, and ledger lines booked, on or after this day are new.
NEW_SINCE = "2024-11-20"
SUMS = ("format string, adv_format_com string, measure string, units long, gross double, paying long, to_seller double, "
        "last_date date, datem date")


def month_sums(src: Sources) -> DataFrame:
    delivery = cells.delivery_cells(src.impressions, src.measures, src.devices, src.formats)
    return cells.month_sums(cells.paid_cells(delivery, cells.one_ledger(src.payments))).drop("ledger")


def new_rows(src: Sources, since: str) -> tuple:
    """Conditions for new delivery rows and for new ledger lines; both are never NULL."""
    loaded, booked = F.col("loaded_at") >= F.lit(f"{since} 00:00:00Z").cast("timestamp"), F.col("end_date") >= F.lit(since).cast("date")
    return F.coalesce(loaded, F.lit(True)), F.coalesce(booked, F.lit(True))


def build_unit_sums(src: Sources, path: str) -> None:
    """Write the sums over all rows of ``src`` to the table at ``path``."""
    marts.replace_months(month_sums(src), path, "datem")


def read_unit_rates(spark: SparkSession, path: str) -> DataFrame:
    """Unit prices per billing format, month and measure from the stored sums."""
    return fc.monthly_rates(spark.read.schema(SUMS).parquet(path)).select(
        "adv_format_com", F.col("datem").alias("month"), "measure", "impressions_by_format", "s", "q", "sel", "av", "pct_seller",
        "coef_paying_impressions")


def reopened_months(src: Sources, since: str) -> list[dt.date]:
    """Months with a new row, and those with a day that only one of the old and the full ledger leaves unpaid.

    At most one value for each calendar month reaches this process.
    """
    loaded, booked = new_rows(src, since)
    old, full = (p.agg(F.max("month_end")).first()[0] for p in (src.payments.where(~booked), src.payments))
    months = src.impressions.select(month_of("date").alias("month"), loaded.alias("new")).unionByName(
        src.payments.where(booked).select(month_of("period1").alias("month"), F.lit(True).alias("new"))).groupBy("month").agg(F.bool_or("new").alias("new"))
    moved = F.lit(False)
    if old != full:
        moved = F.last_day("month") > F.lit(old or full)
        if old and full:
            moved &= F.col("month") <= F.lit(full)
    return sorted(r.month for r in months.where(F.col("new") | moved).collect() if r.month)


def refresh_unit_sums(src: Sources, path: str, since: str = NEW_SINCE) -> list[dt.date]:
    """Recompute the months that rows since ``since`` reopen; returns them."""
    months = reopened_months(src, since)
    if months:
        build_unit_sums(src.replaced(impressions=src.impressions.where(in_months("date", months))), path)
    return months


def unit_rates_refresh(spark: SparkSession, source_dir: str, since: str = NEW_SINCE) -> DataFrame:
    """Store the prices as known before ``since``, refresh them with all newer
    rows and return the whole table, reopened months marked."""
    src, path = load_sources(spark, source_dir), fresh_location(spark, "unit_rates")
    loaded, booked = new_rows(src, since)
    build_unit_sums(src.replaced(impressions=src.impressions.where(~loaded), payments=src.payments.where(~booked)), path)
    months = refresh_unit_sums(src, path, since)
    return read_unit_rates(spark, path).withColumn("reopened", F.col("month").isin(months) if months else F.lit(False))
