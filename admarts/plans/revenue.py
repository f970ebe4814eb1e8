"""Revenue-side jobs: allocation of payments, forecasts, the revenue mart and
the ledger checks built on them. Each job takes ``(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import is_paid, month_of, safe_div
from admarts.operators import cells
from admarts.operators import forecast as fc
from admarts.operators import revenue as rv
from admarts.operators import self_promo
from admarts.operators.dimensions import conform_formats
from admarts.session import fresh_location
from admarts.sources import Sources, load_sources, read_table


def actual_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery rows with allocated actuals (no device lookup)."""
    src = load_sources(spark, source_dir)
    return rv.revenue_actuals(src.impressions, src.measures, src.formats, src.payments)


def mart_rows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Delivery rows after the device lookup with every mart column."""
    return mart_rows_of(load_sources(spark, source_dir), **options)


def mart_rows_of(src: Sources, totals: DataFrame | None = None, **options) -> DataFrame:
    """The mart's rows from given tables. The daily totals behind all prices are
    stored first, so the delivery is scanned twice in all. ``totals`` are those
    totals if they are stored already; they don't depend on the ledger."""
    totals = stored_cells(src) if totals is None else totals
    return cells.revenue_rows(totals, src.impressions, src.measures, src.devices, src.formats, src.payments, **options)


def with_units(rows: DataFrame) -> DataFrame:
    """Expose the billable units (stored as ``impressions``) as ``units``."""
    return rows.withColumn("units", F.col("impressions"))


ACTUAL_COLUMNS = [
    "id", "date", "flight_id", "pad_id", "block_id", "measure", "units",
    "count_imp", "comm", "gross_revenue", "gross_rk", "selleru", "revenue", "developers", "gross",
    "to_seller", "paying_impressions",
]

FORECAST_COLUMNS = [
    "id", "date", "flight_id", "format", "model2", "app_name", "income_source",
    "units", "cpm", "pct_seller_last", "coef_paying_impressions_last",
    "gross_f", "to_seller_f", "revenue_f", "developers_f", "gross_ff", "to_seller_ff", "revenue_ff",
    "developers_ff",
]


def revenue_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment spread over its delivery rows in proportion to units."""
    return with_units(actual_rows(spark, source_dir)).select(*ACTUAL_COLUMNS)


def revenue_forecast_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts after the ledger cutoff, blended with actuals, per row."""
    return with_units(mart_rows(spark, source_dir)).select(*FORECAST_COLUMNS)


def revenue_forecast_rows_balanced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast rows with two corrections: the agency share is taken per
    billing measure (so mixed measures cannot push it above 1) and the
    agency cut is forecast only for paid sources, so every forecast
    turnover splits exactly into net revenue, developer share and agency
    cut."""
    rows = mart_rows(spark, source_dir, seller_share_by_measure=True, gate_seller_forecast=True)
    return with_units(rows).select(*FORECAST_COLUMNS)


def revenue_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 56-column revenue mart (``com``)."""
    return fc.revenue_mart_columns(mart_rows(spark, source_dir))


def ledger_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.ledger_cutoffs(read_table(spark, source_dir, "payment"))


def payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rv.payment_rollup(read_table(spark, source_dir, "payment"))


def campaign_month_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billable units per campaign, billing format and month: the divisor
    that spreads payments."""
    src = load_sources(spark, source_dir)
    units = conform_formats(rv.billable_units(src.impressions, src.measures), src.formats)
    return rv.campaign_units(units).select(
        "flight_id", "adv_format_com", F.col("datem").alias("month"),
        F.col("count_imp").alias("units"), "rows",
    )


def monthly_unit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    rates = fc.monthly_rates(fc.rate_cells(rows))
    return rates.select(
        "adv_format_com", F.col("datem").alias("month"), "measure", "impressions_by_format", "s", "q",
        "sel", "av", "pct_seller", "coef_paying_impressions",
    )


def last_known_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    cells = fc.rate_cells(rows)
    return fc.last_known_rates(cells, fc.monthly_rates(cells))


def allocation_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated turnover against the ledger total per paid campaign-month."""
    rows = actual_rows(spark, source_dir).where(F.col("ledger_matched"))
    per = rows.groupBy("flight_id", "adv_format_com", F.col("datem").alias("month")).agg(
        F.first("gross_rk", ignorenulls=True).alias("gross_rk"),
        F.sum("gross").alias("allocated"),
    )
    diff = F.col("allocated") - F.col("gross_rk")
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("gross_rk"))
    return per.withColumn("diff", diff).withColumn(
        "balanced", F.coalesce(F.abs("diff") <= tol, F.lit(False))
    )


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger totals that meet no delivery row, with the reason."""
    src = load_sources(spark, source_dir)
    rollup = rv.payment_rollup(src.payments)
    reached = conform_formats(src.impressions, src.formats).select(
        F.col("flight_id").cast("string").alias("id_im"),
        F.col("adv_format_com").alias("number1"),
        month_of("date").alias("month"),
    ).distinct()
    known = src.impressions.select(F.col("flight_id").cast("string").alias("id_im")).distinct()
    orphans = rollup.join(reached, ["id_im", "number1", "month"], "left_anti")
    flagged = orphans.join(known.withColumn("_known", F.lit(True)), "id_im", "left")
    return flagged.select(
        "id_im", "number1", "month", "gross_revenue", "gross_rk",
        F.when(F.col("_known"), F.lit("no_delivery_for_key")).otherwise(F.lit("unknown_campaign")).alias("reason"),
    )


def unpaid_closed_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery in months the ledger covers that received no payment."""
    src = load_sources(spark, source_dir)
    rows = rv.revenue_actuals(src.impressions, src.measures, src.formats, src.payments)
    closed = rows.where((F.col("date") <= rv.paid_cutoff(src.payments)) & F.col("gross").isNull())
    return closed.groupBy("flight_id", "adv_format_com", F.col("datem").alias("month")).agg(
        F.sum("impressions").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(is_paid("income_source")).alias("paid_source"),
    )


def measure_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = actual_rows(spark, source_dir).where(F.col("adv_format_com").isNotNull())
    per_view = F.col("measure") == schemas.VIEW_MEASURE
    out = rows.groupBy("adv_format_com", F.col("datem").alias("month")).agg(
        F.coalesce(F.sum(F.when(per_view, F.col("impressions"))), F.lit(0)).cast("long").alias("view_units"),
        F.coalesce(F.sum(F.when(~per_view | F.col("measure").isNull(), F.col("impressions"))), F.lit(0))
        .cast("long").alias("impression_units"),
    )
    return out.withColumn("mixed", (F.col("view_units") > 0) & (F.col("impression_units") > 0))


def revenue_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per month before and after the measure and device lookups."""
    src = load_sources(spark, source_dir)
    inputs = src.impressions.groupBy(month_of("date").alias("month")).agg(F.count(F.lit(1)).alias("input_rows"))
    actual = rv.revenue_actuals(src.impressions, src.measures, src.formats, src.payments)
    actual_n = actual.groupBy(F.col("datem").alias("month")).agg(F.count(F.lit(1)).alias("actual_rows"))
    mart_n = fc.with_devices(actual.select("datem", "eid2", "app_id", "adv_format1", "block_inventar", "bp_format"),
                             src.devices).groupBy(F.col("datem").alias("month")).agg(
        F.count(F.lit(1)).alias("mart_rows"))
    return inputs.join(actual_n, "month", "left").join(mart_n, "month", "left").select(
        "month", "input_rows",
        F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"),
        F.coalesce("mart_rows", F.lit(0)).cast("long").alias("mart_rows"),
    )


# New lines are those booked from this day on.
BOOKED_SINCE = "2024-10-29"


def delivery_cells(src: Sources) -> DataFrame:
    return cells.delivery_cells(src.impressions, src.measures, src.devices, src.formats)


def stored_cells(src: Sources) -> DataFrame:
    """The daily totals, written to the shared folder and read back."""
    totals = delivery_cells(src)
    path = fresh_location(totals.sparkSession, "delivery_cells")
    totals.write.parquet(path)
    return totals.sparkSession.read.schema(totals.schema).parquet(path)


def ledger_restatement_impact(spark: SparkSession, source_dir: str, since: str = BOOKED_SINCE) -> DataFrame:
    """Months that newly booked ledger lines reopen, and their money before and after."""
    src = load_sources(spark, source_dir)
    return cells.restatement_impact(delivery_cells(src), src.payments, since)


def turnover_bridge_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each format's turnover changed from one month to the next: volume, mix or price."""
    src = load_sources(spark, source_dir)
    return cells.turnover_bridge(cells.with_money(delivery_cells(src), cells.one_ledger(src.payments)))


def self_promo_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """What self-promotion would have cost, at the prices known on each delivery day."""
    src = load_sources(spark, source_dir)
    return self_promo.self_promo_charges(stored_cells(src), src.payments)


# The cutoffs as a SQL statement.
LEDGER_CUTOFFS_SQL = """
SELECT (SELECT max(month_end) FROM payment) AS paid_cutoff,
       (SELECT month_end FROM payment ORDER BY end_date DESC NULLS LAST, month_end DESC LIMIT 1) AS forecast_cutoff
"""
