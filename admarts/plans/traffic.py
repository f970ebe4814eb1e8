"""Traffic-side jobs over a folder of source tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.functions import month_of, safe_div, sum_or_zero
from admarts.operators import anomalies, inventory
from admarts.operators import traffic as ops
from admarts.session import fresh_location
from admarts.sources import load_sources, marts, read_table


def stored_traffic_mart(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Append the traffic mart to the table at ``path``, by default a new one
    in the shared folder, and return the table's rows."""
    path = path or fresh_location(spark, "aggregated_report")
    marts.append_traffic_mart(traffic_mart(spark, source_dir), path)
    return marts.read_traffic_mart(spark, path)


def traffic_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 14-column traffic mart over all current source rows."""
    src = load_sources(spark, source_dir)
    return ops.traffic_mart(src.requests, src.impressions, src.devices, src.formats, src.audience)


def traffic_mart_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traffic mart with the requests split off to Model X02 summed into
    genuine Model X02 cells of the same day, so a delivery row is matched
    once instead of once per request row."""
    src = load_sources(spark, source_dir)
    return ops.traffic_mart(src.requests, src.impressions, src.devices, src.formats, src.audience,
                            merge_split_rows=True)


def traffic_mart_with_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return ops.traffic_mart(src.requests, src.impressions, src.devices, src.formats, src.audience,
                            keep_sides=True)


def daily_requests_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per day cell after device conformance, before any split."""
    req = read_table(spark, source_dir, "requests_report")
    dev = read_table(spark, source_dir, "model_mapping")
    return ops.daily_requests(req, dev)


def daily_delivery_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    imp = read_table(spark, source_dir, "impressions_report")
    dev = read_table(spark, source_dir, "model_mapping")
    return ops.daily_delivery(imp, dev)


def audience_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.audience_share(read_table(spark, source_dir, "xau_b2b2c"))


def requests_split_by_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return ops.split_requests(src.requests, src.devices, src.audience)


def traffic_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: rows matched on both sides and rows found on one side only."""
    mart = traffic_mart_with_sides(spark, source_dir)
    both = F.col("_from_requests") & F.col("_from_delivery")
    req_only = F.col("_from_requests") & ~F.col("_from_delivery")
    dlv_only = ~F.col("_from_requests") & F.col("_from_delivery")
    return mart.groupBy("date1").agg(
        F.count(F.when(both, 1)).alias("matched_rows"),
        F.count(F.when(req_only, 1)).alias("request_only_rows"),
        F.count(F.when(dlv_only, 1)).alias("delivery_only_rows"),
        sum_or_zero(F.when(req_only, F.col("requests"))).alias("unmatched_requests"),
        sum_or_zero(F.when(dlv_only, F.col("im_imp"))).alias("unmatched_impressions"),
    )


def traffic_conservation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily raw totals next to the mart's totals.

    All three inputs are reduced to one row per day before they meet, so the
    joins are between small daily aggregates.
    """
    src = load_sources(spark, source_dir)
    raw_req = src.requests.groupBy("date").agg(sum_or_zero("requests").alias("raw_requests"))
    raw_imp = src.impressions.groupBy("date").agg(
        sum_or_zero("impressions").alias("raw_impressions"), sum_or_zero("clicks").alias("raw_clicks")
    )
    mart = ops.traffic_mart(src.requests, src.impressions, src.devices, src.formats, src.audience)
    mart_day = mart.groupBy(F.col("date1").alias("date")).agg(
        sum_or_zero("requests").alias("mart_requests"),
        sum_or_zero("im_imp").alias("mart_impressions"),
        sum_or_zero("clicks").alias("mart_clicks"),
    )
    joined = raw_req.join(raw_imp, "date", "full").join(mart_day, "date", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "date",
        *[F.coalesce(c, zero).alias(c) for c in (
            "raw_requests", "mart_requests", "raw_impressions", "mart_impressions", "raw_clicks", "mart_clicks")],
    )


def _traffic_totals(mart: DataFrame, *keys) -> DataFrame:
    return mart.groupBy(*keys).agg(
        sum_or_zero("requests").alias("requests"),
        sum_or_zero("im_imp").alias("impressions"),
        sum_or_zero("clicks").alias("clicks"),
    )


def channel_traffic_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = traffic_mart(spark, source_dir)
    return _traffic_totals(mart, month_of("date1").alias("month"), "b2c_type").withColumns({
        "fill_rate": safe_div("impressions", "requests"),
        "ctr": safe_div("clicks", "impressions"),
    })


def model_traffic_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = traffic_mart(spark, source_dir)
    return _traffic_totals(mart, month_of("date1").alias("month"), "eid22", "surface_group1").withColumns({
        "fill_rate": safe_div("impressions", "requests"),
        "ctr": safe_div("clicks", "impressions"),
    })


def format_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each format's share of the month's impressions and requests.

    Month totals come from a second aggregate over the small per-format
    result, not from a window over mart rows.
    """
    mart = traffic_mart(spark, source_dir)
    per_format = _traffic_totals(mart, month_of("date1").alias("month"), "format").drop("clicks")
    totals = per_format.groupBy("month").agg(
        F.sum("impressions").alias("_imp_total"), F.sum("requests").alias("_req_total")
    )
    return per_format.join(totals, "month").select(
        "month", "format", "impressions", "requests",
        safe_div("impressions", "_imp_total").alias("impression_share"),
        safe_div("requests", "_req_total").alias("request_share"),
    )


def placement_fill_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = traffic_mart(spark, source_dir)
    return (
        _traffic_totals(mart, "date1", "pad_id", "block_id")
        .drop("clicks")
        .withColumn("fill_rate", safe_div("impressions", "requests"))
    )


def fill_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a placement's fill rate leaves its recent normal band."""
    daily = placement_fill_rate_daily(spark, source_dir).where(
        F.col("pad_id").isNotNull() & F.col("block_id").isNotNull()
    ).withColumnRenamed("date1", "date")
    return anomalies.fill_rate_anomalies(daily, ["pad_id", "block_id"])


def unfilled_placements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placements with requests but no delivered impression in a month."""
    mart = traffic_mart(spark, source_dir).where(F.col("pad_id").isNotNull() & F.col("block_id").isNotNull())
    per = mart.groupBy(month_of("date1").alias("month"), "pad_id", "block_id").agg(
        F.max("format").alias("format"),
        sum_or_zero("requests").alias("requests"),
        sum_or_zero("im_imp").alias("_imp"),
    )
    return per.where((F.col("requests") > 0) & (F.col("_imp") == 0)).select(
        "month", "pad_id", "block_id", "format", "requests"
    )


def request_inventory_forecast(spark: SparkSession, source_dir: str,
                               holdout_from: dt.date = dt.date(2024, 11, 1)) -> DataFrame:
    """Daily requests per display format for the four weeks after the latest
    day, and for the four weeks from ``holdout_from`` on next to what came."""
    src = load_sources(spark, source_dir)
    daily = inventory.daily_inventory(src.requests, src.formats)
    latest = daily.agg(F.max("date")).first()[0]
    future = latest + dt.timedelta(days=1) if latest else holdout_from
    parts = []
    for span, start in (("holdout", holdout_from), ("future", future)):
        rows = inventory.forecast_inventory(daily, start)
        actual = F.col("requests") if span == "holdout" else F.lit(None).cast("long")
        parts.append(rows.select(F.lit(span).alias("span"), "date", "format", actual.alias("requests"), "predicted_requests"))
    return parts[0].unionByName(parts[1])
