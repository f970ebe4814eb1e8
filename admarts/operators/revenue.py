"""Revenue actuals: monthly campaign payments spread over daily delivery rows.

Every delivery row keeps its own row (repeats kept). The two per-group totals
the allocation needs, billable units per campaign, billing format and month
(``count_imp``) and the ledger totals per campaign, format and month, are
computed as aggregates (partial aggregation before the shuffle, so a campaign
holding a large share of all rows is combined map-side instead of landing in
one window task) and joined back by key. The aggregates are small, so adaptive
execution broadcasts them at run time; the ledger cutoff is an uncorrelated
scalar subquery evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import month_of, platform_share, safe_div
from admarts.operators.dimensions import conform_formats

CAMPAIGN_MONTH = ["flight_id", "adv_format_com", "datem"]


def billable_units(impressions: DataFrame, measures: DataFrame,
                   view_measure: str = schemas.VIEW_MEASURE) -> DataFrame:
    """Attach the campaign-month billing measure and the billable units.

    ``datem`` is the delivery month; ``tru_imp`` the raw impressions;
    ``impressions`` the billable units: completed views when the measure is
    exactly ``view_measure``, otherwise raw impressions. A repeated measure
    row repeats the delivery row; a missing one leaves ``measure`` NULL.
    """
    rows = impressions.withColumn("datem", month_of("date")).join(measure_lookup(measures), ["flight_id", "datem"], "left")
    return count_billable_units(rows, view_measure)


def measure_lookup(measures: DataFrame) -> DataFrame:
    return measures.select("flight_id", F.col("month_").alias("datem"), "measure")


def count_billable_units(rows: DataFrame, view_measure: str = schemas.VIEW_MEASURE) -> DataFrame:
    """``tru_imp`` and ``impressions`` of :func:`billable_units` for rows that have their measure."""
    return rows.withColumns({
        "tru_imp": F.col("impressions"),
        "impressions": F.when(F.col("measure") == view_measure, F.col("complete_views"))
        .otherwise(F.col("impressions")),
    })


def campaign_units(units: DataFrame) -> DataFrame:
    """Billable units per campaign, billing format and month (``count_imp``);
    rows without a billing format get none."""
    return (
        units.where(F.col("adv_format_com").isNotNull())
        .groupBy(*CAMPAIGN_MONTH)
        .agg(F.sum("impressions").alias("count_imp"), F.count(F.lit(1)).alias("rows"))
    )


def attach_campaign_units(units: DataFrame) -> DataFrame:
    totals = campaign_units(units).drop("rows")
    return units.join(totals, CAMPAIGN_MONTH, "left")


def payment_rollup(payments: DataFrame, *by: str) -> DataFrame:
    """Ledger totals per campaign id, billing format and service month (and the
    columns ``by``), with keys exactly as stored. ``selleru`` sums ``amount - gross_revenue`` over
    lines where both are present."""
    money = "decimal(28,2)"
    return payments.groupBy(*by, "id_im", "number1", month_of("period1").alias("month")).agg(
        F.sum("gross_revenue").cast(money).alias("gross_revenue"),
        F.sum("amount").cast(money).alias("gross_rk"),
        F.sum(F.col("amount") - F.col("gross_revenue")).cast(money).alias("selleru"),
        F.count(F.lit(1)).alias("lines"),
    )


def paid_cutoff(payments: DataFrame) -> Column:
    """Last day covered by payments for paid units: the greatest month_end."""
    return payments.select(F.max("month_end")).scalar()


def attach_ledger_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach :func:`payment_rollup` where ``id_im`` is the row's campaign id as
    text, ``number1`` its billing format and ``month`` its delivery month."""
    ledger = totals.select(
        F.col("id_im").alias("_fid"),
        F.col("number1").alias("adv_format_com"),
        F.col("month").alias("datem"),
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("gross_rk").cast("double").alias("gross_rk"),
        F.col("selleru").cast("double").alias("selleru"),
        F.lit(True).alias("ledger_matched"),
    )
    return rows.withColumn("_fid", F.col("flight_id").cast("string")).join(
        ledger, ["_fid", "adv_format_com", "datem"], "left"
    ).drop("_fid")


def allocate_payments(rows: DataFrame, cutoff: Column) -> DataFrame:
    """Spread each ledger total over its delivery rows pro rata to units.

    ``rows`` have their campaign's units and ledger totals. Money is divided as
    DOUBLE; a zero or NULL unit total gives NULL.
    """
    rows = rows.withColumn("ledger_matched", F.coalesce("ledger_matched", F.lit(False)))
    u = F.col("impressions")
    comm = F.col("comm")
    gross = safe_div("gross_rk", "count_imp") * u
    return rows.withColumn("comm", platform_share("adv_format1")).withColumns({
        "revenue": safe_div(F.col("gross_revenue") * comm, "count_imp") * u,
        "developers": safe_div(F.col("gross_revenue") * (F.lit(1.0) - comm), "count_imp") * u,
        "gross": gross,
        "to_seller": safe_div("selleru", "count_imp") * u,
        "paying_impressions": F.when(gross.isNotNull(), u)
        .when(F.col("date") > cutoff, u)
        .otherwise(F.lit(0).cast("long")),
    })


def revenue_actuals(impressions: DataFrame, measures: DataFrame, formats: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """All delivery rows with billable units, campaign totals and allocated
    actual money (``revenue``, ``developers``, ``gross``, ``to_seller``)."""
    units = conform_formats(billable_units(impressions, measures), formats)
    return allocate_payments(attach_ledger_totals(attach_campaign_units(units), payment_rollup(payments)), paid_cutoff(payments))
