"""Revenue money from daily totals instead of delivery rows.

All delivery rows of one campaign, billing format, day, measure and kind of
income source get the same unit prices, so their money is that price times
their units. :func:`delivery_cells` sums the delivery once to that grain, and
everything after it, for any number of ledgers at a time, works on the much
smaller table. The sums equal those over the rows of
:func:`admarts.operators.forecast.revenue_rows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts.functions import month_of, or_no_data, paid_flag, platform_share, safe_div
from admarts.operators import forecast as fc
from admarts.operators import revenue as rv
from admarts.operators.dimensions import conform_formats

CELL = ["flight_id", "adv_format_com", "datem", "measure", "format", "date", "paid_source"]


def delivery_cells(impressions: DataFrame, measures: DataFrame, devices: DataFrame, formats: DataFrame) -> DataFrame:
    """Units per cell: ``campaign_units`` over the delivery rows, the divisor
    of payments; ``units`` with rows repeated for device names filed twice;
    ``rows_without_units`` counts rows whose units are NULL."""
    copies = devices.groupBy("eid2").agg(F.count(F.lit(1)).alias("copies"))
    rows = conform_formats(rv.billable_units(impressions, measures), formats).join(copies, "eid2", "left")
    return rows.withColumns({"format": or_no_data("adv_format1"), "paid_source": paid_flag("income_source")}).groupBy(*CELL).agg(
        F.sum("impressions").alias("campaign_units"),
        F.sum(F.col("impressions") * F.coalesce("copies", F.lit(1))).alias("units"),
        F.count_if(F.col("impressions").isNull()).alias("rows_without_units"),
    )


def one_ledger(payments: DataFrame) -> DataFrame:
    """The lines marked as belonging to ledger 0."""
    return payments.withColumn("ledger", F.lit(0))


def two_ledgers(payments: DataFrame, since) -> DataFrame:
    """The lines of ledger 0, booked before ``since``, and of ledger 1, which has all."""
    old = F.coalesce(F.col("end_date") < F.lit(since).cast("date"), F.lit(False))
    return payments.withColumn("ledger", F.explode(F.when(old, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))))


def cutoffs(lines: DataFrame) -> DataFrame:
    """paid_cutoff and forecast_cutoff of each ledger that has lines."""
    return lines.groupBy("ledger").agg(*fc.cutoff_columns())


def campaign_totals(cells: DataFrame) -> DataFrame:
    """Billable units per campaign, billing format and month, as :func:`revenue.campaign_units` counts them."""
    return cells.where(F.col("adv_format_com").isNotNull()).groupBy(*rv.CAMPAIGN_MONTH).agg(F.sum("campaign_units").alias("count_imp"))


def paid_cells(cells: DataFrame, lines: DataFrame, ledgers: int = 1) -> DataFrame:
    """Every cell once for each ledger, with the cutoffs and the actual money of :func:`revenue.allocate_payments`."""
    totals = rv.payment_rollup(lines, "ledger").select(
        "ledger", F.col("id_im").alias("campaign"), F.col("number1").alias("adv_format_com"), F.col("month").alias("datem"),
        *(F.col(c).cast("double").alias(c) for c in ("gross_revenue", "gross_rk", "selleru")))
    every = F.explode(F.array(*[F.lit(k) for k in range(ledgers)])).alias("ledger")
    rows = cells.select("*", every).withColumns({"campaign": F.col("flight_id").cast("string"), "comm": platform_share("format")})
    rows = rows.join(totals, ["ledger", "campaign", "adv_format_com", "datem"], "left").join(campaign_totals(cells), rv.CAMPAIGN_MONTH, "left")

    def cutoff(name: str) -> Column:
        """Of the cell's own ledger; NULL if that has no lines."""
        return F.coalesce(*(F.when(F.col("ledger") == k, cutoffs(lines).where(F.col("ledger") == k).select(name).scalar()) for k in range(ledgers)))

    u = F.col("units")
    gross = safe_div("gross_rk", "count_imp") * u
    return rows.withColumns({name: cutoff(name) for name in ("paid_cutoff", "forecast_cutoff")}).withColumns({
        "gross": gross,
        "revenue": safe_div(F.col("gross_revenue") * F.col("comm"), "count_imp") * u,
        "to_seller": safe_div("selleru", "count_imp") * u,
        "paying_impressions": F.when(gross.isNotNull() | (F.col("date") > F.col("paid_cutoff")), u).otherwise(F.lit(0)),
    })


def month_sums(paid: DataFrame) -> DataFrame:
    """The sums behind the unit prices, per ledger, display format, billing format, month and measure."""
    return fc.rate_cells(paid.withColumn("impressions", F.col("units")), "ledger")


def campaign_terms(cells: DataFrame, measures: DataFrame, payments: DataFrame) -> DataFrame:
    """What the rows of a campaign, billing format (or none) and month share:
    measure, ``count_imp`` and ledger totals; a row for each time the measure is filed."""
    totals = cells.groupBy(*rv.CAMPAIGN_MONTH).agg(
        F.sum(F.when(F.col("adv_format_com").isNotNull(), F.col("campaign_units"))).alias("count_imp"))
    filed = totals.join(rv.measure_lookup(measures), ["flight_id", "datem"], "left")
    return rv.attach_ledger_totals(filed, rv.payment_rollup(payments))


def revenue_rows(cells: DataFrame, impressions: DataFrame, measures: DataFrame, devices: DataFrame, formats: DataFrame,
                 payments: DataFrame, **options) -> DataFrame:
    """The rows of :func:`forecast.revenue_rows`, with campaign totals and all
    rates taken from ``cells``. If those are stored, the delivery is read just once more.
    Delivery rows meet all that depends on their campaign in one join, so they are shuffled once at most."""
    delivery = conform_formats(impressions.withColumn("datem", month_of("date")), formats)
    terms = campaign_terms(cells, measures, payments).withColumnsRenamed({c: f"_{c}" for c in rv.CAMPAIGN_MONTH})
    same = (F.col("flight_id") == F.col("_flight_id")) & (F.col("datem") == F.col("_datem")) & F.col("adv_format_com").eqNullSafe(F.col("_adv_format_com"))
    units = rv.count_billable_units(delivery.join(terms, same, "left").drop(*(f"_{c}" for c in rv.CAMPAIGN_MONTH)))
    rows = rv.allocate_payments(units, rv.paid_cutoff(payments))
    sums = month_sums(paid_cells(cells, one_ledger(payments))).drop("ledger")
    return fc.price_rows(fc.with_devices(rows, devices), sums, payments, **options)


def with_money(cells: DataFrame, lines: DataFrame, ledgers: int = 1) -> DataFrame:
    """Cells with gross_ff and revenue_ff: actual money, or the forecast after the ledger's cutoff."""
    paid = paid_cells(cells, lines, ledgers)
    sums = month_sums(paid)
    last = fc.last_known_rates(sums, fc.monthly_rates(sums, by=("ledger",)), ("ledger", "format"), by=("ledger",))
    rows = paid.join(last.select("ledger", "format", "last_av", "last_pct_seller"), ["ledger", "format"], "left")
    price = F.when(F.col("date") > F.col("forecast_cutoff"), F.col("paid_source") * F.col("last_av"))
    return rows.withColumns({
        "gross_ff": F.coalesce("gross", price * F.col("units")),
        "revenue_ff": F.coalesce("revenue", price * F.col("units") * (1 - F.col("last_pct_seller")) * F.col("comm")),
    })


def restatement_impact(cells: DataFrame, payments: DataFrame, since) -> DataFrame:
    """What the lines booked from ``since`` on change in each month's money.

    Both ledgers are priced in one pass. A month is restated if new lines bill
    it or if it reaches past the earlier of the two forecast cutoffs.
    """
    lines = two_ledgers(payments, since)
    money = with_money(cells, lines, 2).groupBy(F.col("datem").alias("month")).agg(*(
        F.sum(F.when(F.col("ledger") == ledger, F.col(f"{kind}_ff"))).alias(f"{kind}_{name}")
        for kind in ("gross", "revenue") for ledger, name in enumerate(("before", "after"))))
    new = payments.where(F.coalesce(F.col("end_date") >= F.lit(since).cast("date"), F.lit(True)))
    new = new.groupBy(F.trunc("period1", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_lines"))
    earlier = cutoffs(lines).agg(F.min("forecast_cutoff")).scalar()
    return money.join(new, "month", "full").select(
        "month", F.coalesce("new_lines", F.lit(0)).cast("long").alias("new_lines"),
        "gross_before", "gross_after", "revenue_before", "revenue_after",
        (F.col("new_lines").isNotNull() | F.coalesce(F.last_day("month") > earlier, F.lit(False))).alias("restate"))


def turnover_bridge(money: DataFrame) -> DataFrame:
    """Each month's change in turnover per display format, split into three effects.

    Volume: what the format would have gained had all formats grown alike.
    Price: what its own change in turnover per unit is worth. Mix: the rest, its
    changed share of all units. ``money`` has datem, format, units and gross_ff.
    """
    sums = money.groupBy(F.col("datem").alias("month"), "format").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("u"), F.coalesce(F.sum("gross_ff"), F.lit(0.0)).alias("g"))
    totals = sums.groupBy("month").agg(F.sum("u").alias("total"))

    def before(df: DataFrame) -> DataFrame:
        """Every month's values, dated to the month after it."""
        renamed = {c: f"prev_{c}" for c in df.columns if c not in ("month", "format")}
        return df.withColumn("month", F.add_months("month", 1)).withColumnsRenamed(renamed)

    both = sums.join(before(sums), ["month", "format"], "full").na.fill(0)
    rows = both.join(totals.join(before(totals), "month"), "month")
    volume = F.coalesce(F.col("prev_g") * (safe_div("total", "prev_total") - 1), F.lit(0.0))
    price = F.when((F.col("u") != 0) & (F.col("prev_u") != 0), F.col("g") - F.col("u") * safe_div("prev_g", "prev_u")).otherwise(0.0)
    return rows.select("month", "format", F.col("g").alias("gross_ff"), F.col("prev_g").alias("prev_gross_ff"), volume.alias("volume_effect"),
                       (F.col("g") - F.col("prev_g") - volume - price).alias("mix_effect"), price.alias("price_effect"))
