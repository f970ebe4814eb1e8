"""Forecasts for delivery the ledger does not cover yet, and the revenue mart.

Payments for a month arrive after the 20th of the next month, so delivery
after the ledger cutoff is priced with the last known unit price of its
display format. The rates the forecast uses are per billing format, month and
measure; instead of windows over the whole fact partitioned by those few keys
(a handful of huge window partitions), one partial aggregate over the rows
produces a small table of group totals, the rates and the last known rates are
derived from it, and they are joined back by key (NULL-safe, because NULL
keys form their own groups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import channel, or_no_data, paid_flag, safe_div
from admarts.operators.dimensions import device_lookup
from admarts.operators.revenue import revenue_actuals

RATE_GROUP = ["adv_format_com", "datem", "measure"]


def ledger_cutoffs(payments: DataFrame) -> DataFrame:
    """One row: ``paid_cutoff`` = greatest month_end; ``forecast_cutoff`` =
    month_end of the line with the greatest end_date (ties: larger month_end;
    a NULL end_date ranks lowest). An empty ledger gives NULLs."""
    return payments.agg(*cutoff_columns())


def cutoff_columns() -> list[Column]:
    return [
        F.max("month_end").alias("paid_cutoff"),
        F.max_by("month_end", F.when(F.col("end_date").isNotNull(),
                                     F.struct("end_date", "month_end"))).alias("forecast_cutoff"),
    ]


def forecast_cutoff(payments: DataFrame) -> Column:
    return ledger_cutoffs(payments).select("forecast_cutoff").scalar()


def with_devices(actuals: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach device labels by exact eid2; a name filed twice gives two rows.
    ``model2`` defaults to 'no data', ``surface_group1`` stays NULL."""
    rows = actuals.join(device_lookup(devices), "eid2", "left")
    return rows.withColumns({
        "model2": or_no_data("_model"),
        "surface_group1": F.col("_surface_group"),
        "app_name": or_no_data("app_id"),
        "format": or_no_data("adv_format1"),
        "block_inventar1": or_no_data("block_inventar"),
        "bp_format1": or_no_data("bp_format"),
    }).drop("_model", "_surface_group")


def rate_cells(rows: DataFrame, *by: str) -> DataFrame:
    """Totals per display format, billing format, month and measure, and per
    the columns ``by``; the input of both the monthly rates and the last known rates."""
    return rows.groupBy(*by, "format", *RATE_GROUP).agg(
        F.sum("impressions").alias("units"),
        F.sum("gross").alias("gross"),
        F.sum("paying_impressions").alias("paying"),
        F.sum("to_seller").alias("to_seller"),
        F.max("date").alias("last_date"),
    )


def monthly_rates(cells: DataFrame, seller_share_by_measure: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Unit price, agency share and paid ratio per billing format, month and
    measure. ``sel`` spans all measures of the format-month unless
    ``seller_share_by_measure``."""
    group = cells.groupBy(*by, *RATE_GROUP).agg(
        F.sum("units").alias("impressions_by_format"),
        F.sum("gross").alias("s"),
        F.sum("paying").alias("q"),
        F.sum("to_seller").alias("_sel_measure"),
    )
    if seller_share_by_measure:
        sel = F.col("_sel_measure")
    else:
        sel = F.sum("_sel_measure").over(Window.partitionBy(*by, "adv_format_com", "datem"))
    return group.withColumn("sel", sel).drop("_sel_measure").withColumns({
        "av": safe_div("s", "q"),
        "pct_seller": safe_div("sel", "s"),
        "coef_paying_impressions": F.when(
            F.col("impressions_by_format") > 0, safe_div("q", "impressions_by_format")
        ),
    })


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def last_known_rates(cells: DataFrame, rates: DataFrame, keys: tuple[str, ...] = ("format",),
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Latest non-NULL unit price and agency share per display format.

    'Latest' is the greatest (date, billing format, measure with NULL as '')
    over the whole table; the value never expires. ``by`` are key columns that
    the rates have besides their group.
    """
    group = [*by, *RATE_GROUP]
    cell_rates = null_safe_join(cells.select(*dict.fromkeys([*keys, *group]), "last_date"),
                                 rates.select(*group, "av", "pct_seller"), group)
    order = F.struct("last_date", "adv_format_com", F.coalesce("measure", F.lit("")))
    return cell_rates.groupBy(*keys).agg(
        F.max_by("av", F.when(F.col("av").isNotNull(), order)).alias("last_av"),
        F.max(F.when(F.col("av").isNotNull(), F.col("last_date"))).alias("last_av_date"),
        F.max_by("pct_seller", F.when(F.col("pct_seller").isNotNull(), order)).alias("last_pct_seller"),
        F.max(F.when(F.col("pct_seller").isNotNull(), F.col("last_date"))).alias("last_pct_seller_date"),
    )


def forecast_revenue(rows: DataFrame, cutoff: Column, gate_seller_forecast: bool = False) -> DataFrame:
    """The four ``_f`` forecast columns and the four ``_ff`` blends.

    After the cutoff a row takes its format's last unit price (``cpm``) and
    agency share (``pct_seller_last``); before it they are NULL. Only paid
    income sources forecast turnover; the agency cut is forecast for every
    row unless ``gate_seller_forecast``.
    """
    after = F.col("date") > cutoff
    rows = rows.withColumns({
        "cpm": F.when(after, F.col("last_av")),
        "pct_seller_last": F.when(after, F.col("last_pct_seller")),
        "coef_paying_impressions_last": paid_flag("income_source"),
    })
    flag, cpm, u, p, comm = (F.col(c) for c in (
        "coef_paying_impressions_last", "cpm", "impressions", "pct_seller_last", "comm"))
    net_f = flag * cpm * u * (F.lit(1.0) - p)
    seller_f = cpm * u * p
    if gate_seller_forecast:
        seller_f = seller_f * flag
    rows = rows.withColumns({
        "revenue_f": net_f * comm,
        "developers_f": net_f * (F.lit(1.0) - comm),
        "gross_f": flag * cpm * u,
        "to_seller_f": seller_f,
    })
    return rows.withColumns({
        "revenue_ff": F.coalesce("revenue", "revenue_f"),
        "developers_ff": F.coalesce("developers", "developers_f"),
        "to_seller_ff": F.coalesce("to_seller", "to_seller_f"),
        "gross_ff": F.coalesce("gross", "gross_f"),
    })


def revenue_rows(
    impressions: DataFrame,
    measures: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    payments: DataFrame,
    seller_share_by_measure: bool = False,
    gate_seller_forecast: bool = False,
) -> DataFrame:
    """Every revenue mart column per delivery row (after device fan-out),
    plus ``flight_id`` as BIGINT and ``adv_format_com``."""
    rows = with_devices(revenue_actuals(impressions, measures, formats, payments), devices)
    return price_rows(rows, rate_cells(rows), payments, seller_share_by_measure, gate_seller_forecast)


def price_rows(rows: DataFrame, cells: DataFrame, payments: DataFrame, seller_share_by_measure: bool = False,
               gate_seller_forecast: bool = False) -> DataFrame:
    """Attach the rates that follow from ``cells`` (see :func:`rate_cells`), and the forecasts.

    There is one rate per billing format, month and measure, and one last rate
    per display format, however many rows are priced. Both tables are broadcast,
    so the rows aren't shuffled on these few keys."""
    rates = monthly_rates(cells, seller_share_by_measure)
    last = last_known_rates(cells, rates)
    rows = null_safe_join(rows, F.broadcast(rates), RATE_GROUP)
    rows = rows.join(F.broadcast(last.select("format", "last_av", "last_pct_seller")), "format", "left")
    return forecast_revenue(rows, forecast_cutoff(payments), gate_seller_forecast)


def revenue_mart_columns(rows: DataFrame) -> DataFrame:
    """The 56 stored columns of the revenue mart, in order."""
    extra = {
        "flight_id": F.col("flight_id").cast("string"),
        "sum_app": F.lit(None).cast("double"),
        "client": F.lit(None).cast("string"),
        "b2c_type": channel("model2"),
    }
    cols = [extra.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.REVENUE_MART.fields]
    return rows.select(*cols)
