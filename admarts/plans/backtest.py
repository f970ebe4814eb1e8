"""How good are the revenue forecasts?

* :func:`forecast_backtest_rolling` replays the ledger month by month: for
  each month M the forecast is built as it would have been on the eve of M's
  payments (ledger lines of earlier service months only, delivery up to the end
  of M) and its turnover for M is compared with what M was actually paid.
* :func:`gross_forecast_model` learns unit prices per campaign and per billing
  format from paid campaign-months (median of turnover per paid unit, recent
  months weighing more) and predicts turnover for campaign-months the ledger
  does not cover yet.

The replayed months work on a small daily aggregate of the allocated delivery
(see :func:`forecast_backtest_rolling`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.functions import is_paid, month_of, paid_flag, safe_div
from admarts.operators import forecast as fc
from admarts.operators import revenue as rv
from admarts.sources import Sources, load_sources

BACKTEST_FIRST_MONTH = dt.date(2024, 2, 1)
# Campaign-months up to this month train the price model.
TRAIN_LAST_MONTH = dt.date(2024, 9, 1)
# A training month weighs this many times as much as the month before it.
MONTH_WEIGHT = 4


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first
    while m <= last:
        out.append(m)
        m = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    return out


def ledger_months(payments: DataFrame) -> dt.date | None:
    """Latest service month in the ledger (one value)."""
    return payments.select(F.max(month_of("period1"))).first()[0]


def forecast_as_of(src: Sources, month: dt.date) -> DataFrame:
    """Forecast rows as they would have been built before ``month`` was paid:
    ledger lines of service months before ``month`` and delivery up to the
    end of ``month``."""
    start = F.lit(month)
    payments = src.payments.where(F.col("period1") < start)
    impressions = src.impressions.where(F.col("date") < F.add_months(start, 1))
    return fc.revenue_rows(impressions, src.measures, src.devices, src.formats, payments)


def replay_cutoffs(payments: DataFrame, months: list[dt.date]) -> DataFrame:
    """Both ledger cutoffs as they stood before each replayed month: one row
    per month, from the ledger lines of earlier service months."""
    parts = [
        fc.ledger_cutoffs(payments.where(F.col("period1") < F.lit(m))).withColumn("month", F.lit(m))
        for m in months
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_rate_inputs(rows: DataFrame) -> DataFrame:
    """Per display format, billing format, month, measure and day: allocated
    turnover, paid and unpaid billable units, and units of paid sources."""
    u = F.col("impressions")
    paid = F.col("gross").isNotNull()
    return rows.groupBy("format", *fc.RATE_GROUP, "date").agg(
        F.sum("gross").alias("s"),
        F.sum(F.when(paid, u)).alias("paid_units"),
        F.sum(F.when(~paid, u)).alias("unpaid_units"),
        F.sum(paid_flag("income_source") * u).alias("flag_units"),
    )


def forecast_backtest_rolling(spark: SparkSession, source_dir: str,
                              first_month: dt.date = BACKTEST_FIRST_MONTH) -> DataFrame:
    """Forecast against actual turnover per replayed month and format.

    Replaying month M with the ledger cut before M leaves every earlier month
    fully paid and allocated exactly as with the full ledger, and M unpaid.
    Only the paid-unit count of earlier unpaid delivery moves with M's paid
    cutoff. So the delivery is allocated once, with the full ledger, and
    summed per format, rate group and day; each replay then works on that
    small daily table: unit prices from the months before M with M's
    cutoffs, the latest price per format, and the forecast of M's delivery
    after M's forecast cutoff. The result equals building the forecast on
    each cut ledger.
    """
    src = load_sources(spark, source_dir)
    last = ledger_months(src.payments)
    months = _months(first_month, last) if last else []
    if not months:
        schema = ("month date, format string, forecast_gross double, actual_gross double, "
                  "abs_error double, pct_error double")
        return spark.createDataFrame([], schema)

    actual_rows = rv.revenue_actuals(src.impressions, src.measures, src.formats, src.payments)
    daily = daily_rate_inputs(fc.with_devices(actual_rows, src.devices))
    cutoffs = replay_cutoffs(src.payments, months)

    # unit prices per replay: the months before M, with M's paid cutoff
    history = reduce(DataFrame.unionByName, [
        daily.where(F.col("datem") < F.lit(m)).withColumn("month", F.lit(m)) for m in months
    ]).join(cutoffs, "month")
    paying = F.coalesce("paid_units", F.lit(0)) + F.when(
        F.col("date") > F.col("paid_cutoff"), F.coalesce("unpaid_units", F.lit(0))
    ).otherwise(F.lit(0))
    cells = history.groupBy("month", "format", *fc.RATE_GROUP).agg(
        F.sum("s").alias("s"), F.sum(paying).alias("q"), F.max("date").alias("last_date"))
    group = ["month", *fc.RATE_GROUP]
    rates = cells.groupBy(*group).agg(F.sum("s").alias("s"), F.sum("q").alias("q")).select(
        *group, safe_div("s", "q").alias("av"))
    cell_rates = fc.null_safe_join(cells.select("month", "format", *fc.RATE_GROUP, "last_date"), rates, group)
    order = F.struct("last_date", "adv_format_com", F.coalesce("measure", F.lit("")))
    last_price = cell_rates.groupBy("month", "format").agg(
        F.max_by("av", F.when(F.col("av").isNotNull(), order)).alias("last_av"))

    # M's own delivery, priced after M's forecast cutoff
    current = daily.where(F.col("datem").isin(*[F.lit(m) for m in months])).withColumnRenamed("datem", "month")
    current = current.join(cutoffs, "month").groupBy("month", "format").agg(
        F.sum(F.when(F.col("date") > F.col("forecast_cutoff"), F.col("flag_units"))).alias("_units"))
    forecast = current.join(last_price, ["month", "format"], "left").select(
        "month", "format", (F.col("last_av") * F.col("_units")).alias("forecast_gross"))

    actual = actual_rows.where(F.col("datem").isin(*[F.lit(m) for m in months]))
    actual = actual.withColumn("format", F.coalesce("adv_format1", F.lit("no data")))
    actual = actual.groupBy(F.col("datem").alias("month"), "format").agg(F.sum("gross").alias("actual_gross"))

    out = forecast.join(actual, ["month", "format"], "full")
    abs_error = F.abs(F.col("forecast_gross") - F.col("actual_gross"))
    return out.select(
        "month", "format", "forecast_gross", "actual_gross",
        abs_error.alias("abs_error"),
        safe_div(abs_error, F.when(F.col("actual_gross") != 0, F.col("actual_gross"))).alias("pct_error"),
    )


def campaign_months(src: Sources) -> DataFrame:
    """Per campaign, billing format and month: billable units, paid units,
    whether any row is from a paid source, and the ledger turnover."""
    rows = rv.revenue_actuals(src.impressions, src.measures, src.formats, src.payments)
    rows = rows.where(F.col("adv_format_com").isNotNull())
    paid = is_paid("income_source")
    return rows.groupBy("flight_id", "adv_format_com", F.col("datem").alias("month")).agg(
        F.sum("impressions").alias("units"),
        F.sum(F.when(paid, F.col("impressions"))).alias("paid_units"),
        F.bool_or(paid).alias("has_paid_row"),
        F.first("gross_rk", ignorenulls=True).alias("gross_rk"),
    )


def training_prices(keys: DataFrame, last_month: dt.date) -> DataFrame:
    """Turnover per paid unit of each paid campaign-month up to ``last_month``,
    with a weight that falls with its age and is 1 at least."""
    train = keys.where(
        F.col("gross_rk").isNotNull() & (F.col("paid_units") > 0)
        & (F.col("month") <= F.lit(last_month))
    )
    age = F.months_between(F.lit(last_month), F.col("month"))
    weight = F.greatest(F.lit(1), F.round(F.lit(1_000_000) / F.pow(F.lit(MONTH_WEIGHT), age))).cast("long")
    return train.withColumns({"price": safe_div("gross_rk", "paid_units"), "weight": weight})


def _median(c: str) -> F.Column:
    return F.percentile(c, 0.5, F.col("weight"))


def fit_unit_prices(keys: DataFrame, last_month: dt.date) -> DataFrame:
    """Median training price per campaign and billing format, and per billing
    format over all campaigns (with a NULL ``flight_id``)."""
    prices = training_prices(keys, last_month)
    own = prices.groupBy("flight_id", "adv_format_com").agg(_median("price").alias("unit_price"))
    shared = prices.groupBy("adv_format_com").agg(_median("price").alias("unit_price"))
    return own.where(F.col("flight_id").isNotNull()).unionByName(
        shared.withColumn("flight_id", F.lit(None).cast("long")))


def predict_gross(keys: DataFrame, prices: DataFrame, fallback: F.Column) -> DataFrame:
    """``paid_units`` times the campaign's own unit price, else its format's,
    else ``fallback``; never negative, and NULL if nothing could be learned."""
    own = prices.where(F.col("flight_id").isNotNull()).withColumnRenamed("unit_price", "own_price")
    shared = prices.where(F.col("flight_id").isNull()).drop("flight_id")
    priced = keys.join(own, ["flight_id", "adv_format_com"], "left").join(shared, "adv_format_com", "left")
    price = F.coalesce("own_price", "unit_price", fallback)
    predicted = F.when(price.isNotNull(), F.greatest(F.lit(0.0), F.coalesce(F.col("paid_units"), F.lit(0)) * price))
    return priced.withColumn("predicted_gross", predicted.cast("double"))


def fitted_model(keys: DataFrame, last_month: dt.date) -> tuple[DataFrame, F.Column]:
    """Prices by campaign and by format, and the overall median price as a scalar."""
    overall = training_prices(keys, last_month).select(_median("price")).scalar()
    return fit_unit_prices(keys, last_month), overall


def gross_forecast_model(spark: SparkSession, source_dir: str,
                         train_last_month: dt.date = TRAIN_LAST_MONTH) -> DataFrame:
    src = load_sources(spark, source_dir)
    keys = campaign_months(src)
    prices, overall = fitted_model(keys, train_last_month)
    cutoff = fc.forecast_cutoff(src.payments)
    open_keys = keys.where((F.col("month") > cutoff) & F.col("has_paid_row"))
    return predict_gross(open_keys, prices, overall).select(
        "flight_id", "adv_format_com", "month", F.col("units").cast("long").alias("units"), "predicted_gross"
    )
