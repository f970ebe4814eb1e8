"""Dashboard jobs: KPIs by day, week and month, the filter slice, and the
monthly money and traffic reports built on the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admarts.functions import channel, is_paid, month_of, safe_div, sum_or_zero
from admarts.operators import metrics as kpi
from admarts.operators import summary
from admarts.plans.revenue import mart_rows
from admarts.plans.traffic import traffic_mart
from admarts.session import fresh_location
from admarts.sources import read_table

# Default run of the dashboard slice.
SLICE_DATE_FROM = "2024-09-01"
SLICE_DATE_TO = "2024-12-31"
SLICE_FORMATS = ("Banner", "Rewarded Video", "Preroll")
SLICE_CHANNEL = "b2c"


def kpi_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    out = kpi.kpi_ctr(traffic_mart(spark, source_dir))
    return out.select("grain", "period_start", "format", "eid22", "clicks", "impressions", "ctr")


def kpi_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    out = kpi.kpi_fill_rate(traffic_mart(spark, source_dir))
    return out.select("grain", "period_start", "format", "eid22", "requests", "impressions", "fill_rate")


def kpi_cpm(spark: SparkSession, source_dir: str) -> DataFrame:
    out = kpi.kpi_cpm(mart_rows(spark, source_dir))
    return out.select("grain", "period_start", "format", "revenue_ff", "impressions", "cpm")


def kpi_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    out = kpi.kpi_revenue_series(mart_rows(spark, source_dir))
    return out.select("grain", "period_start", "format", "revenue", "revenue_f", "revenue_ff",
                      "gross", "gross_f", "gross_ff")


def kpi_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    out = kpi.kpi_frequency(traffic_mart(spark, source_dir), read_table(spark, source_dir, "xau_b2b2c"))
    return out.select("grain", "period_start", "model", "impressions", "users", "frequency")


def kpi_slice(spark: SparkSession, source_dir: str, date_from: str = SLICE_DATE_FROM,
              date_to: str = SLICE_DATE_TO, formats=SLICE_FORMATS, flight_ids=None,
              channel_name: str = SLICE_CHANNEL, format_groups=None, models=None, apps=None) -> DataFrame:
    out = kpi.kpi_slice(mart_rows(spark, source_dir), date_from, date_to, formats, flight_ids, channel_name,
                        format_groups=format_groups, models=models, apps=apps)
    return out.select("date", "format", "model2", "units", "gross_ff", "revenue_ff")


def audience_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.latest_readings(read_table(spark, source_dir, "xau_b2b2c"))


def revenue_per_user_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    money = rows.groupBy(month_of("date").alias("month"), "model2").agg(F.sum("revenue_ff").alias("revenue_ff"))
    mau = kpi.latest_readings(read_table(spark, source_dir, "xau_b2b2c"), grains=("month",)).select(
        F.col("period_start").alias("month"), F.col("model").alias("model2"), F.col("active_users").alias("mau")
    )
    return money.join(mau, ["month", "model2"], "left").withColumn(
        "revenue_per_user", safe_div("revenue_ff", "mau")
    )


def kpi_daily_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily traffic and money per display format side by side; days or
    formats present on one side only keep the other side NULL."""
    traffic = traffic_mart(spark, source_dir).groupBy(F.col("date1").alias("date"), "format").agg(
        sum_or_zero("requests").alias("requests"),
        sum_or_zero("im_imp").alias("impressions"),
        sum_or_zero("clicks").alias("clicks"),
    )
    money = mart_rows(spark, source_dir).groupBy("date", "format").agg(
        F.sum("revenue_ff").alias("revenue_ff"),
        sum_or_zero("tru_imp").alias("tru_imp"),
    )
    joined = traffic.join(money, ["date", "format"], "full")
    return joined.select(
        "date", "format", "requests", "impressions", "clicks",
        safe_div("impressions", "requests").alias("fill_rate"),
        safe_div("clicks", "impressions").alias("ctr"),
        "revenue_ff", "tru_imp",
        (F.lit(1000.0) * safe_div("revenue_ff", "tru_imp")).alias("cpm"),
    )


def _top_per_month(totals: DataFrame, value: str, tie: str, k: int = 10) -> DataFrame:
    """Rank groups per month by ``value`` descending, ties by ``tie``; keep
    the top ``k``. The window runs over already aggregated groups, and the
    rank filter lets Spark keep only the top ``k`` per month in each task
    before the shuffle (window group limit), so a month's task ranks at most
    ``k`` rows per upstream task."""
    w = Window.partitionBy("month").orderBy(F.col(value).desc(), F.col(tie).asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_apps_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    totals = rows.groupBy(month_of("date").alias("month"), "app_name").agg(
        F.sum("revenue_ff").alias("revenue_ff")
    ).where(F.col("revenue_ff").isNotNull())
    return _top_per_month(totals, "revenue_ff", "app_name").select("month", "rank", "app_name", "revenue_ff")


def top_campaigns_by_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    totals = rows.groupBy(month_of("date").alias("month"), "flight_id").agg(
        F.sum("gross_ff").alias("gross_ff")
    ).where(F.col("gross_ff").isNotNull())
    month_total = totals.groupBy("month").agg(F.sum("gross_ff").alias("_month_gross"))
    top = _top_per_month(totals, "gross_ff", "flight_id").join(month_total, "month")
    return top.select("month", "rank", "flight_id", "gross_ff",
                      safe_div("gross_ff", "_month_gross").alias("share"))


def placement_yield_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    out = rows.groupBy(month_of("date").alias("month"), "pad_id", "block_id").agg(
        sum_or_zero("tru_imp").alias("tru_imp"), F.sum("revenue_ff").alias("revenue_ff")
    )
    return out.withColumn("ecpm", F.lit(1000.0) * safe_div("revenue_ff", "tru_imp"))


def app_yield_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    out = rows.groupBy(month_of("date").alias("month"), "app_name").agg(
        sum_or_zero("tru_imp").alias("tru_imp"),
        F.sum("revenue_ff").alias("revenue_ff"),
        F.sum("developers_ff").alias("developers_ff"),
    )
    both = F.when(
        F.col("revenue_ff").isNotNull() | F.col("developers_ff").isNotNull(),
        F.coalesce("revenue_ff", F.lit(0.0)) + F.coalesce("developers_ff", F.lit(0.0)),
    )
    return out.withColumn("ecpm", F.lit(1000.0) * safe_div(both, "tru_imp"))


def channel_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    out = rows.groupBy(month_of("date").alias("month"), channel("model2").alias("channel")).agg(
        *[F.sum(c).alias(c) for c in ("gross_ff", "revenue_ff", "developers_ff", "to_seller_ff")]
    )
    month_total = out.groupBy("month").agg(F.sum("gross_ff").alias("_month_gross"))
    return out.join(month_total, "month").select(
        "month", "channel", "gross_ff", "revenue_ff", "developers_ff", "to_seller_ff",
        safe_div("gross_ff", "_month_gross").alias("gross_share"),
    )


def self_promo_share(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    out = rows.groupBy(month_of("date").alias("month"), "format").agg(
        sum_or_zero("impressions").alias("units"),
        sum_or_zero(F.when(~is_paid("income_source"), F.col("impressions"))).alias("self_units"),
    )
    return out.withColumn("self_share", safe_div("self_units", "units"))


def revenue_growth_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of blended turnover per format. The row before
    counts only if it is the previous calendar month. The rows are priced once,
    as the monthly sums aren't joined with themselves."""
    rows = mart_rows(spark, source_dir)
    per = rows.groupBy("format", month_of("date").alias("month")).agg(F.sum("gross_ff").alias("gross_ff"))
    before = Window.partitionBy("format").orderBy("month")
    follows = F.add_months(F.lag("month").over(before), 1) == F.col("month")
    out = per.withColumn("prev_gross_ff", F.when(follows, F.lag("gross_ff").over(before)))
    return out.select(
        "format", "month", "gross_ff", "prev_gross_ff",
        (safe_div("gross_ff", "prev_gross_ff") - F.lit(1.0)).alias("growth"),
    )


def developer_payouts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    return rows.groupBy("app_name", month_of("date").alias("month")).agg(
        F.sum("developers").alias("developers_actual"),
        F.sum("developers_f").alias("developers_forecast"),
        F.sum("developers_ff").alias("developers_ff"),
        F.count(F.lit(1)).alias("rows"),
    )


def agency_payouts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    return rows.groupBy("flight_id", month_of("date").alias("month")).agg(
        F.sum("to_seller").alias("to_seller_actual"),
        F.sum("to_seller_f").alias("to_seller_forecast"),
        F.sum("to_seller_ff").alias("to_seller_ff"),
    )


def campaign_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = mart_rows(spark, source_dir)
    out = rows.groupBy("flight_id", month_of("date").alias("month")).agg(
        F.sum("impressions").alias("units"),
        F.sum("gross_ff").alias("gross_ff"),
        F.sum("revenue_ff").alias("revenue_ff"),
        F.bool_or(F.col("gross").isNotNull()).alias("_actual"),
        F.bool_or(F.col("gross_f").isNotNull()).alias("_forecast"),
    )
    status = F.when(F.col("_actual"), "actual").when(F.col("_forecast"), "forecast").otherwise("none")
    return out.select("flight_id", "month", "units", "gross_ff", "revenue_ff", status.alias("status"))


# The latest readings as a SQL statement.
AUDIENCE_BY_PERIOD_SQL = """
WITH a AS (
  SELECT 'day' AS grain, server_received_date AS period_start, * FROM xau_b2b2c WHERE metric = 'dau'
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', server_received_date) AS DATE), * FROM xau_b2b2c WHERE metric = 'wau'
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', server_received_date) AS DATE), * FROM xau_b2b2c WHERE metric = 'mau'
),
r AS (
  SELECT grain, period_start, model, active_users, server_received_date AS reading_date,
         row_number() OVER (PARTITION BY grain, period_start, model
                            ORDER BY server_received_date DESC, active_users DESC) AS rn
  FROM a WHERE active_users IS NOT NULL
)
SELECT grain, period_start, model, active_users, reading_date FROM r WHERE rn = 1
"""


def dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily totals for the dashboard's filters and return the table."""
    path = fresh_location(spark, "dashboard_summary")
    summary.store_summary(mart_rows(spark, source_dir), path)
    return summary.read_summary(spark, path).select(*summary.COLUMNS)
