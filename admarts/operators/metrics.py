"""Dashboard metrics: CTR, fill rate, CPM, revenue series and frequency by
day, week or month, plus the dashboard's filter-and-break-down slice.

Multi-grain metrics read their input once: sums are first taken per day
(partial aggregation), the small daily result is expanded into one row per
grain with ``inline``, and a second aggregate forms the periods. Ratios are
ratios of sums, computed last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import channel, period_start, safe_div


def expand_grains(df: DataFrame, date_col: str, grains: Sequence[str] = schemas.GRAINS) -> DataFrame:
    """One copy of each row per grain with ``grain`` and ``period_start``."""
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(date_col, g).alias("period_start")) for g in grains
    ])
    return df.select("*", F.inline(periods))


def sums_by_grain(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    sums: dict[str, Column],
    zero_for_null: Iterable[str] = (),
    grains: Sequence[str] = schemas.GRAINS,
) -> DataFrame:
    """Sums per grain, period and keys. ``sums`` maps output names to the
    summed expression; names in ``zero_for_null`` count NULLs as 0, the others
    are NULL when every input is NULL."""
    zero = set(zero_for_null)
    daily = df.groupBy(F.col(date_col).alias("_day"), *keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    expanded = expand_grains(daily, "_day", grains)
    out = []
    for name in sums:
        total = F.sum(name)
        out.append((F.coalesce(total, F.lit(0)) if name in zero else total).alias(name))
    return expanded.groupBy("grain", "period_start", *keys).agg(*out)


def latest_readings(audience: DataFrame, grains: Sequence[str] = schemas.GRAINS) -> DataFrame:
    """Per grain, period and model: the audience reading on the latest day of
    the period from the grain's own series (dau, wau or mau; exact spelling,
    NULL readings ignored). Repeats on that day give their greatest value."""
    parts = []
    for g in grains:
        rows = audience.where(
            (F.col("metric") == schemas.GRAIN_METRIC[g]) & F.col("active_users").isNotNull()
        ).select(
            F.lit(g).alias("grain"),
            period_start("server_received_date", g).alias("period_start"),
            "model",
            F.struct("server_received_date", "active_users").alias("_reading"),
        )
        parts.append(rows)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    latest = union.groupBy("grain", "period_start", "model").agg(F.max("_reading").alias("_r"))
    return latest.select(
        "grain", "period_start", "model",
        F.col("_r.active_users").alias("active_users"),
        F.col("_r.server_received_date").alias("reading_date"),
    )


def kpi_ctr(traffic: DataFrame, by: Sequence[str] = ("format", "eid22")) -> DataFrame:
    out = sums_by_grain(traffic, "date1", by, {"clicks": F.col("clicks"), "impressions": F.col("im_imp")},
                        zero_for_null=("clicks", "impressions"))
    return out.withColumn("ctr", safe_div("clicks", "impressions"))


def kpi_fill_rate(traffic: DataFrame, by: Sequence[str] = ("format", "eid22")) -> DataFrame:
    out = sums_by_grain(traffic, "date1", by, {"requests": F.col("requests"), "impressions": F.col("im_imp")},
                        zero_for_null=("requests", "impressions"))
    return out.withColumn("fill_rate", safe_div("impressions", "requests"))


def kpi_cpm(revenue: DataFrame, by: Sequence[str] = ("format",), money: str = "revenue_ff") -> DataFrame:
    """Revenue per thousand raw impressions (``tru_imp``), not per unit."""
    out = sums_by_grain(revenue, "date", by, {money: F.col(money), "impressions": F.col("tru_imp")},
                        zero_for_null=("impressions",))
    return out.withColumn("cpm", F.lit(1000.0) * safe_div(money, "impressions"))


def kpi_revenue_series(revenue: DataFrame, by: Sequence[str] = ("format",)) -> DataFrame:
    cols = ["revenue", "revenue_f", "revenue_ff", "gross", "gross_f", "gross_ff"]
    return sums_by_grain(revenue, "date", by, {c: F.col(c) for c in cols})


def kpi_frequency(traffic: DataFrame, audience: DataFrame) -> DataFrame:
    """Impressions per active user by device model, with the audience series
    that matches the grain."""
    imp = sums_by_grain(traffic.withColumnRenamed("eid22", "model"), "date1", ["model"],
                        {"impressions": F.col("im_imp")}, zero_for_null=("impressions",))
    users = latest_readings(audience).select(
        "grain", "period_start", "model",
        F.when(F.col("active_users") != 0, F.col("active_users")).alias("users"),
    )
    joined = imp.join(users, ["grain", "period_start", "model"], "left")
    return joined.withColumn("frequency", safe_div("impressions", "users"))


def kpi_slice(
    revenue: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    formats: Sequence[str] | None = None,
    flight_ids: Sequence[int] | None = None,
    channel_name: str | None = None,
    by: Sequence[str] = ("date", "format", "model2"),
    format_groups: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
    apps: Sequence[str] | None = None,
) -> DataFrame:
    """Filter revenue rows by day range, formats, format groups, device models,
    campaigns, apps and channel, then break down by ``by``. ``None`` means no restriction. The filters are
    plain column predicates, so Catalyst pushes the date range and format
    list towards the scans."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(date_to)))
    wanted = {"format": formats, "block_inventar1": format_groups, "model2": models, "flight_id": flight_ids, "app_name": apps}
    for column, values in wanted.items():
        if values is not None:
            cond = cond & F.col(column).isin(*values)
    if channel_name is not None:
        cond = cond & (channel("model2") == channel_name)
    return revenue.where(cond).groupBy(*by).agg(
        F.sum("impressions").alias("units"),
        F.sum("gross_ff").alias("gross_ff"),
        F.sum("revenue_ff").alias("revenue_ff"),
    )
