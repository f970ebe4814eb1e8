"""Stored daily totals for the dashboard's filters.

A filtered chart needs totals over some of the filters and by the values of
others. The summary holds them for every set of filters the dashboard combines,
so that a chart reads a few rows per day instead of the delivery. A filter
column is NULL in rows that cover all its values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.functions import channel, month_of

# Filters that are combined freely, and those that are used alone.
COMBINED = ("format_group", "format", "model2", "channel")
ALONE = ("flight_id", "app_name")
FILTERS = [*COMBINED, *ALONE]
# For each total, its column in the revenue rows and whether NULLs count as 0.
TOTALS = {"impressions": ("tru_imp", True), "clicks": ("clicks", True), "units": ("impressions", False),
          "gross_ff": ("gross_ff", False), "revenue_ff": ("revenue_ff", False)}
COLUMNS = ["date", *FILTERS, *TOTALS]
MONTH = "month"


def largest_sets(rows: DataFrame) -> DataFrame:
    """Daily totals of revenue rows by all combined filters together, and by
    each of the others alone, in one pass over the rows."""
    named = rows.select("date", F.col("block_inventar1").alias("format_group"), "format", "model2", channel("model2").alias("channel"), *ALONE,
                        *(F.coalesce(source, F.lit(0)).alias(name) if zero else F.col(source).alias(name) for name, (source, zero) in TOTALS.items()))
    return _totals(named, [COMBINED, *((name,) for name in ALONE)])


def smaller_sets(largest: DataFrame) -> DataFrame:
    """Totals by every smaller set of the combined filters, from those by all of them."""
    sets = [s for n in range(len(COMBINED)) for s in combinations(COMBINED, n)]
    return _totals(largest.where(" AND ".join(f"{name} IS NOT NULL" for name in COMBINED)), sets)


def _totals(rows: DataFrame, sets: Sequence[Sequence[str]]) -> DataFrame:
    grouped = rows.groupingSets([["date", *s] for s in sets], "date", *FILTERS)
    return grouped.agg(*(F.sum(name).alias(name) for name in TOTALS)).select(*COLUMNS)


def store_summary(rows: DataFrame, path: str) -> None:
    """Write the summary of revenue rows to a new table at ``path``, by month."""

    def append(part: DataFrame) -> None:
        part.withColumn(MONTH, month_of("date")).write.mode("append").partitionBy(MONTH).parquet(path)

    append(largest_sets(rows))
    append(smaller_sets(read_summary(rows.sparkSession, path)))


def read_summary(spark, path: str) -> DataFrame:
    kinds = {"flight_id": "long", "impressions": "long", "clicks": "long", "units": "long", "gross_ff": "double", "revenue_ff": "double", "date": "date"}
    return spark.read.schema(", ".join(f"{c} {kinds.get(c, 'string')}" for c in COLUMNS) + f", {MONTH} date").parquet(path)


def slice_summary(summary: DataFrame, date_from: str | None = None, date_to: str | None = None,
                  by: Sequence[str] = ("date", "format", "model2"), **filters: Sequence | None) -> DataFrame:
    """What :func:`admarts.operators.metrics.kpi_slice` gives on the revenue rows, from the stored totals alone.

    ``filters`` names filter columns and their allowed values; None allows all.
    The smallest stored set that has all columns asked for answers. Filters used alone can't
    be combined with others; such a request raises a ValueError.
    """
    filters = {name: values for name, values in filters.items() if values is not None}
    asked = {*filters, *by} - {"date"}
    if not (asked <= set(COMBINED) or asked in [{name} for name in ALONE]):
        raise ValueError(f"no stored totals by {sorted(asked)}")
    rows = summary
    for name in FILTERS:
        rows = rows.where(F.col(name).isNotNull() if name in asked else F.col(name).isNull())
    for name, values in filters.items():
        rows = rows.where(F.col(name).isin(*values))
    for bound, sign in ((date_from, 1), (date_to, -1)):
        if bound is not None:
            day = F.lit(bound).cast("date")
            month = F.trunc(day, "month")  # leaves out whole months
            rows = rows.where((F.col("date") >= day) & (F.col(MONTH) >= month) if sign > 0 else (F.col("date") <= day) & (F.col(MONTH) <= month))
    return rows.groupBy(*by).agg(*(F.sum(name).alias(name) for name in ("units", "gross_ff", "revenue_ff")))
