"""How many different apps showed ads in any period, from small daily summaries.

Distinct counts of days don't add up to those of a week. Sketches do: each day
and display format keeps one of a few kilobytes, and the union of the sketches
of a period estimates its distinct apps without reading the delivery again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts.functions import period_start

# 2^14 registers keep the standard error of a large count under 1 %; small counts are exact.
REGISTERS_LOG2 = 14


def daily_app_sketches(rows: DataFrame) -> DataFrame:
    """date, format and apps, a sketch of the non-NULL ``app_id`` of that day and format."""
    app = F.when(F.col("app_id").isNotNull(), F.xxhash64("app_id"))
    return rows.groupBy("date", "format").agg(F.hll_sketch_agg(app, REGISTERS_LOG2).alias("apps"))


def apps_by_period(sketches: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Estimated distinct apps per week, month and the free period from
    ``date_from`` to ``date_to``, by format and, with a NULL format, for all formats."""
    first, last = (F.lit(d).cast("date") for d in (date_from, date_to))
    starts = {"week": period_start("date", "week"), "month": period_start("date", "month"), "period": F.when(F.col("date").between(first, last), first)}
    periods = F.inline(F.array(*(F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items())))
    rows = sketches.select("format", "apps", periods).where(F.col("period_start").isNotNull())
    key = [F.col("grain"), F.col("period_start")]
    return rows.groupingSets([[*key, F.col("format")], key], *key, F.col("format")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("apps")).cast("double").alias("apps_estimate"))
