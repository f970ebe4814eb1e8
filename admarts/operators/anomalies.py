"""Fill-rate anomalies against each placement's own recent history.

A placement's normal fill rate on a day is learned from its previous
``history_days`` calendar days: their request-weighted mean and the spread
around it. A day departs from normal when its fill rate is more than
``threshold`` deviations away. The deviation joins

* the spread of the history, held near ``PRIOR_DEVIATION`` while there are few
  days and never under ``min_deviation``;
* the chance that few requests bring with them, on the day and in the history.

So quiet placements and young ones are judged as well, by a wider band. Only
earlier days form the baseline, so a day is judged by what was known before
it; a placement's first day has nothing to be compared with.

The window runs per placement over its daily rows, so a task holds at most
one placement's days, however much traffic the placement has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admarts.functions import safe_div

HISTORY_DAYS = 28
PRIOR_DAYS = 7
PRIOR_DEVIATION = 0.1
THRESHOLD = 3.0
MIN_DEVIATION = 0.02


def fill_rate_anomalies(daily: DataFrame, keys: list[str], history_days: int = HISTORY_DAYS,
                        threshold: float = THRESHOLD, min_deviation: float = MIN_DEVIATION) -> DataFrame:
    """Flag rows of ``daily`` (``date``, ``keys``, ``requests``,
    ``impressions``) whose fill rate leaves the placement's normal band.

    Returns the flagged rows with the baseline (``expected_fill_rate``,
    ``deviation``, ``history``), the ``z_score`` and ``direction``.
    """
    rows = daily.where(F.col("requests") > 0).withColumns({
        "fill_rate": safe_div("impressions", "requests"),
        "_day": F.unix_date("date"),
    })
    past = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-history_days, -1)
    req = F.col("requests").cast("double")
    sw = F.sum(req).over(past)
    mean = F.sum(req * F.col("fill_rate")).over(past) / sw
    mean_sq = F.sum(req * F.col("fill_rate") * F.col("fill_rate")).over(past) / sw
    rows = rows.withColumns({
        "history": F.count(F.lit(1)).over(past),
        "expected_fill_rate": mean,
        "_var": mean_sq - mean * mean,
        "_past_requests": sw,
    })
    days, past_requests = F.col("history"), F.col("_past_requests")
    prior = PRIOR_DAYS * F.greatest(1 - days / history_days, F.lit(0.0))  # a full history stands for itself
    spread = (days * F.greatest(F.col("_var"), F.lit(0.0)) + prior * PRIOR_DEVIATION**2) / (days + prior)
    # One request of either outcome is added, so that no rate counts as certain.
    rate = (F.col("expected_fill_rate") * past_requests + 1) / (past_requests + 2)
    chance = F.greatest(rate * (1 - rate), F.lit(0.0)) * (1 / req + 1 / past_requests)
    rows = rows.withColumn("deviation", F.sqrt(F.greatest(spread, F.lit(min_deviation**2)) + chance)).withColumn(
        "z_score", (F.col("fill_rate") - F.col("expected_fill_rate")) / F.col("deviation")
    )
    flagged = rows.where(F.abs("z_score") > threshold)
    return flagged.select(
        "date", *keys, "requests", "impressions", "fill_rate", "expected_fill_rate", "deviation",
        "history", "z_score",
        F.when(F.col("z_score") < 0, F.lit("low")).otherwise(F.lit("high")).alias("direction"),
    )
