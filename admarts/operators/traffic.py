"""The traffic mart: daily requests, impressions and clicks per placement,
device model and app, with blended ``Model X`` requests split by audience.

Plan shape: each fact side is conformed with a broadcast device lookup and
summed per day cell (partial aggregation before the shuffle); the split is a
broadcast join with the small daily share series plus a row expansion
(``inline`` of a one- or two-element array), so it adds no shuffle; the two
sides then meet in one shuffled full outer join, and placement labels come
from a broadcast lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import channel, or_no_data, round_half_up, safe_div
from admarts.operators.dimensions import conform_devices, conform_formats

# Grain of the daily sums.
DAY_CELL = ["date", "pad_id", "block_id", "app_idn", "space_idn", "model", "surface_group"]
# Keys on which requests meet delivery; surface_group is not one of them.
MATCH_KEYS = ["date", "pad_id", "block_id", "model", "app_idn", "space_idn"]


def conformed_cells(facts: DataFrame, devices: DataFrame, counters: list[str]) -> DataFrame:
    slim = facts.select("date", "pad_id", "block_id", "eid2", "app_id", "space_id", *counters)
    return conform_devices(slim, devices).withColumns(
        {"app_idn": or_no_data("app_id"), "space_idn": or_no_data("space_id")}
    )


def daily_requests(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Requests summed per day cell after device conformance; no split."""
    return (
        conformed_cells(requests, devices, ["requests"])
        .groupBy(*DAY_CELL)
        .agg(F.sum("requests").alias("requests"))
    )


def daily_delivery(impressions: DataFrame, devices: DataFrame) -> DataFrame:
    """Impressions (``im_imp``) and clicks summed per day cell."""
    return (
        conformed_cells(impressions, devices, ["impressions", "clicks"])
        .groupBy(*DAY_CELL)
        .agg(F.sum("impressions").alias("im_imp"), F.sum("clicks").alias("clicks"))
    )


def audience_share(
    audience: DataFrame,
    models: tuple[str, ...] = (schemas.SOURCE_MODEL, schemas.TARGET_MODEL),
    metric: str = schemas.SHARE_METRIC,
) -> DataFrame:
    """Each listed model's share of the models' combined audience per day.

    Only rows whose metric is exactly ``metric`` count; repeated rows stay
    repeated. ``pct`` is NULL for a NULL reading or a zero or NULL day total.
    The series has one row per day and model, so the per-day window is small.
    """
    day = Window.partitionBy("server_received_date")
    return (
        audience.where((F.col("metric") == metric) & F.col("model").isin(*models))
        .select("server_received_date", "model", "active_users")
        .withColumn("pct", safe_div("active_users", F.sum("active_users").over(day)))
    )


def split_by_share(
    daily: DataFrame,
    shares: DataFrame,
    source: str = schemas.SOURCE_MODEL,
    target: str = schemas.TARGET_MODEL,
    target_group: str = schemas.TARGET_GROUP,
) -> DataFrame:
    """Split each ``source`` request row into ``requests*p`` kept and a twin
    ``target``/``target_group`` row with ``requests*(1-p)``.

    ``p`` is the day's share of ``source`` (1 when there is none or it is
    NULL); several share rows on a day give one pair each. Other rows pass
    through. ``requests`` becomes DOUBLE and nothing is rounded or re-summed.
    """
    source_shares = (
        shares.where(F.col("model") == source).select(
            F.col("server_received_date").alias("date"), F.col("model"), F.col("pct").alias("_pct")
        )
    )
    joined = daily.join(source_shares, on=["date", "model"], how="left")
    p = F.coalesce(F.col("_pct"), F.lit(1.0))
    req = F.col("requests").cast("double")
    keep = F.struct(F.col("model").alias("model"), F.col("surface_group").alias("surface_group"),
                    (req * p).alias("requests"))
    twin = F.struct(F.lit(target).alias("model"), F.lit(target_group).alias("surface_group"),
                    (req * (F.lit(1.0) - p)).alias("requests"))
    same = F.struct(F.col("model").alias("model"), F.col("surface_group").alias("surface_group"),
                    req.alias("requests"))
    parts = F.when(F.col("model") == source, F.array(keep, twin)).otherwise(F.array(same))
    return joined.select(
        "date", "pad_id", "block_id", "app_idn", "space_idn", F.inline(parts)
    ).select("date", "pad_id", "block_id", "app_idn", "space_idn", "model", "surface_group", "requests")


def split_requests(requests: DataFrame, devices: DataFrame, audience: DataFrame,
                   merge_split_rows: bool = False) -> DataFrame:
    """Daily requests with the blended model split by audience share.

    With ``merge_split_rows`` the split twins are summed with genuine rows of
    the same day cell, so delivery is not matched twice.
    """
    split = split_by_share(daily_requests(requests, devices), audience_share(audience))
    if merge_split_rows:
        split = split.groupBy(*DAY_CELL).agg(F.sum("requests").alias("requests"))
    return split


def reconcile_traffic(requests: DataFrame, delivery: DataFrame) -> DataFrame:
    """Full outer join of split requests with delivery on the match keys.

    NULL keys never match, so such rows appear once per side. The keys and
    ``surface_group`` take the request side first. ``_from_requests`` and
    ``_from_delivery`` tell which sides a row came from.
    """
    req = requests.withColumnRenamed("surface_group", "_sg_r").withColumn("_from_requests", F.lit(True))
    dlv = delivery.withColumnRenamed("surface_group", "_sg_d").withColumn("_from_delivery", F.lit(True))
    joined = req.join(dlv, on=MATCH_KEYS, how="full")
    return joined.select(
        *MATCH_KEYS,
        F.coalesce("_sg_r", "_sg_d").alias("surface_group"),
        "requests",
        "im_imp",
        "clicks",
        F.coalesce("_from_requests", F.lit(False)).alias("_from_requests"),
        F.coalesce("_from_delivery", F.lit(False)).alias("_from_delivery"),
    )


def label_traffic(reconciled: DataFrame, formats: DataFrame, keep_sides: bool = False) -> DataFrame:
    """Attach placement labels, round requests and classify the channel,
    giving the 14 mart columns in stored order."""
    labelled = conform_formats(reconciled, formats)
    cols = [
        F.col("date").alias("date1"),
        or_no_data("adv_format1").alias("format"),
        "pad_id",
        "block_id",
        or_no_data("block_inventar").alias("block_inventar1"),
        or_no_data("bp_format").alias("bp_format1"),
        or_no_data("model").alias("eid22"),
        or_no_data("surface_group").alias("surface_group1"),
        "app_idn",
        "space_idn",
        round_half_up("requests").alias("requests"),
        "im_imp",
        "clicks",
        channel("model").alias("b2c_type"),
    ]
    if keep_sides:
        cols += ["_from_requests", "_from_delivery"]
    return labelled.select(*cols)


def traffic_mart(
    requests: DataFrame,
    impressions: DataFrame,
    devices: DataFrame,
    formats: DataFrame,
    audience: DataFrame,
    merge_split_rows: bool = False,
    keep_sides: bool = False,
) -> DataFrame:
    """The 14-column traffic mart (``aggregated_report``)."""
    req = split_requests(requests, devices, audience, merge_split_rows)
    dlv = daily_delivery(impressions, devices)
    return label_traffic(reconcile_traffic(req, dlv), formats, keep_sides)
