"""Lookups: device and placement conformance, channel classification.

Lookups are joined plainly: Spark broadcasts them while its size statistics
allow, and adaptive execution decides again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admarts import schemas
from admarts.functions import channel, or_no_data


def device_lookup(devices: DataFrame) -> DataFrame:
    """model_mapping reduced to the join key and the two labels."""
    return devices.select("eid2", F.col("model").alias("_model"), F.col("surface_group").alias("_surface_group"))


def conform_devices(facts: DataFrame, devices: DataFrame, default_labels: bool = True) -> DataFrame:
    """Attach ``model`` and ``surface_group`` by exact, case-sensitive ``eid2``.

    A name filed twice in the lookup maps twice (the fact row is repeated).
    With ``default_labels`` a NULL or unmatched label becomes ``'no data'``;
    otherwise unmatched labels stay NULL.
    """
    joined = facts.join(device_lookup(devices), on="eid2", how="left")
    model = or_no_data("_model") if default_labels else F.col("_model")
    group = or_no_data("_surface_group") if default_labels else F.col("_surface_group")
    return joined.withColumns({"model": model, "surface_group": group}).drop("_model", "_surface_group")


def format_lookup(formats: DataFrame) -> DataFrame:
    return formats.select("pad_id", "block_id", "adv_format1", "block_inventar", "bp_format", "adv_format_com")


def conform_formats(facts: DataFrame, formats: DataFrame) -> DataFrame:
    """Attach the raw placement labels ``adv_format1``, ``block_inventar``,
    ``bp_format`` and ``adv_format_com`` by ``(pad_id, block_id)``; a NULL id
    never matches, so such rows keep NULL labels."""
    return facts.join(format_lookup(formats), on=["pad_id", "block_id"], how="left")


def display_format(facts: DataFrame, formats: DataFrame, name: str = "format") -> DataFrame:
    """Attach the display format (``adv_format1``, ``'no data'`` if unmapped)."""
    lookup = formats.select("pad_id", "block_id", F.col("adv_format1").alias("_fmt"))
    return facts.join(lookup, on=["pad_id", "block_id"], how="left").withColumn(
        name, or_no_data("_fmt")
    ).drop("_fmt")


def classify_channel(df: DataFrame, model_col: str, out: str = "b2c_type",
                     partner_models: tuple[str, ...] = schemas.PARTNER_MODELS) -> DataFrame:
    """``'b2b2c'`` for partner device models, otherwise ``'b2c'``."""
    return df.withColumn(out, channel(model_col, partner_models))
