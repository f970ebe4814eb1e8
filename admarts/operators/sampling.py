"""Uniform sampling without replacement within strata.

Every row gets a random key from the seed, its own values and, for repeated
rows, its number among them; a stratum's sample is its ``k`` rows with the
smallest keys. The keys don't depend on how the rows are stored, so the same
seed and the same rows always give the same sample.

Only hashes of the rows are counted, ranked and shuffled. The chosen rows, at
most ``k`` for each stratum, are then looked up by their hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(rows: DataFrame, strata: Sequence[str], k: int, seed: int) -> DataFrame:
    """``min(k, n)`` rows of each stratum of ``n`` rows, with the input's
    columns."""
    # together 96 bits tell different rows apart
    values = F.struct(*rows.columns)
    row = ["_hash", "_hash2"]
    hashed = rows.withColumns({"_hash": F.xxhash64(values), "_hash2": F.hash(F.lit(seed), values)})
    copies = hashed.groupBy(*strata, *row).agg(F.count(F.lit(1)).alias("_n"))
    keyed = copies.select(*strata, *row, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    order = Window.partitionBy(*strata).orderBy(F.xxhash64(F.lit(seed), *row, "_copy"), *row, "_copy")
    chosen = keyed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    wanted = chosen.groupBy(*row).agg(F.count(F.lit(1)).alias("_wanted"))
    number = F.row_number().over(Window.partitionBy(*row).orderBy("_hash"))
    return hashed.join(wanted, row).withColumn("_copy", number).where(F.col("_copy") <= F.col("_wanted")).select(*rows.columns)
