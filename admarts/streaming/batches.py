"""Idempotent micro-batch output.

Each micro-batch writes below ``<table>/<month>=.../batch=<id>/`` with dynamic
partition overwrite: the batch's rows are added as new partitions, and a batch
that is run again after a failure replaces exactly the partitions it wrote the
first time, so its rows are never stored twice. For keyed results a batch
holds the totals of its own rows; the current total of a key is the sum over
its batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int, partition: str = "month") -> None:
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition, BATCH)
        .parquet(path)
    )


def stored_schema(schema: T.StructType, partition: str = "month") -> T.StructType:
    fields = [f for f in schema.fields if f.name != partition]
    return T.StructType(fields + [T.StructField(partition, T.DateType()), T.StructField(BATCH, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, partition: str = "month") -> DataFrame:
    """Every stored batch row, with ``schema``'s columns plus ``batch``."""
    return spark.read.schema(stored_schema(schema, partition)).parquet(path)


def in_months(col: str, months: Sequence) -> Column:
    """``col`` (a month start) is one of ``months``; pushed into the scan as
    a partition filter."""
    return F.col(col).isin(*[F.lit(m) for m in months]) if months else F.lit(False)
