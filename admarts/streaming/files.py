"""File streams over landing folders, and per-batch schema checks.

A landing folder receives Parquet files over time; ``path`` may be a glob such
as ``landing/*`` when each load is its own subfolder. Files are taken oldest
first, ``max_files`` per micro-batch. A file stream reads with the declared
schema and would turn a missing column into NULLs, so every micro-batch first
checks the footers of its own files against the declared schema and fails the
query on the first mismatch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts.sources.tables import FOOTERS_AT_A_TIME, check_schema

DEFAULT_MAX_FILES = 1


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving at ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .parquet(path)
    )


def check_batch_files(batch: DataFrame, schema: T.StructType) -> None:
    """Raise SchemaMismatch if a file of this micro-batch lacks a declared
    column or stores one with another type. Listing the batch's files reads
    no data columns; then only their footers are read, and a batch holds at
    most ``max_files`` files."""
    spark = batch.sparkSession
    files = sorted(r.f for r in batch.select(F.input_file_name().alias("f")).distinct().collect())
    with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
        for path, stored in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(stored, schema, path)
