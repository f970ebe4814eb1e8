"""Raw request and delivery files into month-partitioned tables.

Every input row is kept exactly as often as it occurs, with all declared
columns unchanged, plus ``month`` (first day of ``date``'s month). The table
is partitioned by ``month`` and then by micro-batch (see
:mod:`admarts.streaming.batches`), which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admarts import schemas
from admarts.functions import month_of
from admarts.streaming import batches
from admarts.streaming.files import DEFAULT_MAX_FILES, check_batch_files, file_stream


def start_ingest(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
                 max_files: int = DEFAULT_MAX_FILES, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting the files at ``landing`` into ``table``.

    With ``available_now`` the query consumes what has arrived and stops;
    otherwise it keeps running, triggering every ``processing_time``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        check_batch_files(batch, schema)
        batches.write_batch(batch.withColumn("month", month_of("date")), table, batch_id)

    writer = file_stream(spark, landing, schema, max_files).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The ingested rows: the declared columns plus ``month``."""
    stored = batches.read_batches(spark, table, schema)
    return stored.select(*schema.fieldNames(), "month")


def start_requests_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          **options) -> StreamingQuery:
    return start_ingest(spark, landing, schemas.REQUESTS_REPORT, table, checkpoint, **options)


def start_impressions_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             **options) -> StreamingQuery:
    return start_ingest(spark, landing, schemas.IMPRESSIONS_REPORT, table, checkpoint, **options)
