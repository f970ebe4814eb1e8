"""Live delivery counters and the live traffic mart.

A row loaded weeks after its date still updates that date. Each micro-batch is
summed by itself, and its totals are added to a log partitioned by month and
batch (:mod:`admarts.streaming.batches`). The result table is then rebuilt from
the log for just the months of those totals and replaced partition by
partition, so it is always current and a replayed batch rewrites the same rows.
No task has to hold or copy the totals of earlier batches: a batch costs what
its own rows and months cost, however much came before.

The traffic mart needs requests and delivery per day cell before it can
split the blended model and match the two sides, so the log keeps both
sides' cell totals; each refresh then runs the batch mart steps (audience
split, full outer match, labels) over the cells of the touched months.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admarts import schemas
from admarts.functions import month_of
from admarts.operators import traffic as tr
from admarts.operators.dimensions import conform_devices, display_format
from admarts.sources import marts
from admarts.streaming import batches
from admarts.streaming.files import DEFAULT_MAX_FILES, file_stream

COUNTER_KEYS = ["date", "format", "model"]
COUNTER_VALUES = ["rows", "impressions", "clicks"]
SIDE = "side"
CELL_KEYS = [SIDE, *tr.DAY_CELL]
CELL_VALUES = ["requests", "im_imp", "clicks"]


def delivery_counters(impressions: DataFrame, formats: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows, impressions and clicks (NULLs as 0) per date, display format
    and device model. Works on a stream or a static table."""
    slim = impressions.select("date", "pad_id", "block_id", "eid2", "impressions", "clicks")
    rows = conform_devices(display_format(slim, formats), devices)
    return rows.groupBy(*COUNTER_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce("impressions", F.lit(0))).alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
    )


def traffic_rows(requests: DataFrame, impressions: DataFrame, devices: DataFrame) -> DataFrame:
    """Request rows (side ``r``) and delivery rows (side ``d``) with their day cells."""
    req = tr.conformed_cells(requests, devices, ["requests"]).select(
        F.lit("r").alias(SIDE), *tr.DAY_CELL, "requests",
        F.lit(None).cast("long").alias("im_imp"), F.lit(None).cast("long").alias("clicks"),
    )
    dlv = tr.conformed_cells(impressions, devices, ["impressions", "clicks"]).select(
        F.lit("d").alias(SIDE), *tr.DAY_CELL, F.lit(None).cast("long").alias("requests"),
        F.col("impressions").alias("im_imp"), "clicks",
    )
    return req.unionByName(dlv)


def summed(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def mart_from_cells(cells: DataFrame, formats: DataFrame, audience: DataFrame) -> DataFrame:
    """The 14 traffic mart columns from current cell totals."""
    req = cells.where(F.col(SIDE) == "r").select(*tr.DAY_CELL, "requests")
    dlv = cells.where(F.col(SIDE) == "d").select(*tr.DAY_CELL, "im_imp", "clicks")
    split = tr.split_by_share(req, tr.audience_share(audience))
    return tr.label_traffic(tr.reconcile_traffic(split, dlv), formats)


def _months_of_batch(spark: SparkSession, log: str, schema, batch_id: int) -> list:
    stored = batches.read_batches(spark, log, schema).where(F.col(batches.BATCH) == batch_id)
    return sorted(r.month for r in stored.select("month").distinct().collect())


def _start(stream: DataFrame, totals: Callable[[DataFrame], DataFrame], log: str, checkpoint: str, refresh,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(totals(batch).withColumn("month", month_of("date")), log, batch_id)
        refresh(batch.sparkSession, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_delivery_counters(spark: SparkSession, impressions_landing: str, formats: DataFrame,
                            devices: DataFrame, table: str, log: str, checkpoint: str,
                            max_files: int = DEFAULT_MAX_FILES, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep ``table`` (partitioned by month) equal to the delivery counters
    of every delivery row that has arrived at ``impressions_landing``."""
    stream = file_stream(spark, impressions_landing, schemas.IMPRESSIONS_REPORT, max_files)

    def totals(rows: DataFrame) -> DataFrame:
        return delivery_counters(rows, formats, devices)

    log_schema = totals(stream).schema

    def refresh(session: SparkSession, batch_id: int) -> None:
        months = _months_of_batch(session, log, log_schema, batch_id)
        stored = batches.read_batches(session, log, log_schema).where(batches.in_months("month", months))
        current = summed(stored, COUNTER_KEYS, COUNTER_VALUES)
        marts.replace_months(current.withColumn("month", month_of("date")), table, "month")

    return _start(stream, totals, log, checkpoint, refresh, available_now, processing_time)


def read_delivery_counters(spark: SparkSession, table: str) -> DataFrame:
    schema = "date date, format string, model string, rows bigint, impressions bigint, clicks bigint, month date"
    return spark.read.schema(schema).parquet(table).select(*COUNTER_KEYS, *COUNTER_VALUES)


def start_traffic_mart(spark: SparkSession, requests_landing: str, impressions_landing: str,
                       devices: DataFrame, formats: DataFrame, audience: DataFrame, table: str, log: str,
                       checkpoint: str, max_files: int = DEFAULT_MAX_FILES, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the traffic mart at ``table`` (``aggregated_report``, partitioned
    by month) current while request and delivery files arrive."""
    requests = file_stream(spark, requests_landing, schemas.REQUESTS_REPORT, max_files)
    impressions = file_stream(spark, impressions_landing, schemas.IMPRESSIONS_REPORT, max_files)
    stream = traffic_rows(requests, impressions, devices)

    def totals(rows: DataFrame) -> DataFrame:
        return summed(rows, CELL_KEYS, CELL_VALUES)

    log_schema = totals(stream).schema

    def refresh(session: SparkSession, batch_id: int) -> None:
        months = _months_of_batch(session, log, log_schema, batch_id)
        stored = batches.read_batches(session, log, log_schema).where(batches.in_months("month", months))
        cells = summed(stored, CELL_KEYS, CELL_VALUES)
        marts.replace_traffic_months(mart_from_cells(cells, formats, audience), table)

    return _start(stream, totals, log, checkpoint, refresh, available_now, processing_time)
