"""Writing and reading the two marts as month-partitioned Parquet tables.

The traffic mart (``aggregated_report``) is partitioned by ``month``, the first
day of ``date1``'s month; the revenue mart (``com``) by ``datem``. Appends add
files; :func:`replace_months` rewrites only the month partitions present in the
new rows (dynamic partition overwrite) and leaves every other partition's files
untouched, so a rerun of the same refresh gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import schemas
from admarts.functions import month_of

TRAFFIC_PARTITION = "month"
REVENUE_PARTITION = "datem"


def _with_traffic_partition(mart: DataFrame) -> DataFrame:
    return mart.select(*schemas.TRAFFIC_MART.fieldNames()).withColumn(
        TRAFFIC_PARTITION, month_of("date1")
    )


def append_traffic_mart(mart: DataFrame, path: str) -> None:
    """Append mart rows to ``aggregated_report`` at ``path``, by month."""
    (_with_traffic_partition(mart).write.mode("append").partitionBy(TRAFFIC_PARTITION).parquet(path))


def replace_months(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite exactly the partitions that ``rows`` holds."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def replace_traffic_months(mart: DataFrame, path: str) -> None:
    replace_months(_with_traffic_partition(mart), path, TRAFFIC_PARTITION)


def _date_range(df: DataFrame, date_col: str, partition: str, date_from: str | None,
                date_to: str | None) -> DataFrame:
    """Rows with ``date_col`` in the closed range; the same bounds on the
    month partition column let the scan skip whole months."""
    if date_from is not None:
        start = F.to_date(F.lit(date_from))
        df = df.where((F.col(partition) >= F.trunc(start, "month")) & (F.col(date_col) >= start))
    if date_to is not None:
        end = F.to_date(F.lit(date_to))
        df = df.where((F.col(partition) <= F.trunc(end, "month")) & (F.col(date_col) <= end))
    return df


def read_traffic_mart(spark: SparkSession, path: str, date_from: str | None = None,
                      date_to: str | None = None) -> DataFrame:
    """Stored traffic mart rows (all, or those dated in the closed range),
    with the 14 declared columns."""
    stored = T.StructType(
        schemas.TRAFFIC_MART.fields + [T.StructField(TRAFFIC_PARTITION, T.DateType())]
    )
    rows = _date_range(spark.read.schema(stored).parquet(path), "date1", TRAFFIC_PARTITION, date_from, date_to)
    return rows.select(*schemas.TRAFFIC_MART.fieldNames())


def _revenue_rows(mart: DataFrame) -> DataFrame:
    return mart.select(*schemas.REVENUE_MART.fieldNames())


def append_revenue_mart(mart: DataFrame, path: str) -> None:
    """Append revenue mart rows to ``com`` at ``path``, by ``datem``."""
    _revenue_rows(mart).write.mode("append").partitionBy(REVENUE_PARTITION).parquet(path)


def replace_revenue_months(mart: DataFrame, path: str, from_month: str | None = None) -> None:
    """Rewrite the revenue mart partitions from ``from_month`` onward.

    The rows must be computed over the full history (a format's last known
    price may be months old); only the partitions they hold are replaced.
    """
    rows = _revenue_rows(mart)
    if from_month is not None:
        rows = rows.where(F.col(REVENUE_PARTITION) >= F.to_date(F.lit(from_month)))
    replace_months(rows, path, REVENUE_PARTITION)


def read_revenue_mart(spark: SparkSession, path: str, date_from: str | None = None,
                      date_to: str | None = None) -> DataFrame:
    """Stored revenue mart rows (all, or those dated in the closed range)."""
    fields = [f for f in schemas.REVENUE_MART.fields if f.name != REVENUE_PARTITION]
    stored = T.StructType(fields + [T.StructField(REVENUE_PARTITION, T.DateType())])
    rows = _date_range(spark.read.schema(stored).parquet(path), "date", REVENUE_PARTITION, date_from, date_to)
    return rows.select(*schemas.REVENUE_MART.fieldNames())
