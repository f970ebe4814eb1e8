import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from admarts import schemas
from admarts.streaming import ingest, live
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _landing(spark, df, landing, parts):
    """Split ``df`` into ``parts`` files by load time, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/{i:03d}")


def _bag(rows):
    return sorted(rows, key=str)


def test_ingest_survives_a_stop_and_keeps_repeats(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "requests_report.parquet"))
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    _landing(spark, src, landing, 3)
    ingest.start_requests_ingest(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    first = spark_rows(ingest.read_ingested(spark, table, schemas.REQUESTS_REPORT))
    # a restart with nothing new changes nothing
    ingest.start_requests_ingest(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    second = spark_rows(ingest.read_ingested(spark, table, schemas.REQUESTS_REPORT))
    expected = spark_rows(src.withColumn("month", F.trunc("date", "month")))
    assert _bag(first) == _bag(second) == _bag(expected)


def test_ingest_rejects_a_file_without_a_declared_column(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "requests_report.parquet"))
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    src.coalesce(1).write.parquet(f"{landing}/001")
    # a broken file made up for the test: the requests column is missing
    src.drop("requests").coalesce(1).write.parquet(f"{landing}/002")
    query = ingest.start_requests_ingest(spark, f"{landing}/*", table, ckpt, max_files=1)
    with pytest.raises(StreamingQueryException, match="missing column requests"):
        query.awaitTermination()
    # the good file before it was ingested once
    got = ingest.read_ingested(spark, table, schemas.REQUESTS_REPORT).count()
    assert got == src.count()


def test_ingest_rejects_a_changed_type(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "requests_report.parquet"))
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    # a broken file made up for the test: requests stored as text
    src.withColumn("requests", F.col("requests").cast("string")).coalesce(1).write.parquet(f"{landing}/001")
    query = ingest.start_requests_ingest(spark, f"{landing}/*", table, ckpt)
    with pytest.raises(StreamingQueryException, match="requests"):
        query.awaitTermination()


def test_counters_equal_the_batch_counts_after_restart(spark, scratch):
    d = data_dir("odd")
    imp = spark.read.parquet(os.path.join(d, "impressions_report.parquet"))
    formats = spark.read.parquet(os.path.join(d, "adv_format_mapping.parquet"))
    devices = spark.read.parquet(os.path.join(d, "model_mapping.parquet"))
    landing = os.path.join(scratch, "landing")
    _landing(spark, imp, landing, 4)
    paths = [os.path.join(scratch, n) for n in ("table", "log", "ckpt")]
    live.start_delivery_counters(spark, f"{landing}/*", formats, devices, *paths, max_files=2).awaitTermination()
    live.start_delivery_counters(spark, f"{landing}/*", formats, devices, *paths, max_files=2).awaitTermination()
    got = spark_rows(live.read_delivery_counters(spark, paths[0]))
    expected = spark_rows(live.delivery_counters(imp, formats, devices))
    assert _bag(got) == _bag(expected)


def test_late_rows_add_to_their_day_without_kept_state(spark, scratch):
    def load(n, *rows):
        df = spark.createDataFrame(rows, "date string, impressions long, clicks long").withColumn("date", F.to_date("date"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.IMPRESSIONS_REPORT.fields if f.name not in df.columns]
        df.select("*", *missing).select(schemas.IMPRESSIONS_REPORT.fieldNames()).coalesce(1).write.parquet(f"{scratch}/landing/{n}")

    formats = spark.createDataFrame([], schemas.SOURCE_SCHEMAS["adv_format_mapping"])
    devices = spark.createDataFrame([], schemas.SOURCE_SCHEMAS["model_mapping"])
    paths = [f"{scratch}/{n}" for n in ("table", "log", "ckpt")]
    for n, rows in enumerate([[("2024-01-05", 10, 1), ("2024-02-01", 5, None)], [("2024-01-05", 7, 2), ("2024-03-01", 1, 0)]]):
        load(n, *rows)
        query = live.start_delivery_counters(spark, f"{scratch}/landing/*", formats, devices, *paths)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    got = live.read_delivery_counters(spark, paths[0]).select(F.col("date").cast("string"), "rows", "impressions", "clicks")
    assert sorted(map(tuple, got.collect())) == [("2024-01-05", 2, 17, 3), ("2024-02-01", 1, 5, 0), ("2024-03-01", 1, 1, 0)]
