from pyspark.sql import functions as F

from admarts import schemas
from admarts.operators import traffic as ops
from admarts.plans import traffic as jobs
from admarts.sources import marts
from tests import cases
from tests.conftest import data_dir


def test_mart_of_three_days(spark):
    """A split with halves rounded up, a day without the blended model's audience, and a placement without a block."""
    audience = cases.table(spark, schemas.XAU_B2B2C, "server_received_date model active_users metric",
                           ("2024-01-10", "Model X", 300, "dau"), ("2024-01-10", "Model X02", 100, "dau"), ("2024-01-10", "Model Y", 500, "dau"),
                           ("2024-01-10", "Model X", 900, "wau"), ("2024-01-11", "Model X02", 50, "dau"), ("2024-01-12", "Model X", 100, "dau"),
                           ("2024-01-12", "Model X02", 100, "dau"))
    requests = cases.table(spark, schemas.REQUESTS_REPORT, "date pad_id block_id eid2 app_id requests space_id",
                           ("2024-01-10", 1, 1, "ex", "a1", 600, "s1"), ("2024-01-10", 1, 1, "ex", "a1", 400, "s1"), ("2024-01-10", 2, 1, "ey", None, 200, "s1"),
                           ("2024-01-11", 1, 1, "ex", "a1", 80, "s1"), ("2024-01-12", 1, 1, "ex", "a1", 5, "s1"), ("2024-01-12", 9, None, "zz", "a1", 7, "s1"))
    delivery = cases.table(spark, schemas.IMPRESSIONS_REPORT, "date pad_id block_id eid2 app_id impressions clicks space_id",
                           ("2024-01-10", 1, 1, "ex", "a1", 600, 12, "s1"), ("2024-01-10", 1, 1, "ex2", "a1", 200, 2, "s1"), ("2024-01-10", 2, 1, "ey", None, 150, 3, "s1"),
                           ("2024-01-11", 2, 1, "ey", "a1", 40, 1, "s1"), ("2024-01-12", 9, None, "zz", "a1", 6, 0, "s1"))
    mart = ops.traffic_mart(requests, delivery, cases.devices(spark), cases.formats(spark), audience)
    got = mart.select(F.dayofmonth("date1"), "format", "eid22", "surface_group1", "app_idn", "requests", "im_imp", "clicks", "b2c_type").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (10, "Banner", "Model X", "Devices", "a1", 750, 600, 12, "b2c"),
        (10, "Banner", "Model X02", "Devices", "a1", 250, 200, 2, "b2b2c"),
        (10, "Rewarded Video", "Model Y", "TV", "no data", 200, 150, 3, "b2c"),
        (11, "Banner", "Model X", "Devices", "a1", 80, None, None, "b2c"),
        (11, "Banner", "Model X02", "Devices", "a1", 0, None, None, "b2b2c"),
        (11, "Rewarded Video", "Model Y", "TV", "a1", None, 40, 1, "b2c"),
        (12, "Banner", "Model X", "Devices", "a1", 3, None, None, "b2c"),
        (12, "Banner", "Model X02", "Devices", "a1", 3, None, None, "b2b2c"),
        (12, "no data", "no data", "no data", "a1", 7, None, None, "b2c"),
        (12, "no data", "no data", "no data", "a1", None, 6, 0, "b2c"),
    ], key=str)


def test_stored_mart_appends(spark, scratch):
    d = data_dir("sf0.001")
    path = f"{scratch}/mart"
    once = jobs.stored_traffic_mart(spark, d, path).count()
    assert once == jobs.traffic_mart(spark, d).count() > 0
    assert jobs.stored_traffic_mart(spark, d, path).count() == 2 * once
    assert marts.read_traffic_mart(spark, path).columns == schemas.TRAFFIC_MART.fieldNames()


def test_mart_needs_only_its_tables(spark, scratch):
    import os

    for name in ("requests_report", "impressions_report", "model_mapping", "adv_format_mapping", "xau_b2b2c"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert jobs.traffic_mart(spark, scratch).count() > 0
