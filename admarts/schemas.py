"""Declared schemas of the source tables and the marts, plus the business rules
that the marts hard-code (device names, paid income sources, platform shares).

Every source is read with these schemas; a file that lacks a declared column or
stores it with another type is rejected (see ``admarts.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "DATE": T.DateType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def struct(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."`` using the
    handful of column types the tables hold."""
    fields = []
    for item in columns.replace("DECIMAL(18,2)", "DECIMAL(18;2)").split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)

REQUESTS_REPORT = struct(
    "date DATE, pad_id BIGINT, block_id BIGINT, adv_format STRING, eid2 STRING, "
    "app_id STRING, space_id STRING, requests BIGINT, loaded_at TIMESTAMP"
)

IMPRESSIONS_REPORT = struct(
    "id BIGINT, date DATE, income_source STRING, pad_id BIGINT, block_id BIGINT, "
    "adv_format STRING, flight_id BIGINT, campaign STRING, eid2 STRING, app_id STRING, "
    "space_id STRING, loads BIGINT, impressions BIGINT, viewable_impressions BIGINT, "
    "complete_views BIGINT, clicks BIGINT, loaded_at TIMESTAMP"
)

MODEL_MAPPING = struct("eid2 STRING, model STRING, surface_group STRING")

ADV_FORMAT_MAPPING = struct(
    "pad_id BIGINT, block_id BIGINT, adv_format1 STRING, block_inventar STRING, "
    "bp_format STRING, adv_format_com STRING"
)

XAU_B2B2C = struct(
    "server_received_date DATE, model STRING, surface_group STRING, "
    "active_users BIGINT, metric STRING"
)

COMPLETE_VIEWS = struct("flight_id BIGINT, month_ DATE, measure STRING")

PAYMENT = struct(
    "period1 DATE, number1 STRING, id_im STRING, rk_name STRING, "
    "gross_revenue DECIMAL(18,2), amount DECIMAL(18,2), month_end DATE, end_date DATE"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "requests_report": REQUESTS_REPORT,
    "impressions_report": IMPRESSIONS_REPORT,
    "model_mapping": MODEL_MAPPING,
    "adv_format_mapping": ADV_FORMAT_MAPPING,
    "xau_b2b2c": XAU_B2B2C,
    "complete_views": COMPLETE_VIEWS,
    "payment": PAYMENT,
}

# The traffic mart (aggregated_report), 14 columns in stored order.
TRAFFIC_MART = struct(
    "date1 DATE, format STRING, pad_id BIGINT, block_id BIGINT, block_inventar1 STRING, "
    "bp_format1 STRING, eid22 STRING, surface_group1 STRING, app_idn STRING, "
    "space_idn STRING, requests BIGINT, im_imp BIGINT, clicks BIGINT, b2c_type STRING"
)

# The revenue mart (com), 56 columns in stored order.
REVENUE_MART = struct(
    "id BIGINT, date DATE, pad_id BIGINT, block_id BIGINT, adv_format STRING, eid2 STRING, "
    "app_id STRING, space_id STRING, flight_id STRING, income_source STRING, campaign STRING, "
    "loads BIGINT, tru_imp BIGINT, viewable_impressions BIGINT, complete_views BIGINT, "
    "clicks BIGINT, datem DATE, measure STRING, impressions BIGINT, comm DOUBLE, "
    "app_name STRING, count_imp BIGINT, gross_revenue DOUBLE, revenue DOUBLE, format STRING, "
    "block_inventar1 STRING, model2 STRING, surface_group1 STRING, bp_format1 STRING, "
    "developers DOUBLE, gross_rk DOUBLE, selleru DOUBLE, gross DOUBLE, to_seller DOUBLE, "
    "paying_impressions BIGINT, sel DOUBLE, impressions_by_format BIGINT, s DOUBLE, q BIGINT, "
    "av DOUBLE, pct_seller DOUBLE, coef_paying_impressions DOUBLE, cpm DOUBLE, "
    "pct_seller_last DOUBLE, coef_paying_impressions_last INT, revenue_f DOUBLE, "
    "developers_f DOUBLE, gross_f DOUBLE, to_seller_f DOUBLE, revenue_ff DOUBLE, "
    "developers_ff DOUBLE, to_seller_ff DOUBLE, gross_ff DOUBLE, sum_app DOUBLE, "
    "client STRING, b2c_type STRING"
)

# Default label for a lookup miss or an unknown value.
NO_DATA = "no data"

# The blended device: requests logged under SOURCE_MODEL belong partly to
# TARGET_MODEL, split by daily active users of the SHARE_METRIC series.
SOURCE_MODEL = "Model X"
TARGET_MODEL = "Model X02"
TARGET_GROUP = "Devices"
SHARE_METRIC = "dau"

# Device models sold through partners (the b2b2c channel); all others are b2c.
PARTNER_MODELS = ("Model X02",)

# Income sources that are paid advertising; anything else is self-promotion.
PAID_SOURCES = ("Com", "Special projects")

# Display formats of which the platform keeps only PLATFORM_SHARE of net
# revenue (the rest goes to app developers); other formats keep all of it.
SHARED_FORMATS = ("Rewarded Video", "Fullscreen(COM)")
PLATFORM_SHARE = 0.2

# Billing measure meaning "billed per completed view"; any other measure bills
# raw impressions.
VIEW_MEASURE = "100% досмотр"

# Audience metric per reporting grain.
GRAIN_METRIC = {"day": "dau", "week": "wau", "month": "mau"}
GRAINS = ("day", "week", "month")
