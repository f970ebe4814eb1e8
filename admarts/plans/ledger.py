"""Intake of ledger lines: repair keys, and set aside what can't be used.

A payment reaches its delivery only if campaign id and format code are spelt
as the delivery spells them. :func:`take_in_ledger` checks lines as they arrive
and writes three tables: ``checked`` (every line as it came, with the outcome),
``payment`` (the usable lines with clean keys, which the revenue jobs can read
in place of the raw ledger) and ``quarantine`` (the others, with the reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts import schemas
from admarts.session import fresh_location
from admarts.sources import load_sources
from admarts.sources.tables import table_path


def check_lines(payments: DataFrame, impressions: DataFrame, formats: DataFrame) -> DataFrame:
    """Every ledger line with id_clean, number_clean, status and reason.

    Campaign ids lose outer white space, then a leading ``RK-``; format codes
    lose white space and go to upper case. A line without a known campaign, a
    known format or one of its amounts is ``quarantined``, any other is
    ``repaired`` or ``ok``. Negative amounts are corrections and stay.
    """
    campaigns = impressions.select(F.col("flight_id").cast("string").alias("id_clean")).distinct()
    codes = formats.select(F.col("adv_format_com").alias("number_clean")).distinct()
    lines = payments.withColumns({
        "id_clean": F.regexp_replace(F.regexp_replace("id_im", r"^\s+|\s+$", ""), "^RK-", ""),
        "number_clean": F.upper(F.regexp_replace("number1", r"^\s+|\s+$", "")),
    })
    lines = lines.join(campaigns.withColumn("_campaign", F.lit(True)), "id_clean", "left")
    lines = lines.join(codes.withColumn("_code", F.lit(True)), "number_clean", "left")
    reason = (
        F.when(F.col("_campaign").isNull(), "unknown_campaign")
        .when(F.col("_code").isNull(), "unknown_format")
        .when(F.col("amount").isNull() | F.col("gross_revenue").isNull(), "missing_amount")
    )
    changed = ~F.col("id_clean").eqNullSafe(F.col("id_im")) | ~F.col("number_clean").eqNullSafe(F.col("number1"))
    status = F.when(reason.isNotNull(), "quarantined").when(changed, "repaired").otherwise("ok")
    return lines.select(*payments.columns, "id_clean", "number_clean", status.alias("status"), reason.alias("reason"))


def take_in_ledger(payments: DataFrame, impressions: DataFrame, formats: DataFrame, path: str) -> DataFrame:
    """Check the lines, append them to the three tables below ``path`` and return the checked ones."""
    spark, columns = payments.sparkSession, schemas.PAYMENT.fieldNames()
    checked = check_lines(payments.select(*columns), impressions, formats)
    batch = fresh_location(spark, "ledger_intake")
    checked.write.parquet(batch)
    checked = spark.read.schema(checked.schema).parquet(batch)
    clean = {"id_im": F.col("id_clean"), "number1": F.col("number_clean")}
    checked.write.mode("append").parquet(table_path(path, "checked"))
    checked.where("reason IS NULL").withColumns(clean).select(*columns).write.mode("append").parquet(table_path(path, "payment"))
    checked.where("reason IS NOT NULL").select(*columns, "reason").write.mode("append").parquet(table_path(path, "quarantine"))
    return checked


def ledger_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the whole ledger and return every line with its outcome."""
    src = load_sources(spark, source_dir)
    return take_in_ledger(src.payments, src.impressions, src.formats, fresh_location(spark, "ledger"))
