"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from admarts import schemas


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_no_data(c: str | Column) -> Column:
    """The value, or ``'no data'`` when it is NULL."""
    return F.coalesce(col(c), F.lit(schemas.NO_DATA))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """True division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def month_of(d: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(col(d), "month")


def period_start(d: str | Column, grain: str) -> Column:
    """Start of the reporting period holding ``d``: the day itself, the Monday
    on or before it, or the first day of its month."""
    if grain == "day":
        return col(d)
    if grain == "week":
        return F.trunc(col(d), "week")
    if grain == "month":
        return F.trunc(col(d), "month")
    raise ValueError(f"unknown grain {grain!r}; use one of {schemas.GRAINS}")


def channel(model: str | Column, partner_models: Iterable[str] = schemas.PARTNER_MODELS) -> Column:
    """``'b2b2c'`` for partner device models, ``'b2c'`` for everything else,
    unknown devices included."""
    return F.when(col(model).isin(*partner_models), F.lit("b2b2c")).otherwise(F.lit("b2c"))


def paid_flag(income_source: str | Column, paid_sources: Iterable[str] = schemas.PAID_SOURCES) -> Column:
    """1 for a paid income source (exact spelling), 0 for self-promotion,
    misspelt labels and NULL."""
    return F.when(col(income_source).isin(*paid_sources), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_paid(income_source: str | Column, paid_sources: Iterable[str] = schemas.PAID_SOURCES) -> Column:
    return F.coalesce(col(income_source).isin(*paid_sources), F.lit(False))


def platform_share(
    display_format: str | Column,
    shared_formats: Iterable[str] = schemas.SHARED_FORMATS,
    share: float = schemas.PLATFORM_SHARE,
    default: float = 1.0,
) -> Column:
    """Share of net revenue the platform keeps (``comm``)."""
    return (
        F.when(col(display_format).isin(*shared_formats), F.lit(float(share)))
        .otherwise(F.lit(float(default)))
        .cast("double")
    )


def sum_or_zero(c: str | Column) -> Column:
    """Sum that counts NULLs as 0 and is 0 for a group without values."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("long")


def round_half_up(c: str | Column) -> Column:
    """Whole-number rounding, halves away from zero, as BIGINT."""
    return F.round(col(c), 0).cast("long")
