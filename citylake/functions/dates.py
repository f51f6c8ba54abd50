"""Date keys and calendar attributes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """A date or timestamp as an int ``yyyymmdd``, taken from its calendar date as stored."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_text(col: Column | str, missing: str = "N/A") -> Column:
    """An int date key as ``YYYY-MM-DD`` text; ``missing`` for a null key."""
    k = _c(col)
    text = F.format_string(
        "%04d-%02d-%02d", (k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100
    )
    return F.when(k.isNull(), F.lit(missing)).otherwise(text)


def date_key_to_date(col: Column | str) -> Column:
    """An int date key as a date; null for a null key or one that names no real day."""
    k = _c(col)
    return F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd")


def date_key_year(col: Column | str) -> Column:
    """The year of an int date key (integer division by 10000)."""
    return (_c(col).cast("long") / 10000).cast("int")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: ISO week, Sunday = 1 day numbers and a weekend flag."""
    d = _c(date_col)
    dow = F.dayofweek(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow.isin(1, 7),
    }
