"""Display formats for report fields, as Column expressions.

Spark's ``format_number`` rounds half to even on the decimal form of a value
and groups thousands with commas; ``format_string('%.Nf')`` rounds halves up.
Each helper says which one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _bround_text(c: Column, places: int) -> Column:
    # Half-to-even rounding of the decimal form, written without separators.
    return F.format_number(F.bround(c.try_cast("decimal(38,10)"), places), places)


def dollars(col: Column | str, places: int = 2, separators: bool = True) -> Column:
    """``$1,234.56``; without separators ``$1234.56``. Halves round to even."""
    c = _c(col)
    text = _bround_text(c, places)
    if not separators:
        text = F.regexp_replace(text, ",", "")
    return F.concat(F.lit("$"), text)


def dollars_half_up(col: Column | str, places: int = 2) -> Column:
    """``$1,234.56`` with halves rounded away from zero on the decimal form."""
    c = _c(col).try_cast("decimal(38,10)")
    return F.concat(F.lit("$"), F.format_number(F.round(c, places), places))


def miles(col: Column | str, places: int = 1) -> Column:
    """``4.8 miles``; halves round to even, no separators."""
    return F.concat(F.regexp_replace(_bround_text(_c(col), places), ",", ""), F.lit(" miles"))


def percent(col: Column | str, places: int = 2) -> Column:
    """``0.50%``; halves round to even, no separators."""
    return F.concat(F.regexp_replace(_bround_text(_c(col), places), ",", ""), F.lit("%"))
