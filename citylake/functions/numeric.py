"""Exact decimal arithmetic on top of Spark's integer types.

Money and distances arrive as doubles that stand for decimal numbers such as
9.37. Summing the doubles and rounding the result drifts by a cent in a few
groups; converting each value to whole units of ``10**-scale`` first keeps
sums exact, and rounding a ratio of two integers is exact too. All helpers
return Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_units(col: Column | str, scale: int) -> Column:
    """The decimal value written as ``col`` in whole units of 10**-scale, as a long.

    The double is read through its shortest decimal form, so 9.37 gives 937 at
    scale 2. Values beyond the long range or not finite give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    dec = c.try_cast(T.DecimalType(38, scale))
    return (dec * F.lit(10**scale)).try_cast(T.LongType())


def sum_units(col: Column | str, scale: int) -> tuple[Column, Column]:
    """The exact sum of a column in units of 10**-scale, and how many values it has.

    Values below a billion units add up as longs, which holds billions of them in a
    group; larger ones, which are rare, add up as decimals. Values that are not
    finite or have more than 38 digits do not count.
    """
    value = F.col(col) if isinstance(col, str) else col
    most = 10 ** (9 - scale)
    small = F.when(F.abs(value) < most, to_units(value, scale))
    large = F.when(F.abs(value) >= most, (value.try_cast(T.DecimalType(38, scale)) * F.lit(10**scale)).try_cast(T.DecimalType(38, 0)))
    count = F.count(small) + F.count(large)
    total = F.coalesce(F.sum(small), F.lit(0)).cast(T.DecimalType(38, 0)) + F.coalesce(F.sum(large), F.lit(0))
    return F.when(count > 0, total.cast(T.DecimalType(38, 0))), count


def _expr(template: str, **cols: str) -> Column:
    return F.expr(template.format(**{k: f"`{v}`" for k, v in cols.items()}))


def units_to_double(units_col: str, scale: int) -> Column:
    """Units of 10**-scale back to a double."""
    return _expr("CAST({u} AS DOUBLE) / " + str(10**scale), u=units_col)


def round_units_half_away(units_col: str, from_scale: int, to_scale: int) -> Column:
    """Round a units value to ``to_scale`` places, halves away from zero, as a double."""
    return round_ratio_half_away(units_col, None, from_scale, to_scale)


def round_ratio_half_away(
    num_col: str, den_col: str | None, from_scale: int, to_scale: int
) -> Column:
    """Round (num / 10**from_scale) / den to ``to_scale`` places, halves away from zero.

    Works only with whole numbers: with d = 10**(from_scale - to_scale), the
    rounded magnitude is (2|num| + d*den) over (2*d*den), rounded down. A null
    numerator or a zero or null denominator gives null.
    """
    n, unit, missing = _whole(num_col, den_col, from_scale, to_scale)
    q = _floor_quotient(f"(2 * abs({n}) + {unit})", f"(2 * {unit})")
    rounded = f"CASE WHEN {missing} THEN NULL WHEN {n} < 0 THEN -{q} ELSE {q} END"
    return F.expr(f"CAST({rounded} AS DOUBLE) / {10**to_scale}")


def round_ratio_half_even(
    num_col: str, den_col: str | None, from_scale: int, to_scale: int
) -> Column:
    """Round (num / 10**from_scale) / den to ``to_scale`` places, halves to even, as a double.

    Whole numbers only: with D = 10**(from_scale - to_scale) * den, the quotient
    q = floor(num / D) moves up when the remainder is above half of D, or exactly
    half and q is odd. A null or zero denominator gives null.
    """
    n, unit, missing = _whole(num_col, den_col, from_scale, to_scale)
    q, r = _floor_quotient(n, unit), f"pmod({n}, {unit})"
    rounded = (
        f"CASE WHEN {missing} THEN NULL "
        f"WHEN 2 * {r} > {unit} OR (2 * {r} = {unit} AND pmod({q}, 2) = 1) THEN {q} + 1 ELSE {q} END"
    )
    return F.expr(f"CAST({rounded} AS DOUBLE) / {10**to_scale}")


def _whole(num_col: str, den_col: str | None, from_scale: int, to_scale: int) -> tuple[str, str, str]:
    """SQL for the numerator, the denominator in its units, and whether either is missing.

    Both are decimals, as a ratio in cents can pass the range of longs.
    """
    if to_scale > from_scale:
        raise ValueError("to_scale must not exceed from_scale")
    n = f"CAST(`{num_col}` AS DECIMAL(38, 0))"
    den = f"CAST(`{den_col}` AS DECIMAL(20, 0))" if den_col else "CAST(1 AS DECIMAL(20, 0))"
    return n, f"({10 ** (from_scale - to_scale)} * {den})", f"{n} IS NULL OR {den} IS NULL OR {den} = 0"


def _floor_quotient(num: str, den: str) -> str:
    """SQL for num / den, rounded down; the division itself is exact."""
    return f"(({num} - pmod({num}, {den})) / {den})"
