"""Exact money arithmetic and lenient number parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money amounts are taken to the cent and summed as decimals, so sums are exact and independent of
# the order Spark adds partial sums in.
CENTS = "decimal(18,2)"


def cents(col: Column | str) -> Column:
    """A double amount taken to the cent as ``decimal(18,2)`` (NULL stays NULL)."""
    return F.col(col).cast(CENTS) if isinstance(col, str) else col.cast(CENTS)


def sum_exact(col: Column | str) -> Column:
    """Exact decimal sum of an amount taken to the cent."""
    return F.sum(cents(col))


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, as a double.

    Both inputs are exact decimals with at most ``scale`` fractional digits (sums of cents). The
    quotient is rounded with integer arithmetic in one step, so a ratio just below a half step is
    never rounded twice. NULL when the denominator is NULL or 0.
    """
    unit = 10**scale
    num = (numerator * unit).cast("bigint")
    den = (denominator * unit).cast("bigint")
    # round(|n| / |d|, scale) == (2 * unit * |n| + |d|) div (2 * |d|) / unit, all in integers.
    steps = F.call_function("div", F.abs(num) * (2 * unit) + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -steps).otherwise(steps)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(signed / unit)


def int32_lenient(text: Column) -> Column:
    """Read text as a 32-bit integer the lenient way: sign, digits, a fraction dropped toward zero.

    ``'12.7'`` gives 12 and ``'-3'`` gives -3; anything else (``'-'``, ``'abc'``, ``''``) and values
    outside the 32-bit range (``'3000000000'``) give NULL. The result is a ``bigint`` column holding
    32-bit values, ready to be summed without overflow.
    """
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.[0-9]*)?\z", 1)
    value = F.when(whole != "", whole.try_cast("bigint"))
    in_range = value.between(-(2**31), 2**31 - 1)
    return F.when(in_range, value)


def digits_to_long(text: Column) -> Column:
    """Text made only of ASCII digits, as a ``bigint``; NULL otherwise or when it does not fit."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def value_magnitude(value: Column) -> Column:
    """Order of magnitude of a whole decimal: digits minus one, and -1 for zero."""
    digits = F.length(F.abs(value).cast("decimal(38,0)").cast("string"))
    return F.when(value == 0, F.lit(-1)).otherwise(digits - 1).cast("int")
