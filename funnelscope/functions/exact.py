"""Exact decimal ratios rounded half away from zero.

Spark divides decimals to a limited scale, and doubles are inexact, so a ratio
such as 23 / 160 * 100 can round to 14.37 instead of 14.38.  Here every ratio is
kept as a fraction of two integers (money in cents) and rounded once, with
integer division:

    round(n / d, s) = sign * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) * 10^-s

Integers are carried as decimal(38,0), so numerators up to 38 digits are exact,
and a result too large for its type raises an error instead of wrapping.
A zero or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, int):
        return F.lit(Decimal(c))
    return F.lit(c)


def integer(c) -> Column:
    """An integral value as decimal(38,0)."""
    return _col(c).cast(INT38)


def units(col, scale: int) -> Column:
    """An exact decimal with `scale` places as an integer count of 10^-scale."""
    col = _col(col)
    if scale == 0:
        return col.cast(INT38)
    return (col * F.lit(10**scale)).cast(INT38)


def round_div(n, d, scale: int) -> Column:
    """n / d rounded half away from zero to `scale` places, as decimal(20, scale).

    n and d must hold integral values; the result is NULL when d is 0 or NULL.
    """
    n = integer(n)
    d = F.nullif(integer(d), F.lit(Decimal(0)).cast(INT38))
    num = (F.abs(n) * F.lit(Decimal(2 * 10**scale))).cast(INT38) + F.abs(d)
    den = (F.abs(d) * F.lit(Decimal(2))).cast(INT38)
    num = num.cast(INT38)
    # (num - num % den) / den is an exact integer quotient in decimal
    # arithmetic; Spark's `div` would return a bigint that wraps on overflow.
    q = ((num - num % den) / den).cast(INT38)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = f"decimal(20,{scale})"
    if scale == 0:
        return signed.cast(out)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(out)


def ratio(num, den, scale: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den rounded half away from zero, for exact decimals of known scales."""
    return round_div(
        units(num, num_scale) * F.lit(Decimal(10**den_scale)),
        units(den, den_scale) * F.lit(Decimal(10**num_scale)),
        scale,
    )


def pct(part, whole, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """100 * part / whole rounded to 2 places half away from zero; NULL if whole is 0."""
    return round_div(
        units(part, part_scale) * F.lit(Decimal(100 * 10**whole_scale)),
        units(whole, whole_scale) * F.lit(Decimal(10**part_scale)),
        2,
    )


def money_pct(part, whole) -> Column:
    """pct() of two money amounts with 2 decimal places."""
    return pct(part, whole, 2, 2)


def mean(total, count, scale: int = 2, total_scale: int = 2) -> Column:
    """total / count rounded to `scale` places; NULL when count is 0."""
    return ratio(total, count, scale, num_scale=total_scale)


@dataclass(frozen=True)
class Frac:
    """An exact rational value num / den, both integral decimal(38,0) columns."""

    num: Column
    den: Column

    @staticmethod
    def of(col, scale: int = 0) -> "Frac":
        return Frac(units(col, scale), integer(10**scale))

    def __mul__(self, other: "Frac") -> "Frac":
        return Frac((self.num * other.num).cast(INT38), (self.den * other.den).cast(INT38))

    def __add__(self, other: "Frac") -> "Frac":
        return Frac(
            (self.num * other.den + other.num * self.den).cast(INT38),
            (self.den * other.den).cast(INT38),
        )

    def __sub__(self, other: "Frac") -> "Frac":
        return self + Frac(-other.num, other.den)

    def __truediv__(self, other: "Frac") -> "Frac":
        return Frac((self.num * other.den).cast(INT38), (self.den * other.num).cast(INT38))

    def round(self, scale: int) -> Column:
        return round_div(self.num, self.den, scale)

    def pct_of(self, whole: "Frac") -> Column:
        """100 * self / whole, rounded to 2 places."""
        return round_div(
            (self.num * whole.den * F.lit(Decimal(100))).cast(INT38),
            (self.den * whole.num).cast(INT38),
            2,
        )


def money_text(amount) -> Column:
    """'$' then the amount at 2 places with thousands separators ('$1,234.50', '$-12.00')."""
    amount = _col(amount)
    rounded = F.round(amount.cast("decimal(38,6)"), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))
