"""Numeric expressions: rounding rules and exact decimal means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2_half_even(col: Column | str) -> Column:
    """x*100 in double arithmetic, rounded to the nearest integer (ties to even), /100.

    This is how a float column is rounded by scaling: 0.125 -> 0.12, 0.545 -> 0.55,
    1.015 -> 1.01, 2.675 -> 2.68 (the binary value decides, not the decimal text).
    """
    c = _c(col)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def half_up_cents(numerator: Column, denominator: Column) -> Column:
    """Round numerator/denominator half up (away from zero) using integer arithmetic.

    Both arguments are integral; the result is a long. Used with amounts in cents,
    so a mean of 2-place decimals is rounded exactly, without an intermediate scale.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    a = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    b = (den * 2).cast("decimal(38,0)")
    # (a - a mod b) / b is an exact integer, so no division scale can round it.
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.signum(num).cast("long") * q


def exact_mean_half_up(col: Column | str, out_type: str = "decimal(16,2)") -> Column:
    """Aggregate: exact mean of a 2-place decimal column rounded half up to 2 places.

    Nulls are ignored; an empty or all-null group gives null.
    """
    c = _c(col)
    cents = F.sum((c.cast("decimal(20,2)") * 100).cast("decimal(38,0)"))
    n = F.count(c)
    return F.when(n > 0, (half_up_cents(cents, n).cast("decimal(38,0)") / 100)
                  .cast(out_type))


def log1p_value(col: Column | str) -> Column:
    """Natural log of 1 + x as a double; null at or below -1."""
    c = _c(col).cast("double")
    return F.when(c > -1, F.log1p(c))
