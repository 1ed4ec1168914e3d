"""Exact decimal helpers.

Integer division in Spark yields a double, and ``round`` on a double can land
on the wrong side of a half.  Ratios are therefore computed in integers and
rounded half up before they become decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2,
                  out_type: str = "decimal(10,2)") -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, exactly.

    Both sides are non-negative counts.  ``(2*10^s*n + d) div (2*d)`` is the
    half-up quotient scaled by ``10^s``; a zero denominator gives NULL.
    """
    factor = 10 ** scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = n * F.lit(2 * factor) + d
    bottom = d * F.lit(2)
    # (top - top mod bottom) / bottom is an exact integer quotient.
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    value = scaled / F.lit(factor).cast("decimal(38,0)")
    return F.when(d == 0, F.lit(None)).otherwise(value.cast(out_type))


def exact_amount(col: str | Column) -> Column:
    """A ``bigint`` amount widened so sums and products never overflow 64 bits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(20,0)")


def round_half_up(value: Column, out_type: str) -> Column:
    """Decimal casts in Spark round half up; ANSI mode fails on overflow."""
    return value.cast(out_type)
