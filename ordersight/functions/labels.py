"""Small labelling and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repeat_label(gap_days: Column, days: int) -> Column:
    """1 when a second order exists and came fewer than ``days`` whole days
    after the first, else 0."""
    return F.when(gap_days.isNotNull() & (gap_days < F.lit(days)), F.lit(1)).otherwise(F.lit(0))


def as_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half to even.  Multiplying first keeps ties
    exact: 23 of 160 is 14.375 and gives 14.38."""
    return F.bround(F.lit(100.0) * part / whole, places)


def round_even(x: Column, places: int = 2) -> Column:
    return F.bround(x, places)


def quantity_bucket(n: Column) -> Column:
    """'>1.0' for more than one unit, '1.0' for one; null stays null."""
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n > 1, F.lit(">1.0"))
            .otherwise(F.format_string("%.1f", n.cast("double"))))


def correlation_strength(r: Column) -> Column:
    """'S' above 0.75, 'M' above 0.5, 'W' above 0.25 in absolute value, else ''."""
    a = F.abs(r)
    return (F.when(a > 0.75, F.lit("S")).when(a > 0.5, F.lit("M"))
            .when(a > 0.25, F.lit("W")).otherwise(F.lit("")))
