"""Whole-day differences of elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_days(start: Column, end: Column) -> Column:
    """floor((end - start) / 24 hours) as bigint; null when either is null.

    Elapsed time is floored, also when negative: -36 hours gives -2 and
    +36 hours gives 1.  ``datediff`` would count date boundaries instead.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
