"""Calendar parts of a purchase time, read as local time without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column) -> dict[str, Column]:
    """year, month, day, day_of_week (Monday = 0 .. Sunday = 6), is_weekend.

    ``weekday`` is Monday-based; ``dayofweek`` would be Sunday = 1.
    """
    dow = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": dow,
        "is_weekend": F.when(dow > 4, F.lit(1)).otherwise(F.lit(0)),
    }


def month_start(year: Column, month: Column) -> Column:
    """First day of the given calendar month as a date."""
    return F.make_date(year, month, F.lit(1))
