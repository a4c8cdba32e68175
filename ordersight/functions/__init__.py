"""Column expressions used by the jobs; all are native Spark expressions."""

from ordersight.functions.calendar import calendar_columns, month_start
from ordersight.functions.durations import floor_days
from ordersight.functions.geodesic import geodesic_km
from ordersight.functions.labels import (
    as_percent, correlation_strength, quantity_bucket, repeat_label)
