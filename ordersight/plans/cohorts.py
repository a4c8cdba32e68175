"""When people come back: the distribution of days to the second order, used to
choose the repeat window, and each month's new buyers followed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.orders import PERSON, TS, first_two_orders


def gap_cdf(gaps: DataFrame, buyer_rows: DataFrame, bins: int = 365) -> DataFrame:
    """Equal-width histogram of ``gap_days`` (last bin closed) with PDF and
    CDF over people, and the buyer-order rows of those people with their
    running share.  The per-bin table has ``bins`` rows, so its running sums
    are a window over a bounded table.  If nobody ordered twice, all bins are
    empty and have neither limits nor shares."""
    rows_per_person = buyer_rows.groupBy(PERSON).agg(F.count(F.lit(1)).alias("order_rows"))
    g = gaps.select(PERSON, F.col("gap_days").cast("double").alias("gap")).join(
        rows_per_person, PERSON, "left")
    rng = g.agg(F.min("gap").alias("mn"), F.max("gap").alias("mx"))
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    binned = g.select(F.least(F.floor((F.col("gap") - lo) / width) + 1, F.lit(bins))
                      .cast("int").alias("bin"), "order_rows")
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("people"),
                                       F.sum("order_rows").cast("bigint").alias("order_rows"))
    grid = gaps.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    t = grid.join(counts, "bin", "left").select(
        "bin", F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"))
    run = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    return t.select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("lower_days"),
        (lo + F.col("bin") * width).alias("upper_days"), "people",
        F.try_divide("people", F.sum("people").over(whole)).alias("pdf"),
        F.try_divide(F.sum("people").over(run), F.sum("people").over(whole)).alias("cdf"),
        "order_rows",
        F.try_divide(F.sum("order_rows").over(run), F.sum("order_rows").over(whole)).alias("row_cdf"))


def cohort_retention(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each month's new buyers in every month up to the latest order's.

    ``orders`` has one row per order of a person, ``payments`` the
    ``payment_value`` per order.  Returns per ``cohort`` (first day of the
    month of the first purchase) and ``month_no`` (calendar months since):
    its ``buyers``, those ``active`` in the month, those who ``returned`` for a
    second order by its end, the month's ``orders`` and what was ``spent`` on
    them, and ``spent_per_buyer`` since the first purchase.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    number = lambda c: (12 * (F.year(c) - F.year("cohort")) + F.month(c) - F.month("cohort")).cast("int")
    # Orders are added up per person and month before people's cohorts are
    # joined, so nobody has more rows there than the shop has months.
    monthly = orders.join(payments.select("order_id", "payment_value"), "order_id", "left").groupBy(
        PERSON, month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("payment_value").cast("decimal(38,10)")).alias("value"))
    people = first_two_orders(orders).select(
        PERSON, month("first_purchase").alias("cohort"), month("second_purchase").alias("second"))
    placed = monthly.join(people.select(PERSON, "cohort"), PERSON).groupBy("cohort", number("month").alias("month_no")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("n").alias("orders"), F.sum("value").alias("value"))
    back = people.where(F.col("second").isNotNull()).groupBy("cohort", number("second").alias("month_no")).agg(
        F.count(F.lit(1)).alias("back"))
    last = orders.select(month(TS).alias("month")).agg(F.max("month")).scalar()
    grid = people.groupBy("cohort").agg(F.count(F.lit(1)).alias("buyers")).withColumn("last", last).select(
        "cohort", "buyers", F.explode(F.sequence(F.lit(0), number("last"))).alias("month_no"))
    # One row per cohort and month from here on.
    rows = grid.join(placed, ["cohort", "month_no"], "left").join(back, ["cohort", "month_no"], "left")
    so_far = Window.partitionBy("cohort").orderBy("month_no")
    none = F.lit(0).cast("bigint")
    return rows.select(
        "cohort", "month_no", "buyers", F.coalesce("active", none).alias("active"),
        F.coalesce(F.sum("back").over(so_far), none).alias("returned"), F.coalesce("orders", none).alias("orders"),
        F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("spent"),
        (F.coalesce(F.sum("value").over(so_far).cast("double"), F.lit(0.0)) / F.col("buyers")).alias("spent_per_buyer"))
