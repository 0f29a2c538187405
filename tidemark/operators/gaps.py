"""Customers whose usual daily movements stop for some days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_GAP = 3
#: A customer is usual who was active on this many of the days before a gap.
LEAST_ACTIVE = 20
DAYS_BEFORE = 28


def flow_gaps(state: DataFrame, least_gap: int = LEAST_GAP, least_active: int = LEAST_ACTIVE, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Gaps of at least ``least_gap`` days in the movements of customers who usually have some every day.

    ``state`` needs ``customer_id`` and ``txn_date``; rows without one of them are left out. A gap that no
    later movement ends lasts until the latest date of all. ``active_days`` and ``n_movements`` count the customer's
    days and movements in the ``days_before`` days before the gap.
    """
    # A customer has one row a day from here on, however many movements.
    days = state.where("customer_id is not null and txn_date is not null").groupBy("customer_id", "txn_date").agg(F.count("*").alias("n"))
    last = days.agg(F.max("txn_date")).first()[0]
    order = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date"))
    before = order.rangeBetween(1 - days_before, 0)
    following = F.lead("txn_date").over(order)
    gaps = days.select(
        "customer_id",
        F.date_add("txn_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")).alias("gap_end"),
        following.isNull().alias("still_open"),
        F.count("*").over(before).alias("active_days"),
        F.sum("n").over(before).alias("n_movements"),
    )
    gaps = gaps.withColumn("n_days", F.date_diff("gap_end", "gap_start") + 1)
    gaps = gaps.where((F.col("n_days") >= least_gap) & (F.col("active_days") >= least_active))
    return gaps.select("customer_id", "gap_start", "gap_end", "n_days", "still_open", "active_days", "n_movements")
