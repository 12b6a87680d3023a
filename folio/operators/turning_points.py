"""When the mean rating of a group's reviews changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def turning_points(ratings: DataFrame, least: int = 10, group: str = "asin", time: str = "review_time") -> DataFrame:
    """Each group's split into an earlier and a later period that tells their mean ratings apart best.

    ``ratings`` has ``group``, ``time`` and ``rating``, a row per review. Both
    periods have at least ``least`` reviews, and reviews of one instant stay
    together. ``gain`` is the variation that the split explains; gains that agree
    to 6 decimals are ties, which go to the earliest split. Groups without a
    gain have no row. ``turned_at`` is the later period's first instant.

    Running totals are summed by day first and within each day then, so a group
    with most of all reviews is never sorted in one task.
    """
    instants = ratings.groupBy(group, time).agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    instants = instants.withColumn("day", F.floor(F.unix_micros(time) / DAY))
    earlier_days = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every_day = Window.partitionBy(group)
    days = instants.groupBy(group, "day").agg(F.sum("n").alias("day_n"), F.sum("s").alias("day_s"))
    days = days.select(
        group,
        "day",
        *(F.coalesce(F.sum(f"day_{c}").over(earlier_days), F.lit(0)).alias(f"{c}_days") for c in "ns"),
        *(F.sum(f"day_{c}").over(every_day).alias(f"{c}_all") for c in "ns"),
    )
    earlier = Window.partitionBy(group, "day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    n, s = (F.col(f"{c}_days") + F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in "ns")
    splits = instants.join(days, [group, "day"]).select(group, time, "n_all", "s_all", n.alias("n_before"), s.alias("s_before"))
    splits = splits.withColumn("n_after", F.col("n_all") - F.col("n_before"))
    splits = splits.where((F.col("n_before") >= least) & (F.col("n_after") >= least)).select(
        group,
        F.col(time).alias("turned_at"),
        "n_before",
        "n_after",
        (F.col("s_before") / F.col("n_before")).alias("mean_before"),
        ((F.col("s_all") - F.col("s_before")) / F.col("n_after")).alias("mean_after"),
    )
    change = F.col("mean_after") - F.col("mean_before")
    splits = splits.withColumn("gain", F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * change * change)
    rank = F.struct(F.round("gain", 6), -F.unix_micros("turned_at"))
    columns = [c for c in splits.columns if c != group]
    best = splits.where(F.round("gain", 6) > 0).groupBy(group).agg(F.max_by(F.struct(*columns), rank).alias("best"))
    return best.select(group, "best.*")
