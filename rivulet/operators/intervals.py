"""How many intervals run at once: a sweep over their starts and ends, cut by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_concurrency(intervals: DataFrame, start: str, end: str, full_at: int) -> DataFrame:
    """day, peak_running and saturated_seconds for each day on which an interval runs.

    An interval holds its start but not its end, so one that ends when another starts
    doesn't overlap it.  Intervals without a start or end, or that end before they begin,
    are left out.  saturated_seconds is the time with ``full_at`` or more intervals.

    Each day is swept on its own, beginning with the number that earlier days left
    running; that number comes from one row per day.
    """
    steps = intervals.where(F.col(end) > F.col(start)).select(F.inline(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))))
    days = steps.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first is not null").select(
        F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("step"))
    moments = steps.union(days).groupBy(F.to_date("at").alias("day"), "at").agg(F.sum("step").alias("step"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left = moments.groupBy("day").agg(F.sum("step").alias("step")).select(
        "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("day").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_day), F.date_add("day", 1).cast("timestamp_ntz"))
    running = moments.join(left, "day").select(
        "day", (F.col("carried") + F.sum("step").over(in_day)).alias("running"),
        (F.timestamp_diff("MICROSECOND", F.col("at"), until) / 1e6).alias("seconds"))
    return running.groupBy("day").agg(
        F.max("running").alias("peak_running"),
        F.sum(F.when(F.col("running") >= full_at, F.col("seconds")).otherwise(0.0)).alias("saturated_seconds")).where("peak_running > 0")
