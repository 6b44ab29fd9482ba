"""What was known before each event of a sequence, per key and per column.

Events of one key can be a large share of all events, so a key's sequence is cut by
day: within a day the values are carried from row to row, and from day to day by one
small row for each key and day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A time before all others, for values that held before a sequence begins.
BEGINNING = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def beginning() -> Column:
    return F.expr(BEGINNING)


def with_last_known(events: DataFrame, key: str, time: str, then_by: Sequence[str], columns: Sequence[str],
                    prefix: str = "last_") -> DataFrame:
    """Append, for each of ``columns``, the last value that isn't null among earlier events of the same key.

    Events are in order of ``time``, then of the ``then_by`` columns.  Each column is
    decided on its own; it is null where no earlier event has a value.  Events without
    a key have no earlier events.
    """
    order = [F.col(time), *[F.col(c) for c in then_by]]
    events = events.withColumn("__day", F.to_date(time))
    within = Window.partitionBy(key, "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_day = events.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"__same_{c}") for c in columns])
    days = events.groupBy(key, "__day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in columns])
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "__day", *[F.last(c, ignorenulls=True).over(before).alias(f"__carried_{c}") for c in columns])
    joined = same_day.join(carried, [key, "__day"], "left")
    has_key = F.col(key).isNotNull()
    return joined.select(
        *[c for c in events.columns if c != "__day"],
        *[F.when(has_key, F.coalesce(f"__same_{c}", f"__carried_{c}")).alias(f"{prefix}{c}") for c in columns])
