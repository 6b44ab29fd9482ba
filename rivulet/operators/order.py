"""Sorting, top-k and sampling."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.conditions import col
from rivulet.operators.window import SortKey, keys_of, number_rows, refuse_streaming
from rivulet.session import work_dir

# Up to this many rows a "first n" is a take of each task, merged in one task.
# Beyond it that task would receive n rows from every other one.
SMALL_LIMIT = 1_000


def first_n(df: DataFrame, keys: Sequence[SortKey], n: int, rank_column: str | None = None,
            small_limit: int = SMALL_LIMIT) -> DataFrame:
    """The first ``n`` rows in ``keys`` order, optionally with their 1-based rank.

    Up to ``small_limit`` rows this is a take (each task keeps its best ``n``
    and one task merges them).  Beyond it, the rows are numbered in parallel by
    range partitioning and filtered on the number, so no task ever merges
    ``n`` rows from every partition.
    """
    if n > small_limit:
        ranked = number_rows(df, list(keys), id_column="__rank").filter(F.col("__rank") <= n)
        if rank_column:
            return ranked.select(F.col("__rank").alias(rank_column), *[col(c) for c in df.columns])
        return ranked.drop("__rank")
    picked = df.orderBy(*[k.order() for k in keys]).limit(n)
    if not rank_column:
        return picked
    # ``picked`` holds at most ``small_limit`` rows, so this window is small.
    w = Window.orderBy(*[k.order() for k in keys])
    return picked.select(F.row_number().over(w).cast("bigint").alias(rank_column),
                         *[col(c) for c in df.columns])


def sort(df: DataFrame, sort_columns: Sequence, limit: int | None = None) -> DataFrame:
    """Sort on several keys; ascending puts nulls last and descending first
    unless a key says otherwise.  ``limit > 0`` keeps the first rows (a
    top-k, see :func:`first_n`); ``limit <= 0`` means no limit."""
    keys = keys_of(sort_columns)
    refuse_streaming(df, "sort")
    if limit is not None and limit > 0:
        return first_n(df, keys, limit)
    return df.orderBy(*[k.order() for k in keys])


def top_k(df: DataFrame, sort_columns: Sequence, k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows in sort order with their 1-based rank (``k <= 0``: all rows)."""
    keys = keys_of(sort_columns)
    if k is None or k <= 0:
        return number_rows(df, keys, id_column=rank_column)
    return first_n(df, keys, k, rank_column)


def sample_first(df: DataFrame, n: int, small_limit: int = SMALL_LIMIT) -> DataFrame:
    """The first ``n`` rows in scan order (``n = 0`` gives an empty result).

    A preview of at most ``small_limit`` rows is a plain limit.  For larger ``n``
    every task keeps its own first ``n`` rows in the work folder; the counts of
    the tasks before it then tell how many of them each one gives, so no rows
    are moved.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if n <= small_limit:
        return df.limit(n)
    refuse_streaming(df, "a preview of more than a small number of rows")
    work_dir(df.sparkSession)
    scan_id = F.monotonically_increasing_id()  # task number and position in it
    taken = (df.withColumn("__task", F.shiftright(scan_id, 33)).withColumn("__pos", scan_id.bitwiseAND((1 << 33) - 1))
             .filter(F.col("__pos") < n).checkpoint())
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    quota = (taken.groupBy("__task").agg(F.count(F.lit(1)).alias("held"))
             .select("__task", (F.lit(n) - F.coalesce(F.sum("held").over(before), F.lit(0))).alias("__quota")))
    return taken.join(F.broadcast(quota), "__task").filter(F.col("__pos") < F.col("__quota")) \
        .drop("__task", "__pos", "__quota")


def sample_random(df: DataFrame, n: int, seed: int = 42,
                  prefilter_above: int = SMALL_LIMIT) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen at random, repeatable by ``seed``.

    Rows are ranked by a 64-bit hash of their values and the seed, so the
    sample does not depend on partitioning or input order.  Above ``prefilter_above``,
    rows whose hash falls above a threshold chosen to keep roughly ``n`` rows
    (with a safety margin) are dropped first, so the final sort sees only a
    little more than ``n`` rows; if the margin ever falls short the exact path
    over all rows is taken.
    """
    refuse_streaming(df, "random sample of exactly n rows")
    if n <= 0:
        return df.limit(0)
    h = F.xxhash64(*[col(c) for c in df.columns], F.lit(seed))
    keyed = df.withColumn("__h", h)
    if n > prefilter_above:
        total = df.count()
        if total > n:
            share = min(1.0, n / total + 6 * math.sqrt(n) / total)
            # xxhash64 is uniform over the signed 64-bit range
            cut = -(2 ** 63) + share * (2 ** 64)
            kept = keyed.filter(F.col("__h") < F.lit(int(min(cut, 2 ** 63 - 1))))
            if kept.count() >= n:
                keyed = kept
    order = [SortKey("__h")] + [SortKey(c) for c in df.columns]
    return first_n(keyed, order, n).drop("__h")


def sample_percent(df: DataFrame, percent: float) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability percent/100."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in (0, 100]")
    if percent == 100:
        return df
    return df.sample(withReplacement=False, fraction=percent / 100.0)
