"""De-duplication, sequential ids and top-k per group, built to survive skew.

* De-duplication keeps one row per key with a partially aggregated ``min``/
  ``max`` over a struct ``(order keys, row)`` rather than a window, so a key
  holding a third of all rows is reduced on the map side.
* Numbering (whole-table or restarting per group) never funnels a large
  table or a dominant group through one task: rows are range-partitioned on
  the order, checkpointed so the ranges stay fixed, numbered by position
  within each range, and shifted by offsets computed from one small
  aggregate over the range counts.
* Top-k per group first keeps the best ``k`` per (group, salt) and only then
  per group, so a hot group is split over many tasks.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.conditions import col


class SortKey:
    """A sort key with an explicit direction and null placement."""

    def __init__(self, column: str | Column, ascending: bool = True, nulls_last: bool | None = None):
        self.column = col(column) if isinstance(column, str) else column
        self.ascending = ascending
        # The default placement: ascending puts nulls last, descending first.
        self.nulls_last = ascending if nulls_last is None else nulls_last

    def order(self) -> Column:
        c = self.column
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()


def refuse_streaming(df: DataFrame, what: str) -> None:
    """Operators that need the whole input at once cannot run on a stream."""
    if df.isStreaming:
        raise ValueError(f"{what} needs the complete input and does not accept a streaming DataFrame")


def keys_of(order_by: Sequence) -> list[SortKey]:
    out = []
    for k in order_by:
        if isinstance(k, SortKey):
            out.append(k)
        elif isinstance(k, (str, Column)):
            out.append(SortKey(k))
        elif isinstance(k, dict):
            direction = str(k.get("direction", "asc")).lower()
            asc = direction != "desc"
            pos = k.get("nulls_position")
            out.append(SortKey(k["column"], asc,
                               None if pos is None else str(pos).lower() == "last"))
        else:
            out.append(SortKey(*k))
    return out


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column],
                order_by: Sequence[str | Column] | None = None, keep: str = "first", *,
                rows_are_copies: bool = False) -> DataFrame:
    """Keep one row per key.

    ``keep="first"`` takes the row with the smallest ``order_by`` values,
    ``"last"`` the largest; nulls sort last in both cases.  Without
    ``order_by`` any row of the key is kept.  Null keys form one group.  Ties
    on the order keys are broken by the row's own values, so the result is
    deterministic.  When rows sharing a key are known to be identical copies
    (``rows_are_copies``), a hash-based ``distinct`` does the work without the
    sort that keeping one arbitrary row of each key needs.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    if keep == "last" or order_by:
        refuse_streaming(df, "de-duplication with an order")
    keys = [col(k) if isinstance(k, str) else k for k in partition_by]
    if rows_are_copies and not order_by:
        return df.distinct()
    if not order_by:
        if all(isinstance(k, str) for k in partition_by):
            return df.dropDuplicates(list(partition_by))
        named = [k.alias(f"__k{i}") for i, k in enumerate(keys)]
        return (df.groupBy(*named).agg(F.any_value(F.struct(*[col(c) for c in df.columns])).alias("__row"))
                .select("__row.*"))
    orders = [col(o) if isinstance(o, str) else o for o in order_by]
    # nulls last both ways: for min, (is null, value); for max, (is not null, value)
    if keep == "first":
        parts = [p for o in orders for p in (o.isNull(), o)]
        pick = F.min
    else:
        parts = [p for o in orders for p in (o.isNotNull(), o)]
        pick = F.max
    sort_struct = F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)],
                           F.struct(*[col(c) for c in df.columns]).alias("row"))
    named = [k.alias(f"__k{i}") for i, k in enumerate(keys)]
    return df.groupBy(*named).agg(pick(sort_struct).alias("__best")).select("__best.row.*")


def number_within_groups(df: DataFrame, partition_by: Sequence[str | Column],
                         order_by: Sequence, id_column: str = "id", start_at: int = 1,
                         rows_per_range: int = 2_000_000, max_ranges: int | None = None) -> DataFrame:
    """Ids restarting at ``start_at`` in every group, placed as the first column.

    Large inputs are cut into ranges of the order (group keys, then
    ``order_by``) so that a group holding a third of all rows is numbered by
    many tasks; see :func:`number_rows`.
    """
    groups = [SortKey(p if isinstance(p, Column) else col(p)) for p in partition_by]
    keys = keys_of(order_by) if order_by else []
    return _ranged_numbering(df, groups, keys, id_column, start_at, rows_per_range, max_ranges)


def number_rows(df: DataFrame, order_by: Sequence, id_column: str = "id", start_at: int = 1,
                rows_per_range: int = 2_000_000, max_ranges: int | None = None) -> DataFrame:
    """Sequential ids over the whole table in ``order_by`` order, first column.

    Ids run from ``start_at`` without gaps.  With a total order the result is
    deterministic.  Small inputs (at most ``rows_per_range`` rows) are numbered
    by one window; larger ones are range-partitioned on the order, numbered by
    position in parallel and shifted by each range's offset, so no task holds
    more than about ``rows_per_range`` rows.
    """
    keys = keys_of(order_by)
    if not keys:
        raise ValueError("number_rows needs an order; use a total order for stable ids")
    return _ranged_numbering(df, [], keys, id_column, start_at, rows_per_range, max_ranges)


def _ranged_numbering(df: DataFrame, groups: list[SortKey], keys: list[SortKey], id_column: str,
                      start_at: int, rows_per_range: int, max_ranges: int | None) -> DataFrame:
    """Row numbers per group (or over the whole table without groups).

    Small inputs use one window.  Larger ones are range-partitioned on the
    composite order (groups, keys) into ``n`` partitions of about
    ``rows_per_range`` rows, sorted within each partition, tagged with the
    partition index and the row's position in it, and checkpointed to the
    shared work folder so the partitioning is fixed (a recomputation after a
    lost executor cannot move rows between ranges).  Without groups the id is
    the partition's offset (prefix sum of the ``n`` partition counts, joined
    from a table of ``n`` rows) plus the position.  With groups, rows are
    numbered per (partition, group) and only groups that continue across a
    partition boundary (at most two per partition) get an offset, so a group
    holding a third of all rows is numbered by many tasks.
    """
    from rivulet.session import work_dir

    refuse_streaming(df, "sequential ids")
    spark = df.sparkSession
    cols = [col(c) for c in df.columns]
    order = [g.order() for g in groups] + [k.order() for k in keys]
    group_cols = [g.column for g in groups]
    total = df.count()
    if max_ranges is None:
        max_ranges = 100_000
    n_ranges = min(max_ranges, max(1, math.ceil(total / rows_per_range)))
    if n_ranges <= 1:
        inner = [k.order() for k in keys] or [F.lit(1)]
        w = Window.partitionBy(*group_cols).orderBy(*inner) if group_cols else Window.orderBy(*inner)
        rn = (F.row_number().over(w) + F.lit(start_at - 1)).cast("bigint")
        return df.select(rn.alias(id_column), *cols)
    work_dir(spark)
    named = [c.alias(f"__g{i}") for i, c in enumerate(group_cols)]
    gnames = [f"__g{i}" for i in range(len(group_cols))]
    staged = (df.select(*cols, *named)
              .repartitionByRange(n_ranges, *order)
              .sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("__p"),
                      (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("__pos"))
              .checkpoint(eager=True))
    if not group_cols:
        counts = sorted((r["__p"], r["n"]) for r in
                        staged.groupBy("__p").agg(F.count(F.lit(1)).alias("n")).collect())
        offsets, acc = [], 0
        for p, n in counts:
            offsets.append((p, acc))
            acc += n
        table = spark.createDataFrame(offsets, "__p int, __off bigint")
        out = staged.join(F.broadcast(table), "__p")
        rn = (F.col("__off") + F.col("__pos") + F.lit(start_at)).cast("bigint")
        return out.select(rn.alias(id_column), *cols)
    edge = F.struct(*[F.col(g) for g in gnames])
    edges = (staged.groupBy("__p").agg(F.min_by(edge, F.col("__pos")).alias("first"), F.max_by(edge, F.col("__pos")).alias("last"))
             .select(F.explode(F.array("first", "last")).alias("g")).distinct()
             .select(*[F.col(f"g.{g}").alias(f"__e{g}") for g in gnames]))

    def same(prefix: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"{prefix}{g}")) for g in gnames])

    # at most two groups a range reach beyond it, so both joined tables are small
    before = Window.partitionBy(*gnames).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.join(F.broadcast(edges), same("__e"), "left_semi").groupBy("__p", *gnames)
               .agg(F.count(F.lit(1)).alias("n")).withColumn("__off", F.sum("n").over(before)).where("__off is not null")
               .select(F.col("__p").alias("__op"), "__off", *[F.col(g).alias(f"__o{g}") for g in gnames]))
    numbered = (staged.withColumn("__rn", F.row_number().over(Window.partitionBy("__p", *gnames).orderBy("__pos")))
                .join(F.broadcast(offsets), (F.col("__p") == F.col("__op")) & same("__o"), "left"))
    rn = (F.col("__rn") + F.coalesce("__off", F.lit(0)) + F.lit(start_at - 1)).cast("bigint")
    return numbered.select(rn.alias(id_column), *cols)


def top_k_per_group(df: DataFrame, group_by: Sequence[str | Column], order_by: Sequence,
                    k: int, rank_column: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Best ``k`` rows per group by ``order_by`` with their rank 1..k.

    Two stages: the best ``k`` per (group, salt) where the salt is a hash of
    the row, then the best ``k`` per group among those.  This is exact, since
    a group's top ``k`` are among the union of its per-salt top ``k``, and a
    group holding a third of the rows is spread over ``salt_buckets`` tasks.
    Give ``order_by`` a total order for a deterministic result.
    """
    keys = keys_of(order_by)
    groups = [col(g) if isinstance(g, str) else g for g in group_by]
    ordering = [kk.order() for kk in keys]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[col(c) for c in df.columns]),
                                           F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, F.col("__salt")).orderBy(*ordering)
    stage1 = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k) \
        .drop("__r", "__salt")
    w2 = Window.partitionBy(*groups).orderBy(*ordering)
    return stage1.withColumn(rank_column, F.row_number().over(w2)).filter(F.col(rank_column) <= k)


def record_id(df: DataFrame, id_column: str = "id", start_at: int = 1, start_at_offset: int = 0,
              order_by: Sequence | None = None, partition_by: Sequence | None = None,
              warnings: list | None = None) -> DataFrame:
    """Sequential record ids as the first column, per group when ``partition_by`` is given.

    The first id is ``start_at + start_at_offset`` and must be at least 1
    (the offset lets a load continue after the largest id of a target).
    Without ``order_by`` rows are numbered in scan order and a
    ``non_deterministic_without_order_by`` warning is added: the ids are not
    guaranteed to repeat between runs.
    """
    import logging

    start = int(start_at) + int(start_at_offset)
    if start < 1:
        raise ValueError(f"the first id must be at least 1 (start_at={start_at}, offset={start_at_offset})")
    order = list(order_by or [])
    base = df
    if not order:
        logging.getLogger(__name__).warning("record ids without an order are not reproducible")
        if warnings is not None:
            warnings.append("non_deterministic_without_order_by")
        base = df.withColumn("__scan_pos", F.monotonically_increasing_id())
        order = ["__scan_pos"]
    if partition_by:
        out = number_within_groups(base, list(partition_by), order, id_column=id_column, start_at=start)
    else:
        out = number_rows(base, order, id_column=id_column, start_at=start)
    return out.drop("__scan_pos") if "__scan_pos" in out.columns else out
