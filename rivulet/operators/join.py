"""Equality joins and dictionary lookups.

Catalyst chooses the physical join (broadcast hash or sort-merge) from sizes,
and adaptive execution splits skewed sort-merge partitions at run time.  Two
explicit tools are added on top:

* a *checked* broadcast: the small side is broadcast only after one aggregate
  has proved that it holds at most so many rows and bytes;
* hot-key salting for many-to-one joins: keys that hold a large share of the
  big side (a third of all rows, say), or simply more rows than one task should
  take, are spread over several tasks, and only the matching small-side rows
  are replicated.  Hot keys stay in a table of at most ``MOST_HOT_KEYS`` rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.conditions import col
from rivulet.operators.project import unique_name
from rivulet.session import work_dir

JOIN_TYPES = ("inner", "left", "right", "full")

# Largest side that a checked broadcast sends to every executor.
BROADCAST_BYTES = 256 * 1024 * 1024

# A key with more rows than this is spread over several tasks.
ROWS_PER_KEY = 1_000_000

# Most keys that can count as hot, so that their table can be broadcast.
MOST_HOT_KEYS = 100_000


def row_bytes(df: DataFrame) -> Column:
    """About the bytes a row takes in memory: eight a column, and the length of text, binary and nested values."""
    size = F.lit(8 * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        value = col(field.name)
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def can_broadcast(df: DataFrame, rows: int, size: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``rows`` rows and ``size`` bytes; each task measures its own, so no rows are moved."""
    held = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")).first()
    return held["rows"] <= rows and (held["bytes"] or 0) <= size


def _pairs(on) -> list[tuple[str, str]]:
    out = []
    for item in on:
        if isinstance(item, str):
            out.append((item, item))
        elif isinstance(item, dict):
            out.append((item["left_column"], item["right_column"]))
        else:
            out.append(tuple(item))
    if not out:
        raise ValueError("at least one join condition is required")
    return out


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01,
             rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Keys with at least ``min_share`` of the rows of ``df`` or more than ``rows_per_key``: ``k0``, ..., ``held``.

    Where more than ``MOST_HOT_KEYS`` keys could pass ``rows_per_key``, that limit rises with
    the table, so the result is small by construction.  Null keys never match and are left out.
    Costs one counting pass and one partially aggregated grouping pass.
    """
    total = df.count()
    least = max(2, min(int(total * min_share), max(rows_per_key + 1, total // MOST_HOT_KEYS)))
    known = df.select(*[col(k).alias(f"k{i}") for i, k in enumerate(keys)]).dropna()
    return known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= least)


def _salt_sides(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], hot: DataFrame,
                buckets: int, rows_per_key: int, salt: str) -> tuple[DataFrame, DataFrame]:
    """Spread hot and null keys of ``left`` over salts and repeat the rows of hot keys on ``right`` for each salt.

    A hot key gets ``buckets`` salts, or more where these would hold over ``rows_per_key`` rows each.
    """
    salts = F.greatest(F.lit(buckets), F.ceil(F.col("held") / rows_per_key)).cast("int")
    names = [f"__rivulet_hot{i}" for i in range(len(pairs))]
    table = F.broadcast(hot.select(*[F.col(f"k{i}").alias(n) for i, n in enumerate(names)], salts.alias("__rivulet_salts")))

    def marked(side: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
        same = reduce(lambda a, b: a & b, [col(k) == F.col(n) for k, n in zip(keys, names)])
        return side.join(table, same, "left").select(*[col(c) for c in side.columns], value.alias(salt))

    left_keys, right_keys = [a for a, _ in pairs], [b for _, b in pairs]
    unknown = reduce(lambda a, b: a | b, [col(k).isNull() for k in left_keys])
    count = F.when(unknown, F.lit(buckets)).otherwise(F.coalesce("__rivulet_salts", F.lit(1)))
    spread = F.pmod(F.xxhash64(*[col(c) for c in left.columns]), count).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__rivulet_salts", F.lit(1)) - 1))
    return marked(left, left_keys, spread), marked(right, right_keys, copies)


def join(left: DataFrame, right: DataFrame, on, how: str = "inner", *,
         columns: Sequence[str | Column] | None = None, coalesce_keys: bool = False,
         broadcast_rows: int | None = None, salt_hot_keys: bool = False,
         salt_buckets: int = 32, min_share: float = 0.01, rows_per_key: int = ROWS_PER_KEY,
         on_conflict: str = "suffix") -> DataFrame:
    """Equality join of ``left`` and ``right``; conditions are ANDed, null keys never match.

    Default output: every left column, then every right column except its join
    keys; a right column whose name already exists gets ``_1`` (``_2``, ...).
    For ``right`` and ``full`` joins the key columns come from the left side and
    are null on unmatched right rows unless ``coalesce_keys`` is set.

    ``columns`` replaces the default list with SQL text over the aliases ``l``
    and ``r``, ``{"expression": sql, "alias": name}`` items or Columns.  ``broadcast_rows`` broadcasts the right side of
    an inner or left join after checking that it has no more rows than that, nor over ``BROADCAST_BYTES``.
    ``salt_hot_keys`` salts keys of the left side that hold at least ``min_share`` of its
    rows or more than ``rows_per_key`` (for joins whose right keys are unique).
    """
    how = {"outer": "full", "full_outer": "full", "left_outer": "left",
           "right_outer": "right"}.get(how, how)
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    pairs = _pairs(on)
    l_cols, r_cols = list(left.columns), list(right.columns)
    if salt_hot_keys and how in ("right", "full"):
        return _salted_outer(left, right, pairs, how, columns=columns, coalesce_keys=coalesce_keys,
                             salt_buckets=salt_buckets, min_share=min_share, rows_per_key=rows_per_key,
                             on_conflict=on_conflict)
    salt = "__rivulet_salt"
    pairs_salt = False
    if salt_hot_keys:
        work_dir(left.sparkSession)
        hot = hot_keys(left, [lk for lk, _ in pairs], min_share, rows_per_key).checkpoint()
        pairs_salt = not hot.isEmpty()
        if pairs_salt:
            left, right = _salt_sides(left, right, pairs, hot, salt_buckets, rows_per_key, salt)
    if broadcast_rows is not None and how in ("inner", "left") and can_broadcast(right, broadcast_rows):
        right = F.broadcast(right)
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.`{a}`") == F.col(f"r.`{b}`") for a, b in pairs]
    if pairs_salt:
        cond.append(F.col(f"l.{salt}") == F.col(f"r.{salt}"))
    joined = l.join(r, reduce(lambda a, b: a & b, cond), how)
    if columns is not None:
        def one(c):
            if isinstance(c, str):
                return F.expr(c)
            if isinstance(c, dict):
                return F.expr(c["expression"]).alias(c["alias"]) if c.get("alias") else F.expr(c["expression"])
            return c
        return joined.select(*[one(c) for c in columns])
    right_keys = {b for _, b in pairs}
    left_key_of = {a: b for a, b in pairs}
    out, taken = [], set()
    for c in l_cols:
        value = F.col(f"l.`{c}`")
        if coalesce_keys and how in ("right", "full") and c in left_key_of:
            value = F.coalesce(value, F.col(f"r.`{left_key_of[c]}`"))
        out.append(value.alias(c))
        taken.add(c)
    for c in r_cols:
        if c in right_keys:
            continue
        name = unique_name(c, taken, on_conflict)
        taken.add(name)
        out.append(F.col(f"r.`{c}`").alias(name))
    return joined.select(*out)


def _salted_outer(left: DataFrame, right: DataFrame, pairs, how: str, **kw) -> DataFrame:
    """Right/full join with hot left keys salted: the matched part (and, for a
    full join, the unmatched left rows) comes from a salted inner/left join,
    and right rows without a partner from an anti join against the distinct
    left keys (aggregated first, so a hot key is reduced map-side)."""
    columns, coalesce_keys = kw.pop("columns"), kw.pop("coalesce_keys")
    if columns is not None:
        raise ValueError("a salted right/full join builds its own column list")
    main = join(left, right, pairs, "left" if how == "full" else "inner", salt_hot_keys=True, **kw)
    left_keys = left.select(*[col(a).alias(b) for a, b in pairs]).distinct()
    lonely = right.join(left_keys, [b for _, b in pairs], "left_anti")
    key_of = {a: b for a, b in pairs}
    right_keys = set(key_of.values())
    fill = []
    for c in left.columns:
        if c in key_of and coalesce_keys:
            fill.append(col(key_of[c]).alias(c))
        else:
            fill.append(F.lit(None).cast(left.schema[c].dataType).alias(c))
    taken = set(left.columns)
    for c in right.columns:
        if c in right_keys:
            continue
        name = unique_name(c, taken, kw.get("on_conflict", "suffix"))
        taken.add(name)
        fill.append(col(c).alias(name))
    return main.unionByName(lonely.select(*fill))


def lookup(primary: DataFrame, dictionary: DataFrame, lookup_key: str | Column,
           dictionary_key: str, return_columns: Sequence[str], *,
           broadcast_rows: int | None = 1_000_000, salt_hot_keys: bool = False,
           salt_buckets: int = 32, min_share: float = 0.01,
           rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Enrich ``primary`` with ``return_columns`` of ``dictionary`` (a left join).

    Every primary row is kept; rows without a match, or with a null key, get
    nulls.  A dictionary key occurring twice repeats the primary row.  The
    dictionary is broadcast only when it is proved to hold at most
    ``broadcast_rows`` rows and ``BROADCAST_BYTES`` bytes; otherwise a sort-merge join is used, with optional
    salting of hot lookup keys.
    """
    key_expr = col(lookup_key) if isinstance(lookup_key, str) else lookup_key
    key_name = "__rivulet_lookup_key"
    left = primary.withColumn(key_name, key_expr)
    right = dictionary.select(col(dictionary_key).alias(key_name),
                              *[col(c) for c in return_columns])
    if broadcast_rows is not None and can_broadcast(right, broadcast_rows):
        right = F.broadcast(right)
        salt_hot_keys = False
    out = join(left, right, [(key_name, key_name)], "left", salt_hot_keys=salt_hot_keys,
               salt_buckets=salt_buckets, min_share=min_share, rows_per_key=rows_per_key)
    return out.drop(key_name)
