"""Grouped aggregation and pivot.

Aggregations are declared with ``groupBy().agg()`` so Spark computes partial
aggregates before the shuffle: a key holding a third of all rows is reduced on
every map task and never lands whole in one reducer.
"""

from __future__ import annotations

import logging
import re
from itertools import chain, count, product
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.conditions import col

AGGREGATIONS = ("sum", "avg", "count", "max", "min")


def _agg_column(operation: str, column: str | Column | None) -> Column:
    op = operation.lower()
    if op not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {operation!r}; expected one of {AGGREGATIONS}")
    if op == "count" and column is None:
        return F.count(F.lit(1))
    if column is None:
        raise ValueError(f"aggregation {operation!r} needs a column")
    c = col(column) if isinstance(column, str) else column
    return {"sum": F.sum, "avg": F.avg, "count": F.count, "max": F.max, "min": F.min}[op](c)


def aggregate(df: DataFrame, group_by: Sequence[str | Column],
              aggregations: Sequence[dict]) -> DataFrame:
    """Group and aggregate; keys first, then aggregates in the given order.

    Each aggregation is ``{"operation": sum|avg|count|max|min, "column": c?,
    "alias": name}``; ``count`` without a column counts rows.  Null keys form
    one group.  Without keys the result is one row, even for empty input.
    """
    aggs = [_agg_column(a["operation"], a.get("column")).alias(a["alias"]) for a in aggregations]
    if not aggs:
        raise ValueError("at least one aggregation is required")
    if not group_by:
        return df.agg(*aggs)
    return df.groupBy(*[col(g) if isinstance(g, str) else g for g in group_by]).agg(*aggs)


def pivot_column_name(value, aggregation: str) -> str:
    """Output name for a pivot value: its runs of ASCII letters and digits (``val``
    when it has none) and the aggregation, joined by ``_``."""
    return "_".join([*(re.findall("[A-Za-z0-9]+", str(value)) or ["val"]), aggregation])


def pivot_mapping(values: Sequence, aggregations: Sequence[str]) -> dict[str, dict[str, str]]:
    """``{value: {aggregation: column}}``; a name given before is numbered from 2 on."""
    mapping: dict[str, dict[str, str]] = {str(value): {} for value in values}
    given: set[str] = set()
    for value, aggregation in product(values, aggregations):
        plain = pivot_column_name(value, aggregation)
        numbered = (f"{plain}_{number}" for number in count(2))
        name = next(name for name in chain([plain], numbered) if name not in given)
        given.add(name)
        mapping[str(value)][aggregation] = name
    return mapping


class PivotError(ValueError):
    """The pivot column has no values, or more than the allowed number."""


def pivot_values(df: DataFrame, pivot: Column, max_values: int) -> list:
    """Distinct non-null pivot values, sorted; at most ``max_values`` are read back."""
    found = (df.select(pivot.alias("v")).where(F.col("v").isNotNull()).distinct()
             .limit(max_values + 1).collect())
    values = sorted(r["v"] for r in found)
    if not values:
        raise PivotError("the pivot column has no non-null values")
    if len(values) > max_values:
        raise PivotError(f"the pivot column has more than {max_values} distinct values")
    return values


def pivot(df: DataFrame, index_columns: Sequence[str], pivot_column: str | Column,
          value_column: str, aggregations: Sequence[str] = ("sum",),
          max_pivot_values: int = 200, values: Sequence | None = None
          ) -> tuple[DataFrame, dict]:
    """Pivot into one column per (pivot value, aggregation).

    Values are discovered first (one small distinct job, capped at
    ``max_pivot_values``, which must lie in 1..1000) unless given.  The pivot
    itself is conditional aggregation in a single ``groupBy``: ``sum`` gives 0
    for an index group without matching rows, ``count`` counts matching rows,
    ``avg``/``max``/``min`` give null.  Rows with a null pivot value still
    create their index group.  Returns the DataFrame and the mapping
    ``{value: {aggregation: column}}``.
    """
    if not 1 <= max_pivot_values <= 1000:
        raise ValueError("max_pivot_values must lie in 1..1000")
    if df.isStreaming and values is None:
        raise ValueError("pivot on a stream needs its values given up front")
    p = col(pivot_column) if isinstance(pivot_column, str) else pivot_column
    if values is None:
        values = pivot_values(df, p, max_pivot_values)
        if len(values) > 0.8 * max_pivot_values:
            logging.getLogger(__name__).warning(
                "pivot uses %d of at most %d values", len(values), max_pivot_values)
    v = col(value_column)
    exprs, mapping = [], pivot_mapping(values, aggregations)
    for val in values:
        hit = p == F.lit(val)
        for agg in aggregations:
            if agg == "sum":
                e = F.sum(F.when(hit, v).otherwise(F.lit(0)))
            elif agg == "count":
                e = F.count(F.when(hit, F.lit(1)))
            elif agg in ("avg", "max", "min"):
                e = {"avg": F.avg, "max": F.max, "min": F.min}[agg](F.when(hit, v))
            else:
                raise ValueError(f"unknown pivot aggregation {agg!r}")
            exprs.append(e.alias(mapping[str(val)][agg]))
    out = df.groupBy(*[col(c) for c in index_columns]).agg(*exprs)
    return out, mapping
