"""Parallel range reads of a source table split on a numeric or temporal key.

The key's minimum and maximum come from one small aggregate query; the span
is cut into ``n`` equal ranges (the last one closed).  A database is read by
one task for each range, with its own predicate; files are scanned once and
their rows dealt to the ranges.  Rows whose key is null belong to the first
range, so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.conditions import value_literal

MAX_PARTITIONS = 64


def _literal(v: Any, timestamp: str) -> str:
    if isinstance(v, dt.datetime):
        return f"{timestamp} '{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, Decimal):
        return format(v, "f")
    return repr(v)


def range_bounds(lower, upper, n: int) -> list[tuple[Any, Any]]:
    """``n`` contiguous ranges ``[lo, hi)`` from ``lower`` to ``upper``; the last is closed."""
    if n < 1 or n > MAX_PARTITIONS:
        raise ValueError(f"the number of ranges must lie in 1..{MAX_PARTITIONS}")
    if isinstance(lower, dt.datetime):
        span = (upper - lower) / n
        cuts = [lower + span * i for i in range(n)] + [upper]
    elif isinstance(lower, dt.date):
        days = (upper - lower).days
        cuts = [lower + dt.timedelta(days=days * i // n) for i in range(n)] + [upper]
    else:
        span = (upper - lower) / n
        cuts = [lower + span * i for i in range(n)] + [upper]
        if isinstance(lower, int):
            cuts = [lower + (upper - lower) * i // n for i in range(n)] + [upper]
    points = sorted(set(cuts))
    if len(points) == 1:
        return [(points[0], points[0])]
    return list(zip(points[:-1], points[1:]))


def range_predicates(column: str, lower, upper, n: int, timestamp: str = "TIMESTAMP_NTZ") -> list[str]:
    """SQL predicates, one per range; the first also takes null keys.

    ``timestamp`` is the word before a date-time literal: databases take the
    standard ``TIMESTAMP``, Spark tells ``TIMESTAMP_NTZ`` from it.
    """
    if lower is None:
        return [f"{column} IS NULL"]
    ranges = range_bounds(lower, upper, n)
    preds = []
    for i, (lo, hi) in enumerate(ranges):
        last = i == len(ranges) - 1
        p = f"{column} >= {_literal(lo, timestamp)} AND {column} {'<=' if last else '<'} {_literal(hi, timestamp)}"
        if i == 0:
            p = f"({p}) OR {column} IS NULL"
        preds.append(p)
    return preds


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, n: int,
                          properties: dict | None = None, fetchsize: int = 50_000) -> DataFrame:
    """Read a database table in ``n`` parallel key ranges over JDBC.

    The bounds come from one ``SELECT min, max`` query; source types are kept
    as the JDBC driver reports them.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    preds = range_predicates(column, bounds["lo"], bounds["hi"], n, "TIMESTAMP")
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_partitioned(source: DataFrame, column: str, n: int) -> DataFrame:
    """The rows of a file source in ``n`` partitions, one for each key range.

    The files are scanned once and every row goes to the partition of its range, where
    a filtered read for each range would scan them ``n`` times.  For a database, whose
    index serves the ranges, see :func:`read_jdbc_partitioned`.
    """
    bounds = source.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    ranges = range_bounds(bounds["lo"], bounds["hi"], n) if bounds["lo"] is not None else []
    place = F.lit(0)
    for begin, _ in ranges[1:]:
        place = place + F.when(F.col(column) >= value_literal(begin, source.schema[column].dataType), 1).otherwise(0)
    return source.repartitionById(max(1, len(ranges)), place)
