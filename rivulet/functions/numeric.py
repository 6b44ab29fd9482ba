"""Numeric helpers offered by the computed-column builder.

Division by zero gives null instead of failing the job (Spark's ANSI mode
raises), ``ceil``/``floor`` return doubles like the SQL engines that
expressions are written for, and decimal casts state their precision
(``DECIMAL`` alone means (18,3) there but (10,0) in Spark).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.casts import round_half_away

DEFAULT_DECIMAL = (18, 3)


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as a double; null when ``b`` is zero or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def ceil_double(c: Column) -> Column:
    return F.ceil(c).cast("double")


def floor_double(c: Column) -> Column:
    return F.floor(c).cast("double")


def to_decimal(c: Column, precision: int = DEFAULT_DECIMAL[0], scale: int = DEFAULT_DECIMAL[1]) -> Column:
    """Safe cast to a decimal with an explicit precision; null when it does not fit."""
    return c.try_cast(f"decimal({precision},{scale})")


def round_to(c: Column, digits: int = 0) -> Column:
    """Round half away from zero, as ``round(x, n)`` in SQL."""
    return round_half_away(c, digits)


def case_when(branches, otherwise=None) -> Column:
    """``CASE WHEN`` from ``[(condition Column, value), ...]`` and a default."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(otherwise)
    return out.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))
