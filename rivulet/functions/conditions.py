"""Declarative conditions compiled to Spark ``Column`` predicates.

A condition is either a ready ``Column`` or a small dictionary:

* ``{"field": name, "operator": op, "value": v}`` (the short form), or
* ``{"left": name, "operator": op, "right": v}``; ``right`` may also be
  ``{"column": other_name}`` to compare two columns.

All predicates keep SQL three-valued logic: a comparison with a null operand is
unknown, so ``eq`` against ``None`` matches nothing and ``not_in`` with a null in
its list matches nothing.  The text operators ``contains``, ``startswith`` and
``endswith`` are LIKE patterns, so ``%`` and ``_`` inside the value keep their
wildcard meaning unless ``literal=True`` is given.
"""

from __future__ import annotations

from functools import reduce
from typing import Any, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape character for LIKE patterns: a control character that ordinary text
# does not contain, so backslashes in patterns stay literal characters.
LIKE_ESCAPE = "\u001b"

OPERATORS = (
    "eq", "ne", "neq", "gt", "lt", "gte", "lte", "like", "ilike", "in", "not_in",
    "is_null", "is_not_null", "contains", "startswith", "endswith",
)


def col(name: str) -> Column:
    """Column by name; names with spaces, dots or back-ticks are quoted."""
    return F.col("`" + name.replace("`", "``") + "`")


def value_literal(value: Any, data_type=None) -> Column:
    """A literal Column; zone-less date-times go through their ISO text so the
    value does not shift with the Python process's or the session's time zone."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        target = data_type if data_type is not None else "timestamp_ntz"
        return F.lit(value.isoformat(sep=" ")).cast(target)
    lit = F.lit(value)
    return lit.cast(data_type) if data_type is not None else lit


def _operand(value: Any) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dict) and "column" in value:
        return col(value["column"])
    return value_literal(value)


def _like(column: Column, pattern: str, case_sensitive: bool) -> Column:
    fn = F.like if case_sensitive else F.ilike
    return fn(column, F.lit(pattern), F.lit(LIKE_ESCAPE))


def predicate(column: Column | str, operator: str, value: Any = None, *,
              case_sensitive: bool = True, literal: bool = False) -> Column:
    """One comparison as a Column."""
    c = col(column) if isinstance(column, str) else column
    op = operator.lower()
    if op == "eq":
        return c == _operand(value)
    if op in ("ne", "neq"):
        return c != _operand(value)
    if op == "gt":
        return c > _operand(value)
    if op == "lt":
        return c < _operand(value)
    if op == "gte":
        return c >= _operand(value)
    if op == "lte":
        return c <= _operand(value)
    if op == "is_null":
        return c.isNull()
    if op == "is_not_null":
        return c.isNotNull()
    if op in ("in", "not_in"):
        if not isinstance(value, (list, tuple, set)):
            raise ValueError(f"operator {op!r} needs a list of values")
        member = c.isin([value_literal(v) for v in value]) if value else F.lit(False) & c.isNotNull()
        return member if op == "in" else ~member
    if op in ("like", "ilike"):
        return _like(c, str(value), case_sensitive=(op == "like"))
    if op in ("contains", "startswith", "endswith"):
        text = str(value)
        if literal:
            target = c if case_sensitive else F.lower(c)
            needle = F.lit(text if case_sensitive else text.lower())
            return {"contains": F.contains, "startswith": F.startswith,
                    "endswith": F.endswith}[op](target, needle)
        pattern = {"contains": f"%{text}%", "startswith": f"{text}%",
                   "endswith": f"%{text}"}[op]
        return _like(c, pattern, case_sensitive)
    raise ValueError(f"unknown operator {operator!r}; expected one of {OPERATORS}")


def to_column(condition: Column | dict, *, case_sensitive: bool = True,
              literal: bool = False) -> Column:
    """Compile one condition (Column or dictionary) to a Column."""
    if isinstance(condition, Column):
        return condition
    if "left" in condition:
        return predicate(condition["left"], condition["operator"], condition.get("right"),
                         case_sensitive=case_sensitive, literal=literal)
    return predicate(condition["field"], condition["operator"], condition.get("value"),
                     case_sensitive=case_sensitive, literal=literal)


def combine(conditions: Iterable[Column | dict], logic: str = "and", *,
            case_sensitive: bool = True, literal: bool = False) -> Column:
    """Join a flat list of conditions with a single AND or OR."""
    cols = [to_column(c, case_sensitive=case_sensitive, literal=literal) for c in conditions]
    if not cols:
        raise ValueError("at least one condition is required")
    logic = logic.lower()
    if logic not in ("and", "or"):
        raise ValueError("logic must be 'and' or 'or'")
    return reduce((lambda a, b: a & b) if logic == "and" else (lambda a, b: a | b), cols)
