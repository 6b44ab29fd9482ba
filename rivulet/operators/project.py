"""Column mapping and computed columns.

Both operators build a single ``select`` so the optimizer sees every expression
at once (no chain of ``withColumn`` projections) and can prune unused inputs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.casts import safe_cast
from rivulet.functions.conditions import col


def unique_name(name: str, taken: set[str], on_conflict: str = "suffix") -> str:
    """Resolve a clash between a new column name and existing ones.

    ``suffix`` appends ``_1``, ``_2``, ... (case-insensitively unique, as SQL
    names are); ``replace`` keeps the name (the caller drops the old column);
    ``error`` refuses the clash.
    """
    lowered = {t.lower() for t in taken}
    if name.lower() not in lowered or on_conflict == "replace":
        return name
    if on_conflict == "error":
        raise ValueError(f"column {name!r} already exists")
    i = 1
    while f"{name}_{i}".lower() in lowered:
        i += 1
    return f"{name}_{i}"


def map_columns(df: DataFrame, mappings: Sequence[dict], drop_unmapped: bool = False,
                on_conflict: str = "suffix") -> DataFrame:
    """Rename, keep or compute columns, with an optional safe cast.

    Each mapping is ``{"target": name, "source": name?, "expression": Column|SQL?,
    "type": cast?}``; an expression wins over a source.  Unless
    ``drop_unmapped`` is set, the columns not used as a source keep their order
    and the mapped results follow in mapping order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    sources = {m["source"] for m in mappings if m.get("source") and m.get("expression") is None}
    keep = [] if drop_unmapped else [c for c in df.columns if c not in sources]
    taken = set(keep)
    results, names = [], []
    for m in mappings:
        expr = m.get("expression")
        if expr is not None:
            value = expr if isinstance(expr, Column) else F.expr(expr)
            source_type = None
        elif m.get("source"):
            value = col(m["source"])
            source_type = types.get(m["source"])
        else:
            raise ValueError(f"mapping for {m.get('target')!r} needs a source or an expression")
        if m.get("type"):
            value = safe_cast(value, m["type"], source_type)
        name = unique_name(m["target"], taken, on_conflict)
        taken.add(name)
        names.append(name)
        results.append(value.alias(name))
    if on_conflict == "replace":
        keep = [c for c in keep if c not in names]
    return df.select(*[col(c) for c in keep], *results)


def add_columns(df: DataFrame, expressions: Sequence[tuple[str, Column | str]],
                on_conflict: str = "suffix") -> DataFrame:
    """Append computed columns after all existing ones.

    The expressions are evaluated side by side in one projection, so they see
    only the input columns, never each other's results.
    """
    taken = set(df.columns)
    new = []
    for target, expr in expressions:
        value = expr if isinstance(expr, Column) else F.expr(expr)
        name = unique_name(target, taken, on_conflict)
        taken.add(name)
        new.append((name, value))
    if on_conflict == "replace":
        names = {n for n, _ in new}
        base = [col(c) for c in df.columns if c not in names]
    else:
        base = [col(c) for c in df.columns]
    return df.select(*base, *[v.alias(n) for n, v in new])
