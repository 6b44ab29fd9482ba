"""Incremental extraction with a high-water mark stored atomically with the data.

Each run reads the source rows whose mark column lies above the stored mark
and at most at the new mark (fixed before writing, so rows arriving during the
run wait for the next one).  The rows and the new mark are committed in one
table commit: a run that stops before its commit leaves neither, so a restart
reads the same rows again without loss or duplicates.  A run with no new rows
writes nothing and reports ``skipped``.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.conditions import value_literal
from rivulet.sinks.tables import FileTable


def _encode(v: Any) -> str:
    if isinstance(v, dt.datetime):
        return "ts:" + v.isoformat()
    if isinstance(v, dt.date):
        return "date:" + v.isoformat()
    return "num:" + repr(v)


def _decode(text: str | None):
    if text is None:
        return None
    kind, _, value = text.partition(":")
    if kind == "ts":
        return dt.datetime.fromisoformat(value)
    if kind == "date":
        return dt.date.fromisoformat(value)
    return float(value) if "." in value or "e" in value else int(value)


def stored_mark(target: FileTable):
    """The high-water mark of the newest commit, or None before the first run."""
    return _decode(target.meta()) if target.exists() else None


def incremental_extract(source: DataFrame, mark_column: str, target: FileTable) -> dict:
    """Append source rows newer than the stored mark to ``target``.

    The first run takes every row, those without a mark included; later runs can't tell
    whether such rows are new and leave them out.
    Returns ``{"status": "loaded"|"skipped", "mark": new mark, "rows": DataFrame}``
    where ``rows`` are this run's rows (empty when skipped).
    """
    first_run, mark = not target.exists(), stored_mark(target)
    kind = source.schema[mark_column].dataType
    newer = source if mark is None else source.filter(F.col(mark_column) > value_literal(mark, kind))
    top = newer.agg(F.max(mark_column).alias("m")).first()["m"]
    if first_run and not source.isEmpty():
        unmarked = F.col(mark_column).isNull()
        batch = source if top is None else source.filter(unmarked | (F.col(mark_column) <= value_literal(top, kind)))
        target.append(batch, meta=None if top is None else _encode(top))
        return {"status": "loaded", "mark": top, "rows": target.read_last_folder()}
    if top is None:
        return {"status": "skipped", "mark": mark, "rows": newer.limit(0)}
    batch = newer.filter(F.col(mark_column) <= value_literal(top, kind))
    target.append(batch, meta=_encode(top))
    return {"status": "loaded", "mark": top, "rows": target.read_last_folder()}
