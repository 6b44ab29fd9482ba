"""Typed bulk loads: de-duplication on unique columns, safe casts, success and error rows.

The whole load is set-based: rows are de-duplicated globally on the unique
columns (not per chunk), every value is cast to the target type with a safe
cast, and a row is an error row when a value that was present before the
cast is missing after it.  Good rows go to the target and error rows, with
their reason, to the dead-letter table; nothing is retried row by row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.casts import safe_cast, text_to_double, to_integer
from rivulet.functions.conditions import col
from rivulet.operators.window import deduplicate
from rivulet.session import stored

# Digits kept of a decimal target that names no precision.
PLAIN_DECIMAL = "decimal(38,10)"


def iso_text(value: Column) -> Column:
    """Text that begins with a day-first date (05/03/2025), or is a compact one (20250305), in ISO order."""
    value = F.regexp_replace(value, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?![0-9])", "$3-$2-$1")
    return F.regexp_replace(value, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")


def cast_to_target(value: Column, source_type: T.DataType, target_type: str) -> Column:
    """Safe cast used on load: text is trimmed and empty text becomes null first."""
    is_text = isinstance(source_type, T.StringType)
    v = F.nullif(F.trim(value), F.lit("")) if is_text else value
    t = target_type.lower()
    if t in ("int", "integer", "bigint", "long", "smallint"):
        spark_t = {"integer": "int", "long": "bigint"}.get(t, t)
        return to_integer(v, source_type, spark_t)
    if t in ("double", "float"):
        return text_to_double(v) if is_text else v.try_cast("double")
    if t.startswith(("decimal", "numeric")):
        exact = v.try_cast(t if "(" in t else PLAIN_DECIMAL)
        return F.when(text_to_double(v).isNotNull(), exact) if is_text else exact
    if t in ("date", "timestamp", "datetime"):
        if is_text:
            return safe_cast(iso_text(v), "date" if t == "date" else "datetime")
        return v.try_cast("date" if t == "date" else "timestamp_ntz")
    if t in ("string", "text", "varchar"):
        return v.cast("string")
    if t == "boolean":
        return v.try_cast("boolean")
    raise ValueError(f"unsupported target type {target_type!r}")


def is_present(value: Column, source_type: T.DataType) -> Column:
    """True for a value that isn't null, nor blank text."""
    if isinstance(source_type, T.StringType):
        return F.coalesce(F.trim(value) != "", F.lit(False))
    return value.isNotNull()


def typed_load_frame(df: DataFrame, target: Sequence[tuple[str, str]],
                     unique_columns: Sequence[str] | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Rows ready for the target: target columns cast, ``outcome`` and ``error``.

    ``outcome`` is ``success`` or ``on_error``; ``error`` names the columns
    whose present value failed to cast (``cast failed: a, b``).  A hidden
    ``__failed`` array lists them for reject reports.  ``carry`` columns of
    the input are passed through unchanged after these.
    """
    rows = deduplicate(df, list(unique_columns)) if unique_columns else df
    types = {f.name: f.dataType for f in rows.schema.fields}
    out, failed = [], []
    for name, ttype in target:
        src = col(name)
        cast = cast_to_target(src, types[name], ttype)
        out.append(cast.alias(name))
        failed.append(F.when(is_present(src, types[name]) & cast.isNull(), F.lit(name)))
    fails = F.array_compact(F.array(*failed))
    typed = rows.select(*out, fails.alias("__failed"), *[col(c) for c in carry])
    ok = F.size(F.col("__failed")) == 0
    return typed.select(*[col(n) for n, _ in target],
                        F.when(ok, F.lit("success")).otherwise(F.lit("on_error")).alias("outcome"),
                        F.when(ok, F.lit(None).cast("string"))
                        .otherwise(F.concat(F.lit("cast failed: "),
                                            F.array_join(F.col("__failed"), ", "))).alias("error"),
                        F.col("__failed"), *[col(c) for c in carry])


def cast_rejects(df: DataFrame, target: Sequence[tuple[str, str]], key_columns: Sequence[str]) -> DataFrame:
    """One row per (key, column) whose present raw value fails to cast.

    Columns: the keys, ``column_name``, ``raw_value`` (as stored, untrimmed)
    and ``target_type``.  Rows repeated on the keys count once.
    """
    rows = deduplicate(df, list(key_columns))
    types = {f.name: f.dataType for f in rows.schema.fields}
    entries = []
    for name, ttype in target:
        if name in key_columns:
            continue
        src = col(name)
        bad = is_present(src, types[name]) & cast_to_target(src, types[name], ttype).isNull()
        entries.append(F.when(bad, F.struct(F.lit(name).alias("column_name"),
                                            src.cast("string").alias("raw_value"),
                                            F.lit(_type_label(ttype)).alias("target_type"))))
    bad = F.array_compact(F.array(*entries))
    return rows.select(*[col(k) for k in key_columns], F.explode(bad).alias("r")) \
        .select(*[col(k) for k in key_columns], "r.column_name", "r.raw_value", "r.target_type")


def _type_label(ttype: str) -> str:
    return {"integer": "int", "long": "bigint", "text": "string", "varchar": "string"}.get(
        ttype.lower(), ttype.lower())


class RejectedRows(RuntimeError):
    """Raised by :func:`bulk_insert` with ``on_reject="abort"`` before anything is written."""


@dataclass(frozen=True)
class BulkLoad:
    """What one load did.

    ``counts`` holds received, duplicates_removed, written and rejected; ``rows`` every row
    of the load after removal of repeats, cast to the target types, with ``outcome`` and ``error``.
    All frames read the staged load, so using them casts nothing again.
    """

    counts: dict
    rows_before: int
    rows_after: int
    unique_columns: tuple
    staged: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.staged.drop("__raw", "__copies")

    @property
    def success(self) -> DataFrame:
        """The rows given to the target."""
        return self.rows.filter(F.col("outcome") == "success").drop("outcome", "error")

    @property
    def errors(self) -> DataFrame:
        """The rejected rows with their input values, and ``error``."""
        return self.staged.filter(F.col("outcome") == "on_error").select("error", "__raw.*")

    @property
    def repeated(self) -> DataFrame:
        """The unique columns of each key that came more than once, and how many of its rows were ``removed``."""
        return self.staged.filter(F.col("__copies") > 1).select(
            *[col(c) for c in self.unique_columns], (F.col("__copies") - 1).alias("removed"))

    def report(self, samples: int = 5) -> dict:
        """The counts, the target's size before and after, and up to ``samples`` removed and rejected rows.

        Samples are the first in order of their values, so a repeated load reports the same ones.
        """
        def first(df: DataFrame) -> list[dict]:
            ordered = [col(f.name) for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
            return [r.asDict(recursive=True) for r in df.orderBy(*ordered).limit(samples).collect()]

        return {**self.counts, "target_rows_before": self.rows_before, "target_rows_after": self.rows_after,
                "removed_sample": first(self.repeated), "rejected_sample": first(self.errors)}


def once_per_key(df: DataFrame, unique_columns: Sequence[str]) -> DataFrame:
    """One row of each key, with the number of its rows as ``__copies``; without unique columns every row."""
    if not unique_columns:
        return df.withColumn("__copies", F.lit(1).cast("bigint"))
    keys = [col(c).alias(f"__k{i}") for i, c in enumerate(unique_columns)]
    return df.groupBy(*keys).agg(F.any_value(F.struct(*[col(c) for c in df.columns])).alias("__row"),
                                 F.count(F.lit(1)).alias("__copies")).select("__row.*", "__copies")


def load_rows(df: DataFrame, target, target_types: Sequence[tuple[str, str]], *,
              unique_columns: Sequence[str] | None = None, load_strategy: str = "append",
              on_reject: str = "split", dead_letters=None, node_id: str = "bulk_insert",
              run_id: str = "manual", now: dt.datetime | None = None) -> BulkLoad:
    """Remove repeats, cast, and write ``df`` to a :class:`~rivulet.sinks.tables.FileTable`.

    ``df`` holds the target's columns under their names; further columns only go
    into dead letters.  The input is read and cast once,
    into a staged table in the shared work folder; the target, the dead letters and all
    counts come from there.  See :func:`bulk_insert` for the other parameters.
    """
    from rivulet.sinks import dead_letter as dlq

    if on_reject not in ("split", "abort"):
        raise ValueError("on_reject must be 'split' or 'abort'")
    if load_strategy not in ("append", "upsert", "insert_or_ignore"):
        raise ValueError("load_strategy must be append, upsert or insert_or_ignore")
    keys = list(unique_columns or [])
    names = [c for c, _ in target_types]
    raw = once_per_key(df, keys).withColumn("__raw", F.struct(*[col(c) for c in df.columns]))
    typed = typed_load_frame(raw, target_types, carry=["__raw", "__copies"])
    staged = stored(typed.withColumn("__raw", F.when(F.col("outcome") == "on_error", F.col("__raw"))).drop("__failed"),
                    "bulk-load")
    n = staged.agg(F.count(F.lit(1)).alias("rows"), F.sum("__copies").alias("received"),
                   F.count(F.when(F.col("outcome") == "on_error", F.lit(1))).alias("bad")).first()
    received, rejected = int(n["received"] or 0), int(n["bad"])
    if on_reject == "abort" and rejected:
        raise RejectedRows(f"{rejected} rows fail the cast to the target types; nothing written")
    counts = {"received": received, "duplicates_removed": received - int(n["rows"]),
              "written": int(n["rows"]) - rejected, "rejected": rejected}
    exists = target.exists()
    before = target.read().count() if exists else 0
    good = staged.filter(F.col("outcome") == "success").select(*[col(c) for c in names])
    if load_strategy == "append" or not exists:
        target.append(good)
        after = before + counts["written"]
    else:
        write = target.merge if load_strategy == "upsert" else target.insert_or_ignore
        after = before + write(good, keys)["inserted"]
    load = BulkLoad(counts, before, after, tuple(keys), staged)
    if dead_letters is not None and (rejected or not dead_letters.exists()):
        dead_letters.append(dlq.capture(load.errors, node_id, "error", df.columns, keys, run_id=run_id,
                                        created_at=now or dt.datetime.now(dt.UTC).replace(tzinfo=None)))
    return load


def bulk_insert(df: DataFrame, target, column_mapping: dict, target_types: Sequence[tuple[str, str]],
                **options) -> dict:
    """Map columns and load the rows; returns the counts received, duplicates_removed, written and rejected.

    ``column_mapping`` maps target column -> source column name or Column.
    Rows are de-duplicated on ``unique_columns`` over the whole input.
    ``load_strategy`` is ``append``, ``upsert`` (on the unique columns) or
    ``insert_or_ignore``.  With ``on_reject="split"`` good rows are written and
    error rows go to ``dead_letters``; with ``"abort"`` any error row stops the
    load before anything is written.  :func:`load_rows` takes the same options
    and returns the loaded and rejected rows as well.
    """
    mapped = df.select(*[(col(src) if isinstance(src, str) else src).alias(name) for name, src in column_mapping.items()])
    return load_rows(mapped, target, target_types, **options).counts
