"""Parent/child writes: several linked tables loaded from one set of input rows.

Each input row carries the values of a parent, a child and possibly deeper
levels.  Levels are written parents first.  For each level the distinct
entities (by natural key) are matched against the target: existing entities
keep their generated key, new ones get keys continuing after the target's
largest key, assigned in natural-key order by the parallel numbering
operator.  The generated keys are joined back onto the input rows by natural
key, so a child row receives its parent's key without any row-by-row
"returning" round trip.  Input rows missing a natural key at any level, or
holding a value that a typed column of any level can't take, are rejected as a
whole, from every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.conditions import col
from rivulet.operators.window import number_rows
from rivulet.session import stored
from rivulet.sinks.bulk import cast_to_target, is_present
from rivulet.sinks.tables import FileTable


@dataclass
class Level:
    """One target table of a linked write.

    ``columns`` maps target column -> input column; ``natural_key`` are target
    columns identifying an entity; ``key_column`` receives the generated key;
    ``parent`` names the level whose key goes into ``parent_key_column``;
    ``conflict`` is ``insert`` (new entities only; existing ones are reused
    unchanged), ``upsert`` (existing entities updated) or ``insert_or_ignore``;
    ``types`` gives target columns a type, to which their values are cast.
    """
    name: str
    columns: dict[str, str]
    natural_key: Sequence[str]
    key_column: str = "id"
    parent: str | None = None
    parent_key_column: str | None = None
    conflict: str = "insert"
    output_key: str | None = None
    types: dict[str, str] = field(default_factory=dict)

    def value(self, rows: DataFrame, column: str) -> Column:
        """The value that ``rows`` hold for a target column, in its type; null when it can't be cast."""
        source = self.columns[column]
        if column not in self.types:
            return col(source)
        return cast_to_target(col(source), rows.schema[source].dataType, self.types[column])

    def accepts(self, rows: DataFrame) -> Column:
        """True for rows with a whole natural key whose present values all fit their types."""
        keys = [self.value(rows, k).isNotNull() for k in self.natural_key]
        casts = [self.value(rows, c).isNotNull() | ~is_present(col(self.columns[c]), rows.schema[self.columns[c]].dataType)
                 for c in self.types]
        return reduce(Column.__and__, keys + casts)


def write_linked(spark: SparkSession, rows: DataFrame, levels: Sequence[Level], root: str, *,
                 store: bool = True) -> dict:
    """Write ``levels`` from ``rows`` into tables ``root/<level name>``.

    Returns ``{"rows": input rows with every level's generated key (column
    ``output_key`` or ``<name>_key``), "rejected": rejected input rows,
    "counts": {level: {"inserted": n, "updated": m}}}``.  The input is computed once
    and written to the shared work folder, from which all levels read it; rows that come
    straight from files need no copy (``store=False``).  Each level looks up only its
    parent's keys and meets its target in one join, whose result is stored.
    """
    rows = stored(rows, "linked-rows") if store else rows
    valid = reduce(Column.__and__, [lv.accepts(rows) for lv in levels])
    keyed = good = rows.filter(valid)
    named = {lv.name: lv for lv in levels}
    counts, mappings = {}, {}

    def with_key(frame: DataFrame, lv: Level) -> DataFrame:
        """``frame`` with the generated key of each row's entity at a level already written."""
        mapping = mappings[lv.name]
        same = [lv.value(rows, k) == F.col(f"__nk_{lv.name}_{k}") for k in lv.natural_key]
        return frame.join(mapping, reduce(Column.__and__, same)).drop(*[f"__nk_{lv.name}_{k}" for k in lv.natural_key])

    for lv in levels:
        table = FileTable(spark, f"{root}/{lv.name}")
        out_key = lv.output_key or f"{lv.name}_key"
        parent = named.get(lv.parent)
        entities = (with_key(good, parent) if parent else good).select(
            *[lv.value(rows, target).alias(target) for target in lv.columns],
            *([F.col(parent.output_key or f"{parent.name}_key").alias(lv.parent_key_column)] if parent else [])
        ).dropDuplicates(list(lv.natural_key))
        existing = table.read() if table.exists() else None
        start = 1 if existing is None else (existing.agg(F.max(lv.key_column)).first()[0] or 0) + 1
        updated = 0
        if existing is not None and lv.conflict == "upsert":
            met = stored(met_by_natural_key(existing, entities, lv), "linked-entities")
            new = met.where("__new").drop("__new", "__updated", lv.key_column)
            updated = met.where("__updated").count()
            table.replace(met.where("not __new").drop("__new", "__updated").unionByName(
                number_rows(new, list(lv.natural_key), id_column=lv.key_column, start_at=start)))
        else:
            if existing is not None:
                entities = entities.join(existing.select(*lv.natural_key), list(lv.natural_key), "left_anti")
            new = stored(entities, "linked-entities")
            table.append(number_rows(new, list(lv.natural_key), id_column=lv.key_column, start_at=start))
        counts[lv.name] = {"inserted": new.count(), "updated": updated}
        mappings[lv.name] = table.read().select(F.col(lv.key_column).alias(out_key),
                                                *[F.col(k).alias(f"__nk_{lv.name}_{k}") for k in lv.natural_key])
    for lv in levels:
        keyed = with_key(keyed, lv)
    return {"rows": keyed, "rejected": rows.filter(~valid), "counts": counts}


def met_by_natural_key(existing: DataFrame, entities: DataFrame, lv: Level) -> DataFrame:
    """The target's rows with the values of ``entities``, and the entities it lacks, without a key yet.

    ``__updated`` marks the target's rows that an entity updates, ``__new`` the entities it lacks.
    """
    held = existing.withColumn("__held", F.lit(True)).alias("t")
    given = entities.withColumn("__given", F.lit(True)).alias("e")
    same = reduce(Column.__and__, [F.col(f"t.`{k}`") == F.col(f"e.`{k}`") for k in lv.natural_key])
    brought = {column.lower() for column in entities.columns}
    values = [F.when(F.col("e.__given"), F.col(f"e.`{f.name}`")).otherwise(F.col(f"t.`{f.name}`")).cast(f.dataType).alias(f.name)
              if f.name.lower() in brought else F.col(f"t.`{f.name}`") for f in existing.schema.fields]
    return held.join(given, same, "full").select(
        *values, F.col("t.__held").isNull().alias("__new"),
        (F.col("t.__held").isNotNull() & F.col("e.__given").isNotNull()).alias("__updated"))
