"""Load targets kept as Parquet snapshots with a small commit log.

A table is a folder.  Each load writes its data into a new sub-folder and
then appends one row to the table's commit log (``_log``), naming the data
folders that make up the new snapshot.  Readers take the newest logged
snapshot.  So a load that fails half-way leaves the visible table unchanged,
a merge never overwrites files it is reading, and appends cost no copy: the
new snapshot lists the previous folders plus the new one.

Only public DataFrame reads and writes are used, so the same code works on
any file system Spark can write to.  One writer at a time per table is
assumed; concurrent writers need a table format with optimistic concurrency.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rivulet.functions.conditions import col

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("operation", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("meta", T.StringType()),
])


_UNKNOWN = object()


def _local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for other file systems."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    return None if "://" in path else path


class FileTable:
    """A Parquet load target with atomic snapshot commits.

    The object remembers the newest commit it has read or written, so one
    load reads the commit log at most once; open a new object to see commits
    made elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # newest commit as last read or written by this object (single writer)
        self._known_head = _UNKNOWN

    # -- snapshot log -------------------------------------------------------
    def _log(self) -> DataFrame | None:
        path = f"{self.root}/_log"
        local = _local_path(path)
        if local is not None and not os.path.isdir(local):
            return None
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(path)
        except AnalysisException:
            return None

    def _head(self):
        if self._known_head is not _UNKNOWN:
            return self._known_head
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).limit(1).first()
        self._known_head = None if row is None else row.asDict()
        return self._known_head

    def exists(self) -> bool:
        return self._head() is not None

    def version(self) -> int:
        head = self._head()
        return 0 if head is None else head["version"]

    def schema(self) -> T.StructType | None:
        head = self._head()
        return None if head is None else T.StructType.fromJson(json.loads(head["schema_json"]))

    def read(self) -> DataFrame:
        """The current snapshot (an empty frame when the table has no data folder)."""
        head = self._head()
        if head is None:
            raise FileNotFoundError(f"table {self.root} does not exist")
        schema = T.StructType.fromJson(json.loads(head["schema_json"]))
        if not head["paths"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*head["paths"])

    def read_last_folder(self) -> DataFrame:
        """Rows of the newest commit's last data folder (what the last append wrote)."""
        head = self._head()
        schema = T.StructType.fromJson(json.loads(head["schema_json"]))
        return self.spark.read.schema(schema).parquet(head["paths"][-1])

    def _write_data(self, df: DataFrame) -> str:
        path = f"{self.root}/data-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def meta(self) -> str | None:
        """Free text stored with the newest commit (for example a high-water mark)."""
        head = self._head()
        return None if head is None else head["meta"]

    def _commit(self, paths: Sequence[str], operation: str, schema: T.StructType,
                meta: str | None = None) -> int:
        """Log a new snapshot; without ``meta`` it keeps the metadata of the one before."""
        version = self.version() + 1
        meta = self.meta() if meta is None else meta
        row = (version, list(paths), operation, dt.datetime.now(dt.UTC).replace(tzinfo=None),
               schema.json(), meta)
        self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_log")
        self._known_head = dict(zip(_LOG_SCHEMA.names, row))
        return version

    # -- loads --------------------------------------------------------------
    def append(self, df: DataFrame, meta: str | None = None) -> int:
        """Insert every row without a duplicate check; creates the table when missing.

        ``meta`` is stored in the same commit, so data and metadata (such as
        the high-water mark of an incremental load) become visible together.
        """
        head = self._head()
        if head is None:
            return self._commit([self._write_data(df)], "create", df.schema, meta)
        schema = T.StructType.fromJson(json.loads(head["schema_json"]))
        aligned = align_to(df, schema)
        return self._commit(list(head["paths"]) + [self._write_data(aligned)], "append", schema,
                            meta)

    def replace(self, df: DataFrame, meta: str | None = None) -> int:
        """Empty the table and insert ``df``, keeping the table's column names and types."""
        head = self._head()
        if head is None:
            return self._commit([self._write_data(df)], "create", df.schema, meta)
        schema = T.StructType.fromJson(json.loads(head["schema_json"]))
        return self._commit([self._write_data(align_to(df, schema))], "replace", schema, meta)

    def truncate(self) -> int:
        """Empty the table, keeping its definition and the newest commit's metadata."""
        return self._commit([], "truncate", self.schema())

    def delete_where(self, condition: Column) -> int:
        """Delete rows where ``condition`` is true (unknown rows stay); returns the count."""
        current = self.read()
        obs = Observation("delete")
        hit = F.coalesce(condition, F.lit(False))
        kept = current.observe(obs, F.count(F.when(hit, F.lit(1))).alias("deleted")).filter(~hit)
        self._commit([self._write_data(kept)], "delete", current.schema)
        return int(obs.get["deleted"])

    def merge(self, incoming: DataFrame, keys: Sequence[str], update_columns: Sequence[str] | None = None,
              order_by: Sequence[str] | None = None, meta: str | None = None) -> dict:
        """Update matching rows and insert new keys.

        ``incoming`` is first reduced to one row per key: the last by
        ``order_by`` (any one without it).  On a match only ``update_columns``
        (default: every incoming non-key column) take the incoming values,
        nulls included; other target columns keep their values.  New keys are
        inserted with nulls in columns the incoming side lacks.  Returns how many
        target rows were updated and how many rows were inserted.
        """
        from rivulet.operators.window import deduplicate

        target = self.read()
        one = deduplicate(incoming, list(keys), list(order_by) if order_by else None, keep="last")
        merged, obs = merge_frames(target, one, keys, update_columns)
        self._commit([self._write_data(merged)], "merge", target.schema, meta)
        got = obs.get
        return {"updated": int(got["updated"]), "inserted": int(got["inserted"])}

    def insert_or_ignore(self, incoming: DataFrame, keys: Sequence[str], meta: str | None = None,
                         order_by: Sequence[str] | None = None) -> dict:
        """Insert rows whose key is not yet in the table; existing rows stay untouched.

        Of several incoming rows with one key, one is inserted: the first by
        ``order_by`` (any one without it).  A key with a null equals no other key, so
        each such row is inserted.
        """
        from rivulet.operators.window import deduplicate

        target = self.read()
        unknown = reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])
        once = deduplicate(incoming.where(~unknown), list(keys), list(order_by) if order_by else None)
        fresh = once.unionByName(incoming.where(unknown)).join(target.select(*[col(k) for k in keys]), list(keys), "left_anti")
        obs = Observation("insert_or_ignore")
        fresh = align_to(fresh, target.schema).observe(obs, F.count(F.lit(1)).alias("inserted"))
        head = self._head()
        self._commit(list(head["paths"]) + [self._write_data(fresh)], "insert_or_ignore",
                     target.schema, meta)
        return {"inserted": int(obs.get["inserted"])}


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; missing ones null, extra ones dropped."""
    have = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        value = col(src) if src is not None else F.lit(None)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


class _MergeCounts:
    """Updated and inserted counts: observed during the write, or counted when asked for."""

    def __init__(self, updated, inserted):
        self._updated, self._inserted = updated, inserted

    @property
    def get(self) -> dict:
        def value(v):
            return v.get["n"] if isinstance(v, Observation) else v()
        return {"updated": value(self._updated), "inserted": value(self._inserted)}


def merge_frames(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 update_columns: Sequence[str] | None = None, *,
                 broadcast_rows: int | None = 1_000_000):
    """The merged rows of an upsert (incoming has unique keys).

    When ``incoming`` is proved to be small (``broadcast_rows``, and a bound on its bytes), the
    target is joined map-side against a broadcast of it, so the large table is
    scanned and rewritten but never shuffled; otherwise one full outer join
    is used.  Returns the merged frame and an object whose ``get`` holds the
    ``updated`` and ``inserted`` counts once the frame is written.
    """
    from rivulet.operators.join import can_broadcast

    keys = list(keys)
    if update_columns is None:
        update_columns = [c for c in incoming.columns if c not in keys]

    def cond_of():
        return reduce(lambda a, b: a & b, [F.col(f"t.`{k}`") == F.col(f"i.`{k}`") for k in keys])

    small = broadcast_rows is not None and can_broadcast(incoming, broadcast_rows)
    i = incoming.select("*", F.lit(True).alias("__in"))
    if small:
        i = F.broadcast(i)
    i = i.alias("i")
    t2 = target.select("*", F.lit(True).alias("__tg")).alias("t")
    joined = t2.join(i, cond_of(), "left" if small else "full")
    in_incoming = F.col("i.__in").isNotNull()
    in_target = F.col("t.__tg").isNotNull()
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            value = F.coalesce(F.col(f"t.`{c}`"), F.col(f"i.`{c}`"))
        elif c in update_columns and c in incoming.columns:
            value = F.when(in_incoming, F.col(f"i.`{c}`")).otherwise(F.col(f"t.`{c}`"))
        else:
            value = F.col(f"t.`{c}`")
        out.append(value.cast(f.dataType).alias(c))
    if not small:
        updated, inserted = Observation("merge_updated"), Observation("merge_inserted")
        merged = joined.observe(updated, F.count(F.when(in_incoming & in_target, F.lit(1))).alias("n")) \
            .observe(inserted, F.count(F.when(in_incoming & ~in_target, F.lit(1))).alias("n")) \
            .select(*out)
        return merged, _MergeCounts(updated, inserted)
    kept = joined.select(*out)
    key_rows = incoming.select(*[col(k) for k in keys])
    # keys of the (small) incoming batch already in the target: found by a
    # map-side semi join over the target's key columns, small by construction
    updated = target.join(F.broadcast(key_rows), keys, "left_semi").select(*[col(k) for k in keys])
    fresh = incoming.join(updated.distinct(), keys, "left_anti")
    fresh_rows = align_to(fresh.select(*keys, *[c for c in update_columns if c in incoming.columns]),
                          target.schema)
    counts = _MergeCounts(updated.count, fresh.count)
    return kept.unionByName(fresh_rows), counts


class MergeOnReadTable:
    """Keyed target for frequent small loads: changes are appended, applied on read.

    Rewriting a whole table for every micro-batch would make each batch cost
    as much as the table.  Here a batch only appends its rows to a change log
    (one commit, with the batch id in its metadata), and reading applies one
    change per key to the base with one join.  ``mode="upsert"`` lets the latest
    change by ``order_by`` win, whichever batch brought it, and the later batch
    among equals (``update_columns`` replaced, nulls included; others kept);
    ``mode="insert_or_ignore"`` keeps the first row per key.  ``compact`` leaves
    only the winning changes in the log, so an old change delivered again later
    still loses against them.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], *,
                 update_columns: Sequence[str] | None = None, order_by: Sequence[str] = (),
                 mode: str = "upsert", compact_after: int = 32):
        if mode not in ("upsert", "insert_or_ignore"):
            raise ValueError("mode must be 'upsert' or 'insert_or_ignore'")
        self.spark = spark
        self.keys = list(keys)
        self.update_columns = list(update_columns) if update_columns is not None else None
        self.order_by = list(order_by)
        self.mode = mode
        self.compact_after = compact_after
        self.base = FileTable(spark, f"{root.rstrip('/')}/base")
        self.changes = FileTable(spark, f"{root.rstrip('/')}/changes")

    def exists(self) -> bool:
        return self.base.exists() or self.changes.exists()

    def meta(self) -> str | None:
        return self.changes.meta() if self.changes.exists() else self.base.meta()

    def create(self, df: DataFrame) -> None:
        """Initial content of the table."""
        self.base.replace(df)

    def apply(self, incoming: DataFrame, meta: str | None = None) -> None:
        """Record a batch of changes in one commit."""
        seq = self.changes.version() + 1
        self.changes.append(incoming.withColumn("__seq", F.lit(seq).cast("bigint")), meta=meta)
        head = self.changes._head()
        if head is not None and len(head["paths"]) > self.compact_after:
            self.compact()

    def _winning(self) -> DataFrame:
        """The change that counts for each key."""
        from rivulet.operators.window import deduplicate

        if self.mode == "upsert":
            return deduplicate(self.changes.read(), self.keys, [*self.order_by, "__seq"], keep="last")
        return deduplicate(self.changes.read(), self.keys, ["__seq"], keep="first")

    def read(self) -> DataFrame:
        latest = self._winning().drop("__seq") if self.changes.exists() else None
        if not self.base.exists():
            if latest is None:
                raise FileNotFoundError("table has no rows yet")
            return latest
        base = self.base.read()
        if latest is None:
            return base
        if self.mode == "insert_or_ignore":
            fresh = latest.join(base.select(*[col(k) for k in self.keys]), self.keys, "left_anti")
            return base.unionByName(align_to(fresh, base.schema))
        merged, _ = merge_frames(base, latest, self.keys, self.update_columns)
        return merged

    def compact(self) -> None:
        """Leave one change per key in the log (one commit, safe to repeat)."""
        if self.changes.exists():
            self.changes.replace(self._winning())
