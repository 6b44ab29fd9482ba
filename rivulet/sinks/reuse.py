"""Reuse of finished step outputs: a result cache keyed by configuration and a run checkpoint.

A step's output is stored as a table under a key derived from its
configuration (run-time fields such as run ids and timestamps removed, keys
sorted) and its inputs, so the same work finds the same folder.  A stored output is
reused while it is younger than its time to live; ``refresh`` forces a
rebuild.  With no time to live the store acts as a checkpoint: a stopped run
started again reuses every step it had finished.

:class:`StepGraph` runs steps that build on each other.  A step's key then covers its
own settings and everything upstream: the keys of the steps and the content of the
tables that it reads.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import dataclass, field
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.tables import FileTable

# Configuration fields that change nothing about a result: those of one run, and how a step is shown or supervised.
RUNTIME_FIELDS = ("run_id", "execution_id", "started_at", "now", "refresh", "label", "position", "timeout_seconds", "retries")


def config_key(config: dict, runtime_fields: Iterable[str] = RUNTIME_FIELDS,
               inputs: Sequence[str] = ()) -> str:
    """Stable hash of a configuration, ignoring run-time fields.

    ``inputs`` names the state of what the step reads: the keys of earlier steps or
    the versions of tables, in the order in which the step takes them.
    """
    skip = set(runtime_fields)
    clean = {k: v for k, v in config.items() if k not in skip}
    text = json.dumps([clean, list(inputs)] if inputs else clean, sort_keys=True, default=str, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


class StepStore:
    """Stored step outputs under ``root/<step>/<configuration key>``."""

    def __init__(self, spark: SparkSession, root: str, ttl_seconds: float | None = 300):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ttl = ttl_seconds

    def _table(self, step: str, config: dict, inputs: Sequence[str]) -> FileTable:
        return FileTable(self.spark, f"{self.root}/{step}/{config_key(config, inputs=inputs)}")

    def lookup(self, step: str, config: dict, now: dt.datetime | None = None,
               inputs: Sequence[str] = ()) -> DataFrame | None:
        """The stored output when present and not expired, else None."""
        table = self._table(step, config, inputs)
        if not table.exists():
            return None
        stored_at = dt.datetime.fromisoformat(table.meta())
        now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
        if self.ttl is not None and (now - stored_at).total_seconds() > self.ttl:
            return None
        return table.read()

    def run(self, step: str, config: dict, build: Callable[[], DataFrame], *,
            refresh: bool = False, now: dt.datetime | None = None,
            inputs: Sequence[str] = ()) -> tuple[DataFrame, bool]:
        """Stored output (``reused=True``) or a freshly built and stored one.

        A step is built anew when its configuration or any of its ``inputs`` changed.
        """
        if not refresh:
            found = self.lookup(step, config, now, inputs)
            if found is not None:
                return found, True
        now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
        table = self._table(step, config, inputs)
        df = build()
        table.replace(df, meta=now.isoformat())
        return table.read(), False


def content_version(table: DataFrame) -> str:
    """A text that changes when any row of ``table`` does, whatever the order of its rows.

    It is one partially aggregated pass: the number of rows and the sum of their hashes.
    """
    row = F.xxhash64(*[F.lit(0), *[F.col(f"`{c}`") for c in table.columns]]).cast("decimal(38,0)")
    found = table.agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("sum")).first()
    return f"{table.schema.simpleString()}:{found['rows']}:{found['sum']}"


@dataclass(frozen=True)
class Step:
    """A step: a function of its inputs (earlier steps or tables, by name) and its settings.

    Settings named in RUNTIME_FIELDS are not passed on and never cause a new calculation.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    settings: Mapping[str, object] = field(default_factory=dict)


class StepGraph:
    """One run of connected steps over a store: each result is read from it or calculated and kept there.

    Only what a wanted result needs is looked at.  ``calculated`` names the steps that had
    no stored result, in the order in which they finished.
    """

    def __init__(self, store: StepStore, steps: Mapping[str, Step], tables: Mapping[str, DataFrame]):
        unknown = {name for step in steps.values() for name in step.inputs} - steps.keys() - tables.keys()
        if unknown or steps.keys() & tables.keys():
            raise ValueError(f"inputs must name one step or table each: {sorted(unknown or steps.keys() & tables.keys())}")
        self.store, self.steps, self.tables = store, steps, tables
        self.calculated: list[str] = []
        self._keys: dict[str, str | None] = {}

    def key(self, name: str) -> str:
        """The state of a table, or of a step with all that it depends on."""
        if name not in self._keys:
            self._keys[name] = None
            if name in self.tables:
                self._keys[name] = content_version(self.tables[name])
            else:
                step = self.steps[name]
                self._keys[name] = config_key(dict(step.settings), inputs=[self.key(part) for part in step.inputs])
        if self._keys[name] is None:
            raise ValueError(f"step {name!r} depends on itself")
        return self._keys[name]

    def result(self, name: str) -> DataFrame:
        """The rows of a table or step."""
        if name in self.tables:
            return self.tables[name]
        step = self.steps[name]
        options = {k: v for k, v in step.settings.items() if k not in RUNTIME_FIELDS}
        rows, reused = self.store.run(name, dict(step.settings), lambda: step.build(*map(self.result, step.inputs), **options),
                                      inputs=[self.key(part) for part in step.inputs])
        if not reused and name not in self.calculated:
            self.calculated.append(name)
        return rows
