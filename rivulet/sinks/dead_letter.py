"""Dead-letter rows: capture of rejected rows, payload parsing and retries.

A dead letter keeps the failing step, the error text and the original row as
a JSON payload.  Payloads are parsed with Spark's JSON variant functions,
so malformed or truncated text is detected without Python; a retry re-runs
the failed cast over all open rows at once and records the outcome with a
rewrite of the dead-letter table.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.casts import text_to_integer
from rivulet.functions.conditions import col, value_literal

# JSON options for payloads: nulls written as JSON null, timestamps with microseconds.
PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def payload_of(columns: Sequence[str]) -> Column:
    """The row's original values as a JSON object text."""
    return F.to_json(F.struct(*[col(c) for c in columns]), PAYLOAD_JSON_OPTIONS)


def capture(rejected: DataFrame, node_id: str, error: Column | str, payload_columns: Sequence[str],
            keep_columns: Sequence[str] = (), run_id: str | None = None,
            created_at: dt.datetime | None = None) -> DataFrame:
    """Dead-letter rows for rejected input rows.

    Columns: ``node_id``, the ``keep_columns``, ``error_message``,
    ``payload``, ``retry_count`` 0 and ``resolved_at`` null; with ``run_id``
    or ``created_at`` those are added too.
    """
    err = col(error) if isinstance(error, str) else error
    out = [F.lit(node_id).alias("node_id"), *[col(c) for c in keep_columns],
           err.alias("error_message"), payload_of(payload_columns).alias("payload"),
           F.lit(0).alias("retry_count"), F.lit(None).cast("timestamp_ntz").alias("resolved_at")]
    if run_id is not None:
        out.append(F.lit(run_id).alias("run_id"))
    if created_at is not None:
        out.append(value_literal(created_at).alias("created_at"))
    return rejected.select(*out)


def parse_payload(payload: Column, fields: Sequence[tuple[str, str]]) -> tuple[Column, list[Column]]:
    """``(parse_ok, [field columns])`` for a JSON object payload; keys match exactly.

    ``parse_ok`` is false when the text is not a JSON object; then every field
    is null.  A missing key or a value of the wrong type gives null.
    """
    v = F.try_parse_json(payload)
    ok = v.isNotNull() & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    values = []
    for name, ftype in fields:
        path = "$." + name if name.isidentifier() else '$["' + name.replace('"', '\\"') + '"]'
        values.append(F.when(ok, F.try_variant_get(v, path, ftype)).alias(name))
    return ok, values


def parse_dead_letters(dl: DataFrame, fields: Sequence[tuple[str, str]],
                       keep: Sequence[str] = ("dead_letter_id", "node_id", "error_message")) -> DataFrame:
    """Dead letters with their payload parsed into typed fields and a ``parse_ok`` flag."""
    ok, values = parse_payload(F.col("payload"), fields)
    return dl.select(*[col(c) for c in keep], ok.alias("parse_ok"), *values)


def quantity_passes(quantity: Column) -> Column:
    """The bulk-load rule for a quantity: empty or null passes, else it must cast to an integer."""
    t = F.trim(quantity)
    return t.isNull() | (t == "") | text_to_integer(t).isNotNull()


def retry_outcome(dl: DataFrame, passes: Callable[[DataFrame], Column], run_time: dt.datetime) -> DataFrame:
    """Outcome of retrying every open dead letter once.

    ``passes(parsed)`` decides per row whether the failed step now succeeds.
    One row per open dead letter: ``resolved``, ``retry_count`` (unchanged when
    resolved, else plus one) and ``resolved_at`` (``run_time`` when resolved).
    """
    open_rows = dl.filter(F.col("resolved_at").isNull())
    ok = passes(open_rows)
    return open_rows.select(
        "dead_letter_id", ok.alias("resolved"),
        F.when(ok, F.col("retry_count")).otherwise(F.col("retry_count") + 1).cast("int").alias("retry_count"),
        F.when(ok, value_literal(run_time)).alias("resolved_at"))


def item_quantity_retry(parsed_fields: Sequence[tuple[str, str]] = (("quantity", "string"),)):
    """``passes`` function for the item load: the payload parses and its quantity casts."""
    def passes(df: DataFrame) -> Column:
        ok, values = parse_payload(F.col("payload"), list(parsed_fields))
        quantity = values[0]
        return ok & quantity_passes(quantity)
    return passes


def retry_rounds_outcome(dl: DataFrame, passes: Callable[[DataFrame], Column], limit: int = 5) -> DataFrame:
    """Final state after retrying open rows round after round up to ``limit`` retries.

    Because the data do not change between rounds, a row resolves in the first
    round it enters or fails until its count reaches the limit; this gives the
    end state in one pass.  Rows already at the limit never enter a round.
    """
    open_rows = dl.filter(F.col("resolved_at").isNull())
    ok = passes(open_rows) & (F.col("retry_count") < limit)
    return open_rows.select(
        "dead_letter_id", ok.alias("resolved"),
        F.when(ok, F.col("retry_count")).otherwise(F.greatest(F.col("retry_count"), F.lit(limit)))
        .cast("int").alias("retry_count"),
        (~ok).alias("given_up"))


def apply_retry(table, passes: Callable[[DataFrame], Column], run_time: dt.datetime,
                limit: int | None = None) -> DataFrame:
    """Retry open rows of a dead-letter table once and record the outcome in place.

    Only rows with ``retry_count`` below ``limit`` (all open rows without a
    limit) take part.  The table is rewritten row by row, so rows with a
    repeated or null ``dead_letter_id`` keep their own state; the rows resolved
    in this round are returned so they can be sent on to the target load.
    """
    current = table.read()
    due = F.col("resolved_at").isNull()
    if limit is not None:
        due = due & F.coalesce(F.col("retry_count") < limit, F.lit(False))
    ok = due & F.coalesce(passes(current), F.lit(False))
    table.replace(current.withColumns({
        "retry_count": F.when(due & ~ok, F.col("retry_count") + 1).otherwise(F.col("retry_count")),
        "resolved_at": F.when(ok, value_literal(run_time)).otherwise(F.col("resolved_at"))}))
    return current.filter(ok).withColumn("resolved_at", value_literal(run_time))


def run_retry_rounds(table, passes: Callable[[DataFrame], Column], run_time: dt.datetime,
                     limit: int = 5) -> int:
    """Retry open rows round after round until none is left below ``limit``.

    Each round is one set-based rewrite; the number of rounds is at most
    ``limit``.  Returns the number of rounds run.
    """
    rounds = 0
    while True:
        open_rows = table.read().filter(F.col("resolved_at").isNull() & (F.col("retry_count") < limit))
        if open_rows.isEmpty():
            return rounds
        apply_retry(table, passes, run_time, limit)
        rounds += 1
