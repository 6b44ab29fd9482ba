"""Invoice item loads: typed bulk insert, cast rejects, load report and dead letters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.fiscal import ITEM_COLUMNS, ITEM_TARGET_TYPES, table
from rivulet.session import fresh_dir
from rivulet.sinks import dead_letter as dlq
from rivulet.sinks.bulk import BulkLoad, cast_rejects, load_rows, typed_load_frame
from rivulet.sinks.tables import FileTable

ITEM_LOAD_STEP = "bulk_insert_itens"

# Fields read back from an item payload, with their types.
ITEM_PAYLOAD_FIELDS = [("item_id", "bigint"), ("product_code", "string"), ("quantity", "string"),
                       ("unit_price", "double"), ("cfop", "string")]

# Run time recorded on dead letters resolved by the registered retry job.
RETRY_RUN_TIME = dt.datetime(2026, 1, 1)


def item_bulk_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct item: target columns, outcome success/on_error and error.

    The items are loaded into a new target first, error rows into its dead letters, and
    the counts of the load are written beside them.
    """
    return load_into_new_target(spark, base_dir)[0].rows


ITEM_BULK_INSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoice_items),
c AS (SELECT *, nullif(trim(quantity), '') AS q FROM d)
SELECT item_id, invoice_id, line_no, nullif(trim(product_code), '') AS product_code,
       TRY_CAST(q AS INTEGER) AS quantity, unit_price, discount, nullif(trim(cfop), '') AS cfop,
       CASE WHEN q IS NOT NULL AND TRY_CAST(q AS INTEGER) IS NULL THEN 'on_error' ELSE 'success' END AS outcome,
       CASE WHEN q IS NOT NULL AND TRY_CAST(q AS INTEGER) IS NULL THEN 'cast failed: quantity' END AS error
FROM c
"""


def load_items(items: DataFrame, target: FileTable, dead_letters: FileTable,
               run_id: str = "manual", now: dt.datetime | None = None) -> BulkLoad:
    """Bulk-load items, one row per item_id: success rows to ``target``, error rows to ``dead_letters``."""
    return load_rows(items.select(*ITEM_COLUMNS), target, ITEM_TARGET_TYPES, unique_columns=["item_id"],
                     dead_letters=dead_letters, node_id=ITEM_LOAD_STEP, run_id=run_id, now=now)


def load_into_new_target(spark: SparkSession, base_dir: str) -> tuple[BulkLoad, FileTable, DataFrame]:
    """Load the items into new tables in one folder (``target``, ``dead_letters``), with the counts as ``report``.

    Returns the load, the dead letters and the report.
    """
    root = fresh_dir(spark, "item-load")
    target, dead_letters = FileTable(spark, f"{root}/target"), FileTable(spark, f"{root}/dead_letters")
    load = load_items(table(spark, base_dir, "invoice_items"), target, dead_letters, run_id=root.rsplit("/", 1)[1])
    counts = {**load.counts, "target_rows_after": load.rows_after}
    report = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts))
    report.write.parquet(f"{root}/report")
    return load, dead_letters, report


def item_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the items into a new, empty target and report the counts of the load."""
    return load_into_new_target(spark, base_dir)[2]


ITEM_LOAD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoice_items),
r AS (SELECT count(*) AS n FROM d
      WHERE nullif(trim(quantity), '') IS NOT NULL AND TRY_CAST(trim(quantity) AS INTEGER) IS NULL)
SELECT (SELECT count(*) FROM invoice_items) AS received,
       (SELECT count(*) FROM invoice_items) - (SELECT count(*) FROM d) AS duplicates_removed,
       (SELECT count(*) FROM d) - r.n AS written,
       r.n AS rejected,
       (SELECT count(*) FROM d) - r.n AS target_rows_after
FROM r
"""


def item_cast_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item value that cannot be cast to its target type, as stored."""
    items = table(spark, base_dir, "invoice_items")
    return cast_rejects(items, ITEM_TARGET_TYPES, ["item_id"])


ITEM_CAST_REJECTS_SQL = """
SELECT item_id, 'quantity' AS column_name, quantity AS raw_value, 'int' AS target_type
FROM (SELECT DISTINCT * FROM invoice_items)
WHERE nullif(trim(quantity), '') IS NOT NULL AND TRY_CAST(trim(quantity) AS INTEGER) IS NULL
"""


def dead_letter_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter rows for every item the bulk load rejects, with the original row as JSON.

    They are read from the dead-letter table of the load, which also keeps run id and time.
    """
    return load_into_new_target(spark, base_dir)[1].read().drop("run_id", "created_at")


def dead_letter_payload_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter payloads parsed back into typed item fields, with a parse flag."""
    return dlq.parse_dead_letters(table(spark, base_dir, "dead_letters"), ITEM_PAYLOAD_FIELDS)


DEAD_LETTER_PAYLOAD_PARSE_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM dead_letters)
SELECT dead_letter_id, node_id, error_message, ok AS parse_ok,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.item_id') AS BIGINT) END AS item_id,
       CASE WHEN ok THEN json_extract_string(payload, '$.product_code') END AS product_code,
       CASE WHEN ok THEN json_extract_string(payload, '$.quantity') END AS quantity,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(payload, '$.unit_price') AS DOUBLE) END AS unit_price,
       CASE WHEN ok THEN json_extract_string(payload, '$.cfop') END AS cfop
FROM p
"""


def dead_letter_table(spark: SparkSession, base_dir: str, root: str) -> FileTable:
    """The dead letters as a table that can be updated; ``open_before`` marks those now unresolved."""
    dead_letters = FileTable(spark, root)
    dead_letters.append(table(spark, base_dir, "dead_letters").withColumn("open_before", F.col("resolved_at").isNull()))
    return dead_letters


def dead_letter_retry(spark: SparkSession, base_dir: str,
                      run_time: dt.datetime = RETRY_RUN_TIME) -> DataFrame:
    """Open dead letters retried through the quantity cast; passing ones resolved at run_time.

    The outcome is recorded in the dead-letter table and read from there; the items of
    resolved dead letters are loaded into the table ``target`` beside it.
    """
    root = fresh_dir(spark, "dead-letter-retry")
    dead_letters = dead_letter_table(spark, base_dir, f"{root}/dead_letters")
    resolved = dlq.apply_retry(dead_letters, dlq.item_quantity_retry(), run_time)
    FileTable(spark, f"{root}/target").append(
        reload_rows(resolved).filter(F.col("outcome") == "success").select(*[c for c, _ in RELOAD_TARGET_TYPES]))
    return dead_letters.read().filter("open_before").select(
        "dead_letter_id", F.col("resolved_at").isNotNull().alias("resolved"), "retry_count", "resolved_at")


_RETRY_PASSES = """
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
       THEN (nullif(trim(json_extract_string(payload, '$.quantity')), '') IS NULL
             OR TRY_CAST(trim(json_extract_string(payload, '$.quantity')) AS INTEGER) IS NOT NULL)
       ELSE false END"""

DEAD_LETTER_RETRY_SQL = f"""
WITH o AS (SELECT dead_letter_id, retry_count, {_RETRY_PASSES} AS ok
           FROM dead_letters WHERE resolved_at IS NULL)
SELECT dead_letter_id, ok AS resolved,
       CAST(CASE WHEN ok THEN retry_count ELSE retry_count + 1 END AS INTEGER) AS retry_count,
       CASE WHEN ok THEN TIMESTAMP '2026-01-01 00:00:00' END AS resolved_at
FROM o
"""


def dead_letter_retry_rounds(spark: SparkSession, base_dir: str, limit: int = 5) -> DataFrame:
    """End state of retrying open dead letters round after round up to the retry limit.

    Each round updates the dead-letter table, from which the end state is read.
    """
    dead_letters = dead_letter_table(spark, base_dir, f"{fresh_dir(spark, 'dead-letter-rounds')}/dead_letters")
    dlq.run_retry_rounds(dead_letters, dlq.item_quantity_retry(), RETRY_RUN_TIME, limit)
    return dead_letters.read().filter("open_before").select(
        "dead_letter_id", F.col("resolved_at").isNotNull().alias("resolved"), "retry_count",
        F.col("resolved_at").isNull().alias("given_up"))


DEAD_LETTER_RETRY_ROUNDS_SQL = f"""
WITH o AS (SELECT dead_letter_id, retry_count, ({_RETRY_PASSES}) AND retry_count < 5 AS ok
           FROM dead_letters WHERE resolved_at IS NULL)
SELECT dead_letter_id, ok AS resolved,
       CAST(CASE WHEN ok THEN retry_count ELSE greatest(retry_count, 5) END AS INTEGER) AS retry_count,
       NOT ok AS given_up
FROM o
"""


# Target of the re-load: the item fields a dead-letter payload carries, with their types.
RELOAD_TARGET_TYPES = [("item_id", "bigint"), ("product_code", "string"), ("quantity", "int"),
                       ("unit_price", "double"), ("cfop", "string")]


def reload_rows(resolved: DataFrame) -> DataFrame:
    """Item rows of resolved dead letters, cast for the target; the newest dead letter of an item wins."""
    from rivulet.operators.window import deduplicate

    rows = dlq.parse_dead_letters(resolved, ITEM_PAYLOAD_FIELDS, keep=["dead_letter_id"]).drop("parse_ok")
    newest = deduplicate(rows, ["item_id"], ["dead_letter_id"], keep="last")
    return typed_load_frame(newest, RELOAD_TARGET_TYPES, carry=["dead_letter_id"]) \
        .select("dead_letter_id", *[c for c, _ in RELOAD_TARGET_TYPES], "outcome", "error")


def dead_letter_reload(spark: SparkSession, base_dir: str,
                       run_time: dt.datetime = RETRY_RUN_TIME) -> DataFrame:
    """Dead letters that pass a retry, parsed back into item rows and cast for the target.

    One row per item among the resolved dead letters (the newest dead letter
    of an item wins): dead_letter_id, the typed item fields and the load
    outcome and error under the bulk-load rules.
    """
    dl = table(spark, base_dir, "dead_letters")
    resolved = dlq.retry_outcome(dl, dlq.item_quantity_retry(), run_time) \
        .filter(F.col("resolved")).select("dead_letter_id")
    return reload_rows(dl.join(resolved, "dead_letter_id", "left_semi"))


DEAD_LETTER_RELOAD_SQL = f"""
WITH r AS (SELECT dead_letter_id, payload FROM dead_letters
           WHERE resolved_at IS NULL AND {_RETRY_PASSES.strip()}),
f AS (SELECT dead_letter_id,
             TRY_CAST(json_extract_string(payload, '$.item_id') AS BIGINT) AS item_id,
             json_extract_string(payload, '$.product_code') AS product_code,
             json_extract_string(payload, '$.quantity') AS quantity,
             TRY_CAST(json_extract_string(payload, '$.unit_price') AS DOUBLE) AS unit_price,
             json_extract_string(payload, '$.cfop') AS cfop
      FROM r),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dead_letter_id DESC) AS rn
                     FROM f) WHERE rn = 1)
SELECT dead_letter_id, item_id, nullif(trim(product_code), '') AS product_code,
       TRY_CAST(nullif(trim(quantity), '') AS INTEGER) AS quantity, unit_price,
       nullif(trim(cfop), '') AS cfop,
       CASE WHEN nullif(trim(quantity), '') IS NOT NULL AND TRY_CAST(trim(quantity) AS INTEGER) IS NULL
            THEN 'on_error' ELSE 'success' END AS outcome,
       CASE WHEN nullif(trim(quantity), '') IS NOT NULL AND TRY_CAST(trim(quantity) AS INTEGER) IS NULL
            THEN 'cast failed: quantity' END AS error
FROM d
"""
