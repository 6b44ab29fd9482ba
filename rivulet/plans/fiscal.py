"""Shared building blocks of the invoice pipelines.

Definitions used by several jobs live here so every job computes them the same
way: the cleaned invoice status, the de-duplicated item rows and the net value
of an item line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.casts import text_to_double
from rivulet.operators.window import deduplicate
from rivulet.sources.tables import read_table

ITEM_COLUMNS = ["item_id", "invoice_id", "line_no", "product_code", "description", "quantity",
                "unit_price", "discount", "cfop", "tags", "extracted_at"]

# Typed target of the item load: column -> Spark type.
ITEM_TARGET_TYPES = [("item_id", "bigint"), ("invoice_id", "bigint"), ("line_no", "int"),
                     ("product_code", "string"), ("quantity", "int"), ("unit_price", "double"),
                     ("discount", "double"), ("cfop", "string")]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text (status, tax kind, state, product code)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def authorised(invoices: DataFrame) -> DataFrame:
    """Invoices whose cleaned status is AUTORIZADA."""
    return invoices.filter(clean_upper("status") == "AUTORIZADA")


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per item_id.

    Repeated deliveries of an item are identical rows, so a hash-based
    ``distinct`` over the selected columns removes them; map-side partial
    aggregation collapses copies before the shuffle, so even an item
    delivered millions of times never lands whole in one task.
    """
    return deduplicate(items, ["item_id"], rows_are_copies=True)


def quantity_number(c: Column | str = "quantity") -> Column:
    """The quantity text trimmed and read as a double; null when not a number."""
    return text_to_double(F.col(c) if isinstance(c, str) else c)


def line_net() -> Column:
    """Net value of an item line: quantity x unit price - discount (null-safe discount)."""
    return quantity_number() * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0.0))


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
