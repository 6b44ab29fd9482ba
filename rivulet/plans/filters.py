"""Row filter jobs over the invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.conditions import predicate
from rivulet.operators.routing import filter_rows
from rivulet.plans.fiscal import table


def filter_items_and(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of operation 5102 priced above 100 with a discount of at most 5."""
    items = table(spark, base_dir, "invoice_items")
    return filter_rows(items, [
        {"field": "cfop", "operator": "eq", "value": "5102"},
        {"field": "unit_price", "operator": "gt", "value": 100},
        {"field": "discount", "operator": "lte", "value": 5},
    ], "and")


FILTER_ITEMS_AND_SQL = """
SELECT * FROM invoice_items
WHERE cfop = '5102' AND unit_price > 100 AND discount <= 5
"""


def filter_items_or_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with a missing or negative price or a missing product code.

    The last condition compares with a null literal and, by SQL rules, never holds.
    """
    items = table(spark, base_dir, "invoice_items")
    return filter_rows(items, [
        {"field": "unit_price", "operator": "is_null"},
        {"field": "unit_price", "operator": "lt", "value": 0},
        {"field": "product_code", "operator": "is_null"},
        {"field": "cfop", "operator": "eq", "value": None},
    ], "or")


FILTER_ITEMS_OR_NULLS_SQL = """
SELECT * FROM invoice_items
WHERE unit_price IS NULL OR unit_price < 0 OR product_code IS NULL OR cfop = NULL
"""


def filter_invoices_in_list(spark: SparkSession, base_dir: str,
                            excluded_series=("890",)) -> DataFrame:
    """Invoices of branches F01-F03 whose series is not excluded.

    A null in ``excluded_series`` makes ``not in`` unknown for every row, so
    nothing is returned, as in SQL.
    """
    invoices = table(spark, base_dir, "invoices")
    return filter_rows(invoices, [
        {"field": "branch_code", "operator": "in", "value": ["F01", "F02", "F03"]},
        {"field": "series", "operator": "not_in", "value": list(excluded_series)},
    ])


FILTER_INVOICES_IN_LIST_SQL = """
SELECT * FROM invoices
WHERE branch_code IN ('F01', 'F02', 'F03') AND series NOT IN ('890')
"""


def filter_text_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern tests on company names, one boolean per test (null for a null name)."""
    companies = table(spark, base_dir, "companies")
    name = F.col("legal_name")
    return companies.select(
        "company_id", "legal_name",
        predicate(name, "like", "%Ltda%").alias("like_ltda"),
        predicate(name, "ilike", "%Ltda%").alias("ilike_ltda"),
        predicate(name, "contains", "Serra").alias("contains_serra"),
        predicate(name, "startswith", "COMERCIAL").alias("starts_comercial"),
        predicate(name, "endswith", "S.A.").alias("ends_sa"),
    )


FILTER_TEXT_PATTERNS_SQL = """
SELECT company_id, legal_name,
       legal_name LIKE '%Ltda%' AS like_ltda,
       legal_name ILIKE '%Ltda%' AS ilike_ltda,
       legal_name LIKE '%Serra%' AS contains_serra,
       legal_name LIKE 'COMERCIAL%' AS starts_comercial,
       legal_name LIKE '%S.A.' AS ends_sa
FROM companies
"""
