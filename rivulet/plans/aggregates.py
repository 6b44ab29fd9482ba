"""Aggregation and pivot jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.aggregate import aggregate, pivot
from rivulet.plans.fiscal import clean_upper, table


def aggregate_items_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and discount statistics per product code as stored."""
    items = table(spark, base_dir, "invoice_items")
    return aggregate(items, ["product_code"], [
        {"operation": "sum", "column": "unit_price", "alias": "price_sum"},
        {"operation": "avg", "column": "unit_price", "alias": "price_avg"},
        {"operation": "count", "alias": "line_count"},
        {"operation": "max", "column": "discount", "alias": "discount_max"},
        {"operation": "min", "column": "discount", "alias": "discount_min"},
    ])


AGGREGATE_ITEMS_BY_PRODUCT_SQL = """
SELECT product_code, sum(unit_price) AS price_sum, avg(unit_price) AS price_avg,
       count(*) AS line_count, max(discount) AS discount_max, min(discount) AS discount_min
FROM invoice_items GROUP BY product_code
"""


def aggregate_items_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table totals of the items: always exactly one row."""
    items = table(spark, base_dir, "invoice_items")
    return aggregate(items, [], [
        {"operation": "count", "alias": "rows_total"},
        {"operation": "sum", "column": "unit_price", "alias": "price_sum"},
        {"operation": "avg", "column": "discount", "alias": "discount_avg"},
    ])


AGGREGATE_ITEMS_GLOBAL_SQL = """
SELECT count(*) AS rows_total, sum(unit_price) AS price_sum, avg(discount) AS discount_avg
FROM invoice_items
"""


def count_rows_and_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch: all invoices and non-null counts of optional columns."""
    invoices = table(spark, base_dir, "invoices")
    return aggregate(invoices, ["branch_code"], [
        {"operation": "count", "alias": "invoices_total"},
        {"operation": "count", "column": "freight", "alias": "with_freight"},
        {"operation": "count", "column": "payment_terms", "alias": "with_terms"},
        {"operation": "count", "column": "company_id", "alias": "with_company"},
    ])


COUNT_ROWS_AND_VALUES_SQL = """
SELECT branch_code, count(*) AS invoices_total, count(freight) AS with_freight,
       count(payment_terms) AS with_terms, count(company_id) AS with_company
FROM invoices GROUP BY branch_code
"""


def pivot_branch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice totals per branch with one sum and one count column per cleaned status."""
    invoices = table(spark, base_dir, "invoices").select(
        "branch_code", clean_upper("status").alias("status"), "total_declared")
    out, _ = pivot(invoices, ["branch_code"], "status", "total_declared", ["sum", "count"])
    return out


PIVOT_BRANCH_STATUS_SQL = """
SELECT branch_code,
  sum(CASE WHEN s = 'AUTORIZADA' THEN total_declared ELSE 0 END) AS AUTORIZADA_sum,
  count(CASE WHEN s = 'AUTORIZADA' THEN 1 END) AS AUTORIZADA_count,
  sum(CASE WHEN s = 'CANCELADA' THEN total_declared ELSE 0 END) AS CANCELADA_sum,
  count(CASE WHEN s = 'CANCELADA' THEN 1 END) AS CANCELADA_count,
  sum(CASE WHEN s = 'DENEGADA' THEN total_declared ELSE 0 END) AS DENEGADA_sum,
  count(CASE WHEN s = 'DENEGADA' THEN 1 END) AS DENEGADA_count,
  sum(CASE WHEN s = 'INUTILIZADA' THEN total_declared ELSE 0 END) AS INUTILIZADA_sum,
  count(CASE WHEN s = 'INUTILIZADA' THEN 1 END) AS INUTILIZADA_count
FROM (SELECT branch_code, upper(trim(status)) AS s, total_declared FROM invoices)
GROUP BY branch_code
"""
