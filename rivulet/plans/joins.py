"""Join and lookup jobs: invoices with companies, items with invoices and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.join import join, lookup
from rivulet.plans.fiscal import clean_upper, table


def join_invoice_company_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices with their company's name and state; unmatched invoices dropped."""
    invoices = table(spark, base_dir, "invoices").select(
        "invoice_id", "company_id", "branch_code", "total_declared")
    companies = table(spark, base_dir, "companies").select("company_id", "legal_name", "state")
    return join(invoices, companies, ["company_id"], "inner")


JOIN_INVOICE_COMPANY_INNER_SQL = """
SELECT i.invoice_id, i.company_id, i.branch_code, i.total_declared, c.legal_name, c.state
FROM invoices i JOIN companies c ON i.company_id = c.company_id
"""


def join_invoice_company_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice with its company's name and state, null when there is no match."""
    invoices = table(spark, base_dir, "invoices").select("invoice_id", "company_id")
    companies = table(spark, base_dir, "companies").select("company_id", "legal_name", "state")
    return join(invoices, companies, ["company_id"], "left")


JOIN_INVOICE_COMPANY_LEFT_SQL = """
SELECT i.invoice_id, i.company_id, c.legal_name, c.state
FROM invoices i LEFT JOIN companies c ON i.company_id = c.company_id
"""


def join_company_invoice_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right join of invoices to companies; the key comes from the invoice side only.

    Adaptive execution cannot split the preserved-side skew of an outer join,
    and one company may own a large share of the invoices, so hot company
    ids are salted.
    """
    invoices = table(spark, base_dir, "invoices").select("invoice_id", "company_id")
    companies = table(spark, base_dir, "companies").select("company_id", "legal_name")
    return join(invoices, companies, ["company_id"], "right", salt_hot_keys=True)


JOIN_COMPANY_INVOICE_RIGHT_SQL = """
SELECT i.invoice_id, i.company_id, c.legal_name
FROM invoices i RIGHT JOIN companies c ON i.company_id = c.company_id
"""


def join_items_invoices_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full join of items and invoices exposing orphans on both sides.

    Full outer joins get no adaptive skew splitting, so invoice ids holding a
    large share of the item rows are salted.
    """
    items = table(spark, base_dir, "invoice_items").select("item_id", "invoice_id")
    invoices = table(spark, base_dir, "invoices").select(
        "invoice_id", F.col("invoice_number").alias("right_invoice_number"))
    return join(items, invoices, ["invoice_id"], "full", salt_hot_keys=True)


JOIN_ITEMS_INVOICES_FULL_SQL = """
SELECT it.item_id, it.invoice_id, iv.invoice_number AS right_invoice_number
FROM invoice_items it FULL JOIN invoices iv ON it.invoice_id = iv.invoice_id
"""


def join_name_clash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies joined to their changes; clashing right-side names get the suffix _1."""
    companies = table(spark, base_dir, "companies").select("company_id", "cnpj", "legal_name", "state")
    updates = table(spark, base_dir, "company_updates").select(
        "change_id", "company_id", "cnpj", "legal_name", "state", "changed_at")
    return join(companies, updates, ["company_id"], "inner")


JOIN_NAME_CLASH_SQL = """
SELECT c.company_id, c.cnpj, c.legal_name, c.state,
       u.change_id, u.cnpj AS cnpj_1, u.legal_name AS legal_name_1, u.state AS state_1, u.changed_at
FROM companies c JOIN company_updates u ON c.company_id = u.company_id
"""


def lookup_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit and list price of every item from the catalogue by its cleaned code."""
    items = table(spark, base_dir, "invoice_items").select("item_id", "product_code")
    products = table(spark, base_dir, "products")
    return lookup(items, products, clean_upper("product_code"), "product_code",
                  ["unit", "list_price"])


LOOKUP_PRODUCT_CATALOG_SQL = """
SELECT it.item_id, it.product_code, p.unit, p.list_price
FROM invoice_items it LEFT JOIN products p ON upper(trim(it.product_code)) = p.product_code
"""
