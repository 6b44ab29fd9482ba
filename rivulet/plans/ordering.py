"""De-duplication, numbering, sorting and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import only_digits
from rivulet.operators.order import sample_first, sample_percent, sample_random, top_k
from rivulet.operators.window import (SortKey, deduplicate, number_rows,
                                      number_within_groups)
from rivulet.plans.fiscal import table


def dedup_companies_by_cnpj(spark: SparkSession, base_dir: str) -> DataFrame:
    """One company per tax id (digits only), the most recently updated one."""
    companies = table(spark, base_dir, "companies")
    keyed = companies.select(only_digits(F.col("cnpj")).alias("cnpj_digits"), "*")
    return deduplicate(keyed, ["cnpj_digits"], ["updated_at"], keep="last")


DEDUP_COMPANIES_BY_CNPJ_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj_digits, *,
         row_number() OVER (PARTITION BY regexp_replace(cnpj, '[^0-9]', '', 'g')
                            ORDER BY updated_at DESC NULLS LAST, company_id DESC) AS rn
  FROM companies)
WHERE rn = 1
"""


def dedup_item_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item_id; repeated deliveries are identical."""
    return deduplicate(table(spark, base_dir, "invoice_items"), ["item_id"], rows_are_copies=True)


DEDUP_ITEM_REPEATS_SQL = "SELECT DISTINCT * FROM invoice_items"


def record_id_invoices(spark: SparkSession, base_dir: str, start_at: int = 1) -> DataFrame:
    """Sequential record number of every invoice in issue order (ties by invoice_id)."""
    invoices = table(spark, base_dir, "invoices").select("invoice_id", "issued_at", "branch_code")
    return number_rows(invoices, ["issued_at", "invoice_id"], id_column="record_no",
                       start_at=start_at)


RECORD_ID_INVOICES_SQL = """
SELECT row_number() OVER (ORDER BY issued_at, invoice_id) AS record_no, invoice_id, issued_at, branch_code
FROM invoices
"""


def record_id_per_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows numbered 1, 2, ... within each invoice by line and item id."""
    items = table(spark, base_dir, "invoice_items").select("invoice_id", "line_no", "item_id")
    return number_within_groups(items, ["invoice_id"], ["line_no", "item_id"], id_column="seq")


RECORD_ID_PER_INVOICE_SQL = """
SELECT row_number() OVER (PARTITION BY invoice_id ORDER BY line_no, item_id) AS seq,
       invoice_id, line_no, item_id
FROM invoice_items
"""


def record_id_after_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surrogate ids for companies new in the change feed, continuing after the largest id."""
    companies = table(spark, base_dir, "companies").select("company_id")
    updates = table(spark, base_dir, "company_updates").select("company_id").distinct()
    new = updates.join(companies, "company_id", "left_anti")
    start = companies.agg(F.max("company_id")).first()[0]
    start = 1 if start is None else start + 1
    return number_rows(new, ["company_id"], id_column="new_id", start_at=start)


RECORD_ID_AFTER_MAX_SQL = """
SELECT (SELECT max(company_id) FROM companies) + row_number() OVER (ORDER BY company_id) AS new_id,
       company_id
FROM (SELECT DISTINCT company_id FROM company_updates
      WHERE company_id NOT IN (SELECT company_id FROM companies))
"""


def sort_invoices_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every invoice sorted by company (nulls last) and total (desc, nulls first)."""
    invoices = table(spark, base_dir, "invoices").select("invoice_id", "company_id", "total_declared")
    order = [SortKey("company_id", True), SortKey("total_declared", False), SortKey("invoice_id", True)]
    return number_rows(invoices, order, id_column="position")


SORT_INVOICES_NULLS_SQL = """
SELECT row_number() OVER (ORDER BY company_id ASC NULLS LAST, total_declared DESC NULLS FIRST,
                                   invoice_id ASC) AS position,
       invoice_id, company_id, total_declared
FROM invoices
"""


def top_items_by_price(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The highest-priced item rows (nulls last), ranked 1..limit."""
    items = table(spark, base_dir, "invoice_items").select("item_id", "unit_price")
    return top_k(items, [SortKey("unit_price", False, nulls_last=True), SortKey("item_id")], limit)


TOP_ITEMS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY unit_price DESC NULLS LAST, item_id) AS rank, item_id, unit_price
FROM invoice_items
ORDER BY unit_price DESC NULLS LAST, item_id
LIMIT 100
"""


def sample_first_rows(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """Preview: the first n item rows."""
    return sample_first(table(spark, base_dir, "invoice_items"), n)


def sample_random_seeded(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) item rows chosen at random, repeatable by seed."""
    return sample_random(table(spark, base_dir, "invoice_items"), n, seed)


def sample_percent_items(spark: SparkSession, base_dir: str, percent: float = 10) -> DataFrame:
    """Bernoulli sample of the item rows."""
    return sample_percent(table(spark, base_dir, "invoice_items"), percent)
