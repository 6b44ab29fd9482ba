"""Extraction, linked loads, step reuse, ad-hoc SQL and user-code jobs over the invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.usercode import apply_user_code, guarded_select, map_rows, run_sql_script
from rivulet.plans.fiscal import authorised, distinct_items, table
from rivulet.session import fresh_dir
from rivulet.sinks.composite import Level, write_linked
from rivulet.sinks.reuse import StepStore
from rivulet.sinks.tables import FileTable
from rivulet.sources.incremental import incremental_extract
from rivulet.sources.partitioned import read_partitioned
from rivulet.sources.tables import read_table, register_views


def invoice_partitioned_extract(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Read the invoice source in parallel invoice_id ranges and land it as a staging table."""
    staged = read_partitioned(read_table(spark, base_dir, "invoices"), "invoice_id", partitions)
    target = FileTable(spark, fresh_dir(spark, "invoice-staging"))
    target.append(staged)
    return target.read()


INVOICE_PARTITIONED_EXTRACT_SQL = "SELECT * FROM invoices"


def invoice_incremental_extract(spark: SparkSession, base_dir: str,
                                target_root: str | None = None) -> DataFrame:
    """Invoices changed since the stored high-water mark (all on a first run)."""
    target = FileTable(spark, target_root or fresh_dir(spark, "invoice-incremental"))
    run = incremental_extract(read_table(spark, base_dir, "invoices"), "updated_at", target)
    return run["rows"]


INVOICE_INCREMENTAL_EXTRACT_SQL = "SELECT * FROM invoices"


def linked_invoice_levels(conflict: str = "insert") -> list[Level]:
    """Invoice -> item -> tax target tables with generated keys."""
    return [
        Level("nota", {"invoice_id": "invoice_id", "numero": "invoice_number",
                       "company_id": "company_id", "total": "total_declared"},
              ["invoice_id"], key_column="id", output_key="nota_key", conflict=conflict,
              types={"invoice_id": "bigint", "company_id": "bigint", "total": "double"}),
        Level("notaitem", {"item_id": "item_id", "produto": "product_code",
                           "quantidade": "quantity"},
              ["item_id"], key_column="id", parent="nota", parent_key_column="nota_id",
              output_key="item_key", conflict=conflict, types={"item_id": "bigint"}),
        Level("notaimposto", {"tax_id": "tax_id", "tipo": "tax_kind", "aliquota": "rate",
                              "valor": "amount"},
              ["tax_id"], key_column="id", parent="notaitem", parent_key_column="notaitem_id",
              output_key="tax_key", conflict=conflict,
              types={"tax_id": "bigint", "aliquota": "double", "valor": "double"}),
    ]


def linked_invoice_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax rows with their item (counted once) and invoice; rows without both parents dropped."""
    taxes = table(spark, base_dir, "item_taxes").select("tax_id", "item_id", "tax_kind", "rate", "amount")
    items = distinct_items(table(spark, base_dir, "invoice_items").select(
        "item_id", "invoice_id", "product_code", "quantity"))
    invoices = table(spark, base_dir, "invoices").select(
        "invoice_id", "invoice_number", "company_id", "total_declared")
    return taxes.join(items, "item_id").join(invoices, "invoice_id")


def write_invoice_tree(spark: SparkSession, rows: DataFrame, root: str, conflict: str = "insert", *,
                       store: bool = True) -> dict:
    return write_linked(spark, rows, linked_invoice_levels(conflict), root, store=store)


def invoice_parent_child_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices, items and taxes written as three linked tables with generated keys."""
    result = write_invoice_tree(spark, linked_invoice_rows(spark, base_dir),
                                fresh_dir(spark, "invoice-tree"))
    return result["rows"].select("tax_id", "item_id", "invoice_id", "nota_key", "item_key", "tax_key")


INVOICE_PARENT_CHILD_WRITE_SQL = """
WITH items AS (SELECT DISTINCT item_id, invoice_id FROM invoice_items),
r AS (SELECT t.tax_id, t.item_id, it.invoice_id
      FROM item_taxes t JOIN items it ON t.item_id = it.item_id
      JOIN invoices i ON it.invoice_id = i.invoice_id)
SELECT tax_id, item_id, invoice_id,
       dense_rank() OVER (ORDER BY invoice_id) AS nota_key,
       dense_rank() OVER (ORDER BY item_id) AS item_key,
       row_number() OVER (ORDER BY tax_id) AS tax_key
FROM r
"""


def branch_totals(invoices: DataFrame) -> DataFrame:
    """Authorised invoice count and declared total per branch."""
    return authorised(invoices).groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_declared").alias("total_declared"))


def step_result_reuse(spark: SparkSession, base_dir: str, store_root: str | None = None,
                      ttl_seconds: float = 300) -> DataFrame:
    """Branch totals through the step store: built once, reused while fresh.

    The step runs twice with the same configuration; the second run reads the
    stored output instead of recomputing it.  The returned frame has the
    totals and a ``reused`` flag of the second run.
    """
    store = StepStore(spark, store_root or fresh_dir(spark, "step-store"), ttl_seconds)
    config = {"step": "branch_totals", "source": "invoices", "filter": "AUTORIZADA"}

    def build() -> DataFrame:
        return branch_totals(read_table(spark, base_dir, "invoices"))

    store.run("branch_totals", config, build)
    out, reused = store.run("branch_totals", {**config, "run_id": "second"}, build)
    return out.withColumn("reused", F.lit(reused))


STEP_RESULT_REUSE_SQL = """
SELECT branch_code, count(*) AS invoices, sum(total_declared) AS total_declared, true AS reused
FROM invoices WHERE upper(trim(status)) = 'AUTORIZADA' GROUP BY branch_code
"""

ADHOC_QUERY = "SELECT invoice_id, status FROM invoices ORDER BY invoice_id"


def adhoc_select_guarded(spark: SparkSession, base_dir: str, query: str = ADHOC_QUERY,
                         max_rows: int = 500) -> DataFrame:
    """A user's read-only query over the invoices, capped, with a truncation flag."""
    register_views(spark, base_dir, ["invoices"])
    return guarded_select(spark, query, max_rows)


ADHOC_SELECT_GUARDED_SQL = """
SELECT invoice_id, status, (SELECT count(*) FROM invoices) > 500 AS truncated
FROM invoices ORDER BY invoice_id LIMIT 500
"""

BRANCH_SCRIPT = ("SELECT invoice_id, total_declared FROM invoices "
                 "WHERE branch_code = :branch AND total_declared >= :min_total")


def sql_script_bound_params(spark: SparkSession, base_dir: str, branch: str = "F01",
                            min_total: float = 1000.0) -> DataFrame:
    """Invoices of a branch at or above a total, from a script with bound parameters."""
    register_views(spark, base_dir, ["invoices"])
    return run_sql_script(spark, BRANCH_SCRIPT, {"branch": branch, "min_total": min_total},
                          output_columns=["INVOICE_ID", "TOTAL_DECLARED"])


SQL_SCRIPT_BOUND_PARAMS_SQL = """
SELECT invoice_id, total_declared FROM invoices WHERE branch_code = 'F01' AND total_declared >= 1000.0
"""


def freight_share(invoices: DataFrame) -> DataFrame:
    """Example user function: freight as a share of the declared total per branch."""
    return invoices.groupBy("branch_code").agg(
        F.sum("freight").alias("freight"), F.sum("total_declared").alias("total_declared")) \
        .withColumn("freight_share", F.try_divide(F.col("freight"), F.col("total_declared")))


def user_code_transform(spark: SparkSession, base_dir: str, fn=freight_share) -> DataFrame:
    """The invoice table passed through a user-supplied function."""
    return apply_user_code(table(spark, base_dir, "invoices"), fn)


INSTALMENT_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("instalments", T.IntegerType()),
    T.StructField("first_due_days", T.IntegerType()),
    T.StructField("last_due_days", T.IntegerType()),
    T.StructField("instalment_value", T.DoubleType()),
])


def instalment_plan(row: dict) -> dict:
    """Sub-flow for one invoice: its instalment count, due days and instalment value.

    Fails for terms that are not a list of day counts, so error policies apply.
    """
    terms = row.get("payment_terms")
    if terms is None or row.get("total_declared") is None:
        raise ValueError("missing payment terms or total")
    days = [int(p) for p in (t.strip() for t in terms.split("/")) if p != ""]
    if not days:
        raise ValueError(f"no instalment in terms {terms!r}")
    return {"invoice_id": row["invoice_id"], "instalments": len(days), "first_due_days": min(days),
            "last_due_days": max(days), "instalment_value": row["total_declared"] / len(days)}


def per_row_subflow_loop(spark: SparkSession, base_dir: str, on_error: str = "collect",
                         max_rows: int | None = None) -> DataFrame:
    """The instalment sub-flow run once per invoice, in input order, failures collected."""
    invoices = table(spark, base_dir, "invoices").select(
        "invoice_id", "payment_terms", "total_declared")
    return map_rows(invoices, instalment_plan, INSTALMENT_SCHEMA, on_error=on_error,
                    max_rows=max_rows)
