"""Migration of customers, invoices and items into a new system's linked tables under new keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import only_digits
from rivulet.plans.fiscal import distinct_items, quantity_number, table
from rivulet.session import fresh_dir, stored
from rivulet.sinks.composite import Level, write_linked
from rivulet.sinks.tables import FileTable

MIGRATED = [
    Level("customer", {"tax_ref": "tax_ref", "name": "customer_name", "state": "customer_state"}, ["tax_ref"], output_key="customer_key"),
    Level("invoice", {"source_id": "invoice_id", "number": "invoice_number", "issued_at": "issued_at", "total": "total_declared"},
          ["source_id"], parent="customer", parent_key_column="customer_id", output_key="invoice_key"),
    Level("item", {"source_id": "item_id", "product": "product_code", "quantity": "quantity", "unit_price": "unit_price"},
          ["source_id"], parent="invoice", parent_key_column="invoice_id", output_key="item_key", types={"quantity": "double"}),
]
SAMPLE_ROWS = 10


def fault(error: str, column: str) -> Column:
    return F.struct(F.lit(error).alias("error"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))


def source_rows(companies: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Each item once, with its invoice and that invoice's customer, and what is wrong with it.

    Companies with the same tax id digits are one customer, described by the one with the
    smallest id.  ``error`` names the first thing wrong, ``column_name`` and ``value`` where.
    """
    digits = F.nullif(only_digits(F.col("cnpj")), F.lit(""))
    known = companies.select("company_id", "legal_name", "state", F.coalesce(
        F.concat(F.lit("tax id "), digits), F.concat(F.lit("company "), F.col("company_id").cast("string"))).alias("tax_ref"))
    described = known.groupBy("tax_ref").agg(F.min_by("legal_name", "company_id").alias("customer_name"),
                                             F.min_by("state", "company_id").alias("customer_state"))
    customers = known.select("company_id", "tax_ref").join(described, "tax_ref")
    headers = invoices.select("invoice_id", "company_id", "invoice_number", "issued_at", "total_declared", F.lit(True).alias("has_invoice"))
    rows = distinct_items(items.select("item_id", "invoice_id", "product_code", "quantity", "unit_price")).join(
        headers.join(customers, "company_id", "left"), "invoice_id", "left")
    wrong = (F.when(F.col("has_invoice").isNull(), fault("invoice", "invoice_id"))
             .when(F.col("tax_ref").isNull(), fault("company", "company_id"))
             .when(quantity_number().isNull(), fault("quantity", "quantity")))
    return rows.select("*", wrong.alias("wrong")).select("*", "wrong.*").drop("wrong")



def migrate(spark: SparkSession, companies: DataFrame, invoices: DataFrame, items: DataFrame, root: str) -> DataFrame:
    """Write the tables customer, invoice and item under ``root`` and return one row per source item.

    A bad source row writes to no table.  It goes to ``rejected`` with its error, column
    and value.  ``tables`` reports each table's rows before, written and after, ``report``
    the rows received, repeats removed and rejects, with up to SAMPLE_ROWS ids of both.
    """
    rows = stored(source_rows(companies, invoices, items), "migrated-rows")
    rejected = rows.where("error is not null").select("item_id", "invoice_id", "error", "column_name", "value")
    rejected.write.mode("append").parquet(f"{root}/rejected")
    targets = {level.name: FileTable(spark, f"{root}/{level.name}") for level in MIGRATED}
    before = {name: target.read().count() if target.exists() else 0 for name, target in targets.items()}
    result = write_linked(spark, rows.where("error is null"), MIGRATED, root, store=False)
    sizes = [(name, before[name], result["counts"][name]["inserted"], FileTable(spark, f"{root}/{name}").read().count()) for name in targets]
    spark.createDataFrame(sizes, "name string, before long, written long, after long").write.mode("append").parquet(f"{root}/tables")
    received, (different, bad) = items.count(), rows.agg(F.count(F.lit(1)), F.count("error")).first()
    repeated = items.groupBy("item_id").count().where("count > 1")
    samples = [[row["item_id"] for row in some.select("item_id").limit(SAMPLE_ROWS).collect()] for some in (repeated, rejected)]
    spark.createDataFrame([(received, received - different, bad, *samples)],
                          "received long, repeats_removed long, rejected long, repeated_items array<long>, rejected_items array<long>"
                          ).write.mode("append").parquet(f"{root}/report")
    keys = [level.output_key for level in MIGRATED]
    written = result["rows"].select("item_id", "invoice_id", F.lit(None).cast("string").alias("error"), *keys)
    return written.union(rejected.select("item_id", "invoice_id", "error", *[F.lit(None).cast("long") for _ in keys]))


def erp_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything migrated into new, empty tables: the keys each item got, or why it was rejected."""
    return migrate(spark, *[table(spark, base_dir, name) for name in ("companies", "invoices", "invoice_items")], fresh_dir(spark, "migration"))


ERP_MIGRATION_SQL = """
WITH rows AS (
  SELECT t.item_id, t.invoice_id, coalesce('tax id ' || nullif(regexp_replace(c.cnpj, '[^0-9]', '', 'g'), ''), 'company ' || c.company_id) AS ref,
         CASE WHEN i.invoice_id IS NULL THEN 'invoice' WHEN c.company_id IS NULL THEN 'company'
              WHEN NOT coalesce(regexp_full_match(trim(t.quantity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
              THEN 'quantity' END AS error
  FROM (SELECT DISTINCT item_id, invoice_id, quantity FROM invoice_items) t
  LEFT JOIN invoices i ON t.invoice_id = i.invoice_id LEFT JOIN companies c ON i.company_id = c.company_id)
SELECT item_id, invoice_id, error, dense_rank() OVER (ORDER BY ref) AS customer_key,
       dense_rank() OVER (ORDER BY invoice_id) AS invoice_key, row_number() OVER (ORDER BY item_id) AS item_key
FROM rows WHERE error IS NULL
UNION ALL
SELECT item_id, invoice_id, error, NULL, NULL, NULL FROM rows WHERE error IS NOT NULL
"""
