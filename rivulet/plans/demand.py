"""What customers ordered against what was invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.casts import round_half_away
from rivulet.plans.fiscal import authorised, clean_upper, distinct_items, month_start, quantity_number, table
from rivulet.plans.reports import DUPLICATE_UPLOAD_DETECTION_SQL, duplicate_upload_detection
from rivulet.plans.uploads import UPLOAD_CSV_INGEST_SQL, upload_csv_ingest


def ordered_vs_invoiced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and month, the quantities ordered in uploaded files and invoiced, and what is still open.

    Files without a required column are rejected and repeated uploads left out.
    """
    repeated = duplicate_upload_detection(spark, base_dir).select("upload_id")
    orders = upload_csv_ingest(spark, base_dir).join(repeated, "upload_id", "left_anti").select(
        clean_upper("codigo").alias("product"), month_start("data_emissao").alias("month"),
        F.col("quantidade").alias("ordered"), F.lit(None).cast("double").alias("invoiced"))
    items = distinct_items(table(spark, base_dir, "invoice_items").select(
        "item_id", "invoice_id", clean_upper("product_code").alias("product"), quantity_number().alias("quantity")))
    invoices = authorised(table(spark, base_dir, "invoices")).select("invoice_id", month_start("issued_at").alias("month"))
    sales = items.join(invoices, "invoice_id").select("product", "month", F.lit(None).cast("double"), "quantity")
    totals = orders.union(sales).where("product != '' and month is not null").groupBy("product", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("ordered", "invoiced")])
    described = table(spark, base_dir, "products").select(F.col("product_code").alias("product"), "description")
    return totals.join(described, "product", "left").select(
        "product", "month", "description", "ordered", "invoiced",
        round_half_away(F.col("ordered") - F.col("invoiced"), 2).alias("open_quantity"))


ORDERED_VS_INVOICED_SQL = f"""
WITH orders AS ({UPLOAD_CSV_INGEST_SQL}),
repeated AS ({DUPLICATE_UPLOAD_DETECTION_SQL}),
found AS (
  SELECT upper(trim(codigo)) AS product, CAST(date_trunc('month', data_emissao) AS DATE) AS month, quantidade AS ordered, NULL AS invoiced
  FROM orders WHERE upload_id NOT IN (SELECT upload_id FROM repeated)
  UNION ALL
  SELECT upper(trim(t.product_code)), CAST(date_trunc('month', i.issued_at) AS DATE), NULL, TRY_CAST(trim(t.quantity) AS DOUBLE)
  FROM (SELECT DISTINCT item_id, invoice_id, product_code, quantity FROM invoice_items) t JOIN invoices i ON t.invoice_id = i.invoice_id
  WHERE upper(trim(i.status)) = 'AUTORIZADA'),
sums AS (SELECT product, month, coalesce(sum(ordered), 0) AS ordered, coalesce(sum(invoiced), 0) AS invoiced
         FROM found WHERE product <> '' AND month IS NOT NULL GROUP BY product, month)
SELECT s.product, s.month, p.description, s.ordered, s.invoiced, round(s.ordered - s.invoiced, 2) AS open_quantity
FROM sums s LEFT JOIN products p ON s.product = p.product_code
"""
