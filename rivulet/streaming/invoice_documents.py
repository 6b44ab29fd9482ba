"""Invoices and their items, arriving as two streams, assembled into one nested document each.

Nothing waits in streaming state.  Each micro-batch keeps its rows as plain Parquet in a
folder of its own, and writes anew the documents of the invoices that it touched, from all
rows of theirs that have arrived.  The newest document of an invoice counts; it has none
until the invoice itself has arrived.  A batch that is repeated after a stop writes the same
folders again, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import settings
from rivulet.streaming.jobs import for_each_batch, read_landing

HEADER = ["invoice_number", "series", "company_id", "issued_at", "status", "total_declared"]
ITEM = ["item_id", "line_no", "product_code", "quantity", "unit_price", "discount", "cfop"]


def assembled(rows: DataFrame) -> DataFrame:
    """One document per invoice_id among ``rows``, which have a ``header`` or an ``item`` each.

    Repeated deliveries of an item count once; items are in order of line_no, then item_id.
    Of several headers the last updated counts.  The header is null while only items have arrived.
    """
    by_place = F.transform(F.array_sort(F.collect_set(F.when(F.col("item").isNotNull(), F.struct(
        F.col("item.line_no").alias("line_no"), F.col("item.item_id").alias("item_id"), "item")))), lambda found: found["item"])
    return rows.groupBy("invoice_id").agg(F.max("header").alias("header"), by_place.alias("items"))


def assemble_invoices(spark: SparkSession, invoices: tuple[str, T.StructType], items: tuple[str, T.StructType], root: str) -> None:
    """Take in what is new in the landing folders of invoices and items, given with their schemas, and stop.

    ``root`` holds the rows that arrived, the documents and the checkpoint.  Each run goes
    on where the last one ended.
    """
    headers, lines = (read_landing(spark, *source) for source in (invoices, items))
    header, item = F.struct("updated_at", *HEADER), F.struct(*ITEM)
    kinds = [frame.select(column.alias("x")).schema["x"].dataType for frame, column in ((headers, header), (lines, item))]
    arriving = headers.select("invoice_id", header.alias("header"), F.lit(None).cast(kinds[1]).alias("item")).union(
        lines.select("invoice_id", F.lit(None).cast(kinds[0]), item))

    def take_in(batch: DataFrame, number: int) -> None:
        session, folder = batch.sparkSession, f"{root}/arrived/batch={number}"
        batch.where("invoice_id is not null").sortWithinPartitions("invoice_id").write.mode("overwrite").parquet(folder)
        touched = session.read.schema(batch.schema).parquet(folder).select("invoice_id").distinct()
        span = touched.agg(F.min("invoice_id").alias("low"), F.max("invoice_id").alias("high")).first()
        if span["low"] is None:
            return
        arrived = session.read.schema(batch.schema).option("basePath", f"{root}/arrived").parquet(f"{root}/arrived")
        theirs = arrived.where(F.col("invoice_id").between(span["low"], span["high"])).join(touched, "invoice_id", "left_semi")
        # A sort-merge join leaves the rows in order of invoice_id, so they can be gathered without sorting them again.
        with settings(session, {"spark.sql.execution.replaceHashWithSortAgg": "true"}):
            assembled(theirs).where("header is not null").write.mode("overwrite").parquet(f"{root}/documents/batch={number}")

    for_each_batch(arriving, take_in, f"{root}/checkpoint")


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """The newest document of each invoice that has arrived; items whose invoice hasn't are in none."""
    versions = spark.read.parquet(f"{root}/documents").where("header is not null")
    newest = versions.groupBy("invoice_id").agg(F.max_by(F.struct("header", "items"), "batch").alias("document"))
    return newest.select(
        "invoice_id", *[F.col(f"document.header.{c}").alias(c) for c in HEADER], F.col("document.items").alias("items"))
