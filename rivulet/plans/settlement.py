"""Monthly tax settlement with credit carried from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.casts import round_half_away
from rivulet.plans.fiscal import authorised, clean_upper, distinct_items, month_start, table

SALE_CODES = ("5", "6", "7")
PURCHASE_CODES = ("1", "2", "3")
SETTLED_MONTHS = "array<struct<month:date,debit:double,credit:double,carried_in:double,payable:double,carried_out:double>>"


def settled(months: DataFrame, group: str) -> DataFrame:
    """Carry unused credit from month to month within each group.

    ``months`` has group, month, debit and credit; months without a row count as zero.
    A group's months are few however large the tables are, so they are walked in order
    within one row.
    """
    span = months.groupBy(group).agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        group, F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    every = span.join(months, [group, "month"], "left").fillna(0.0, ["debit", "credit"])
    listed = every.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("month", "debit", "credit"))).alias("months"))

    def settle(done, month):
        carried = F.coalesce(F.try_element_at(done, F.lit(-1))["carried_out"], F.lit(0.0))
        balance = round_half_away(month["debit"] - month["credit"] - carried, 2)
        return F.concat(done, F.array(F.struct(
            month["month"].alias("month"), month["debit"].alias("debit"), month["credit"].alias("credit"), carried.alias("carried_in"),
            F.greatest(balance, F.lit(0.0)).alias("payable"), F.greatest(-balance, F.lit(0.0)).alias("carried_out"))))

    return listed.select(group, F.inline(F.aggregate("months", F.array().cast(SETTLED_MONTHS), settle)))


def icms_monthly_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """ICMS due per branch and month: tax on goods sold less tax on goods received and credit left from before."""
    taxes = table(spark, base_dir, "item_taxes").where(clean_upper("tax_kind") == "ICMS").select("item_id", "amount")
    kind = F.substring("cfop", 1, 1)
    items = distinct_items(table(spark, base_dir, "invoice_items").where(kind.isin(*SALE_CODES, *PURCHASE_CODES)).select(
        "item_id", "invoice_id", kind.isin(*SALE_CODES).alias("sold")))
    invoices = authorised(table(spark, base_dir, "invoices")).select("invoice_id", "branch_code", month_start("issued_at").alias("month"))
    lines = taxes.join(items, "item_id").join(invoices, "invoice_id")
    months = lines.groupBy("branch_code", "month").agg(*[
        round_half_away(F.sum(F.when(F.col("sold") == sold, F.col("amount")).otherwise(0.0)), 2).alias(name)
        for name, sold in (("debit", True), ("credit", False))])
    return settled(months, "branch_code")


ICMS_MONTHLY_SETTLEMENT_SQL = """
WITH RECURSIVE lines AS (
  SELECT n.branch_code, CAST(date_trunc('month', n.issued_at) AS DATE) AS month, t.amount, i.cfop
  FROM item_taxes t JOIN (SELECT DISTINCT item_id, invoice_id, cfop FROM invoice_items) i ON t.item_id = i.item_id
  JOIN invoices n ON i.invoice_id = n.invoice_id
  WHERE upper(trim(t.tax_kind)) = 'ICMS' AND upper(trim(n.status)) = 'AUTORIZADA' AND i.cfop[1] IN ('1', '2', '3', '5', '6', '7')),
sums AS (
  SELECT branch_code, month, round(coalesce(sum(amount) FILTER (WHERE cfop[1] IN ('5', '6', '7')), 0), 2) AS debit,
         round(coalesce(sum(amount) FILTER (WHERE cfop[1] IN ('1', '2', '3')), 0), 2) AS credit
  FROM lines GROUP BY branch_code, month),
span AS (SELECT branch_code, min(month) AS first, max(month) AS last FROM sums GROUP BY branch_code),
walk(branch_code, month, last, debit, credit, carried_in, balance) AS (
  SELECT s.branch_code, s.month, span.last, s.debit, s.credit, CAST(0 AS DOUBLE), round(s.debit - s.credit, 2)
  FROM sums s JOIN span ON s.branch_code = span.branch_code AND s.month = span.first
  UNION ALL
  SELECT w.branch_code, CAST(w.month + INTERVAL 1 MONTH AS DATE), w.last, coalesce(s.debit, 0), coalesce(s.credit, 0),
         greatest(-w.balance, 0), round(coalesce(s.debit, 0) - coalesce(s.credit, 0) - greatest(-w.balance, 0), 2)
  FROM walk w LEFT JOIN sums s ON s.branch_code = w.branch_code AND s.month = w.month + INTERVAL 1 MONTH
  WHERE w.month < w.last)
SELECT branch_code, month, debit, credit, carried_in, greatest(balance, 0) AS payable, greatest(-balance, 0) AS carried_out FROM walk
"""
