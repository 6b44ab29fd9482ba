"""Customer records over time: one master per business, state changes, and values as they stood at an invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import compared_name, only_digits
from rivulet.operators.components import groups_by_equal_keys
from rivulet.operators.history import beginning, with_last_known
from rivulet.plans.fiscal import clean_upper, table
from rivulet.session import stored


def filled(text: Column) -> Column:
    """Text that says something; blank text is null."""
    return F.nullif(text, F.lit(""))


def company_master_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master registration of each company and how many registrations its business has.

    Companies are one business when their tax ids have the same digits, or when name,
    city and state all agree but for accents, case, blanks and punctuation; so are
    companies connected by a chain of such pairs.  The master has the smallest id.
    """
    companies = table(spark, base_dir, "companies")
    place = F.array(*[compared_name(F.col(c)) for c in ("legal_name", "city", "state")])
    same_name = F.when(~F.exists(place, lambda part: part.isNull()), F.array_join(place, "|"))
    others = groups_by_equal_keys(companies, "company_id", [filled(only_digits(F.col("cnpj"))), same_name])
    sizes = stored(others.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("registrations")), "business-sizes")
    members = others.union(sizes.select("component", "component")).join(sizes, "component").withColumnRenamed("node", "company_id")
    return companies.select("company_id").distinct().join(members, "company_id", "left").select(
        "company_id", F.coalesce("component", "company_id").alias("master_id"),
        F.coalesce("registrations", F.lit(1)).cast("long").alias("registrations"))


COMPANY_MASTER_RESOLUTION_SQL = """
WITH RECURSIVE keys AS (
  SELECT company_id, 'tax id' || nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS key FROM companies
  UNION ALL
  SELECT company_id, 'name' || nullif(regexp_replace(upper(strip_accents(legal_name)), '[^A-Z0-9]', '', 'g'), '')
                     || '|' || nullif(regexp_replace(upper(strip_accents(city)), '[^A-Z0-9]', '', 'g'), '')
                     || '|' || nullif(regexp_replace(upper(strip_accents(state)), '[^A-Z0-9]', '', 'g'), '')
  FROM companies),
links AS (SELECT DISTINCT a.company_id AS one, b.company_id AS other FROM keys a JOIN keys b ON a.key = b.key),
reached(company_id, other) AS (
  SELECT DISTINCT company_id, company_id FROM companies
  UNION
  SELECT r.company_id, l.other FROM reached r JOIN links l ON r.other = l.one)
SELECT company_id, min(other) AS master_id, count(*) AS registrations FROM reached GROUP BY company_id
"""


def company_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All that is known of companies over time: their record before the feed, then each change once.

    Values that say nothing are null.
    """
    values = [filled(clean_upper("state")).alias("state"), filled(F.trim("segment")).alias("segment"), "credit_limit"]
    never = F.lit(None)
    records = table(spark, base_dir, "companies").select(
        "company_id", never.cast("long").alias("change_id"), beginning().alias("changed_at"),
        never.cast("timestamp_ntz").alias("received_at"), *values)
    changes = table(spark, base_dir, "company_updates").select("company_id", "change_id", "changed_at", "received_at", *values)
    return records.union(changes.distinct())


def company_state_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change that sends a state other than the one the company had until then."""
    sent = company_events(spark, base_dir).where("state is not null").drop("segment", "credit_limit")
    known = with_last_known(sent, "company_id", "changed_at", ["received_at", "change_id"], ["state"])
    return known.where("change_id is not null and state != last_state").select(
        "company_id", "change_id", "changed_at", F.col("last_state").alias("previous_state"), F.col("state").alias("new_state"))


COMPANY_STATE_CHANGES_SQL = """
WITH sent AS (
  SELECT DISTINCT company_id, change_id, changed_at, received_at, nullif(upper(trim(state)), '') AS state FROM company_updates
  UNION ALL
  SELECT company_id, NULL, TIMESTAMP '0001-01-01 00:00:00', NULL, nullif(upper(trim(state)), '') FROM companies),
ordered AS (
  SELECT *, lag(state) OVER (PARTITION BY company_id ORDER BY changed_at, received_at NULLS FIRST, change_id NULLS FIRST) AS previous
  FROM sent WHERE state IS NOT NULL)
SELECT company_id, change_id, changed_at, previous AS previous_state, state AS new_state
FROM ordered WHERE change_id IS NOT NULL AND previous <> state
"""


def invoice_customer_at_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invoice with its customer's state, segment and credit limit as they stood when it was issued."""
    columns = ["state", "segment", "credit_limit"]
    changes = company_events(spark, base_dir).select(
        "company_id", F.col("changed_at").alias("at"), F.lit(0).alias("asks"), "received_at", "change_id", *columns,
        F.lit(None).cast("long").alias("invoice_id"))
    invoices = table(spark, base_dir, "invoices").select("invoice_id", "company_id", "issued_at")
    nothing = {c: F.lit(None).cast(changes.schema[c].dataType) for c in ("received_at", "change_id", *columns)}
    asked = invoices.where("company_id is not null").select(
        "company_id", F.col("issued_at").alias("at"), F.lit(1).alias("asks"), *[v.alias(c) for c, v in nothing.items()], "invoice_id")
    known = with_last_known(changes.union(asked), "company_id", "at", ["asks", "received_at", "change_id"], columns)
    return known.where("asks = 1").select(
        "invoice_id", "company_id", F.col("at").alias("issued_at"), *[F.col(f"last_{c}").alias(c) for c in columns]).union(
        invoices.where("company_id is null").select("invoice_id", "company_id", "issued_at", *[nothing[c].alias(c) for c in columns]))


def _value_at_issue(column: str, value: str) -> str:
    return f"""coalesce((SELECT {value} FROM company_updates u
            WHERE u.company_id = i.company_id AND u.changed_at <= i.issued_at AND {value} IS NOT NULL
            ORDER BY u.changed_at DESC, u.received_at DESC, u.change_id DESC LIMIT 1),
           (SELECT {value} FROM companies u WHERE u.company_id = i.company_id)) AS {column}"""


INVOICE_CUSTOMER_AT_ISSUE_SQL = f"""
SELECT i.invoice_id, i.company_id, i.issued_at,
       {_value_at_issue("state", "nullif(upper(trim(u.state)), '')")},
       {_value_at_issue("segment", "nullif(trim(u.segment), '')")},
       {_value_at_issue("credit_limit", "u.credit_limit")}
FROM invoices i
"""
