"""Column mapping, computed columns and text clean-up jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.functions.casts import round_half_away
from rivulet.operators.project import add_columns, map_columns
from rivulet.plans.fiscal import quantity_number, table


def mapper_rename_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename and safely cast item columns; unmapped columns first, results after."""
    items = table(spark, base_dir, "invoice_items")
    return map_columns(items, [
        {"source": "quantity", "target": "qty", "type": "integer"},
        {"source": "unit_price", "target": "price"},
        {"source": "line_no", "target": "line_text", "type": "string"},
        {"expression": F.upper(F.trim(F.col("product_code"))), "target": "code"},
    ])


MAPPER_RENAME_CAST_SQL = """
SELECT item_id, invoice_id, product_code, description, discount, cfop, tags, extracted_at,
       TRY_CAST(TRIM(quantity) AS INTEGER) AS qty,
       unit_price AS price,
       CAST(line_no AS VARCHAR) AS line_text,
       upper(trim(product_code)) AS code
FROM invoice_items
"""


def math_line_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross, net and discount share of every item line, appended after its columns."""
    items = table(spark, base_dir, "invoice_items")
    qty = quantity_number()
    gross = qty * F.col("unit_price")
    return add_columns(items, [
        ("qty_num", qty),
        ("gross", gross),
        ("net", gross - F.coalesce(F.col("discount"), F.lit(0.0))),
        ("discount_share", round_half_away(F.try_divide(F.col("discount"), F.col("unit_price")), 2)),
    ])


MATH_LINE_VALUES_SQL = """
SELECT *,
       TRY_CAST(TRIM(quantity) AS DOUBLE) AS qty_num,
       TRY_CAST(TRIM(quantity) AS DOUBLE) * unit_price AS gross,
       TRY_CAST(TRIM(quantity) AS DOUBLE) * unit_price - coalesce(discount, 0) AS net,
       CASE WHEN unit_price = 0 THEN NULL ELSE round(discount / unit_price, 2) END AS discount_share
FROM invoice_items
"""


def company_text_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax id digits, trimmed upper-case and plain names, state and segment defaults."""
    companies = table(spark, base_dir, "companies")
    state = F.col("state")
    state_clean = (F.when(state.isNull(), F.lit("NI"))
                   .when(F.trim(state) == "", F.lit("VAZIO"))
                   .otherwise(F.upper(F.trim(state))))
    return companies.select(
        "company_id",
        tx.only_digits(F.col("cnpj")).alias("cnpj_digits"),
        F.upper(F.trim(F.col("legal_name"))).alias("name_upper"),
        tx.remove_special(F.col("legal_name")).alias("name_plain"),
        state_clean.alias("state_clean"),
        tx.default_value(F.col("segment"), null_value="sem segmento").alias("segment_clean"),
    )


COMPANY_TEXT_CLEANUP_SQL = """
SELECT company_id,
       regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj_digits,
       upper(trim(legal_name)) AS name_upper,
       regexp_replace(legal_name, '[^A-Za-z0-9 ]', '', 'g') AS name_plain,
       CASE WHEN state IS NULL THEN 'NI' WHEN trim(state) = '' THEN 'VAZIO'
            ELSE upper(trim(state)) END AS state_clean,
       coalesce(segment, 'sem segmento') AS segment_clean
FROM companies
"""

# Fiscal operation codes (CFOP) and their labels, first matching pair wins.
CFOP_LABELS = [
    ("5102", "venda interna"),
    ("6102", "venda interestadual"),
    ("5405", "venda com ST"),
    ("1202", "devolucao"),
    ("2202", "devolucao"),
]


def cfop_value_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operation label of every item from its fiscal operation code, else 'outros'."""
    items = table(spark, base_dir, "invoice_items")
    return items.select("item_id", "cfop",
                        tx.map_values(F.col("cfop"), CFOP_LABELS, "outros").alias("operation"))


CFOP_VALUE_MAPPING_SQL = """
SELECT item_id, cfop,
       CASE WHEN cfop = '5102' THEN 'venda interna'
            WHEN cfop = '6102' THEN 'venda interestadual'
            WHEN cfop = '5405' THEN 'venda com ST'
            WHEN cfop = '1202' THEN 'devolucao'
            WHEN cfop = '2202' THEN 'devolucao'
            ELSE 'outros' END AS operation
FROM invoice_items
"""


def company_label_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label (null-safe concatenation) and tagline (template, null if a value is)."""
    companies = table(spark, base_dir, "companies")
    return companies.select(
        "company_id",
        tx.concat_with_separator([F.col("trade_name"), F.col("city")], " - ").alias("label"),
        tx.template("Empresa {{legal_name}} ({{state}})").alias("tagline"),
    )


COMPANY_LABEL_CONCAT_SQL = """
SELECT company_id,
       coalesce(trade_name, '') || ' - ' || coalesce(city, '') AS label,
       'Empresa ' || legal_name || ' (' || state || ')' AS tagline
FROM companies
"""


def value_transform_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unicode-aware trim, digits only, specials removed and truncation of company values."""
    companies = table(spark, base_dir, "companies")
    name = F.col("legal_name")
    return companies.select(
        "company_id",
        tx.apply_transforms(name, ["trim"]).alias("name_trim"),
        tx.apply_transforms(F.col("cnpj"), ["digits_only"]).alias("cnpj_digits"),
        tx.apply_transforms(name, ["remove_specials"]).alias("name_nospecial"),
        tx.apply_transforms(name, ["trim", {"type": "truncate", "length": 10}]).alias("name_short"),
    )


VALUE_TRANSFORM_CHAIN_SQL = r"""
SELECT company_id,
       regexp_replace(legal_name, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name_trim,
       regexp_replace(cnpj, '[^\p{Nd}]', '', 'g') AS cnpj_digits,
       regexp_replace(legal_name, '[^a-zA-Z0-9\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]', '', 'g') AS name_nospecial,
       substring(regexp_replace(legal_name, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 10) AS name_short
FROM companies
"""
