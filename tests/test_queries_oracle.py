"""Every job with an SQL statement of its result gives the same rows as DuckDB
running that statement over the same Parquet files, on the small scale and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from rivulet.plans import (aggregates, columns, loads, ordering,
                            )
from tests.oracle import assert_same_rows


def test_pivot_branch_status(spark, sf_dir):
    assert_same_rows(aggregates.pivot_branch_status(spark, sf_dir),
                     aggregates.PIVOT_BRANCH_STATUS_SQL, sf_dir)


def test_numbering_by_ranges_matches_result_sql(spark, sf_dir):
    from rivulet.operators.window import SortKey, number_rows, number_within_groups
    from rivulet.sources.tables import read_table

    invoices = read_table(spark, sf_dir, "invoices").select("invoice_id", "issued_at", "branch_code")
    ranged = number_rows(invoices, ["issued_at", "invoice_id"], id_column="record_no", rows_per_range=300)
    assert_same_rows(ranged, ordering.RECORD_ID_INVOICES_SQL, sf_dir)
    positions = read_table(spark, sf_dir, "invoices").select("invoice_id", "company_id", "total_declared")
    order = [SortKey("company_id", True), SortKey("total_declared", False), SortKey("invoice_id", True)]
    assert_same_rows(number_rows(positions, order, id_column="position", rows_per_range=500),
                     ordering.SORT_INVOICES_NULLS_SQL, sf_dir)
    items = read_table(spark, sf_dir, "invoice_items").select("invoice_id", "line_no", "item_id")
    per = number_within_groups(items, ["invoice_id"], ["line_no", "item_id"], id_column="seq",
                               rows_per_range=700)
    assert_same_rows(per, ordering.RECORD_ID_PER_INVOICE_SQL, sf_dir)
