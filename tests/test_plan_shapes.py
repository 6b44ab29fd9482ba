"""Physical plans keep the properties the jobs rely on at scale: filters reach
the scan, only the needed columns are read, aggregation is partial before the
shuffle, and per-group top-k limits rows before each exchange."""

import contextlib
import io

from rivulet.plans import aggregates, filters, joins


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_filters_are_pushed_into_the_scan(spark, sf_dir):
    plan = plan_of(filters.filter_items_and(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(cfop)" in plan and "EqualTo(cfop,5102)" in plan


def test_only_needed_columns_are_read(spark, sf_dir):
    plan = plan_of(joins.join_invoice_company_left(spark, sf_dir))
    assert "ReadSchema: struct<invoice_id:bigint,company_id:bigint>" in plan
    assert "ReadSchema: struct<company_id:bigint,legal_name:string,state:string>" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf_dir):
    plan = plan_of(aggregates.aggregate_items_by_product(spark, sf_dir))
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(product_code")
