"""Documents assembled from two streams don't depend on arrival order, batches or restarts."""

import datetime as dt

import pytest

from rivulet.session import settings
from rivulet.streaming import invoice_documents as documents

INVOICES = ("invoice_id long, invoice_number string, series string, company_id long, issued_at timestamp_ntz, status string, "
            "total_declared double, updated_at timestamp_ntz")
ITEMS = ("item_id long, invoice_id long, line_no int, product_code string, quantity string, unit_price double, discount double, "
         "cfop string, extracted_at timestamp_ntz")
DAY = dt.datetime(2024, 1, 1)


def invoice(number, status="new", day=0):
    return number, f"{number:09}", None, 5, DAY, status, 1.5, DAY + dt.timedelta(day)


def item(number, of, line, quantity=" 2 "):
    return number, of, line, None, quantity, 1.0, None, "5102", DAY


STEPS = [([invoice(1)], [item(12, 1, 2), item(30, 3, 1), item(90, 9, 1)]), ([invoice(2)], [item(11, 1, 1), item(12, 1, 2), item(10, 1, 2, None)]),
         ([invoice(3), invoice(1, "changed", 4)], []), ([], [item(31, 3, 1), item(30, 3, 1), item(1, None, 1)])]
FINAL = {1: ("changed", [(11, 1, " 2 "), (10, 2, None), (12, 2, " 2 ")]), 2: ("new", []), 3: ("new", [(30, 1, " 2 "), (31, 1, " 2 ")])}


def land(spark, root, step):
    for name, schema, rows in zip(("invoices", "items"), (INVOICES, ITEMS), step):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}")


def run(spark, root):
    schemas = [spark.createDataFrame([], schema).schema for schema in (INVOICES, ITEMS)]
    documents.assemble_invoices(spark, (f"{root}/invoices", schemas[0]), (f"{root}/items", schemas[1]), root)


def found(spark, root):
    rows = documents.invoice_documents(spark, root).collect()
    assert len(rows) == len({r["invoice_id"] for r in rows})
    return {r["invoice_id"]: (r["status"], [(i["item_id"], i["line_no"], i["quantity"]) for i in r["items"]]) for r in rows}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_any_arrival_order_gives_the_same_documents(spark, tmp_work, order):
    for place in order:
        land(spark, tmp_work, STEPS[place])
        run(spark, tmp_work)
    assert found(spark, tmp_work) == FINAL


def test_one_run_over_everything_and_a_run_with_nothing_new(spark, tmp_work):
    for step in STEPS:
        land(spark, tmp_work, step)
    run(spark, tmp_work)
    assert found(spark, tmp_work) == FINAL
    batches = spark.read.parquet(f"{tmp_work}/documents").select("batch").distinct().count()
    run(spark, tmp_work)
    assert spark.read.parquet(f"{tmp_work}/documents").select("batch").distinct().count() == batches


def test_a_batch_that_stopped_half_way_is_repeated(spark, tmp_work, monkeypatch):
    land(spark, tmp_work, STEPS[0])
    run(spark, tmp_work)
    for step in STEPS[1:]:
        land(spark, tmp_work, step)

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(documents, "assembled", stop)
        with pytest.raises(Exception, match="stopped"):
            run(spark, tmp_work)
    run(spark, tmp_work)
    assert found(spark, tmp_work) == FINAL


def test_items_without_their_invoice_make_no_document_yet(spark, tmp_work):
    land(spark, tmp_work, ([], [item(50, 5, 1), item(50, 5, 1)]))
    run(spark, tmp_work)
    assert spark.read.parquet(f"{tmp_work}/documents").count() == 0 and found(spark, tmp_work) == {}
    land(spark, tmp_work, ([invoice(5), invoice(5)], [item(None, 5, None, None)]))
    run(spark, tmp_work)
    assert found(spark, tmp_work) == {5: ("new", [(None, None, None), (50, 1, " 2 ")])}


def test_rows_in_order_are_gathered_without_another_sort(spark, tmp_work, monkeypatch):
    plans, assembled = [], documents.assembled

    def noted(rows):
        out = assembled(rows)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(documents, "assembled", noted)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for step in STEPS:
            land(spark, tmp_work, step)
            run(spark, tmp_work)
    assert found(spark, tmp_work) == FINAL
    assert all(plan.count("SortAggregate") == 1 and plan.count("Sort [") == 2 and "ObjectHashAggregate" not in plan for plan in plans)
    assert len(plans) >= len(STEPS)
