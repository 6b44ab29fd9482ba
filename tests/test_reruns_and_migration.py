"""Step graphs recalculate what a change affects; a migration keeps bad source rows out of every table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.plans import migration
from rivulet.plans.migration import erp_migration, migrate
from rivulet.plans.state_revenue import state_revenue
from rivulet.session import stored
from rivulet.sinks import composite
from rivulet.sinks.reuse import Step, StepGraph, StepStore, content_version
from rivulet.sinks.tables import FileTable

ITEMS = "item_id long, invoice_id long, product_code string, quantity string, unit_price double, discount double"
INVOICES = "invoice_id long, company_id long, invoice_number string, issued_at timestamp_ntz, total_declared double"
COMPANIES = "company_id long, cnpj string, legal_name string, state string"


def test_only_changed_steps_and_those_after_them_run(spark, tmp_work):
    calls = []

    def named(name, fn):
        def build(*inputs, **settings):
            calls.append(name)
            return fn(*inputs, **settings)
        return build

    def run(left, right, **settings):
        calls.clear()
        steps = {
            "double": Step(named("double", lambda t, by=2: t.select((F.col("v") * by).alias("v"))), ["left"], settings.get("double", {})),
            "total": Step(named("total", lambda t: t.agg(F.sum("v").alias("v"))), ["double"], settings.get("total", {})),
            "both": Step(named("both", lambda t, r: t.union(r)), ["total", "right"], settings.get("both", {})),
            "unused": Step(named("unused", lambda t: t), ["right"])}
        graph = StepGraph(StepStore(spark, f"{tmp_work}/steps", None), steps, {"left": left, "right": right})
        rows = sorted(r["v"] for r in graph.result("both").collect())
        assert calls == sorted(calls, key=graph.calculated.index) or sorted(calls) == sorted(graph.calculated)
        return rows, sorted(calls)

    def numbers(*values):
        return spark.createDataFrame([(v,) for v in values], "v long")

    assert run(numbers(1, 2), numbers(9)) == ([6, 9], ["both", "double", "total"])
    assert run(numbers(2, 1).repartition(2), numbers(9)) == ([6, 9], [])
    assert run(numbers(1, 2), numbers(8)) == ([6, 8], ["both"])
    assert run(numbers(1, 2), numbers(9), double={"label": "Twice", "timeout_seconds": 5}) == ([6, 9], [])
    assert run(numbers(1, 2), numbers(9), double={"by": 3}) == ([9, 9], ["both", "double", "total"])
    assert run(numbers(1, 2, 2), numbers(9)) == ([9, 10], ["both", "double", "total"])
    assert run(numbers(1, 2), numbers(9)) == ([6, 9], [])


def test_graphs_that_make_no_sense_are_refused(spark, tmp_work):
    store, table = StepStore(spark, tmp_work, None), spark.createDataFrame([(1,)], "v long")
    with pytest.raises(ValueError, match="one step or table"):
        StepGraph(store, {"a": Step(lambda t: t, ["missing"])}, {})
    with pytest.raises(ValueError, match="one step or table"):
        StepGraph(store, {"a": Step(lambda t: t, ["a"])}, {"a": table})
    with pytest.raises(ValueError, match="depends on itself"):
        StepGraph(store, {"a": Step(lambda t: t, ["b"]), "b": Step(lambda t: t, ["a"])}, {}).result("a")


def test_content_version_sees_rows_not_their_order(spark):
    rows = [(1, "a"), (2, None), (2, None)]
    version = content_version(spark.createDataFrame(rows, "a long, b string"))
    assert version == content_version(spark.createDataFrame(rows[::-1], "a long, b string").repartition(3))
    others = [rows[:2], [(1, "a"), (2, None), (None, "2")], []]
    assert version not in {content_version(spark.createDataFrame(other, "a long, b string")) for other in others}


def test_state_revenue_over_changes(spark, tmp_work):
    def frames(state):
        return (spark.createDataFrame([(1, 7, "1", None, None), (2, 8, "2", None, None), (3, 7, "3", None, None)], INVOICES),
                spark.createDataFrame([(1, 1, "P", "2", 10.0, 1.0), (1, 1, "P", "2", 10.0, 1.0), (2, 2, "P", "1", 5.0, None),
                                       (3, 99, "P", "1", 5.0, None)], ITEMS),
                spark.createDataFrame([(7, None, "A", state)], COMPANIES))

    store = StepStore(spark, tmp_work, None)
    expected = [("sp ", {}, {"SP": 19.0, None: 5.0}, ["customers", "nets", "report"]), ("sp ", {}, {"SP": 19.0, None: 5.0}, []),
                ("RJ", {"nets": {"label": "x"}}, {"RJ": 19.0, None: 5.0}, ["customers", "report"]),
                ("RJ", {"nets": {"subtract_discount": False}}, {"RJ": 20.0, None: 5.0}, ["nets", "report"])]
    for state, settings, totals, calculated in expected:
        report, found = state_revenue(store, *frames(state), settings)
        assert ({r["state"]: r["net_total"] for r in report.collect()}, found) == (totals, calculated)


def migration_tables():
    day = dt.datetime(2024, 1, 2)
    companies = [(1, "12-3", "First", "SP"), (2, " 123", "Second", "RJ"), (3, None, "Third", None), (4, "--", "Fourth", None), (5, "9", "Unused", None)]
    invoices = [(10, 1, "10", day, 5.0), (11, 2, "11", day, 5.0), (12, 3, "12", day, 5.0), (13, None, "13", day, 5.0),
                (14, 77, "14", day, 5.0), (15, 4, "15", day, 5.0), (16, 5, "16", day, 5.0)]
    quantities = ["3", " -4 ", "2.5", "12.000", "1e2", None, "", "2,5", "nan", "abc"]
    items = [(100 + i, 10 + i % 2, "P", quantity, 1.0, None) for i, quantity in enumerate(quantities)]
    items += [(200, 12, "P", "1", 1.0, None)] * 3 + [(201, 13, "P", "x", 1.0, None), (202, 14, "P", "1", 1.0, None), (203, 99, "P", "x", 1.0, None),
                                                     (204, None, "P", "1", 1.0, None), (205, 15, "P", "1", 1.0, None), (206, 16, "P", "abc", 1.0, None)]
    return companies, invoices, items


def test_migration_gives_one_key_per_customer_and_rejects_whole_rows(spark, tables):
    companies, invoices, items = migration_tables()
    folder = tables(companies=(COMPANIES, companies), invoices=(INVOICES, invoices), invoice_items=(ITEMS, items))
    out = {r["item_id"]: r for r in erp_migration(spark, folder).collect()}
    assert len(out) == 17
    assert {i: r["error"] for i, r in out.items() if r["error"]} == {i: "quantity" for i in (105, 106, 107, 108, 109, 206)} | {
        201: "company", 202: "company", 203: "invoice", 204: "invoice"}
    keys = {i: (r["customer_key"], r["invoice_key"], r["item_key"]) for i, r in out.items()}
    assert all((keys[i] == (None, None, None)) == bool(r["error"]) for i, r in out.items())
    good = [i for i, r in out.items() if not r["error"]]
    assert len({keys[i][0] for i in (100, 101, 102, 103, 104)}) == 1 and len({keys[i][0] for i in good}) == 3
    assert len({(out[i]["invoice_id"], keys[i][1]) for i in good}) == len({keys[i][1] for i in good}) == 4
    assert len({keys[i][2] for i in good}) == len(good) == 7


def test_source_rows_are_stored_once(spark, tmp_work, monkeypatch):
    written = []

    def noted(rows, name):
        out = stored(rows, name)
        written.append("customer_name" in rows.columns and "product_code" in rows.columns)
        return out

    for module in (migration, composite):
        monkeypatch.setattr(module, "stored", noted)
    companies, invoices, items = migration_tables()
    frames = [spark.createDataFrame(*pair) for pair in ((companies, COMPANIES), (invoices, INVOICES), (items, ITEMS))]
    assert migrate(spark, *frames, tmp_work).count() == 17
    assert written == [True, False, False, False]


def test_migrated_tables_are_linked_and_reported(spark, tmp_work):
    companies, invoices, items = migration_tables()
    frames = [spark.createDataFrame(*pair) for pair in ((companies, COMPANIES), (invoices, INVOICES), (items, ITEMS))]
    migrate(spark, *frames, tmp_work)
    customer, invoice, item = (FileTable(spark, f"{tmp_work}/{name}").read() for name in ("customer", "invoice", "item"))
    linked = item.alias("t").join(invoice.alias("i"), F.col("t.invoice_id") == F.col("i.id")).join(
        customer.alias("c"), F.col("i.customer_id") == F.col("c.id")).select("t.source_id", "i.source_id", "c.name", "t.quantity")
    assert sorted(tuple(r) for r in linked.collect()) == [
        (100, 10, "First", 3.0), (101, 11, "First", -4.0), (102, 10, "First", 2.5), (103, 11, "First", 12.0), (104, 10, "First", 100.0),
        (200, 12, "Third", 1.0), (205, 15, "Fourth", 1.0)]
    assert {r["item_id"]: tuple(r)[2:] for r in spark.read.parquet(f"{tmp_work}/rejected").collect()}[107] == ("quantity", "quantity", "2,5")
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_work}/tables").collect()} == {
        ("customer", 0, 3, 3), ("invoice", 0, 4, 4), ("item", 0, 7, 7)}
    report = spark.read.parquet(f"{tmp_work}/report").first()
    assert tuple(report)[:4] == (19, 2, 10, [200]) and len(report["rejected_items"]) == 10
