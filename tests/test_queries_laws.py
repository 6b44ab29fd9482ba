"""Jobs whose result is not fixed by one SQL statement, checked by their laws
or against a plain Python computation over the same rows."""

import math

from rivulet.plans import operations, ordering
from rivulet.sources.tables import read_table


def test_sample_sizes(spark, sf_dir):
    items = read_table(spark, sf_dir, "invoice_items")
    n_rows = items.count()
    assert ordering.sample_first_rows(spark, sf_dir).count() == min(1000, n_rows)
    assert ordering.sample_first_rows(spark, sf_dir, n=0).count() == 0
    first = ordering.sample_random_seeded(spark, sf_dir)
    again = ordering.sample_random_seeded(spark, sf_dir)
    assert first.count() == min(5000, n_rows)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.exceptAll(items).count() == 0
    kept = ordering.sample_percent_items(spark, sf_dir).count()
    assert abs(kept - 0.1 * n_rows) <= 5 * math.sqrt(0.09 * n_rows) + 1
    assert ordering.sample_percent_items(spark, sf_dir, percent=100).count() == n_rows


def test_instalment_subflow_matches_python(spark, sf_dir):
    out = operations.per_row_subflow_loop(spark, sf_dir).collect()
    invoices = read_table(spark, sf_dir, "invoices").collect()
    assert len(out) == len(invoices)
    got = {r["invoice_id"]: r for r in out if r["ok"]}
    expected_ok = 0
    for inv in invoices:
        terms, total = inv["payment_terms"], inv["total_declared"]
        if terms is None or total is None:
            continue
        pieces = [p.strip() for p in terms.split("/") if p.strip() != ""]
        try:
            days = [int(p) for p in pieces]
        except ValueError:
            continue
        if not days:
            continue
        expected_ok += 1
        r = got[inv["invoice_id"]]
        assert (r["instalments"], r["first_due_days"], r["last_due_days"]) == (len(days), min(days), max(days))
        assert math.isclose(r["instalment_value"], total / len(days))
    assert expected_ok == len(got)
    failed = [r for r in out if not r["ok"]]
    assert all(r["error"] for r in failed)
    order = [r["row_index"] for r in out]
    assert len(set(order)) == len(order)
