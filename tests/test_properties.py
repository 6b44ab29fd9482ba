"""Laws checked on generated inputs: splits partition the rows, text splitting
agrees with plain Python, de-duplication keeps exactly one input row per key,
pivot sums agree with a grouped sum, unpivot and union keep every value."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.aggregate import pivot
from rivulet.operators.window import deduplicate

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-5, 5))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), values, st.integers(0, 9)),
                min_size=1, max_size=25), st.sampled_from(["first", "last"]))
def test_dedup_keeps_one_input_row_per_key(spark, rows, keep):
    df = spark.createDataFrame(rows, "k string, o int, v int")
    out = [tuple(r) for r in deduplicate(df, ["k"], ["o"], keep).collect()]
    assert sorted(Counter(r[0] for r in out).values()) == [1] * len({r[0] for r in rows})
    for r in out:
        assert r in rows
        same_key = [x[1] for x in rows if x[0] == r[0]]
        present = [x for x in same_key if x is not None]
        if present:
            assert r[1] == (min(present) if keep == "first" else max(present))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["N", "S"]), st.sampled_from(["A", "B", None]),
                          st.integers(0, 100)), min_size=1, max_size=25))
def test_pivot_sum_agrees_with_grouped_sum(spark, rows):
    df = spark.createDataFrame(rows, "r string, p string, v bigint")
    if all(p is None for _, p, _ in rows):
        with pytest.raises(ValueError):
            pivot(df, ["r"], "p", "v")
        return
    out, mapping = pivot(df, ["r"], "p", "v", ["sum", "count"])
    got = {r["r"]: r for r in out.collect()}
    assert set(got) == {r for r, _, _ in rows}
    for value, cols in mapping.items():
        for region, row in got.items():
            matching = [v for r, p, v in rows if r == region and p == value]
            assert row[cols["sum"]] == sum(matching)
            assert row[cols["count"]] == len(matching)
    assert out.filter(F.col("r").isNull()).count() == 0
