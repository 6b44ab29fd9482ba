"""Operators on small frames built here, including odd rows (nulls, repeats, ties)."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.functions.casts import round_half_away, safe_cast, text_to_integer
from rivulet.functions.conditions import combine, predicate
from rivulet.operators.aggregate import PivotError, aggregate, pivot, pivot_column_name
from rivulet.operators.join import can_broadcast, hot_keys, join, lookup
from rivulet.operators.order import sample_first, sample_percent, sample_random, sort, top_k
from rivulet.operators.project import add_columns, map_columns
from rivulet.operators.window import (SortKey, deduplicate, number_rows, number_within_groups,
                                      top_k_per_group)


@pytest.fixture()
def items(spark):
    """Five invoice lines in the shape of the invoice_items table, without a discount on two."""
    return spark.createDataFrame(
        [(71, 9, "PRD-000004", 12, 3.5, None), (72, 9, "PRD-000017", 1, 840.0, 40.0),
         (73, 9, "PRD-000004", 6, 3.5, 1.0), (74, 15, "PRD-000230", 30, 0.8, 0.0), (75, 22, None, 7, 19.9, None)],
        "item_id bigint, invoice_id bigint, product_code string, quantity int, unit_price double, discount double")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# -- conditions and filters -------------------------------------------------

def test_filter_and_or(items):
    many_cheap = [{"field": "quantity", "operator": "gt", "value": 6}, {"field": "unit_price", "operator": "lt", "value": 1}]
    assert rows(items.filter(combine(many_cheap, "and")), "item_id") == [(74,)]
    assert sorted(rows(items.filter(combine(many_cheap, "or")), "item_id")) == [(71,), (74,), (75,)]


def test_null_comparisons_follow_sql(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "10.0"), (3, None, None)],
                               "ID bigint, NOME string, DESCONTO string")
    assert df.filter(predicate("DESCONTO", "is_null")).count() == 2
    assert df.filter(predicate("DESCONTO", "is_not_null")).count() == 1
    assert df.filter(predicate("NOME", "eq", None)).count() == 0
    assert df.filter(predicate("NOME", "ne", "a")).count() == 1
    assert df.filter(predicate("NOME", "not_in", ["a", None])).count() == 0
    assert df.filter(predicate("NOME", "in", ["a", None])).count() == 1
    with pytest.raises(ValueError):
        predicate("NOME", "in", "a")
    with pytest.raises(ValueError):
        combine([])


def test_text_patterns_keep_wildcards_and_backslash(spark):
    df = spark.createDataFrame([("50% off",), ("a_b",), ("axb",), ("c:\\dir",), (None,)], "t string")
    assert df.filter(predicate("t", "contains", "%")).count() == 4  # '%' is a wildcard
    assert df.filter(predicate("t", "contains", "%", literal=True)).count() == 1
    assert df.filter(predicate("t", "like", "a_b")).count() == 2
    assert df.filter(predicate("t", "contains", "\\")).count() == 1
    assert df.filter(predicate("t", "startswith", "A", case_sensitive=False)).count() == 2
    assert df.filter(predicate("t", "endswith", "OFF")).count() == 0
    assert df.filter(predicate("t", "ilike", "%OFF")).count() == 1


# -- mapper and math --------------------------------------------------------

@pytest.mark.parametrize("text,expected", [
    ("3", 3), (" 3 ", 3), ("2.5", 3), ("-2.5", -3), ("1.7", 2), ("12.000", 12), ("1e2", 100),
    ("-4", -4), ("2,5", None), ("", None), ("abc", None), ("dez", None), (None, None),
    ("99999999999", None),
])
def test_integer_cast_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "q string")
    assert df.select(text_to_integer(F.col("q")).alias("v")).first()["v"] == expected


def test_double_to_integer_rounds_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    out = df.select(safe_cast(F.col("x"), "integer", df.schema["x"].dataType).alias("v"))
    assert [r["v"] for r in out.collect()] == [2, 4, -2]


def test_round_half_away_matches_sql_on_doubles(spark):
    df = spark.createDataFrame([(2.5,), (0.125,), (-0.125,), (0.57 / 22.8,)], "x double")
    got = [r["v"] for r in df.select(round_half_away(F.col("x"), 2).alias("v")).collect()]
    assert got == [2.5, 0.13, -0.13, 0.03]


def test_mapper_order_and_clash(items):
    short = items.select("item_id", "product_code", "quantity")
    out = map_columns(short, [{"source": "quantity", "target": "item_id"},
                              {"expression": "item_id % 10", "target": "digit", "type": "integer"}])
    assert out.columns == ["item_id", "product_code", "item_id_1", "digit"]
    assert out.where("item_id = 74").select("item_id_1", "digit").first() == (30, 4)
    only = map_columns(short, [{"source": "quantity", "target": "pieces"}], drop_unmapped=True)
    assert only.columns == ["pieces"]
    replaced = map_columns(short, [{"source": "quantity", "target": "item_id"}], on_conflict="replace")
    assert replaced.columns == ["product_code", "item_id"]


def test_math_expressions_see_only_inputs(items):
    out = add_columns(items, [("gross", "quantity * unit_price"), ("quantity", F.col("quantity") * 100),
                              ("boxes", "ceil(quantity / 6)")])
    assert out.columns[len(items.columns):] == ["gross", "quantity_1", "boxes"]
    assert out.where("item_id = 71").select("gross", "quantity_1", "boxes").first() == (42.0, 1200, 2)


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Açaí-12 ", None), ("", "x")], "a string, b string")
    out = df.select(
        tx.remove_special(F.col("a")).alias("plain"), tx.only_digits(F.col("a")).alias("digits"),
        tx.default_value(F.col("b"), null_value="N", empty_value="E").alias("b2"),
        tx.default_value(F.col("a"), empty_value="E").alias("a2"),
        tx.concat_with_separator([F.col("a"), F.col("b")], "|").alias("c"),
        tx.template("x{{b}}y").alias("t"),
        tx.map_values(F.col("b"), [("x", "X")]).alias("m"),
        tx.map_values(F.col("a"), [("x", "X")]).alias("m2"),
        tx.template("<{{a}}|{{b}}>", null_as_empty=True).alias("t2"),
        tx.apply_transforms(F.col("a"), ["trim", {"type": "truncate", "length": 3}]).alias("cut"),
    ).collect()
    assert out[0]["plain"] == "  Aa12 " and out[0]["digits"] == "12"
    assert out[0]["b2"] == "N" and out[1]["b2"] == "x" and out[1]["a2"] == "E"
    assert out[0]["c"] == "  Açaí-12 |" and out[0]["t"] is None and out[1]["t"] == "xxy"
    assert out[1]["m"] == "X" and out[0]["m"] is None and out[0]["m2"] == "  Açaí-12 "
    assert out[0]["t2"] == "<  Açaí-12 |>"
    assert out[0]["cut"] == "Aça"


# -- joins -----------------------------------------------------------------

def test_join_types_and_names(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k bigint, v string")
    assert join(left, right, ["k"], "inner").columns == ["k", "v", "v_1"]
    assert join(left, right, ["k"], "inner").count() == 1
    assert join(left, right, ["k"], "left").count() == 3
    right_rows = sorted(rows(join(left, right, ["k"], "right"), "k", "v_1"), key=str)
    assert right_rows == [(1, "x"), (None, "y")]
    full = join(left, right, ["k"], "full", coalesce_keys=True)
    assert sorted([r["k"] for r in full.collect()], key=str) == [1, 2, 3, None]
    picked = join(left, right, ["k"], "inner", columns=["l.k", {"expression": "r.v", "alias": "rv"}])
    assert rows(picked, "k", "rv") == [(1, "x")]
    with pytest.raises(ValueError):
        join(left, right, ["k"], "cross")


def test_salted_join_equals_plain_join(spark):
    # one key holds most rows; salting must not change the result
    fact = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)] + [(None, 999)],
                                 "k bigint, n bigint")
    dim = spark.createDataFrame([(i, f"name{i}") for i in range(0, 300, 3)] + [(1, "hot")],
                                "k bigint, name string")
    assert hot_keys(fact, ["k"], 0.1).collect() == [(1, 200)]
    # a small share, but more rows than one task should take
    assert hot_keys(fact, ["k"], 1.0, rows_per_key=100).collect() == [(1, 200)]
    assert hot_keys(fact, ["k"], 1.0, rows_per_key=200).isEmpty()
    plain = sorted(rows(join(fact, dim, ["k"], "left"), "k", "n", "name"), key=str)
    salted = sorted(rows(join(fact, dim, ["k"], "left", salt_hot_keys=True, min_share=0.1,
                              salt_buckets=4), "k", "n", "name"), key=str)
    assert plain == salted
    crowded = join(fact, dim, ["k"], "left", salt_hot_keys=True, min_share=1.0, salt_buckets=2, rows_per_key=20)
    assert sorted(rows(crowded, "k", "n", "name"), key=str) == plain


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    df = spark.createDataFrame([(1, "x" * 1000, ["y" * 500]), (2, None, None)], "k bigint, t string, a array<string>")
    assert can_broadcast(df, 2) and can_broadcast(df.limit(0), 0)
    assert not can_broadcast(df, 1) and not can_broadcast(df, 2, size=1500) and can_broadcast(df.select("k"), 2, size=100)


def test_salted_outer_joins_equal_plain_ones(spark):
    fact = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(120)] + [(None, 999)],
                                 "k bigint, n bigint")
    dim = spark.createDataFrame([(1, "hot"), (2, "x"), (500, "lonely"), (None, "nullkey")],
                                "k bigint, name string")
    for how in ("full", "right"):
        for ck in (False, True):
            plain = sorted(rows(join(fact, dim, ["k"], how, coalesce_keys=ck), "k", "n", "name"), key=str)
            salted = sorted(rows(join(fact, dim, ["k"], how, coalesce_keys=ck, salt_hot_keys=True,
                                      min_share=0.1, salt_buckets=4), "k", "n", "name"), key=str)
            assert plain == salted


def test_lookup_keeps_every_row(spark):
    primary = spark.createDataFrame([(1, " prd-1"), (2, None), (3, "PRD-9"), (3, "PRD-9")],
                                    "id bigint, code string")
    dictionary = spark.createDataFrame([("PRD-1", "UN")], "code string, unit string")
    out = lookup(primary, dictionary, F.upper(F.trim(F.col("code"))), "code", ["unit"])
    assert sorted(rows(out, "id", "unit"), key=str) == [(1, "UN"), (2, None), (3, None), (3, None)]


# -- aggregation and pivot ---------------------------------------------------

def test_aggregate_groups_and_global_on_empty(items):
    wanted = [{"operation": "count", "alias": "lines"}, {"operation": "max", "column": "unit_price", "alias": "dearest"}]
    found = {row["product_code"]: (row["lines"], row["dearest"]) for row in aggregate(items, ["product_code"], wanted).collect()}
    assert found == {"PRD-000004": (2, 3.5), "PRD-000017": (1, 840.0), "PRD-000230": (1, 0.8), None: (1, 19.9)}
    assert [tuple(row) for row in aggregate(items.where("quantity > 99"), [], wanted).collect()] == [(0, None)]
    with pytest.raises(ValueError):
        aggregate(items, [], [{"operation": "mode", "column": "quantity", "alias": "x"}])


def test_pivot_totals_by_status(spark):
    totals = spark.createDataFrame(
        [("F01", "paid", 12.5), ("F01", "paid", 30.0), ("F07", "void", 8.0), ("F12", None, 99.0)],
        "branch string, status string, total double")
    out, mapping = pivot(totals, ["branch"], "status", "total", ["sum", "count"])
    assert mapping == {"paid": {"sum": "paid_sum", "count": "paid_count"}, "void": {"sum": "void_sum", "count": "void_count"}}
    found = {row["branch"]: (row["paid_sum"], row["paid_count"], row["void_sum"]) for row in out.collect()}
    assert found == {"F01": (42.5, 2, 0.0), "F07": (0.0, 0, 8.0), "F12": (0.0, 0, 0.0)}


def test_pivot_names_and_limits(spark):
    assert pivot_column_name("valor-1", "sum") == "valor_1_sum"
    assert pivot_column_name(" a  b ", "count") == "a_b_count"
    assert pivot_column_name(" -- ", "sum") == "val_sum"
    df = spark.createDataFrame([(1, f"v{i}", 1) for i in range(10)], "IDX bigint, CAT string, V bigint")
    with pytest.raises(PivotError):
        pivot(df, ["IDX"], "CAT", "V", max_pivot_values=5)
    nulls = spark.createDataFrame([(1, None, 1)], "IDX bigint, CAT string, V bigint")
    with pytest.raises(PivotError):
        pivot(nulls, ["IDX"], "CAT", "V")
    clash = spark.createDataFrame([(1, "a-b", 1), (1, "a b", 2)], "IDX bigint, CAT string, V bigint")
    out, _ = pivot(clash, ["IDX"], "CAT", "V")
    assert out.columns == ["IDX", "a_b_sum", "a_b_sum_2"]


# -- windows ----------------------------------------------------------------

def test_deduplicate_first_last_with_nulls(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", None, "n"), ("k", 3, "c"), (None, 5, "x"),
                                (None, 6, "y")], "key string, o int, v string")
    first = {r["key"]: r["v"] for r in deduplicate(df, ["key"], ["o"], "first").collect()}
    last = {r["key"]: r["v"] for r in deduplicate(df, ["key"], ["o"], "last").collect()}
    assert first == {"k": "a", None: "x"} and last == {"k": "c", None: "y"}
    assert deduplicate(df, ["key"]).count() == 2
    assert deduplicate(df, ["key"], ["o"]).columns == df.columns


def test_number_within_groups(spark):
    df = spark.createDataFrame([("A", 2), ("A", 1), ("B", 1), ("B", 2)], "GRUPO string, ORDEM bigint")
    out = number_within_groups(df, ["GRUPO"], ["ORDEM"], id_column="id")
    assert out.columns[0] == "id"
    assert sorted(rows(out, "GRUPO", "ORDEM", "id")) == [("A", 1, 1), ("A", 2, 2), ("B", 1, 1), ("B", 2, 2)]


def test_record_id_start_order_and_groups(spark):
    from rivulet.operators.window import record_id

    df = spark.createDataFrame([("C", 3), ("A", 1), ("B", 2)], "NOME string, ORDEM bigint")
    out = record_id(df, "id", start_at=10, start_at_offset=5, order_by=["ORDEM"])
    assert out.columns == ["id", "NOME", "ORDEM"]
    assert sorted(rows(out, "NOME", "id")) == [("A", 15), ("B", 16), ("C", 17)]
    warnings = []
    unordered = record_id(df, warnings=warnings)
    assert sorted(r["id"] for r in unordered.collect()) == [1, 2, 3]
    assert warnings == ["non_deterministic_without_order_by"] and unordered.columns == ["id", "NOME", "ORDEM"]
    groups = spark.createDataFrame([("A", 2), ("A", 1), ("B", 1), ("B", 2)], "GRUPO string, ORDEM bigint")
    per = record_id(groups, "n", order_by=["ORDEM"], partition_by=["GRUPO"])
    assert sorted(rows(per, "GRUPO", "ORDEM", "n")) == [("A", 1, 1), ("A", 2, 2), ("B", 1, 1), ("B", 2, 2)]
    with pytest.raises(ValueError):
        record_id(df, start_at=1, start_at_offset=-1)


def test_number_rows_ranges_equal_single_window(spark):
    data = [(i % 7 if i % 11 else None, i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b int")
    order = [SortKey("a", False), SortKey("b")]
    ranged = number_rows(df, order, id_column="n", start_at=10, rows_per_range=40)
    brute = sorted(data, key=lambda t: (t[0] is not None, -(t[0] or 0), t[1]))
    expected = {(a, b): i + 10 for i, (a, b) in enumerate(brute)}
    got = {(r["a"], r["b"]): r["n"] for r in ranged.collect()}
    assert got == expected


def test_number_within_groups_ranges_split_a_dominant_group(spark):
    # one group holds most rows, a few groups straddle range boundaries
    data = [("hot" if i % 5 else f"g{i % 4}", (i * 7919) % 1000, i) for i in range(600)]
    data += [(None, 1, 1000), (None, 2, 1001)]
    df = spark.createDataFrame(data, "g string, o int, id int")
    out = number_within_groups(df, ["g"], [SortKey("o", False), SortKey("id")], id_column="seq",
                               rows_per_range=50)
    got = {(r["g"], r["id"]): r["seq"] for r in out.collect()}
    expected = {}
    for g in {d[0] for d in data}:
        members = sorted([d for d in data if d[0] == g], key=lambda d: (-d[1], d[2]))
        expected.update({(g, d[2]): i + 1 for i, d in enumerate(members)})
    assert got == expected


def test_top_k_per_group_matches_brute_force(spark):
    data = [("hot" if i % 4 else f"g{i % 3}", i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(data, "g string, id int, v int")
    out = top_k_per_group(df, ["g"], [SortKey("v", False), SortKey("id")], 3, salt_buckets=8)
    got = sorted(rows(out, "g", "rank", "id"))
    expected = []
    for g in {d[0] for d in data}:
        best = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:3]
        expected += [(g, i + 1, d[1]) for i, d in enumerate(best)]
    assert got == sorted(expected)


# -- sort and samples ---------------------------------------------------------

def test_sort_null_placement(spark):
    df = spark.createDataFrame([(None,), (10,), (5,)], "VALOR bigint")
    assert [r[0] for r in sort(df, [{"column": "VALOR", "direction": "asc"}]).collect()] == [5, 10, None]
    assert [r[0] for r in sort(df, [{"column": "VALOR", "direction": "desc"}]).collect()] == [None, 10, 5]
    assert [r[0] for r in sort(df, [{"column": "VALOR", "direction": "asc",
                                     "nulls_position": "first"}]).collect()] == [None, 5, 10]
    assert sort(df, ["VALOR"], limit=2).count() == 2
    assert sort(df, ["VALOR"], limit=0).count() == 3


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 5) if i % 6 else None) for i in range(30)], "id int, p double")
    out = top_k(df, [SortKey("p", False, nulls_last=True), SortKey("id")], 4)
    assert rows(out.orderBy("rank"), "rank", "id") == [(1, 4), (2, 9), (3, 14), (4, 19)]


def test_samples(spark):
    df = spark.createDataFrame([(i, i * 10) for i in range(100)], "ID bigint, VALOR bigint")
    assert sample_first(df, 10).count() == 10 and sample_first(df, 0).count() == 0
    a = sorted(rows(sample_random(df, 7, seed=42), "ID"))
    b = sorted(rows(sample_random(df.repartition(5), 7, seed=42), "ID"))
    c = sorted(rows(sample_random(df, 7, seed=7), "ID"))
    assert len(a) == 7 and a == b and a != c
    assert sample_random(df, 500).count() == 100
    assert sample_percent(df, 100).count() == 100
    n = sample_percent(df, 50).count()
    assert 0 < n < 100
    with pytest.raises(ValueError):
        sample_percent(df, 0)


def test_large_limits_use_parallel_numbering(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(300)], "g int, id int")
    small = sorted(rows(top_k(df, [SortKey("g", False), SortKey("id")], 40), "rank", "id"))
    from rivulet.operators.order import first_n
    big = sorted(rows(first_n(df, [SortKey("g", False), SortKey("id")], 40, "rank", small_limit=10),
                      "rank", "id"))
    assert small == big and len(big) == 40
    assert sample_first(df, 120, small_limit=50).count() == 120
    spread = spark.range(0, 100, 1, 7)
    for n in (1, 14, 15, 99, 100, 500):
        assert sorted(r["id"] for r in sample_first(spread, n, small_limit=0).collect()) == list(range(min(n, 100)))
    assert sort(df, ["id"], limit=30).count() == 30


def test_sample_random_prefilter_path_is_exact(spark):
    df = spark.range(5000).withColumnRenamed("id", "x")
    full = sorted(rows(sample_random(df, 1200, prefilter_above=10_000), "x"))
    pre = sorted(rows(sample_random(df, 1200, prefilter_above=100), "x"))
    assert full == pre and len(full) == 1200


# -- reshaping ----------------------------------------------------------------


# -- routing and data quality --------------------------------------------------
