"""Streaming loads: restart from checkpoint, exactly-once output, bounded de-duplication."""

import datetime as dt
import json

from pyspark.sql import functions as F

ITEMS = ("item_id bigint, invoice_id bigint, line_no int, product_code string, description string, "
         "quantity string, unit_price double, discount double, cfop string, tags string, "
         "extracted_at timestamp_ntz")


def _item(i, price=10.0, cfop="5102", qty="1", at=0):
    # a made-up invoice item row for the tests
    return (i, 1, 1, "PRD-1", "d", qty, price, None, cfop, None,
            dt.datetime(2025, 1, 1) + dt.timedelta(minutes=at))


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _plan_nodes(plan):
    below = plan.children()
    return [plan.nodeName(), *[name for i in range(below.size()) for name in _plan_nodes(below.apply(i))]]


def test_numeric_helpers_and_template_tokens(spark):
    from rivulet.functions import numeric as nm
    from rivulet.functions.text import template

    df = spark.createDataFrame([(7.0, 0.0, 2.345)], "a double, b double, c double")
    r = df.select(nm.safe_divide(F.col("a"), F.col("b")).alias("d"), nm.ceil_double(F.col("c")).alias("ce"),
                  nm.to_decimal(F.col("c")).alias("dec"), nm.round_to(F.col("c"), 2).alias("r"),
                  nm.case_when([(F.col("a") > 5, "big")], "small").alias("k"),
                  template("{{$today}}").alias("t"), template("id {{$uuid}}").alias("u")).first()
    assert r["d"] is None and r["ce"] == 3.0 and str(r["dec"]) == "2.345" and r["r"] == 2.35
    assert r["k"] == "big" and r["t"] == dt.date.today() and r["u"].startswith("id ")
