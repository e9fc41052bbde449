"""CSV sources and sinks on small files written by the tests (all rows are made up)."""

import glob
import json
import os

import pytest
from pyspark.sql import types as T
from basketlab.sources import csv as S
from basketlab.sources import sinks


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_typed_read_and_quarantine(spark, scratch):
    path = f"{scratch}/lines.csv"
    _write(path, "order_id,product_id,add_to_cart_order,reordered\n1,10,1,0\n2,x,2,1\n3,30,,1\n")
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
                           T.StructField("add_to_cart_order", T.IntegerType()),
                           T.StructField("reordered", T.IntegerType())])
    good, bad = S.read_with_quarantine(spark, path, schema)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10, 1, 0), (3, 30, None, 1)]
    b = bad.collect()
    assert len(b) == 1 and b[0]["order_id"] == "2" and b[0]["reason"] == "bad value: product_id"
    filled = S.with_defaults(good, {"add_to_cart_order": 1, "reordered": 0, "quantity": 1})
    assert sorted(tuple(r) for r in filled.collect()) == [(1, 10, 1, 0, 1), (3, 30, 1, 1, 1)]


def test_enrichment_file_union_keeps_file_and_checks_columns(spark, scratch):
    header = "product_id,product_name,description,price,image_url\n"
    _write(f"{scratch}/enriched_products_dept1.csv", header + "1,A,desc a,2.50,u1\n")
    _write(f"{scratch}/enriched_products_dept2.csv", header + "2,B,desc b,3.00,u2\n3,C,,0,\n")
    df = S.read_enriched_files(spark, f"{scratch}/enriched_products_dept*.csv")
    got = sorted((r["source_file"], r["product_id"]) for r in df.collect())
    assert got == [("enriched_products_dept1.csv", 1), ("enriched_products_dept2.csv", 2),
                   ("enriched_products_dept2.csv", 3)]
    _write(f"{scratch}/bad_dept9.csv", "product_id,product_name,price\n1,A,2\n")
    with pytest.raises(ValueError):
        S.read_enriched_files(spark, f"{scratch}/bad_dept*.csv")


def test_sorted_and_grouped_outputs(spark, scratch):
    df = spark.createDataFrame([(d, p) for d in (1, 2, 3) for p in range(50, 0, -1)],
                               "department_id long, product_id long")
    sinks.write_sorted_csv(df, f"{scratch}/all", ["product_id"], partitions=4)
    rows = [int(line.split(",")[1]) for f in sorted(glob.glob(f"{scratch}/all/part-*.csv"))
            for line in open(f).read().splitlines()[1:]]
    assert rows == sorted(rows) and len(rows) == 150
    sinks.write_by_group_csv(df, f"{scratch}/by", "department_id", ["product_id"], partitions=4)
    for d in (1, 2, 3):
        parts = sorted(glob.glob(f"{scratch}/by/department_id={d}/part-*.csv"))
        vals = [int(line) for f in parts for line in open(f).read().splitlines()[1:]]
        assert vals == list(range(1, 51))


def test_append_missing_is_idempotent(spark, scratch):
    path = f"{scratch}/stored"
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(path)
    new = spark.createDataFrame([(1, "x"), (2, "b")], "k long, v string")
    sinks.append_missing(spark.read.parquet(path), new, ["k"], path)
    sinks.append_missing(spark.read.parquet(path), new, ["k"], path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]


def test_report_is_one_dated_file(spark, scratch):
    def report(as_of, precision):
        m = spark.createDataFrame([("m", 10, precision), ("a", 5, None)], "method string, k int, precision double")
        return sinks.write_report({"metrics": m, "overall": m.select("method"), "none": m.limit(0)}, f"{scratch}/report", as_of)

    report("2025-12-30", 0.1)
    report("2025-12-31", 0.5)
    path = report("2025-12-31", 0.7)  # replaces the one before
    assert sorted(f for f in os.listdir(f"{scratch}/report") if not f.startswith(".")) == [
        "report-2025-12-30.json", "report-2025-12-31.json"]
    with open(path.removeprefix("file:")) as f:
        assert json.load(f) == {
            "as_of": "2025-12-31", "overall": [{"method": "a"}, {"method": "m"}], "none": [],
            "metrics": [{"method": "a", "k": 5, "precision": None}, {"method": "m", "k": 10, "precision": 0.7}]}
