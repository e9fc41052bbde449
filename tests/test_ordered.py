"""Ordered scans equal the plain window, and tasks stay small, whatever the number of partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlab.operators import base
from basketlab.operators.ordered import scan_within


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(spark, n):
    """One key holds a third of the rows; columns beside those of the scan differ in every row."""
    i = F.col("id")
    return spark.range(n).select(
        "id", F.when(i % 3 == 0, 1).when(i % 1009 == 1, None).otherwise(2 + i % 97).alias("k"),
        F.when(i % 17 != 0, i * 7919 % 5003).alias("ts"), F.when(i % 11 != 0, i % 13).alias("v"),
        F.sha2(i.cast("string"), 256).alias("extra"))


@pytest.mark.parametrize("shuffle_partitions", [8, 200])
def test_scan_equals_window_on_many_rows_with_a_hot_key(spark, partitions, shuffle_partitions):
    partitions(shuffle_partitions)
    df = _rows(spark, 500_000)
    got = scan_within(df, "k", [("ts", True), ("id", False)], seq="seq", lag={"prev": "v"},
                      sum_before={"total": "v"}, carry={"last": "v"}, carry_before={"last_before": "v"})
    w = Window.partitionBy("k").orderBy(F.asc_nulls_last("ts"), "id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*", F.row_number().over(w).alias("seq"), F.lag("v").over(w).alias("prev"),
        F.sum("v").over(before).alias("total"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
        F.last("v", True).over(before).alias("last_before"))

    def digest(t):
        return t.agg(F.count("*"), F.sum(F.xxhash64(*[F.col(c).cast("string") for c in want.columns])
                                         .cast("decimal(20,0)"))).first()

    assert digest(got) == digest(want)


def test_scan_of_no_rows(spark):
    assert scan_within(_rows(spark, 0), "k", [("id", False)], seq="seq").count() == 0


def test_tasks_hold_equally_many_order_lines_at_any_scale(spark, monkeypatch):
    monkeypatch.setattr(base, "LINES_PER_TASK", 500, raising=False)
    lines = spark.range(20_000).select((F.col("id") % 5000).alias("order_id"), F.col("id").alias("product_id"))
    orders = spark.range(5000).select(F.col("id").alias("order_id"), F.lit("prior").alias("eval_set"), F.lit(1).alias("user_id"))
    got = base.lines_with_orders(lines.unionAll(lines.limit(100)), orders, ("prior",), ("user_id",))
    held = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 20_000 and max(held) < 1000
