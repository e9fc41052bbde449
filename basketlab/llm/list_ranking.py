"""Running sums along a linked list held in a DataFrame."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import run_dir
from basketlab.sources.sinks import write_table


def _walk(batches):
    """Running sums of a short list, from its head on."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    rows = {str(r["previous"]): r for r in table.to_pylist()}
    at, total, out = str(None), None, []
    while at in rows:
        row = rows[at]
        total = [x + y for x, y in zip(total or [0] * len(row["sums"]), row["sums"])]
        out.append(row | {"sums": total})
        at = str(row["item"])
    yield from pa.Table.from_pylist(out, table.schema).to_batches()


def running_sums(items: DataFrame, short: int = 20_000) -> DataFrame:
    """item and sums: for each item, the sums over the list up to and with it.

    ``items`` has the columns item (of any type), previous (the item before it, null
    for the one head) and sums (an array of numbers, equally long everywhere). In each
    round about a quarter of the items leave the list, chosen so that no two
    neighbours do, and the item after each takes over its numbers. Once at most
    ``short`` items are left, one task sums them up; then the others come back in
    reverse order. All rounds together handle a few times as many rows as the list has.
    Each is a written table, so lost executors cost one round at most.
    """
    spark = items.sparkSession

    def added(a, b):
        return F.zip_with(a, b, lambda x, y: x + y)

    def coin(column, k):
        return F.xxhash64(column, F.lit(k)) % 2 == 0

    left, gone = write_table(items.select("item", "previous", "sums"), run_dir(spark, "list")), []
    while left.count() > short:
        leaves = F.coalesce(coin("item", len(gone)) & ~coin("previous", len(gone)) & F.col("previous").isNotNull(), F.lit(False))
        marked = left.withColumn("leaves", leaves)
        gone.append(marked.where("leaves").drop("leaves"))
        skipped = gone[-1].select(F.col("item").alias("previous"), F.col("previous").alias("before"), F.col("sums").alias("more"))
        stay = marked.where("not leaves").drop("leaves").join(skipped, "previous", "left").select(
            "item", F.when(F.col("more").isNull(), F.col("previous")).otherwise(F.col("before")).alias("previous"),
            F.when(F.col("more").isNull(), F.col("sums")).otherwise(added("sums", "more")).alias("sums"))
        left = write_table(stay, run_dir(spark, "list"))
    done = [write_table(left.repartition(1).mapInArrow(_walk, left.schema).select("item", "sums"), run_dir(spark, "list_sums"))]
    for leavers in reversed(gone):
        known = reduce(DataFrame.unionAll, done).select(F.col("item").alias("previous"), F.col("sums").alias("before"))
        back = leavers.join(known, "previous").select("item", added("sums", "before").alias("sums"))
        done.append(write_table(back, run_dir(spark, "list_sums")))
    return reduce(DataFrame.unionAll, done)
