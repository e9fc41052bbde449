"""Cart contents kept up to date from the cart command stream.

Each cart has its own state, its current lines. A micro-batch applies the new
commands of the carts it touches in arrival order and hands on their whole new
contents, which replace the old ones in the contents table. That table is
partitioned by a hash of the cart id, and a batch rewrites only the partitions with
carts it touches. An empty cart is one row without a product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from basketlab.functions import columns as C
from basketlab.operators.carts import COMMANDS
from basketlab.streaming.status_stream import read_stream
from basketlab.streaming.upserts import keep_state_on_disk, replace_groups, update_partitions

# The state functions run in Python workers; ship this module with them by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES = "products array<long>, quantities array<int>"


def _commands(events: DataFrame, products: DataFrame) -> DataFrame:
    """Commands as rows ordered by (arrived_at, event_id, sub).

    Re-sent events are dropped by event id, however late they come again. A
    replace becomes a clear (sub 0) followed by one add per line (sub 1..),
    which is the same change; every row learns whether its product is in the
    catalog from a stream-static join, so the state function needs no
    catalog of its own.
    """
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    ev = (events.dropDuplicates(["event_id"])
          .withColumn("cmd", C.norm_text("command")).filter(F.col("cmd").isin(*COMMANDS)))
    base = ["event_id", "cart_id", "user_id", "arrived_at"]
    single = ev.filter(F.col("cmd") != "replace").select(
        *base, "cmd", "product_id", "quantity", F.lit(0).alias("sub"))
    rep = ev.filter(F.col("cmd") == "replace")
    clear = rep.select(*base, F.lit("clear").alias("cmd"), F.lit(None).cast("long").alias("product_id"),
                       F.lit(None).cast("int").alias("quantity"), F.lit(0).alias("sub"))
    lines = rep.select(*base, F.posexplode("lines").alias("pos", "line")).select(
        *base, F.lit("add").alias("cmd"), F.col("line.product_id").alias("product_id"),
        F.col("line.quantity").alias("quantity"), (F.col("pos") + 1).alias("sub"))
    rows = single.unionByName(clear).unionByName(lines)
    return rows.join(known, "product_id", "left").select(
        "event_id", "cart_id", "user_id", "cmd", "product_id", "quantity", "sub",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.unix_micros("arrived_at").alias("arrived_us"))


class Cart(StatefulProcessor):
    """Applies a cart's new commands, in arrival order, to its lines."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.contents = handle.getValueState("contents", f"user_id long, {_LINES}")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        user, products, quantities = self.contents.get() or (None, [], [])
        lines = dict(zip(products, quantities))
        for r in sorted(rows, key=lambda r: (r.arrived_us, r.event_id, r.sub)):
            user = r.user_id if user is None else max(user, r.user_id)
            counts = r.known and r.quantity is not None
            if r.cmd == "add" and counts and r.quantity > 0:
                lines[r.product_id] = lines.get(r.product_id, 0) + r.quantity
            elif r.cmd == "set" and counts and r.quantity > 0:
                lines[r.product_id] = r.quantity
            elif r.cmd == "remove" or r.cmd == "set" and counts:
                lines.pop(r.product_id, None)
            elif r.cmd in ("clear", "checkout"):
                lines.clear()
        self.contents.update((user, list(lines), list(lines.values())))
        yield Row(cart_id=key[0], user_id=user, products=list(lines), quantities=list(lines.values()))

    def close(self) -> None:
        pass


def cart_contents(events: DataFrame, products: DataFrame) -> DataFrame:
    """The whole new contents of every cart that a micro-batch touches, one row for a line."""
    keep_state_on_disk(events.sparkSession)
    carts = _commands(events, products).groupBy("cart_id").transformWithState(
        Cart(), f"cart_id long, user_id long, {_LINES}", "Append", "None")
    return carts.select("cart_id", "user_id", F.inline_outer(F.arrays_zip(
        F.col("products").alias("product_id"), F.col("quantities").alias("quantity"))))


def run_cart_state(spark: SparkSession, folder: str, products: DataFrame, out_dir: str,
                   checkpoint: str, files_per_batch: int | None = None,
                   name: str = "cart_events", partitions: int = 64) -> DataFrame:
    """Run the cart stream over the available files, update the contents table at
    ``out_dir`` in place and return the current contents.

    ``partitions`` is part of the table's layout: it must stay the same for its life.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("part", F.pmod(F.xxhash64("cart_id"), F.lit(partitions)).cast("int")).persist()
        update_partitions(out_dir, "part", batch_id, batch, replace_groups("cart_id"))
        batch.unpersist()

    q = (cart_contents(read_stream(spark, folder, name, files_per_batch), products)
         .writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    table = spark.read.schema("cart_id long, user_id long, product_id long, quantity int, part int").parquet(out_dir)
    return table.drop("part").where("product_id is not null")
