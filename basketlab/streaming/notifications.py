"""Unread status notifications of every shopper, kept up to date from the status stream.

Orders, shoppers and status events are all read as streams, so a micro-batch reads
only what is new. Events and orders are joined as streams, whichever comes first; a
shopper's state knows when they last looked and the latest change of each of their
orders. A batch hands on the whole new list of every shopper it touches, which
replaces the old one in the notification table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from basketlab.streaming.status_stream import read_stream, valid_events
from basketlab.streaming.upserts import keep_state_on_disk, replace_groups, update_partitions

# The state functions run in Python workers; ship this module with them by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EVENT = "order_id long, event_id long, status string, changed_us long"


class Unread(StatefulProcessor):
    """A shopper's orders with their latest changes, and what of it is new to them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "unread", "seen_us long, orders array<long>, events array<long>, statuses array<string>, changes array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        seen, *columns = self.state.get() or (None, [], [], [], [])
        latest: dict[int, dict[int, tuple]] = {}  # by order, then event
        for order, event, status, changed in zip(*columns):
            latest.setdefault(order, {})[event] = (status, changed)
        for r in rows:
            if r.event_id is None:
                seen = r.seen_us if seen is None else max(seen, r.seen_us)
                continue
            have = latest.setdefault(r.order_id, {})
            newest = max((changed for _, changed in have.values()), default=r.changed_us)
            if r.changed_us > newest:
                have.clear()
            if r.changed_us >= newest:
                have[r.event_id] = (r.status, r.changed_us)
        flat = [(o, e, s, c) for o, events in latest.items() for e, (s, c) in events.items()]
        self.state.update((seen, *([x[i] for x in flat] for i in range(4))))
        new = [x for x in flat if seen is None or x[3] > seen]
        for order, event, status, changed in new or [(None,) * 4]:
            yield Row(user_id=key[0], order_id=order, event_id=event, status=status, changed_us=changed)

    def close(self) -> None:
        pass


def unread_lists(events: DataFrame, shop_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The unread notifications of each shopper whom a micro-batch touches; a row without an order if none."""
    keep_state_on_disk(events.sparkSession)
    output = f"user_id long, {_EVENT}"
    changes = valid_events(events).select("order_id", "event_id", "status", "changed_us")
    owners = shop_orders.where("user_id is not null").select("order_id", "user_id")
    owned = changes.join(owners, "order_id")  # a shopper's state counts repeated events once
    marks = shoppers.where("last_notifications_viewed_at is not null").select(
        "user_id", F.unix_micros("last_notifications_viewed_at").alias("seen_us"))
    return owned.unionByName(marks, allowMissingColumns=True).groupBy("user_id").transformWithState(
        Unread(), output, "Append", "None").withColumn("changed_at", F.timestamp_micros("changed_us")).drop("changed_us")


def run_notifications(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, partitions: int = 64) -> DataFrame:
    """Take in the files of ``folder`` that are new since the checkpoint; return all unread notifications.

    ``partitions`` is part of the table's layout: it must stay the same for its life.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(partitions)).cast("int")).persist()
        update_partitions(out_dir, "part", batch_id, batch, replace_groups("user_id"))
        batch.unpersist()

    events, orders, shoppers = (read_stream(spark, folder, t, files_per_batch) for t in ("status_log", "shop_orders", "shoppers"))
    q = (unread_lists(events, orders, shoppers).writeStream.foreachBatch(update)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    columns = "user_id long, order_id long, event_id long, status string, changed_at timestamp, part int"
    return spark.read.schema(columns).parquet(out_dir).drop("part").where("order_id is not null")
