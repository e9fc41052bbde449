"""Order status changes from the status event stream.

Each order has its own state: the last accepted status and the largest accepted
event time. A micro-batch reads and writes the state of the orders it touches and
of no others. A re-sent event counts once, however late it comes again. An event
whose time is earlier than the order's largest earlier time is *late*: it is
emitted with ``late = true`` and changes nothing. Other events are emitted only
when the status really changes. Nothing is dropped for being late and no order is
forgotten, so the result does not depend on how the events are dealt into batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from basketlab.functions import columns as C
from basketlab.sources.tables import SCHEMAS
from basketlab.streaming.upserts import keep_state_on_disk

# The state functions run in Python workers; ship this module with them by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = ("event_id long, order_id long, old_status string, new_status string, "
                 "changed_at timestamp, late boolean")
_STATE_OUTPUT = ("event_id long, order_id long, old_status string, new_status string, "
                 "changed_us long, late boolean")


def read_stream(spark: SparkSession, folder: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream ``folder/name*.parquet`` in arrival order: a single Parquet file, a
    folder of part files, or several arrival-ordered files with that prefix."""
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a normalised known status, event time in microseconds."""
    return events.select("event_id", "order_id", C.norm_status("status").alias("status"),
                         "changed_at", "arrived_at",
                         F.unix_micros("changed_at").alias("changed_us")) \
        .filter(F.col("status").isNotNull())


class OrderStatus(StatefulProcessor):
    """Applies an order's new events, in arrival order, to its last status and time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "status string, changed_us long")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        status, latest = self.last.get() or (None, None)
        for event in sorted(rows, key=lambda r: (r.arrived_us, r.event_id)):
            late = latest is not None and event.changed_us < latest
            if late or event.status != status:
                yield Row(event_id=event.event_id, order_id=key[0], old_status=None if late else status,
                          new_status=event.status, changed_us=event.changed_us, late=late)
            if not late:
                status, latest = event.status, event.changed_us
        self.last.update((status, latest))

    def close(self) -> None:
        pass


def status_changes(events: DataFrame) -> DataFrame:
    """Streaming status changes per order (see module doc).

    Only integer and string columns cross into Python.
    """
    keep_state_on_disk(events.sparkSession)
    ev = valid_events(events.dropDuplicates(["event_id"])).select(
        "event_id", "order_id", "status", "changed_us", F.unix_micros("arrived_at").alias("arrived_us"))
    changes = ev.groupBy("order_id").transformWithState(OrderStatus(), _STATE_OUTPUT, "Append", "None")
    return changes.select("event_id", "order_id", "old_status", "new_status",
                          F.timestamp_micros("changed_us").alias("changed_at"), "late")


def run_status_changes(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, name: str = "status_log") -> DataFrame:
    """Run the stream over the files available now, append to ``out_dir`` and
    return the output table. Rerunning with the same checkpoint processes only
    new files."""
    q = (status_changes(read_stream(spark, folder, name, files_per_batch))
         .writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_dir)


def status_changes_batch(status_log: DataFrame) -> DataFrame:
    """The same result as the stream over a complete log, in one batch job."""
    ev = valid_events(status_log.dropDuplicates(["event_id"]))
    arrival = Window.partitionBy("order_id").orderBy("arrived_at", "event_id")
    earlier_max = F.max("changed_us").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    marked = ev.withColumn("late", F.coalesce(F.col("changed_us") < earlier_max, F.lit(False)))
    on_time = marked.filter(~F.col("late"))
    prev = F.lag("status").over(arrival)
    changes = on_time.withColumn("old_status", prev).filter(
        ~F.col("old_status").eqNullSafe(F.col("status")))
    late = marked.filter("late").withColumn("old_status", F.lit(None).cast("string"))
    cols = ["event_id", "order_id", "old_status", F.col("status").alias("new_status"),
            "changed_at", "late"]
    return changes.select(*cols).unionByName(late.select(*cols))
