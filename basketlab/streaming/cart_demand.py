"""What shoppers add to their carts, per hour and department, while it happens.

Two tables are kept up to date in place, both partitioned by day: what each cart
added in an hour, and the demand that follows from it. Distinct carts need the
first; events may arrive days after their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.streaming.status_stream import read_stream
from basketlab.streaming.upserts import keep_state_on_disk, update_partitions

_HOUR = ["day", "hour_start", "department_id"]


def cart_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every add of a known product once, with its UTC hour, day and department."""
    seconds = F.unix_seconds("at")
    departments = products.groupBy("product_id").agg(F.min("department_id").alias("department_id"))
    return (events.dropDuplicates(["event_id"]).where((C.norm_text("command") == "add") & (F.col("quantity") > 0))
            .join(departments, "product_id").select(
        F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("day"),
        F.timestamp_seconds(F.floor(seconds / 3600) * 3600).alias("hour_start"), "department_id", "cart_id", "quantity"))


def _summed(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.unionByName(changes).groupBy(*_HOUR, "cart_id").agg(
        F.sum("adds").alias("adds"), F.sum("quantity").alias("quantity"))


def run_cart_demand(spark: SparkSession, folder: str, products: DataFrame, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Count the adds in the files that are new since the checkpoint; return the whole demand table."""
    def update(batch: DataFrame, batch_id: int) -> None:
        adds = batch.groupBy(*_HOUR, "cart_id").agg(
            F.count("*").alias("adds"), F.sum("quantity").alias("quantity")).persist()
        by_cart = update_partitions(f"{out_dir}/by_cart", "day", batch_id, adds, _summed)
        demand = by_cart.groupBy(*_HOUR).agg(
            F.sum("adds").alias("adds"), F.sum("quantity").alias("quantity"), F.count("*").alias("carts"))
        update_partitions(f"{out_dir}/demand", "day", batch_id, demand, lambda stored, new: new)
        adds.unpersist()

    keep_state_on_disk(spark)
    q = (cart_adds(read_stream(spark, folder, "cart_events", files_per_batch), products)
         .writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    columns = "hour_start timestamp, department_id long, adds long, quantity long, carts long"
    return spark.read.schema(f"{columns}, day date").parquet(f"{out_dir}/demand").drop("day")
