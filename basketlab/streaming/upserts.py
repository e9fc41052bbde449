"""Tables that a stream keeps up to date in place.

A table is partitioned, and a micro-batch rewrites only the partitions it
touches. Their new contents are written aside first, under the batch's id, and
then swapped in. A batch that is run again after a failure finds what it had
written and only repeats the swap, so every batch counts once, even if it adds
to what is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.sources.sinks import stored_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams that start from now on keep their state in RocksDB.

    State by key needs it, and a batch then reads and writes only the keys it touches.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def update_partitions(path: str, partition: str, batch_id: int, changes: DataFrame,
                      merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Rewrite the partitions of the table at ``path`` that ``changes`` touches.

    ``merge`` makes their new rows from their stored rows and the changes, both with
    all columns of the table. It must leave rows in every touched partition; one
    without rows would stay as it is. Returns the new rows.
    """
    spark, aside = changes.sparkSession, f"{path}_batches/{batch_id}"
    if not _exists(spark, f"{aside}/_SUCCESS"):
        touched = [r[0] for r in changes.select(partition).distinct().collect()]
        stored = stored_table(changes, path).select(*changes.columns).where(F.col(partition).isin(touched))
        merge(stored, changes).write.mode("overwrite").parquet(aside)
    rows = spark.read.schema(changes.schema).parquet(aside)
    (rows.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    return rows


def replace_groups(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which a batch brings all rows of each ``key`` that it touches."""
    return lambda stored, changes: stored.join(changes.select(key).distinct(), key, "left_anti").unionByName(changes)
