"""Writers. Every writer materialises once and hands back a DataFrame read from
what it wrote, so downstream steps read the table instead of recomputing it
(the write also cuts the lineage)."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write Parquet and return the written table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sorted_csv(df: DataFrame, path: str, order: list[str],
                     partitions: int | None = None) -> None:
    """CSV with header whose part files, read in name order, are sorted by ``order``.

    Range partitioning keeps the sort distributed: each task sorts one key range.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("header", True).csv(path))


def write_by_group_csv(df: DataFrame, path: str, group: str, order: list[str],
                       partitions: int | None = None) -> None:
    """One output folder per value of ``group``, each sorted by ``order``.

    Rows are range partitioned on (group, order), so a large group is spread
    over several sorted part files instead of landing in one task.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
     .write.mode("overwrite").partitionBy(group).option("header", True).csv(path))


def append_missing(stored: DataFrame, new: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Append to the table at ``path`` only rows of ``new`` whose keys are not stored yet.

    Returns the appended rows.
    """
    fresh = new.join(stored.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def stored_table(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, or an empty one with the columns of ``like`` if nothing is stored yet."""
    try:
        return like.sparkSession.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def write_report(parts: dict[str, DataFrame], folder: str, as_of: str) -> str:
    """Write one dated JSON file, ``report-<as_of>.json``, and return its path.

    It holds the date and, under its name, the rows of every part. Parts are aggregates
    with a few rows per method and metric. Spark writes the file into a folder of its own,
    and a rename puts it in its place, so a reader finds the whole report or none; a report
    of the same date is replaced.
    """
    spark = next(iter(parts.values())).sparkSession
    report = spark.range(1).select(F.lit(as_of).alias("as_of"))
    for name, df in parts.items():
        order = [F.col(c) for c in df.columns]
        report = report.crossJoin(df.agg(F.sort_array(F.collect_list(F.struct(*order))).alias(name)))
    made = f"{folder}/_report-{uuid.uuid4().hex}"
    report.coalesce(1).write.option("ignoreNullFields", "false").json(made)

    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    fs = hadoop.Path(folder).getFileSystem(conf)
    [written] = [f.getPath() for f in fs.listStatus(hadoop.Path(made)) if f.getPath().getName().startswith("part-")]
    path = fs.makeQualified(hadoop.Path(f"{folder}/report-{as_of}.json"))
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(written.toUri(), conf).rename(written, path, options)
    fs.delete(hadoop.Path(made), True)
    return path.toString()
