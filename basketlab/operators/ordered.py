"""Ordered scans within a key that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a key with a large share of the rows (one cart, one department) makes
that task a straggler. ``scan_within`` range partitions the rows on (key, order)
instead, so a key spreads over as many consecutive partitions as it needs. Each
partition computes its own row numbers, previous values and running sums, and a
small summary of every partition and key carries them over the borders.

The partitioned rows are written once with their partition number. Both the
local scan and the summary read that table, so they always agree on the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import run_dir
from basketlab.sources.sinks import write_table


def _sort(order):
    return [F.asc_nulls_last(c) if nulls_last else F.asc(c) for c, nulls_last in order]


def _sort_key(order):
    fields = []
    for c, nulls_last in order:
        fields += [F.col(c).isNull(), F.col(c)] if nulls_last else [F.col(c)]
    return F.struct(*fields)


def scan_within(df: DataFrame, key: str, order: list[tuple[str, bool]], seq: str | None = None,
                lag: dict[str, str] | None = None, sum_before: dict[str, str] | None = None,
                carry: dict[str, str] | None = None,
                carry_before: dict[str, str] | None = None) -> DataFrame:
    """Add ordered-scan columns within ``key`` under ``order`` (a total order).

    ``order``: ascending (column, nulls_last) pairs.

    ``seq``: name of the 1-based position column. ``lag``: {new column: source
    column} with the previous row's value (null on the first row).
    ``sum_before``: {new column: source column} with the sum over the earlier
    rows (null on the first row, like a window frame ending one row before).
    ``carry`` / ``carry_before``: {new column: source column} with the last
    non-null value of the source at or before / strictly before the row.
    """
    lag, sum_before = lag or {}, sum_before or {}
    carry, carry_before = carry or {}, carry_before or {}
    carried = {**carry, **carry_before}
    cols = df.columns
    spread = write_table(
        df.repartitionByRange(F.col(key), *_sort(order)).withColumn("_pid", F.spark_partition_id()),
        run_dir(df.sparkSession, "ordered"))

    lw = Window.partitionBy("_pid", key).orderBy(*_sort(order))
    before = lw.rowsBetween(Window.unboundedPreceding, -1)
    local = spread.select(
        "*", F.row_number().over(lw).alias("_lseq"),
        *[F.lag(src).over(lw).alias(f"_lag_{name}") for name, src in lag.items()],
        *[F.sum(src).over(before).alias(f"_sb_{name}") for name, src in sum_before.items()],
        *[F.last(src, ignorenulls=True).over(lw.rowsBetween(Window.unboundedPreceding, 0))
          .alias(f"_c_{name}") for name, src in carry.items()],
        *[F.last(src, ignorenulls=True).over(before).alias(f"_c_{name}")
          for name, src in carry_before.items()])
    last_key = _sort_key(order)
    summary = spread.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(src).alias(f"_s_{name}") for name, src in sum_before.items()],
        *[F.max_by(src, last_key).alias(f"_last_{name}") for name, src in lag.items()],
        *[F.max_by(src, F.when(F.col(src).isNotNull(), last_key)).alias(f"_lnn_{name}")
          for name, src in carried.items()])
    sw = Window.partitionBy(key).orderBy("_pid")
    earlier = sw.rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that reach over a border have anything to carry.
    offsets = summary.select(
        "_pid", F.col(key).alias("_key"), F.sum("_n").over(earlier).alias("_off"),
        *[F.sum(f"_s_{name}").over(earlier).alias(f"_os_{name}") for name in sum_before],
        *[F.lag(f"_last_{name}").over(sw).alias(f"_pl_{name}") for name in lag],
        *[F.last(f"_lnn_{name}", ignorenulls=True).over(earlier).alias(f"_pc_{name}")
          for name in carried]).filter("_off is not null").withColumnRenamed("_pid", "_opid")
    joined = local.join(
        offsets, (F.col("_pid") == F.col("_opid")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(
        *cols,
        *([(F.col("_lseq") + F.coalesce("_off", F.lit(0))).cast("int").alias(seq)] if seq else []),
        *[F.when(F.col("_lseq") == 1, F.col(f"_pl_{name}")).otherwise(F.col(f"_lag_{name}")).alias(name)
          for name in lag],
        *[_add_nullable(F.col(f"_os_{name}"), F.col(f"_sb_{name}")).alias(name)
          for name in sum_before],
        *[F.coalesce(F.col(f"_c_{name}"), F.col(f"_pc_{name}")).alias(name) for name in carried])


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where a null side counts as absent (null only when both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
