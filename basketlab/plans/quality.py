"""Data-quality jobs: value rules, keys, uniqueness, not-null, lengths,
references, row counts and the reload gate.

Every check is a violations table computed with aggregates and anti joins
over the raw tables; the report is their union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _rows(df: DataFrame, cols: list[str], values: list[tuple]) -> DataFrame:
    """Turn one wide aggregate row into several rows of (cols..., value)."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(cols, meta)],
                              F.col(src).alias("_v")) for *meta, src in values])
    return df.select(F.inline(rows))


# --------------------------------------------------------------- value rules

def value_rules():
    """Store check rules: (table, rule, condition a valid row meets)."""
    return (
        ("order_lines", "quantity_positive", F.col("quantity") > 0),
        ("order_lines", "position_nonnegative", F.col("add_to_cart_order") >= 0),
        ("order_lines", "reordered_bool", F.col("reordered").isin(0, 1)),
        ("order_lines", "price_nonnegative", F.col("price") >= 0),
        ("shoppers", "interval_range", F.col("days_between_order_notifications").between(1, 365)),
    )


def check_rows_of(t: Tables) -> DataFrame:
    per_table = {}
    for table, rule, ok in value_rules():
        per_table.setdefault(table, []).append((rule, ok))
    parts = []
    for table, rules in per_table.items():
        df = getattr(t, table)
        wide = df.agg(*[F.count_if(~ok).alias(rule) for rule, ok in rules])
        parts.append(_rows(wide, ["table_name", "rule"], [(table, r, r) for r, _ in rules])
                     .withColumnRenamed("_v", "violations"))
    return _union(parts)


def check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each value rule (a null never breaks a rule)."""
    return check_rows_of(Tables(spark, base_dir))


CHECK_ROWS_SQL = """
SELECT 'order_lines' AS table_name, 'quantity_positive' AS rule, count(*) FILTER (WHERE NOT quantity > 0) AS violations FROM order_lines
UNION ALL SELECT 'order_lines', 'position_nonnegative', count(*) FILTER (WHERE NOT add_to_cart_order >= 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'reordered_bool', count(*) FILTER (WHERE NOT reordered IN (0, 1)) FROM order_lines
UNION ALL SELECT 'order_lines', 'price_nonnegative', count(*) FILTER (WHERE NOT price >= 0) FROM order_lines
UNION ALL SELECT 'shoppers', 'interval_range', count(*) FILTER (WHERE NOT days_between_order_notifications BETWEEN 1 AND 365) FROM shoppers
"""

PRIMARY_KEYS = (
    ("departments", ("department_id",)), ("aisles", ("aisle_id",)), ("products", ("product_id",)),
    ("shoppers", ("user_id",)), ("shop_orders", ("order_id",)),
    ("order_lines", ("order_id", "product_id")), ("status_log", ("event_id",)),
    ("cart_events", ("event_id",)))


def check_primary_keys_of(t: Tables) -> DataFrame:
    parts = []
    for table, keys in PRIMARY_KEYS:
        g = getattr(t, table).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(F.count_if(F.col("_n") > 1).alias("violations"),
                           F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                             "violations", "extra_rows"))
    return _union(parts)


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate primary-key groups and the rows beyond the first, per table."""
    return check_primary_keys_of(Tables(spark, base_dir))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, count(*) FILTER (WHERE n > 1) AS violations, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(k)})"
    for t, k in PRIMARY_KEYS)

UNIQUE_RULES = (("shoppers", "email_unique", "email_address", "user_id"),
                ("departments", "name_unique", "department", "department_id"),
                ("aisles", "name_unique", "aisle", "aisle_id"))


def check_unique_of(t: Tables) -> DataFrame:
    parts = []
    for table, rule, col, key in UNIQUE_RULES:
        rows = getattr(t, table).distinct().filter(F.col(col).isNotNull())
        exact = rows.groupBy(col).agg(F.countDistinct(key).alias("_k"))
        near = rows.groupBy(C.norm_text(col).alias("_n")).agg(F.countDistinct(key).alias("_k"))
        v = exact.agg(F.count_if(F.col("_k") > 1).alias("violations"))
        n = near.agg(F.count_if(F.col("_k") > 1).alias("near"))
        parts.append(v.crossJoin(n).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                           "violations", "near"))
    return _union(parts)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of unique columns held by more than one id, exactly and after trim/lower."""
    return check_unique_of(Tables(spark, base_dir))


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, "
    f"(SELECT count(*) FROM (SELECT {c} FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(DISTINCT {k}) > 1)) AS violations, "
    f"(SELECT count(*) FROM (SELECT lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT {k}) > 1)) AS near"
    for t, r, c, k in UNIQUE_RULES)

NOT_NULL = (("products", ("product_name", "aisle_id", "department_id")),
            ("shoppers", ("first_name", "last_name", "email_address")),
            ("shop_orders", ("user_id", "order_number", "order_dow", "order_hour_of_day",
                             "created_at", "status")),
            ("order_lines", ("add_to_cart_order", "reordered", "quantity", "price")),
            ("status_log", ("status", "changed_at")))


def check_not_null_of(t: Tables) -> DataFrame:
    parts = []
    for table, cols in NOT_NULL:
        def missing(c):
            if table == "shop_orders" and c == "created_at":
                return F.col(c).isNull() | (F.col(c) == "")
            return F.col(c).isNull()
        wide = getattr(t, table).agg(*[F.count_if(missing(c)).alias(c) for c in cols])
        parts.append(_rows(wide, ["table_name", "column_name"], [(table, c, c) for c in cols])
                     .withColumnRenamed("_v", "nulls"))
    return _union(parts)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in required columns (empty creation text counts as null)."""
    return check_not_null_of(Tables(spark, base_dir))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR created_at = ''" if c == "created_at" else "") + f") AS nulls FROM {t}"
    for t, cols in NOT_NULL for c in cols)

LENGTHS = (("products", "product_name", 255), ("aisles", "aisle", 100),
           ("departments", "department", 100), ("shoppers", "phone_number", 50),
           ("shoppers", "street_address", 255), ("shoppers", "city", 100),
           ("shoppers", "postal_code", 20), ("shoppers", "country", 100),
           ("shop_orders", "tracking_number", 100), ("shop_orders", "shipping_carrier", 50),
           ("shop_orders", "tracking_url", 255))


def check_lengths_of(t: Tables) -> DataFrame:
    by_table: dict[str, list] = {}
    for table, col, n in LENGTHS:
        by_table.setdefault(table, []).append((col, n))
    parts = []
    for table, cols in by_table.items():
        aggs = []
        for c, n in cols:
            aggs += [F.count_if(F.char_length(c) > n).alias(f"{c}__n"),
                     F.max(F.char_length(c)).cast("int").alias(f"{c}__m")]
        wide = getattr(t, table).agg(*aggs)
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"{c}__n").alias("too_long"), F.col(f"{c}__m").alias("max_length"))
                         for c, _ in cols])
        parts.append(wide.select(F.inline(rows)))
    return _union(parts)


def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values longer (in characters) than the declared column lengths."""
    return check_lengths_of(Tables(spark, base_dir))


CHECK_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS too_long, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}" for t, c, n in LENGTHS)

REFERENCES = (
    ("products.aisle_id -> aisles.aisle_id", "products", "aisle_id", "aisles", "aisle_id"),
    ("products.department_id -> departments.department_id", "products", "department_id",
     "departments", "department_id"),
    ("enriched_products.product_id -> products.product_id", "enriched_products", "product_id",
     "products", "product_id"),
    ("order_lines.product_id -> products.product_id", "order_lines", "product_id", "products",
     "product_id"),
    ("cart_events.product_id -> products.product_id", "cart_events", "product_id", "products",
     "product_id"),
    ("shop_orders.user_id -> shoppers.user_id", "shop_orders", "user_id", "shoppers", "user_id"),
    ("cart_events.user_id -> shoppers.user_id", "cart_events", "user_id", "shoppers", "user_id"),
    ("order_lines.order_id -> shop_orders.order_id", "order_lines", "order_id", "shop_orders",
     "order_id"),
    ("status_log.order_id -> shop_orders.order_id", "status_log", "order_id", "shop_orders",
     "order_id"),
)


def orphan_rows(t: Tables) -> DataFrame:
    """(reference, child table, value) for every child row whose parent is missing."""
    parts = []
    for ref, child, ccol, parent, pcol in REFERENCES:
        keys = getattr(t, parent).select(F.col(pcol).alias("value")).distinct()
        rows = getattr(t, child).select(F.col(ccol).alias("value")).filter(F.col("value").isNotNull())
        parts.append(rows.join(keys, "value", "left_anti")
                     .select(F.lit(ref).alias("reference"), F.lit(child).alias("table_name"), "value"))
    return _union(parts)


def reference_violations_of(t: Tables, sample: int = 10, orphans: DataFrame | None = None) -> DataFrame:
    orphans = orphans if orphans is not None else orphan_rows(t)
    counts = orphans.groupBy("reference").agg(F.count(F.lit(1)).alias("violations"))
    w = Window.partitionBy("reference").orderBy("value")
    smallest = (orphans.select("reference", "value").distinct()
                .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample)
                .groupBy("reference").agg(F.sort_array(F.collect_list("value")).alias("sample")))
    refs = t.spark.createDataFrame([(r[0],) for r in REFERENCES], "reference string")
    return refs.join(counts, "reference", "left").join(smallest, "reference", "left").select(
        "reference", F.coalesce("violations", F.lit(0)).alias("violations"),
        F.coalesce("sample", F.array().cast("array<bigint>")).alias("sample"))


def reference_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose parent is missing, per reference, with the 10 smallest missing values."""
    return reference_violations_of(Tables(spark, base_dir))


REFERENCE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS reference, (SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS violations, "
    f"coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT {cc} AS v FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) ORDER BY v LIMIT 10)), []) AS sample"
    for r, c, cc, p, pc in REFERENCES)


def row_checks(t: Tables) -> DataFrame:
    """Value rules, not-null and length checks as (check, table_name, rule, violations),
    with one aggregate pass per table for all three."""
    per_table: dict[str, list] = {}
    for table, rule, ok in value_rules():
        per_table.setdefault(table, []).append(("check_rows", rule, ~ok))
    for table, cols in NOT_NULL:
        for c in cols:
            miss = F.col(c).isNull()
            if table == "shop_orders" and c == "created_at":
                miss = miss | (F.col(c) == "")
            per_table.setdefault(table, []).append(("check_not_null", c, miss))
    for table, c, n in LENGTHS:
        per_table.setdefault(table, []).append(("check_lengths", c, F.char_length(c) > n))
    parts = []
    for table, checks in per_table.items():
        wide = getattr(t, table).agg(*[F.count_if(cond).alias(f"_{i}")
                                       for i, (_, _, cond) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(chk).alias("check"), F.lit(table).alias("table_name"),
                                  F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations"))
                         for i, (chk, rule, _) in enumerate(checks)])
        parts.append(wide.select(F.inline(rows)))
    return _union(parts)


def quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All check results as (check, table_name, rule, violations).

    Writes the violating rows of every value rule and every reference to a
    quality table, and the report itself; the orphan rows of the references
    are computed once and read back for both.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "quality_report")
    orphans = sinks.write_table(orphan_rows(t), f"{out}/orphans")
    report = _union([
        row_checks(t),
        check_primary_keys_of(t).select(F.lit("check_primary_keys").alias("check"), "table_name",
                                        "rule", "violations"),
        check_unique_of(t).select(F.lit("check_unique").alias("check"), "table_name", "rule",
                                  "violations"),
        reference_violations_of(t, orphans=orphans).join(
            spark.createDataFrame([(r[0], r[1]) for r in REFERENCES], "reference string, table_name string"),
            "reference").select(F.lit("reference_violations").alias("check"), "table_name",
                                F.col("reference").alias("rule"), "violations"),
    ])
    bad_values = _union([getattr(t, table).filter(~F.coalesce(ok, F.lit(True)))
                         .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.to_json(F.struct("*")).alias("row"))
                         for table, rule, ok in value_rules()])
    orphan_rows_out = orphans.select("table_name", F.col("reference").alias("rule"),
                                     F.to_json(F.struct("value")).alias("row"))
    bad_values.unionByName(orphan_rows_out).write.mode("overwrite").parquet(f"{out}/violations")
    return sinks.write_table(report, f"{out}/report")


# ------------------------------------------------------------------ counts

COUNTED_TABLES = ("departments", "aisles", "products", "enriched_products", "shoppers",
                  "shop_orders", "order_lines", "status_log", "cart_events")


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and distinct row counts of every loaded table."""
    t = Tables(spark, base_dir)
    parts = []
    for name in COUNTED_TABLES:
        df = getattr(t, name)
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
                             "distinct_rows"))
    return _union(parts)


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS raw_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows" for n in COUNTED_TABLES)


def reload_gate(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Reload needed when fewer than 90 % of a source table's rows were stored."""
    t = Tables(spark, base_dir)
    users = t.shoppers.select("user_id").distinct()
    orders = t.shop_orders.select("order_id", "user_id")
    products = t.products.select("product_id").distinct()
    order_ids = orders.select("order_id").distinct()
    stored = {
        "shop_orders": orders.join(users, "user_id", "left_semi").select("order_id").distinct(),
        "order_lines": t.order_lines.select("order_id", "product_id")
        .join(order_ids, "order_id", "left_semi").join(products, "product_id", "left_semi").distinct(),
        "status_log": t.status_log.select("event_id", "order_id")
        .join(order_ids, "order_id", "left_semi").select("event_id").distinct(),
    }
    return _union([reload_decision(name, [getattr(t, name)], kept, threshold)
                   for name, kept in stored.items()])


def reload_decision(table_name: str, sources: list[DataFrame], stored: DataFrame,
                    threshold: float = 0.9) -> DataFrame:
    """One row: whether a table must be reloaded from its source files.

    source_rows = rows over all ``sources`` (one per file); stored_rows = rows
    of ``stored``. Reload when stored_rows < threshold * source_rows
    (strict); no source rows means no reload.
    """
    src = _union([s.select(F.lit(1).alias("_x")) for s in sources]).agg(
        F.count(F.lit(1)).alias("source_rows"))
    st = stored.agg(F.count(F.lit(1)).alias("stored_rows"))
    return src.crossJoin(st).select(
        F.lit(table_name).alias("table_name"), "source_rows", "stored_rows",
        ((F.col("source_rows") > 0) & (F.col("stored_rows") < F.lit(threshold) * F.col("source_rows")))
        .alias("reload"))


RELOAD_GATE_SQL = """
WITH s AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS source_rows,
         (SELECT count(DISTINCT order_id) FROM shop_orders WHERE user_id IN (SELECT user_id FROM shoppers)) AS stored_rows
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_lines
          WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)))
  UNION ALL SELECT 'status_log', (SELECT count(*) FROM status_log),
         (SELECT count(DISTINCT event_id) FROM status_log WHERE order_id IN (SELECT order_id FROM shop_orders)))
SELECT *, source_rows > 0 AND stored_rows < 0.9 * source_rows AS reload FROM s
"""
