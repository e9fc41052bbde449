"""Order jobs: loading, history views, sequences, paging, totals and per-user stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables

UTC = dt.timezone.utc

# DuckDB text of the creation-time parse used by the order oracles.
PARSE_TS_SQL = r"""CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  OR regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
  THEN try_cast(created_at AS TIMESTAMPTZ) END"""

ORDERS_CTE = f"""o AS (SELECT *, CAST({PARSE_TS_SQL} AS TIMESTAMPTZ) AS ts
      FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id))"""


# ------------------------------------------------------------------ loading

def load_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load orders: parsed creation time, normalised status, delivery contact.

    Orders of users missing from shoppers are quarantined with a reason, and
    counted by it; the loaded orders are written and returned.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "load_orders")
    users = B.chosen_shoppers(t.shoppers).select(
        "user_id", F.trim(F.concat_ws(" ", "first_name", "last_name")).alias("delivery_name"),
        "city")
    orders = B.parsed_orders(t.shop_orders)
    rejected = sinks.write_table(orders.join(users, "user_id", "left_anti").withColumn(
        "reason", F.lit("unknown user")), f"{out}/quarantine")
    sinks.write_table(rejected.groupBy("reason").count(), f"{out}/quarantine_counts")
    loaded = orders.join(users, "user_id").select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
        F.col("days_since_prior_order").cast("int").alias("days_since_prior_order"),
        F.col("created_ts").alias("created_at"), C.status_or_pending("status").alias("status"),
        "delivery_name", "city")
    return sinks.write_table(loaded, f"{out}/orders")


def line_rules():
    """Rules of the order-line load, in check order: (rule name, condition a kept line meets)."""
    return (
        ("quantity", F.col("quantity") > 0),
        ("position", F.col("add_to_cart_order") >= 0),
        ("reordered", F.col("reordered").isin(0, 1)),
        ("price", F.col("price") >= 0),
    )


def with_line_defaults(order_lines: DataFrame) -> DataFrame:
    """Order lines with position 1, reordered 0, quantity 1 and price 0 where they are missing."""
    return order_lines.select(
        "order_id", "product_id",
        F.coalesce("add_to_cart_order", F.lit(1)).alias("add_to_cart_order"),
        F.coalesce("reordered", F.lit(0)).alias("reordered"),
        F.coalesce("quantity", F.lit(1)).alias("quantity"),
        F.coalesce("price", F.lit(0.0)).alias("price"), "source_file")


def load_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the lines of known orders and products; see ``write_checked_lines``."""
    t = Tables(spark, base_dir)
    return write_checked_lines(t.order_lines, t.shop_orders, t.products, out_dir or run_dir(spark, "load_order_lines"))


def write_checked_lines(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Write order lines: defaults, check rules, one line per (order, product).

    Defaults: position 1, reordered 0, quantity 1, price 0. Rejected lines go
    to a quarantine table with the first failed rule; among kept lines of one
    (order, product) the smallest position, then largest quantity, then largest
    price wins, the others are quarantined as 'duplicate key'. Writes the lines,
    the quarantine and total_items per order.
    """
    # Defaults first, then identical lines count once.
    lines = with_line_defaults(order_lines).distinct()
    orders = B.distinct_orders(shop_orders, ["order_id"]).select("order_id", F.lit(True).alias("_o"))
    products = B.distinct_products(products, ["product_id"]).select("product_id", F.lit(True).alias("_p"))
    checked = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    reason = F.when(F.col("_o").isNull(), F.lit("unknown order")).when(
        F.col("_p").isNull(), F.lit("unknown product"))
    for name, ok in line_rules():
        reason = reason.when(~ok, F.lit(name))
    # Rank the kept lines of one (order, product); the first wins, the others
    # are duplicates. Exact copies are already collapsed by the distinct above,
    # so a group only holds distinct variants of one line. Written once, then
    # every output reads the table.
    w = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("reason").isNotNull(), "add_to_cart_order", F.desc("quantity"), F.desc("price"),
        "reordered", "source_file")
    tagged = sinks.write_table(
        checked.withColumn("reason", reason).drop("_o", "_p")
        .withColumn("_rank", F.row_number().over(w))
        .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_rank") > 1),
                                     F.lit("duplicate key")).otherwise(F.col("reason")))
        .drop("_rank"),
        f"{out}/_tagged")
    tagged.filter(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    written = sinks.write_table(
        tagged.filter(F.col("reason").isNull()).select(
            "order_id", "product_id", "add_to_cart_order", "reordered", "quantity", "price",
            "source_file"), f"{out}/order_lines")
    written.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("total_items")) \
        .write.mode("overwrite").parquet(f"{out}/order_totals")
    return written


LOAD_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, coalesce(add_to_cart_order, 1) AS add_to_cart_order,
                  coalesce(reordered, 0) AS reordered, coalesce(quantity, 1) AS quantity,
                  coalesce(price, 0) AS price, source_file FROM order_lines),
k AS (SELECT * FROM l WHERE order_id IN (SELECT order_id FROM shop_orders)
        AND product_id IN (SELECT product_id FROM products) AND quantity > 0
        AND add_to_cart_order >= 0 AND reordered IN (0, 1) AND price >= 0)
SELECT order_id, product_id, add_to_cart_order, reordered, quantity, price, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY add_to_cart_order, quantity DESC, price DESC) AS rn FROM k)
WHERE rn = 1
"""


# ---------------------------------------------------------------- history

def _named_lines(t: Tables) -> DataFrame:
    names = B.distinct_products(t.products, ["product_id", "product_name"]).select("product_id", "product_name")
    return B.distinct_lines(t.order_lines).join(names, "product_id", "left")


def orders_with_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its lines and product names; orders without lines kept once."""
    t = Tables(spark, base_dir)
    orders = B.distinct_orders(t.shop_orders, ["user_id", "order_number"], B.line_partitions(t.order_lines)).select(
        "order_id", "user_id", "order_number")
    lines = _named_lines(t).select("order_id", "product_id", "product_name",
                                   "add_to_cart_order", "quantity")
    return orders.join(lines, "order_id", "left").select(
        "order_id", "user_id", "order_number", "product_id", "product_name",
        "add_to_cart_order", "quantity")


ORDERS_WITH_LINES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id)
SELECT o.order_id, o.user_id, o.order_number, l.product_id, p.product_name, l.add_to_cart_order, l.quantity
FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN p ON p.product_id = l.product_id
"""

ITEM_FIELDS = ("product_id", "product_name", "add_to_cart_order", "quantity", "price")


def nested_items(lines: DataFrame) -> DataFrame:
    """One row per order_id with ``items``: line structs ordered by position
    (nulls last), product id, quantity."""
    key = F.struct(F.col("add_to_cart_order").isNull().alias("k0"),
                   F.col("add_to_cart_order").alias("k1"), F.col("product_id").alias("k2"),
                   F.col("quantity").alias("k3"), F.col("price").alias("k4"),
                   F.col("product_name").alias("k5"))
    agg = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), *ITEM_FIELDS))).alias("_items"))
    return agg.select("order_id", F.transform(
        "_items", lambda s: F.struct(*[s.getField(f).alias(f) for f in ITEM_FIELDS])).alias("items"))


_EMPTY_ITEMS = ("array<struct<product_id:bigint,product_name:string,add_to_cart_order:int,"
                "quantity:int,price:double>>")


def order_nested_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with its lines as an ordered array of product structs."""
    t = Tables(spark, base_dir)
    orders = B.distinct_orders(t.shop_orders, ["user_id", "order_number"], B.line_partitions(t.order_lines)).select(
        "order_id", "user_id", "order_number")
    items = nested_items(_named_lines(t))
    return orders.join(items, "order_id", "left").select(
        "order_id", "user_id", "order_number",
        F.coalesce("items", F.array().cast(_EMPTY_ITEMS)).alias("items"))


def order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested order lines plus the order's valid status history ordered by time."""
    t = Tables(spark, base_dir)
    orders = B.distinct_orders(t.shop_orders, ["user_id"], B.line_partitions(t.order_lines)).select("order_id", "user_id")
    items = nested_items(_named_lines(t))
    ev = B.valid_status_events(t.status_log)
    hist = ev.groupBy("order_id").agg(F.sort_array(F.collect_list(
        F.struct("changed_at", "event_id", "status"))).alias("_h"))
    hist = hist.select("order_id", F.transform(
        "_h", lambda s: F.struct(s["status"].alias("status"),
                                 s["changed_at"].alias("changed_at"))).alias("status_history"))
    return (orders.join(items, "order_id", "left").join(hist, "order_id", "left")
            .select("order_id", "user_id",
                    F.coalesce("items", F.array().cast(_EMPTY_ITEMS)).alias("items"),
                    F.coalesce("status_history", F.array().cast(
                        "array<struct<status:string,changed_at:timestamp>>"))
                    .alias("status_history")))


def orders_by_status(spark: SparkSession, base_dir: str, status: str = "Shipped") -> DataFrame:
    """Orders whose trimmed, lower-cased status equals the parameter; 'all' keeps all."""
    t = Tables(spark, base_dir)
    o = B.distinct_orders(t.shop_orders, ["user_id", "status"]).withColumn("status", C.norm_text("status"))
    wanted = status.strip().lower()
    return o if wanted == "all" else o.filter(F.col("status") == wanted)


ORDERS_BY_STATUS_SQL = r"""
SELECT order_id, user_id, s AS status FROM (
  SELECT DISTINCT ON (order_id) order_id, user_id,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM shop_orders ORDER BY order_id)
WHERE s = 'shipped'
"""


def status_counts_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per user and normalised status ('unknown' for null)."""
    t = Tables(spark, base_dir)
    o = B.distinct_orders(t.shop_orders, ["user_id", "status"])
    return o.groupBy("user_id", F.coalesce(C.norm_text("status"), F.lit("unknown"))
                     .alias("status")).agg(F.countDistinct("order_id").alias("orders"))


STATUS_COUNTS_PER_USER_SQL = r"""
SELECT user_id, coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), 'unknown') AS status,
       count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1, 2
"""


def user_order_pages(spark: SparkSession, base_dir: str, limit: int = 5, offset: int = 5,
                     descending: bool = True) -> DataFrame:
    """Each user's orders paged by order number (newest first), all users at once."""
    t = Tables(spark, base_dir)
    o = B.distinct_orders(t.shop_orders, ["user_id", "order_id", "order_number"]).select("user_id", "order_id", "order_number")
    order = ([F.desc("order_number"), F.desc("order_id")] if descending
             else [F.asc("order_number"), F.asc("order_id")])
    w = Window.partitionBy("user_id").orderBy(*order)
    totals = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    ranked = o.withColumn("position", F.row_number().over(w).cast("int")) \
        .filter(F.col("position") <= offset + limit).filter(F.col("position") > offset)
    return ranked.join(totals, "user_id").select(
        "user_id", "order_id", "order_number", "position", "total",
        (F.lit(offset + limit) < F.col("total")).alias("has_next"))


USER_ORDER_PAGES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
r AS (SELECT user_id, order_id, order_number,
             row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS position,
             count(*) OVER (PARTITION BY user_id) AS total FROM o)
SELECT user_id, order_id, order_number, CAST(position AS INTEGER) AS position, total, 10 < total AS has_next
FROM r WHERE position > 5 AND position <= 10
"""


# ------------------------------------------------------------ sequences

def order_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each user's orders by creation time (nulls last), then order id."""
    raw = Tables(spark, base_dir).shop_orders
    o = B.parsed_orders(raw, ["user_id"])
    s = scan_within(o, "user_id", [("created_ts", True), ("order_id", False)], seq="seq")
    return s.select("order_id", "user_id", F.col("created_ts").alias("created_at"),
                    F.col("seq").cast("int").alias("seq"))


ORDER_SEQUENCE_SQL = "WITH " + ORDERS_CTE + """
SELECT order_id, user_id, ts AS created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, order_id) AS INTEGER) AS seq
FROM o
"""


def days_since_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days since the same user's previous timed order; null for the first."""
    raw = Tables(spark, base_dir).shop_orders
    o = B.parsed_orders(raw, ["user_id"]).filter(F.col("created_ts").isNotNull())
    s = scan_within(o, "user_id", [("created_ts", False), ("order_id", False)],
                    lag={"_prev": "created_ts"})
    gap = F.floor((F.unix_micros("created_ts") - F.unix_micros("_prev")) / F.lit(C.MICROS_PER_DAY))
    return s.select("order_id", "user_id", gap.cast("int").alias("gap_days"))


DAYS_SINCE_PRIOR_SQL = "WITH " + ORDERS_CTE + """
SELECT order_id, user_id, CAST(floor((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, order_id))) / 86400000000) AS INTEGER) AS gap_days
FROM o WHERE ts IS NOT NULL
"""


def next_order_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 + the largest order number of each shopper, 1 when none."""
    t = Tables(spark, base_dir)
    mx = t.shop_orders.groupBy("user_id").agg(F.max("order_number").alias("_m"))
    return t.shoppers.select("user_id").distinct().join(mx, "user_id", "left").select(
        "user_id", (F.coalesce("_m", F.lit(0)) + 1).cast("int").alias("next_order_number"))


NEXT_ORDER_NUMBER_SQL = """
SELECT s.user_id, CAST(coalesce(m.mx, 0) + 1 AS INTEGER) AS next_order_number
FROM (SELECT DISTINCT user_id FROM shoppers) s
LEFT JOIN (SELECT user_id, max(order_number) AS mx FROM shop_orders GROUP BY 1) m USING (user_id)
"""


def last_order_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest timed order (ties to the larger order id)."""
    o = B.parsed_orders(Tables(spark, base_dir).shop_orders, ["user_id", "order_number"]).filter("created_ts is not null")
    best = B.first_by(o, ["user_id"], [F.col("created_ts"), F.col("order_id")],
                      ["order_id", "order_number", "created_ts"], pick=F.max)
    return best.select("user_id", "order_id", "order_number",
                       F.col("created_ts").alias("created_at"))


LAST_ORDER_PER_USER_SQL = "WITH " + ORDERS_CTE + """
SELECT user_id, order_id, order_number, ts AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, order_id DESC) AS rn
  FROM o WHERE ts IS NOT NULL) WHERE rn = 1
"""


def order_timeline(spark: SparkSession, base_dir: str, start_date: str = "2024-01-01") -> DataFrame:
    """Order dates rebuilt from a start date and the gaps.

    An order's own gap only moves the next order: offset(n) is the sum of the
    gaps of orders 1..n-1 (null as 0, fraction dropped).
    """
    raw = Tables(spark, base_dir).shop_orders
    o = B.distinct_orders(raw, ["user_id", "order_number", "days_since_prior_order"]) \
        .withColumn("_gap", F.coalesce(F.col("days_since_prior_order").cast("int"), F.lit(0)))
    s = scan_within(o, "user_id", [("order_number", False), ("order_id", False)],
                    sum_before={"_offset": "_gap"})
    offset = F.coalesce(F.col("_offset"), F.lit(0))
    return s.select("order_id", "user_id",
                    F.date_add(F.lit(start_date).cast("date"), offset.cast("int")).alias("order_date"))


ORDER_TIMELINE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id)
SELECT order_id, user_id, CAST(DATE '2024-01-01' + CAST(coalesce(sum(coalesce(CAST(trunc(days_since_prior_order) AS INTEGER), 0))
  OVER (PARTITION BY user_id ORDER BY order_number, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS DATE) AS order_date
FROM o
"""


def order_dow_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored weekday and hour against the UTC creation time, both weekday conventions."""
    o = B.parsed_orders(Tables(spark, base_dir).shop_orders, ["order_dow", "order_hour_of_day"]).filter("created_ts is not null")
    s0, m0, h = (C.utc_dow_sunday0("created_ts"), C.utc_dow_monday0("created_ts"),
                 C.utc_hour("created_ts"))
    return o.select("order_id", s0.alias("dow_sunday0"), m0.alias("dow_monday0"), h.alias("hour"),
                    (F.col("order_dow") == s0).alias("dow_ok"),
                    (F.col("order_hour_of_day") == h).alias("hour_ok"))


ORDER_DOW_CONSISTENCY_SQL = "WITH " + ORDERS_CTE + """
SELECT order_id, CAST(dayofweek(ts AT TIME ZONE 'UTC') AS INTEGER) AS dow_sunday0,
       CAST(isodow(ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS dow_monday0,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       order_dow = dayofweek(ts AT TIME ZONE 'UTC') AS dow_ok,
       order_hour_of_day = hour(ts AT TIME ZONE 'UTC') AS hour_ok
FROM o WHERE ts IS NOT NULL
"""

# Carrier tracking formats: carrier -> (tracking-number pattern, url template).
CARRIERS = {
    "Parcelo": (r"^PX[0-9]{14}$", "https://track.parcelo.example/t/{tn}"),
    "Swiftline": (r"^7[0-9]{11}$", "https://swiftline.example/track?n={tn}"),
    "NorthPost": (r"^NP[0-9]{18}$", "https://post.northpost.example/trace/{tn}?lang=en"),
    "Crate&Go": (r"^CG[0-9]{16}$", "https://crateandgo.example/parcel/{tn}"),
}


def tracking_url_check(spark: SparkSession, base_dir: str, carriers=None) -> DataFrame:
    """Tracking url against the carrier's template filled with the tracking number."""
    carriers = carriers or CARRIERS
    o = B.distinct_orders(Tables(spark, base_dir).shop_orders) \
        .filter(F.col("tracking_number").isNotNull())
    tn, carrier = F.col("tracking_number"), F.col("shipping_carrier")
    expected = number_ok = None
    for name, (pattern, template) in carriers.items():
        pre, post = template.split("{tn}")
        url = F.concat(F.lit(pre), tn, F.lit(post))
        ok = tn.rlike(pattern)
        expected = F.when(carrier == name, url) if expected is None else expected.when(carrier == name, url)
        number_ok = F.when(carrier == name, ok) if number_ok is None else number_ok.when(carrier == name, ok)
    return o.select("order_id", expected.alias("expected_url"),
                    F.coalesce(number_ok, F.lit(False)).alias("number_ok"),
                    F.coalesce(F.col("tracking_url") == expected, F.lit(False)).alias("url_ok"))


# ------------------------------------------------------------- user stats

def history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: orders with lines, distinct products, first and last order time.

    Distinct (user, product) pairs are counted with an aggregate that
    combines map-side, so no user's products are gathered in one place.
    """
    t = Tables(spark, base_dir)
    o = B.parsed_orders(t.shop_orders, ["user_id"], B.line_partitions(t.order_lines)).select("order_id", "user_id", "created_ts")
    lines = B.distinct_lines(t.order_lines).select("order_id", "product_id")
    with_lines = o.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    per_user = with_lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("created_ts").alias("first_order_at"),
        F.max("created_ts").alias("last_order_at"))
    products = lines.join(o.select("order_id", "user_id"), "order_id") \
        .select("user_id", "product_id").distinct() \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_products"))
    return per_user.join(products, "user_id").select(
        "user_id", "orders", "distinct_products", "first_order_at", "last_order_at")


HISTORY_SUMMARY_SQL = "WITH " + ORDERS_CTE + """,
l AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT o.user_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT l.product_id) AS distinct_products,
       min(o.ts) AS first_order_at, max(o.ts) AS last_order_at
FROM o JOIN l ON l.order_id = o.order_id GROUP BY o.user_id
"""


def user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: orders, lines, distinct products, items per order, mean gap,
    favourite weekday and hour (ties to the smallest)."""
    t = Tables(spark, base_dir)
    o = B.distinct_orders(t.shop_orders, ["user_id", "days_since_prior_order", "order_dow", "order_hour_of_day"],
                          B.line_partitions(t.order_lines))
    per_user = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("days_since_prior_order").alias("mean_gap_days"),
        F.mode("order_dow", True).alias("favourite_dow"),
        F.mode("order_hour_of_day", True).alias("favourite_hour"))
    lines = B.distinct_lines(t.order_lines).select("order_id", "product_id") \
        .join(o.select("order_id", "user_id"), "order_id")
    items = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_items"),
                                         F.countDistinct("product_id").alias("distinct_products"))
    return per_user.join(items, "user_id", "left").select(
        "user_id", "total_orders", F.coalesce("total_items", F.lit(0)).alias("total_items"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
        (F.coalesce("total_items", F.lit(0)) / F.col("total_orders")).alias("items_per_order"),
        "mean_gap_days", "favourite_dow", "favourite_hour")


USER_STATS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
l AS (SELECT DISTINCT * FROM order_lines),
dm AS (SELECT user_id, order_dow AS v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_dow) AS r
       FROM o GROUP BY user_id, order_dow),
hm AS (SELECT user_id, order_hour_of_day AS v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_hour_of_day) AS r
       FROM o GROUP BY user_id, order_hour_of_day),
u AS (SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS mean_gap_days FROM o GROUP BY 1),
i AS (SELECT o.user_id, count(*) AS total_items, count(DISTINCT l.product_id) AS distinct_products
      FROM l JOIN o ON o.order_id = l.order_id GROUP BY 1)
SELECT u.user_id, u.total_orders, coalesce(i.total_items, 0) AS total_items,
       coalesce(i.distinct_products, 0) AS distinct_products,
       coalesce(i.total_items, 0) / u.total_orders AS items_per_order, u.mean_gap_days,
       dm.v AS favourite_dow, hm.v AS favourite_hour
FROM u LEFT JOIN i USING (user_id) JOIN dm ON dm.user_id = u.user_id AND dm.r = 1
JOIN hm ON hm.user_id = u.user_id AND hm.r = 1
"""


def user_top_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each user's k most bought products (ties to the smaller id)."""
    t = Tables(spark, base_dir)
    lines = B.lines_with_orders(t.order_lines, t.shop_orders, eval_sets=None,
                                order_cols=("user_id",))
    times = lines.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times"))
    w = Window.partitionBy("user_id").orderBy(F.desc("times"), "product_id")
    top = times.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    names = B.distinct_products(t.products, ["product_id", "product_name"]).select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "user_id", "product_id", "product_name", "times", "rank")


USER_TOP_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT o.user_id, l.product_id, count(*) AS times FROM l JOIN o USING (order_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY times DESC, product_id) AS rank FROM t),
p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id)
SELECT r.user_id, r.product_id, p.product_name, r.times, CAST(r.rank AS INTEGER) AS rank
FROM r LEFT JOIN p USING (product_id) WHERE r.rank <= 10
"""


def available_users(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n smallest user ids that have orders, with the total number of such users."""
    users = Tables(spark, base_dir).shop_orders.select("user_id").distinct()
    total = users.agg(F.count(F.lit(1)).alias("total_users"))
    return users.orderBy("user_id").limit(n).crossJoin(total)


AVAILABLE_USERS_SQL = """
SELECT user_id, (SELECT count(DISTINCT user_id) FROM shop_orders) AS total_users
FROM (SELECT DISTINCT user_id FROM shop_orders) ORDER BY user_id LIMIT 100
"""


def heavy_user_set(shop_orders: DataFrame, n: int = 1000, forced=(1, 2, 3)) -> DataFrame:
    """The n users with the largest order number (ties to smaller id) plus forced ids."""
    per_user = shop_orders.groupBy("user_id").agg(F.max("order_number").alias("orders"))
    top = per_user.orderBy(F.desc("orders"), "user_id").limit(n)
    spark = shop_orders.sparkSession
    forced_df = spark.createDataFrame([(int(u),) for u in forced], "user_id bigint") \
        .join(per_user, "user_id", "left")
    both = top.unionByName(forced_df).distinct()
    forced_set = [int(u) for u in forced]
    return both.select("user_id", "orders", F.col("user_id").isin(*forced_set).alias("forced"))


def heavy_users(spark: SparkSession, base_dir: str, n: int = 1000, forced=(1, 2, 3)) -> DataFrame:
    """The training cohort: users with most orders plus a forced list."""
    return heavy_user_set(Tables(spark, base_dir).shop_orders, n, forced)


HEAVY_USERS_SQL = """
WITH u AS (SELECT user_id, max(order_number) AS orders FROM shop_orders GROUP BY 1),
t AS (SELECT * FROM u ORDER BY orders DESC, user_id LIMIT 1000),
f AS (SELECT x.user_id, u.orders FROM (VALUES (1), (2), (3)) x(user_id) LEFT JOIN u USING (user_id))
SELECT DISTINCT user_id, orders, user_id IN (1, 2, 3) AS forced FROM (SELECT * FROM t UNION ALL SELECT * FROM f)
"""


def cohort_history(spark: SparkSession, base_dir: str, n: int = 1000, forced=(1, 2, 3)) -> DataFrame:
    """Distinct lines of the heavy-user cohort's orders, with user and order number."""
    t = Tables(spark, base_dir)
    cohort = heavy_user_set(t.shop_orders, n, forced).select("user_id")
    orders = B.distinct_orders(t.shop_orders, ["user_id", "order_number"], B.line_partitions(t.order_lines)).select(
        "order_id", "user_id", "order_number") \
        .join(cohort, "user_id", "left_semi")
    lines = B.distinct_lines(t.order_lines).join(orders, "order_id")
    return lines.select("order_id", "product_id", "user_id", "order_number",
                        "add_to_cart_order", "reordered")


COHORT_HISTORY_SQL = """
WITH u AS (SELECT user_id, max(order_number) AS orders FROM shop_orders GROUP BY 1),
c AS (SELECT user_id FROM (SELECT * FROM u ORDER BY orders DESC, user_id LIMIT 1000)
      UNION SELECT * FROM (VALUES (1), (2), (3)) x(user_id)),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.product_id, o.user_id, o.order_number, l.add_to_cart_order, l.reordered
FROM l JOIN o USING (order_id) WHERE o.user_id IN (SELECT user_id FROM c)
"""


def last_activity(spark: SparkSession, base_dir: str,
                  default=dt.datetime(2024, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Latest activity per shopper: latest order, else latest login, else a default."""
    t = Tables(spark, base_dir)
    logins = t.shoppers.groupBy("user_id").agg(F.max("last_login").alias("_login"))
    orders = B.parsed_orders(t.shop_orders, ["user_id"]).groupBy("user_id").agg(
        F.max("created_ts").alias("last_order_at"))
    j = logins.join(orders, "user_id", "left")
    return j.select(
        "user_id", "last_order_at",
        F.coalesce("last_order_at", "_login", F.lit(default)).alias("last_activity"),
        F.when(F.col("last_order_at").isNotNull(), F.lit("order"))
        .when(F.col("_login").isNotNull(), F.lit("login")).otherwise(F.lit("default"))
        .alias("source"))


LAST_ACTIVITY_SQL = "WITH " + ORDERS_CTE + """,
s AS (SELECT user_id, max(last_login) AS login FROM shoppers GROUP BY 1),
m AS (SELECT user_id, max(ts) AS last_order_at FROM o GROUP BY 1)
SELECT s.user_id, m.last_order_at,
       coalesce(m.last_order_at, s.login, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS last_activity,
       CASE WHEN m.last_order_at IS NOT NULL THEN 'order' WHEN s.login IS NOT NULL THEN 'login' ELSE 'default' END AS source
FROM s LEFT JOIN m USING (user_id)
"""


# ------------------------------------------------------------------ totals

def repriced_lines(order_lines: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct lines priced from the chosen enriched price when it is > 0."""
    e = B.chosen_enriched(enriched).select("product_id", F.col("price").alias("_ep"))
    lines = B.distinct_lines(order_lines)
    good = F.col("_ep").isNotNull() & (F.col("_ep") > 0)
    return lines.join(e, "product_id", "left").withColumn(
        "price", F.when(good, F.col("_ep").cast("double")).otherwise(F.col("price"))).drop("_ep")


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """total_items = lines per order; total_price = sum price*quantity over priced
    lines with positive quantity, 0 when none. One row per distinct order."""
    ok = (F.col("price") > 0) & (F.col("quantity") > 0)
    per = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(ok, F.col("price") * F.col("quantity"))).alias("_t"))
    return orders.select("order_id").distinct().join(per, "order_id", "left").select(
        "order_id", F.coalesce("_n", F.lit(0)).cast("int").alias("total_items"),
        F.coalesce("_t", F.lit(0.0)).alias("total_price"))


def reprice_order_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reprice lines from enriched prices, write them, and total each order."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "reprice_order_totals")
    lines = sinks.write_table(repriced_lines(t.order_lines, t.enriched_products), f"{out}/lines")
    return sinks.write_table(order_totals(t.shop_orders, lines), f"{out}/order_totals")


REPRICE_CTE = """
e AS (SELECT product_id, price AS ep FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file ASC NULLS LAST,
         price ASC NULLS LAST, description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
  FROM enriched_products) WHERE rn = 1),
l AS (SELECT l.order_id, l.product_id, l.quantity,
             CASE WHEN e.ep > 0 THEN CAST(e.ep AS DOUBLE) ELSE l.price END AS price
      FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN e USING (product_id)),
tot AS (SELECT o.order_id, CAST(count(l.order_id) AS INTEGER) AS total_items,
        coalesce(sum(l.price * l.quantity) FILTER (WHERE l.price > 0 AND l.quantity > 0), 0.0) AS total_price
        FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN l USING (order_id) GROUP BY 1)"""

REPRICE_ORDER_TOTALS_SQL = "WITH " + REPRICE_CTE + " SELECT * FROM tot"


def order_total_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a positive repriced total and their mean total."""
    t = Tables(spark, base_dir)
    tot = order_totals(t.shop_orders, repriced_lines(t.order_lines, t.enriched_products))
    pos = F.col("total_price") > 0
    return tot.agg(F.count_if(pos).alias("priced_orders"),
                   F.avg(F.when(pos, F.col("total_price"))).alias("mean_total"))


ORDER_TOTAL_SUMMARY_SQL = "WITH " + REPRICE_CTE + """
SELECT count(*) FILTER (WHERE total_price > 0) AS priced_orders,
       avg(total_price) FILTER (WHERE total_price > 0) AS mean_total FROM tot
"""


# ------------------------------------------------------------------ merges

def merge_order_items(items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Add new lines to orders.

    An (order, product) already present adds the new quantity and is flagged
    ``updated``; a new product gets the next cart positions of its order, in
    the order the new lines are given (``seq``). A missing quantity is 1, as in
    the line load; no line is dropped. ``items``: order_id,
    product_id, add_to_cart_order, quantity. ``new_items``: order_id,
    product_id, quantity, seq.
    """
    add = new_items.groupBy("order_id", "product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(1))).alias("_add"), F.min("seq").alias("_seq"))
    j = items.withColumn("_stored", F.lit(True)).join(add, ["order_id", "product_id"], "full_outer")
    base_pos = items.groupBy("order_id").agg(F.max("add_to_cart_order").alias("_maxpos"))
    fresh = j.filter(F.col("_stored").isNull())
    w = Window.partitionBy("order_id").orderBy("_seq", "product_id")
    fresh = fresh.join(base_pos, "order_id", "left").select(
        "order_id", "product_id",
        (F.coalesce("_maxpos", F.lit(0)) + F.row_number().over(w)).cast("int").alias("add_to_cart_order"),
        F.col("_add").cast("int").alias("quantity"), F.lit(False).alias("updated"),
        F.lit(True).alias("added"))
    kept = j.filter("_stored").select(
        "order_id", "product_id", "add_to_cart_order",
        (F.coalesce("quantity", F.lit(1)) + F.coalesce("_add", F.lit(0))).cast("int").alias("quantity"),
        F.col("_add").isNotNull().alias("updated"), F.lit(False).alias("added"))
    return kept.unionByName(fresh)


def backfill_created_at(orders: DataFrame, source: DataFrame,
                        as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Set created_at of orders from ``source`` (order_id, created_at).

    Skipped as a whole (orders unchanged, none updated) when the orders already
    carry creation times on a day other than ``as_of``, if that is given. Returns the orders and
    a one-row count of updated orders and of source rows with unknown orders.
    """
    src = source.groupBy("order_id").agg(F.max("created_at").alias("_src"))
    present = orders.select("order_id").distinct()
    set_days = orders.agg(F.count_if(F.col("created_at").isNotNull()
                                     & (F.to_date("created_at") != F.lit(as_of))).alias("_other"))
    j = orders.join(src, "order_id", "left").crossJoin(set_days)
    skip = F.col("_other") > 0
    updated = j.select(*[F.when(~skip & F.col("_src").isNotNull(), F.col("_src"))
                         .otherwise(F.col("created_at")).alias("created_at")
                         if c == "created_at" else F.col(c) for c in orders.columns],
                       (~skip & F.col("_src").isNotNull()).alias("_upd"))
    counts = updated.agg(F.count_if("_upd").alias("updated")).crossJoin(
        src.join(present, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("unknown")))
    return updated.drop("_upd"), counts


# ------------------------------------------------------------ type narrowing

# Integer types from narrow to wide with their limits, and the float limit that
# allows single precision (the half-precision range, as the trainer uses it).
INT_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
             ("int", -2147483648, 2147483647))
FLOAT_LIMIT = 65504.0


def narrow_plan(df: DataFrame, table_name: str) -> DataFrame:
    """Smallest numeric type per numeric column from its min and max (strict bounds).

    One aggregate pass over the table. Columns: table_name, column_name,
    min_value, max_value, current_type, narrow_type.
    """
    cols = [f for f in df.schema.fields
            if f.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float")]
    wide = df.agg(*[x for f in cols for x in (F.min(f.name).cast("double").alias(f"{f.name}__lo"),
                                               F.max(f.name).cast("double").alias(f"{f.name}__hi"))])
    rows = []
    for f in cols:
        lo, hi = F.col(f"{f.name}__lo"), F.col(f"{f.name}__hi")
        current = f.dataType.simpleString()
        if f.dataType.typeName() in ("double", "float"):
            narrow = F.when((lo > -FLOAT_LIMIT) & (hi < FLOAT_LIMIT), F.lit("float")).otherwise(F.lit(current))
        else:
            narrow = None
            for name, tlo, thi in INT_TYPES:
                cond = (lo > tlo) & (hi < thi)
                narrow = F.when(cond, F.lit(name)) if narrow is None else narrow.when(cond, F.lit(name))
            narrow = narrow.otherwise(F.lit(current))
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                             lo.alias("min_value"), hi.alias("max_value"),
                             F.lit(current).alias("current_type"),
                             F.coalesce(narrow, F.lit(current)).alias("narrow_type")))
    return wide.select(F.inline(F.array(*rows)))


def narrow(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast ``df``'s columns to the types of a (small, one row per column) plan."""
    types = {r["column_name"]: r["narrow_type"] for r in plan.collect()}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def narrow_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest numeric types that hold the order and order-line columns."""
    t = Tables(spark, base_dir)
    return narrow_plan(t.order_lines, "order_lines").unionByName(narrow_plan(t.shop_orders, "shop_orders"))


NARROW_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, '{cur}' AS current_type, "
    + (f"CASE WHEN min({c}) > -65504.0 AND max({c}) < 65504.0 THEN 'float' ELSE '{cur}' END"
       if cur == "double" else
       f"CASE WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint' WHEN min({c}) > -32768 AND max({c}) < 32767 "
       f"THEN 'smallint' WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE '{cur}' END")
    + f" AS narrow_type FROM {t}"
    for t, cols in (("order_lines", (("order_id", "bigint"), ("product_id", "bigint"), ("add_to_cart_order", "int"),
                                     ("reordered", "int"), ("quantity", "int"), ("price", "double"))),
                    ("shop_orders", (("order_id", "bigint"), ("user_id", "bigint"), ("order_number", "int"),
                                     ("order_dow", "int"), ("order_hour_of_day", "int"),
                                     ("days_since_prior_order", "double"))))
    for c, cur in cols)


# ------------------------------------------------------------ cart positions

def cart_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (order, product, position) lines; a missing or zero cart position
    becomes the line's 1-based index in the order (lines ordered by position,
    nulls and zeros last, then product)."""
    lines = Tables(spark, base_dir).order_lines.select(
        "order_id", "product_id", "add_to_cart_order").distinct()
    pos = F.when(F.col("add_to_cart_order") > 0, F.col("add_to_cart_order"))
    w = Window.partitionBy("order_id").orderBy(F.asc_nulls_last(pos), "product_id",
                                               F.asc_nulls_last("add_to_cart_order"))
    return lines.select("order_id", "product_id",
                        F.coalesce(pos, F.row_number().over(w)).cast("int").alias("add_to_cart_order"),
                        pos.isNull().alias("filled"))


CART_POSITIONS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order FROM order_lines)
SELECT order_id, product_id,
       CAST(coalesce(CASE WHEN add_to_cart_order > 0 THEN add_to_cart_order END,
           row_number() OVER (PARTITION BY order_id ORDER BY CASE WHEN add_to_cart_order > 0 THEN add_to_cart_order END ASC NULLS LAST,
                              product_id, add_to_cart_order ASC NULLS LAST)) AS INTEGER) AS add_to_cart_order,
       NOT coalesce(add_to_cart_order > 0, false) AS filled
FROM l
"""


# ------------------------------------------------------------ holdout split

def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild each order's set from the holdout rule: a user's last order (by
    order number, then id) is its train or test order, every other order is
    prior. The last order keeps its stored label when that is train or test,
    else it becomes train. ``consistent`` tells whether the stored set agrees."""
    o = B.distinct_orders(Tables(spark, base_dir).shop_orders)
    last = B.first_by(o, ["user_id"], [F.col("order_number"), F.col("order_id")], ["order_id"],
                      pick=F.max).select(F.col("order_id").alias("_last"))
    j = o.join(last, o["order_id"] == last["_last"], "left")
    derived = F.when(F.col("_last").isNull(), F.lit("prior")).when(
        F.col("eval_set").isin("train", "test"), F.col("eval_set")).otherwise(F.lit("train"))
    return j.select("order_id", "user_id", "order_number", F.col("eval_set").alias("stored_eval_set"),
                    derived.alias("eval_set")).withColumn(
        "consistent", F.col("stored_eval_set").eqNullSafe(F.col("eval_set")))


HOLDOUT_SPLIT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS rn FROM o)
SELECT order_id, user_id, order_number, eval_set AS stored_eval_set,
       CASE WHEN rn > 1 THEN 'prior' WHEN eval_set IN ('train', 'test') THEN eval_set ELSE 'train' END AS eval_set,
       eval_set IS NOT DISTINCT FROM (CASE WHEN rn > 1 THEN 'prior' WHEN eval_set IN ('train', 'test') THEN eval_set ELSE 'train' END) AS consistent
FROM r
"""


# ------------------------------------------------------------ order ingest

def ingest_orders(requests: DataFrame, items: DataFrame, orders: DataFrame, users: DataFrame,
                  products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Accept a batch of new orders set-wise.

    ``requests``: request_id, user_id, order_dow, order_hour_of_day,
    days_since_prior_order (optional), submitted_at. ``items``: request_id,
    product_id, quantity, add_to_cart_order and reordered (both optional), seq
    (position in the request). ``orders``: existing orders with user_id,
    order_number and created_at (timestamp).

    A request is rejected for an unknown user, for having no items, or for
    naming a product the catalog lacks. Accepted requests of a user are
    numbered after the user's latest existing order (by creation time) in
    submission order; the gap in days is the given non-zero value, else whole
    days since the user's previous order (existing or accepted earlier in the
    batch); status is pending; an item without position gets its 1-based
    index. With ``out_dir``, the rejected requests and the accepted lines are
    written there. Returns the accepted orders.
    """
    known_users = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    per_req = items.join(known_products, "product_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_p").isNull()).alias("_missing"))
    tagged = requests.join(known_users, "user_id", "left").join(per_req, "request_id", "left") \
        .withColumn("reason", F.when(F.col("_u").isNull(), F.lit("user not found"))
                    .when(F.coalesce("_n", F.lit(0)) == 0, F.lit("order has no items"))
                    .when(F.col("_missing") > 0, F.lit("products not found")))
    ok = tagged.filter(F.col("reason").isNull())
    last = B.first_by(orders.filter(F.col("created_at").isNotNull()), ["user_id"],
                      [F.col("created_at"), F.col("order_id")], ["order_number", "created_at"],
                      pick=F.max)
    w = Window.partitionBy("user_id").orderBy("submitted_at", "request_id")
    prev_time = F.coalesce(F.lag("submitted_at").over(w), F.col("_last_at"))
    derived = F.floor((F.unix_micros("submitted_at") - F.unix_micros(prev_time)) / F.lit(C.MICROS_PER_DAY))
    given = F.col("days_since_prior_order")
    accepted = ok.join(last.select("user_id", F.col("order_number").alias("_last_no"),
                                   F.col("created_at").alias("_last_at")), "user_id", "left").select(
        "request_id", "user_id",
        (F.coalesce("_last_no", F.lit(0)) + F.row_number().over(w)).cast("int").alias("order_number"),
        "order_dow", "order_hour_of_day",
        F.when(given.isNotNull() & (given != 0), given.cast("int")).otherwise(derived.cast("int"))
        .alias("days_since_prior_order"),
        F.col("_n").cast("int").alias("total_items"), F.lit("pending").alias("status"),
        F.col("submitted_at").alias("created_at"))
    if out_dir:
        tagged.filter(F.col("reason").isNotNull()).select(*requests.columns, "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejected")
        accepted = sinks.write_table(accepted, f"{out_dir}/orders")
        iw = Window.partitionBy("request_id").orderBy("seq")
        items.join(accepted.select("request_id"), "request_id", "left_semi").select(
            "request_id", "product_id", "quantity",
            F.coalesce(F.when(F.col("add_to_cart_order") > 0, F.col("add_to_cart_order")),
                       F.row_number().over(iw)).cast("int").alias("add_to_cart_order"),
            F.coalesce("reordered", F.lit(0)).alias("reordered")) \
            .write.mode("overwrite").parquet(f"{out_dir}/items")
    return accepted
