"""Order status jobs: history load, current status, status updates,
notifications, lifecycle paths and ordering checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 7, 1, tzinfo=UTC)

# DuckDB text of the valid status events shared by the status oracles.
VALID_EVENTS_CTE = r"""
ev AS (SELECT * FROM (
  SELECT event_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, arrived_at
  FROM (SELECT DISTINCT ON (event_id) * FROM status_log ORDER BY event_id))
  WHERE status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'failed',
                   'return_requested', 'returned', 'refunded')),
cur AS (SELECT order_id, status, changed_at, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, arrived_at, event_id) AS rn FROM ev)
  WHERE rn = 1)"""


def transitions(events: DataFrame) -> DataFrame:
    """old_status = the order's previous event status in (changed_at, event_id) order."""
    s = scan_within(events, "order_id", [("changed_at", False), ("event_id", False)],
                    lag={"old_status": "status"})
    return s.select("event_id", "order_id", "old_status", F.col("status").alias("new_status"),
                    "changed_at")


def load_status_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the status log as a history of (old, new) changes per order.

    Invalid statuses are counted and dropped, events of unknown orders are
    dropped; each order's status and updated_at are set from its last event.
    Writes the history, the dropped counts and the order statuses.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "load_status_history")
    distinct = t.status_log.dropDuplicates(["event_id"])
    orders = B.distinct_orders(t.shop_orders, ["order_id"]).select("order_id")
    valid = B.valid_status_events(t.status_log).join(orders, "order_id", "left_semi")
    history = sinks.write_table(transitions(valid), f"{out}/history")
    distinct.agg(
        F.count_if(C.norm_status("status").isNull()).alias("invalid_status"),
        F.count_if(C.norm_status("status").isNotNull()).alias("valid_status")) \
        .write.mode("overwrite").parquet(f"{out}/dropped")
    last = B.first_by(history, ["order_id"], [F.col("changed_at"), F.col("event_id")],
                      ["new_status", "changed_at"], pick=F.max)
    B.distinct_orders(t.shop_orders).join(
        last.select("order_id", F.col("new_status").alias("_s"), F.col("changed_at").alias("updated_at")),
        "order_id", "left").withColumn("status", F.coalesce("_s", "status")).drop("_s") \
        .write.mode("overwrite").parquet(f"{out}/orders")
    return history


LOAD_STATUS_HISTORY_SQL = "WITH " + VALID_EVENTS_CTE + """
SELECT event_id, order_id, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS old_status,
       status AS new_status, changed_at
FROM ev WHERE order_id IN (SELECT order_id FROM shop_orders)
"""


def current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's current status: latest change, earliest arrival on equal times."""
    return B.current_status(Tables(spark, base_dir).status_log).select(
        "order_id", "status", "changed_at", "event_id")


CURRENT_STATUS_SQL = "WITH " + VALID_EVENTS_CTE + " SELECT * FROM cur"


def apply_status(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose current logged status differs from their normalised status."""
    o = B.distinct_orders(orders, ["user_id", "status"]).select(
        "order_id", "user_id", C.norm_text("status").alias("old_status"))
    return o.join(current.select("order_id", F.col("status").alias("new_status"),
                                 F.col("changed_at").alias("updated_at")), "order_id") \
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status"))) \
        .select("order_id", "user_id", "old_status", "new_status", "updated_at")


def status_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each order's latest logged status; write the updated orders and return the changes."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "status_apply")
    changes = sinks.write_table(apply_status(t.shop_orders, B.current_status(t.status_log)),
                                f"{out}/changes")
    B.distinct_orders(t.shop_orders).join(
        changes.select("order_id", "new_status", "updated_at"), "order_id", "left") \
        .withColumn("status", F.coalesce("new_status", "status")).drop("new_status") \
        .write.mode("overwrite").parquet(f"{out}/orders")
    return changes


STATUS_APPLY_SQL = "WITH " + VALID_EVENTS_CTE + r""",
o AS (SELECT DISTINCT ON (order_id) order_id, user_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s
      FROM shop_orders ORDER BY order_id)
SELECT o.order_id, o.user_id, o.s AS old_status, cur.status AS new_status, cur.changed_at AS updated_at
FROM o JOIN cur USING (order_id) WHERE o.s IS DISTINCT FROM cur.status
"""


def unread_notifications(status_log: DataFrame, shop_orders: DataFrame,
                         shoppers: DataFrame) -> DataFrame:
    """Latest valid change of each order after its shopper last looked; ties keep all."""
    ev = B.valid_status_events(status_log).join(
        B.distinct_orders(shop_orders, ["order_id", "user_id"]).select("order_id", "user_id"), "order_id")
    seen = shoppers.groupBy("user_id").agg(F.max("last_notifications_viewed_at").alias("_seen"))
    fresh = ev.join(seen, "user_id", "left").filter(
        F.col("_seen").isNull() | (F.col("changed_at") > F.col("_seen")))
    top = fresh.groupBy("order_id").agg(F.max("changed_at").alias("changed_at"))
    return fresh.join(top, ["order_id", "changed_at"]) \
        .select("user_id", "order_id", "event_id", "status", "changed_at")


def status_notifications(spark: SparkSession, base_dir: str, now: dt.datetime = NOW,
                         out_dir: str | None = None) -> DataFrame:
    """Unread status notifications per shopper; the view mark of every shopper moves to now."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "status_notifications")
    rows = sinks.write_table(unread_notifications(t.status_log, t.shop_orders, t.shoppers),
                             f"{out}/notifications")
    t.shoppers.withColumn("last_notifications_viewed_at", F.lit(now)) \
        .write.mode("overwrite").parquet(f"{out}/shoppers")
    return rows


NOTIFICATIONS_CTE = VALID_EVENTS_CTE + """,
o AS (SELECT DISTINCT ON (order_id) order_id, user_id FROM shop_orders ORDER BY order_id),
seen AS (SELECT user_id, max(last_notifications_viewed_at) AS seen FROM shoppers GROUP BY 1),
f AS (SELECT o.user_id, ev.* FROM ev JOIN o USING (order_id) LEFT JOIN seen ON seen.user_id = o.user_id
      WHERE seen.seen IS NULL OR ev.changed_at > seen.seen),
notes AS (SELECT user_id, order_id, event_id, status, changed_at FROM (
  SELECT *, max(changed_at) OVER (PARTITION BY order_id) AS top FROM f) WHERE changed_at = top)"""

STATUS_NOTIFICATIONS_SQL = "WITH " + NOTIFICATIONS_CTE + " SELECT * FROM notes"


def unread_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unread notifications per shopper (0 if none)."""
    t = Tables(spark, base_dir)
    n = unread_notifications(t.status_log, t.shop_orders, t.shoppers) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return t.shoppers.select("user_id").distinct().join(n, "user_id", "left") \
        .select("user_id", F.coalesce("_n", F.lit(0)).alias("unread"))


UNREAD_COUNT_SQL = "WITH " + NOTIFICATIONS_CTE + """
SELECT s.user_id, count(n.event_id) AS unread FROM (SELECT DISTINCT user_id FROM shoppers) s
LEFT JOIN notes n USING (user_id) GROUP BY 1
"""


def lifecycle_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each order's status path and its share of orders with history."""
    ev = B.valid_status_events(Tables(spark, base_dir).status_log)
    per_order = ev.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("changed_at", "event_id", "status"))).alias("_e"))
    paths = per_order.select(F.array_join(F.transform("_e", lambda s: s["status"]), ">").alias("path"),
                             F.size("_e").alias("steps"))
    counts = paths.groupBy("path", "steps").agg(F.count(F.lit(1)).alias("orders"))
    total = per_order.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        "path", F.col("steps").cast("int").alias("steps"), "orders",
        (F.col("orders") / F.col("_total")).alias("share"))


LIFECYCLE_PATHS_SQL = "WITH " + VALID_EVENTS_CTE + """,
p AS (SELECT order_id, string_agg(status, '>' ORDER BY changed_at, event_id) AS path, count(*) AS steps
      FROM ev GROUP BY 1)
SELECT path, CAST(steps AS INTEGER) AS steps, count(*) AS orders,
       count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY 1, 2
"""


def non_monotonic_status_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose event times fail to increase strictly in event id order."""
    ev = Tables(spark, base_dir).status_log.dropDuplicates(["event_id"]) \
        .filter(F.col("order_id").isNotNull())
    scanned = scan_within(ev.select("order_id", "event_id", "changed_at"), "order_id",
                          [("event_id", False)], lag={"_prev": "changed_at"})
    bad = F.coalesce(F.col("changed_at") <= F.col("_prev"), F.lit(False))
    flagged = scanned.select("order_id", "event_id", bad.alias("_bad"))
    g = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_bad").alias("bad_events"),
        F.min(F.when(F.col("_bad"), F.col("event_id"))).alias("first_bad_event_id"))
    return g.filter(F.col("bad_events") > 0)


NON_MONOTONIC_STATUS_ORDERS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM status_log WHERE order_id IS NOT NULL ORDER BY event_id),
f AS (SELECT order_id, event_id,
             coalesce(changed_at <= lag(changed_at) OVER (PARTITION BY order_id ORDER BY event_id), false) AS bad FROM e)
SELECT order_id, count(*) AS events, count(*) FILTER (WHERE bad) AS bad_events,
       min(event_id) FILTER (WHERE bad) AS first_bad_event_id
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE bad) > 0
"""


def dwell_times(status_log: DataFrame) -> DataFrame:
    """How long orders stay in a status, by the status that follows.

    A stay runs from the first event of a status to the event that changes it.
    Equal lengths are counted before the lengths are put in order, and the
    median is read off their running counts, so no task holds all stays.
    """
    order = [("changed_at", False), ("event_id", False)]
    events = B.valid_status_events(status_log).select("order_id", "event_id", "status", "changed_at")
    changes = scan_within(events, "order_id", order, lag={"_old": "status"}) \
        .filter(~F.col("_old").eqNullSafe(F.col("status")))
    stays = scan_within(changes, "order_id", order, lag={"_since": "changed_at"}).filter("_old is not null")
    lengths = stays.groupBy(
        F.concat_ws(">", "_old", "status").alias("move"), F.col("_old").alias("from_status"),
        F.col("status").alias("next_status"),
        (F.unix_micros("changed_at") - F.unix_micros("_since")).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    running = scan_within(lengths, "move", [("length", False)], sum_before={"_before": "n"}) \
        .withColumn("_before", F.coalesce("_before", F.lit(0)))
    totals = running.groupBy("move").agg(F.sum("n").alias("stays"))

    def at(place: str):
        """The length at a 1-based place among all stays of a move."""
        return F.max(F.expr(f"if({place} > _before and {place} <= _before + n, length, null)"))

    hour = 3600e6
    return running.join(totals, "move").groupBy(F.col("from_status").alias("status"), "next_status").agg(
        F.max("stays").alias("stays"),
        (F.sum(F.col("length") / hour * F.col("n")) / F.sum("n")).alias("mean_hours"),
        ((at("(stays + 1) div 2") + at("stays div 2 + 1")) / (2 * hour)).alias("median_hours"),
        (F.max("length") / hour).alias("max_hours"))


def status_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, median and longest stay in each status before the next one."""
    return dwell_times(Tables(spark, base_dir).status_log)


STATUS_DWELL_TIMES_SQL = "WITH " + VALID_EVENTS_CTE + """,
c AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS old FROM ev),
s AS (SELECT status, lead(status) OVER w AS next_status,
             (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 3600e6 AS hours
      FROM c WHERE status IS DISTINCT FROM old WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, event_id))
SELECT status, next_status, count(*) AS stays, avg(hours), median(hours), max(hours)
FROM s WHERE next_status IS NOT NULL GROUP BY 1, 2
"""
