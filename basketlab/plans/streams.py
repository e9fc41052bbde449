"""Streaming jobs over the event tables, run to completion over the files present.

Each job reads its table as a Structured Streaming source, keeps per-key
state in the state store between micro-batches, checkpoints under the shared
folder, and returns the table it wrote. Rerunning with the same checkpoint
only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.session import run_dir
from basketlab.sources.tables import Tables
from basketlab.streaming import cart_demand, cart_stream, notifications, status_stream


def status_change_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Real status changes per order from the status stream, late events flagged."""
    out = out_dir or run_dir(spark, "status_change_stream")
    return status_stream.run_status_changes(spark, base_dir, f"{out}/changes",
                                            f"{out}/_checkpoint", files_per_batch)


STATUS_CHANGE_STREAM_SQL = r"""
WITH ev AS (SELECT * FROM (
  SELECT event_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at, arrived_at
  FROM (SELECT DISTINCT ON (event_id) * FROM status_log ORDER BY event_id))
  WHERE status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'failed',
                   'return_requested', 'returned', 'refunded')),
m AS (SELECT *, coalesce(changed_at < max(changed_at) OVER (PARTITION BY order_id ORDER BY arrived_at, event_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM ev),
c AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY arrived_at, event_id) AS old_status FROM m WHERE NOT late)
SELECT event_id, order_id, old_status, status AS new_status, changed_at, false AS late FROM c
WHERE old_status IS DISTINCT FROM status
UNION ALL SELECT event_id, order_id, NULL, status, changed_at, true FROM m WHERE late
"""


def cart_state_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Cart contents kept up to date from the cart command stream."""
    out = out_dir or run_dir(spark, "cart_state_stream")
    products = Tables(spark, base_dir).products
    return cart_stream.run_cart_state(spark, base_dir, products, f"{out}/contents",
                                      f"{out}/_checkpoint", files_per_batch)


def cart_demand_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """What shoppers add to their carts per hour and department, from the cart command stream."""
    out = out_dir or run_dir(spark, "cart_demand_stream")
    return cart_demand.run_cart_demand(spark, base_dir, Tables(spark, base_dir).products, out,
                                       f"{out}/_checkpoint", files_per_batch)


CART_DEMAND_STREAM_SQL = r"""
SELECT date_trunc('hour', e.at) AS hour_start, p.department_id, count(*) AS adds, sum(e.quantity)::bigint AS quantity,
       count(DISTINCT e.cart_id) AS carts
FROM (SELECT DISTINCT ON (event_id) * FROM cart_events ORDER BY event_id) e
JOIN (SELECT DISTINCT product_id, department_id FROM products) p USING (product_id)
WHERE lower(trim(e.command)) = 'add' AND e.quantity > 0
GROUP BY 1, 2
"""


def notification_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Every shopper's unread status notifications, from the status, order and shopper streams."""
    out = out_dir or run_dir(spark, "notification_stream")
    return notifications.run_notifications(spark, base_dir, f"{out}/notifications", f"{out}/_checkpoint", files_per_batch)
