"""What an order reminder suggests: products a shopper would usually have bought again by now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import base as B
from basketlab.plans.orders import LOAD_ORDER_LINES_SQL, ORDERS_CTE, line_rules, with_line_defaults
from basketlab.plans.sales import sold_orders
from basketlab.plans.users import NOW, REMINDER_SCHEDULE_SQL, reminder_schedule
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables


def products_due(purchases: DataFrame, today: dt.date) -> DataFrame:
    """Products whose usual time between two purchases has passed by ``today``.

    ``purchases``: user_id, product_id and the day of each purchase. Several purchases
    on one day count once; a product bought on a single day has no usual time.
    """
    days = purchases.distinct().groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).cast("int").alias("purchase_days"), F.min("day").alias("first"), F.max("day").alias("last_bought"))
    gap = F.datediff("last_bought", "first") / (F.col("purchase_days") - 1)
    return (days.where("purchase_days > 1").withColumn("gap_days", gap)
            .withColumn("due_on", F.date_add("last_bought", F.ceil("gap_days").cast("int")))
            .where(F.col("due_on") <= F.lit(today)).drop("first"))


def reminder_baskets(spark: SparkSession, base_dir: str, now: dt.datetime = NOW,
                     out_dir: str | None = None) -> DataFrame:
    """The products to remind each shopper of who is due for a reminder at ``now``.

    Moves the reminder times of all due shoppers on, also of those with no product due,
    and writes the rows of shoppers who want e-mail apart. Only the orders of due
    shoppers are read on, so the lines meet a small part of all orders.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "reminder_baskets")
    due = reminder_schedule(spark, base_dir, now, f"{out}/schedule").select("user_id", "send_email")
    orders = sold_orders(B.parsed_orders(t.shop_orders, ["user_id", "status"])).where(F.col("created_ts") < F.lit(now)) \
        .join(due, "user_id", "left_semi").select("order_id", "user_id", F.to_date("created_ts").alias("day"))
    lines = with_line_defaults(t.order_lines)
    for _, kept in line_rules():
        lines = lines.where(kept)
    purchases = lines.select("order_id", "product_id").join(orders, "order_id").select("user_id", "product_id", "day")
    names = B.distinct_products(t.products, ["product_name"])
    baskets = sinks.write_table(
        products_due(purchases, now.date()).join(names, "product_id").join(due, "user_id").select(
            "user_id", "product_id", "product_name", "purchase_days", "last_bought", "gap_days", "due_on", "send_email"),
        f"{out}/baskets")
    baskets.where("send_email").write.mode("overwrite").parquet(f"{out}/emails")
    return baskets


REMINDER_BASKETS_SQL = "WITH " + ORDERS_CTE + f""",
due AS ({REMINDER_SCHEDULE_SQL}),
l AS ({LOAD_ORDER_LINES_SQL}),""" + r"""
d AS (SELECT DISTINCT o.user_id, l.product_id, CAST(o.ts AS DATE) AS day FROM l JOIN o USING (order_id)
      WHERE o.ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        AND coalesce(lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')), 'pending') NOT IN ('cancelled', 'failed')),
g AS (SELECT user_id, product_id, count(*) AS n, max(day) AS last, (max(day) - min(day)) / (count(*) - 1) AS gap
      FROM d GROUP BY 1, 2 HAVING count(*) > 1)
SELECT g.user_id, g.product_id, p.product_name, CAST(g.n AS INTEGER) AS purchase_days, g.last AS last_bought, g.gap AS gap_days,
       g.last + CAST(ceil(g.gap) AS INTEGER) AS due_on, due.send_email
FROM g JOIN due USING (user_id) JOIN (SELECT DISTINCT product_id, product_name FROM products) p USING (product_id)
WHERE g.last + CAST(ceil(g.gap) AS INTEGER) <= DATE '2025-07-01'
"""
