"""Sales reporting: what each department sells per month, and how many shoppers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.plans.orders import ORDERS_CTE, REPRICE_CTE, repriced_lines
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables

NOT_SOLD = ("cancelled", "failed")


def sold_orders(orders: DataFrame) -> DataFrame:
    """Orders with a creation time that were neither cancelled nor failed."""
    return orders.filter(F.col("created_ts").isNotNull() & ~C.status_or_pending("status").isin(*NOT_SOLD))


def monthly_sales(orders: DataFrame, lines: DataFrame, products: DataFrame,
                  departments: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and department.

    ``orders`` has order_id, created_ts and status, ``lines`` are priced. Each
    order is summed up on its own first, so counting distinct orders needs no
    second copy of the lines and a large department is spread over all tasks.
    """
    sold = sold_orders(orders).select("order_id", F.trunc("created_ts", "month").alias("month"))
    per_order = (lines.filter((F.col("price") > 0) & (F.col("quantity") > 0))
                 .join(B.distinct_products(products, ["department_id"]), "product_id")
                 .groupBy("order_id", "department_id")
                 .agg(F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")))
    rows = per_order.join(sold, "order_id").groupBy("month", "department_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    history = Window.partitionBy("department_id").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    return rows.join(departments.select("department_id", "department"), "department_id", "left").select(
        "month", "department_id", "department", "orders", "units", "revenue",
        (F.col("revenue") / F.sum("revenue").over(Window.partitionBy("month"))).alias("share"),
        F.when(follows, F.lag("revenue").over(history)).alias("previous_revenue"))


def sales_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the monthly sales of each department."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "sales_report")
    return sinks.write_table(
        monthly_sales(B.parsed_orders(t.shop_orders, ["status"], B.line_partitions(t.order_lines)),
                      repriced_lines(t.order_lines, t.enriched_products), t.products, t.departments),
        f"{out}/sales")


SALES_REPORT_SQL = "WITH " + ORDERS_CTE + "," + REPRICE_CTE + r""",
r AS (SELECT CAST(date_trunc('month', o.ts) AS DATE) AS month, p.department_id, count(DISTINCT o.order_id) AS orders,
             CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.price * l.quantity) AS revenue
      FROM o JOIN l USING (order_id) JOIN (SELECT DISTINCT product_id, department_id FROM products) p USING (product_id)
      WHERE o.ts IS NOT NULL AND l.price > 0 AND l.quantity > 0
        AND coalesce(lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')), 'pending') NOT IN ('cancelled', 'failed')
      GROUP BY 1, 2)
SELECT r.month, r.department_id, d.department, r.orders, r.units, r.revenue,
       r.revenue / (SELECT sum(revenue) FROM r x WHERE x.month = r.month) AS share, b.revenue AS previous_revenue
FROM r LEFT JOIN departments d USING (department_id)
LEFT JOIN r b ON b.department_id IS NOT DISTINCT FROM r.department_id AND b.month + INTERVAL 1 MONTH = r.month
"""


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Of the shoppers who first ordered in a month, those who ordered in each month since.

    ``orders`` has user_id, created_ts and status. They shrink to one row per
    shopper and month before anything is compared, so no shopper's orders meet in a window.
    """
    months = sold_orders(orders).groupBy("user_id", F.trunc("created_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"))
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    rows = joined.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"))
    first = F.first("active").over(Window.partitionBy("cohort_month").orderBy("month"))
    return rows.withColumn("shoppers", first).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "shoppers", "active", "orders", (F.col("active") / F.col("shoppers")).alias("retention"))


def shopper_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many shoppers of each starting month order again in the months after it."""
    return monthly_retention(B.parsed_orders(Tables(spark, base_dir).shop_orders, ["user_id", "status"]))


SHOPPER_RETENTION_SQL = "WITH " + ORDERS_CTE + r""",
m AS (SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n FROM o
      WHERE ts IS NOT NULL AND coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), 'pending') NOT IN ('cancelled', 'failed')
      GROUP BY 1, 2),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS shoppers FROM c GROUP BY 1)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, s.shoppers,
       count(*) AS active, CAST(sum(m.n) AS BIGINT) AS orders, count(*) / s.shoppers AS retention
FROM m JOIN c ON m.user_id IS NOT DISTINCT FROM c.user_id JOIN s ON s.cohort = c.cohort GROUP BY c.cohort, m.month, s.shoppers
"""
