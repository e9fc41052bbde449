"""Erasing shoppers from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.sources import sinks
from basketlab.sources.tables import Tables, table_path

#: Tables whose rows name a shopper, and those that belong to one through an order.
USER_TABLES = ("shoppers", "shop_orders", "cart_events", "basket_predictions", "basket_feedback")
ORDER_TABLES = ("order_lines", "status_log")


def erase_shoppers(tables: Tables, requests: DataFrame, out: str) -> DataFrame:
    """Write all tables without the shoppers in ``requests`` and report what was removed.

    ``requests`` has a user_id column. Their orders go with them, and the lines and
    status events of these orders. All other rows are written as they are, repeated ones
    and those without an id or a known order included. The folder ``out`` then holds the
    seven tables under their names, ready to take the place of the old ones; erasing the
    same shoppers from them again removes nothing.

    Returns table_name, removed and kept, the rows of each table.
    """
    spark = requests.sparkSession
    users = sinks.write_table(requests.select("user_id").distinct(), f"{out}/_requests")
    orders = sinks.write_table(
        tables.shop_orders.join(users, "user_id", "left_semi").select("order_id").distinct(), f"{out}/_orders")
    report = []
    for names, erased, key in ((USER_TABLES, users, "user_id"), (ORDER_TABLES, orders, "order_id")):
        for name in names:
            rows = getattr(tables, name)
            kept = sinks.write_table(rows.join(erased, key, "left_anti").select(*rows.columns), table_path(out, name))
            # Counting a stored table reads no columns.
            report.append((name, rows.count(), kept.count()))
    counts = spark.createDataFrame(report, "table_name string, total long, kept long")
    return counts.select("table_name", (F.col("total") - F.col("kept")).alias("removed"), "kept")
