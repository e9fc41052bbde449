"""Start-up load: the shop's text files become the tables of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.plans.catalog import misplaced_products
from basketlab.plans.orders import backfill_created_at, write_checked_lines
from basketlab.plans.status import transitions
from basketlab.plans.users import load_users
from basketlab.sources import sinks
from basketlab.sources.csv import stage_csv
from basketlab.sources.tables import SCHEMAS

#: The files of a store, each ``<name>.csv`` with a header.
FILES = {name: SCHEMAS[name] for name in ("departments", "aisles", "products", "enriched_products", "shoppers",
                                          "order_lines", "status_log")}
FILES["shop_orders"] = T.StructType([f for f in SCHEMAS["shop_orders"] if f.name != "created_at"])
FILES["order_times"] = T.StructType([f for f in SCHEMAS["shop_orders"] if f.name in ("order_id", "created_at")])


def _rejected(source: str, rows: DataFrame) -> DataFrame:
    """Rejected rows of any file in one form: the file, the reason and the row as JSON."""
    values = [c for c in rows.columns if c != "reason"]
    return rows.select(F.lit(source).alias("source"), "reason", F.to_json(F.struct(*values)).alias("row"))


def load_store(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the text files in ``folder`` and return the finished orders.

    Under ``out_dir`` this writes ``catalog``, ``users``, ``orders``,
    ``status_history``, ``lines`` (the order lines with their own quarantine),
    ``order_time_counts`` (orders that got a creation time, and times of
    unknown orders) and ``quarantine``: rows that don't fit their schema or name
    an unknown user, aisle or department. Every table is replaced as a whole,
    so a second run on the same files changes nothing.
    """
    files, rejected = {}, []
    for name, schema in FILES.items():
        files[name], bad = stage_csv(spark, f"{folder}/{name}.csv", schema, f"{out_dir}/staged/{name}")
        rejected.append(bad.select(F.lit(name).alias("source"), "reason", "row"))

    kept, refused = load_users(files["shoppers"])
    users = sinks.write_table(kept.withColumn("external_user_id", C.uuid5_of_id("user_id")), f"{out_dir}/users")
    places = files["aisles"], files["departments"]
    catalog = sinks.write_table(B.catalog(files["products"], places[1], places[0], files["enriched_products"]),
                                f"{out_dir}/catalog")
    orders = B.distinct_orders(files["shop_orders"])
    strangers = orders.join(users, "user_id", "left_anti").withColumn("reason", F.lit("unknown user"))
    rejected += [_rejected("shoppers", refused), _rejected("shop_orders", strangers),
                 _rejected("products", misplaced_products(files["products"], *places))]
    quarantine = rejected[0]
    for rows in rejected[1:]:
        quarantine = quarantine.unionByName(rows)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    accepted = sinks.write_table(orders.join(users, "user_id", "left_semi"), f"{out_dir}/accepted_orders")
    lines = write_checked_lines(files["order_lines"], accepted, catalog, f"{out_dir}/lines")
    events = B.valid_status_events(files["status_log"]).join(accepted, "order_id", "left_semi")
    transitions(events).write.mode("overwrite").parquet(f"{out_dir}/status_history")

    times = files["order_times"].select("order_id", C.parse_created_at("created_at").alias("created_at"))
    timed, counts = backfill_created_at(accepted.withColumn("created_at", F.lit(None).cast("timestamp")), times)
    counts.write.mode("overwrite").parquet(f"{out_dir}/order_time_counts")

    listed = F.when(F.col("listed") > 0, F.col("listed").cast("double")).otherwise(F.col("price"))
    totals = lines.join(catalog.select("product_id", F.col("price").alias("listed")), "product_id") \
        .groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("total_items"),
                                 F.sum(listed * F.col("quantity")).alias("total_price"))
    current = B.current_status(files["status_log"]).select("order_id", F.col("status").alias("logged"))
    finished = timed.join(current, "order_id", "left").join(totals, "order_id", "left") \
        .withColumn("status", F.coalesce("logged", C.status_or_pending("status"))).drop("logged") \
        .fillna({"total_items": 0, "total_price": 0.0})
    return sinks.write_table(finished, f"{out_dir}/orders").select(
        "order_id", "user_id", "created_at", "status", "total_items", "total_price")
