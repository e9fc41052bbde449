"""Declared schemas of the shop tables and typed reads.

Every table is read with its declared schema, never inferred, so a change in
the files fails loudly at the scan instead of drifting silently downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _B = T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE_STRUCT = T.StructType([T.StructField("product_id", _L), T.StructField("quantity", _I)])

SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", _L), ("department", _S), ("description", _S),
                           ("image_url", _S), ("parent_id", _L)),
    "aisles": _schema(("aisle_id", _L), ("aisle", _S)),
    "products": _schema(("product_id", _L), ("product_name", _S), ("aisle_id", _L),
                        ("department_id", _L)),
    "enriched_products": _schema(("source_file", _S), ("product_id", _L), ("product_name", _S),
                                 ("description", _S), ("price", T.DecimalType(10, 2)),
                                 ("image_url", _S)),
    "product_lookups": _schema(("product_id", _L), ("fetched_at", _TS), ("payload", _S)),
    "shoppers": _schema(
        ("user_id", _L), ("first_name", _S), ("last_name", _S), ("email_address", _S),
        ("phone_number", _S), ("street_address", _S), ("city", _S), ("postal_code", _S),
        ("country", _S), ("last_login", _TS), ("last_notifications_viewed_at", _TS),
        ("days_between_order_notifications", _I), ("order_notifications_start_date_time", _TS),
        ("order_notifications_next_scheduled_time", _TS), ("last_notification_sent_at", _TS),
        ("pending_order_notification", _B), ("order_notifications_via_email", _B),
        ("metadata", _S)),
    "shop_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("eval_set", _S), ("order_number", _I),
        ("order_dow", _I), ("order_hour_of_day", _I), ("days_since_prior_order", _D),
        ("created_at", _S), ("status", _S), ("tracking_number", _S), ("shipping_carrier", _S),
        ("tracking_url", _S)),
    "order_lines": _schema(("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I),
                           ("reordered", _I), ("quantity", _I), ("price", _D),
                           ("source_file", _S)),
    "status_log": _schema(("event_id", _L), ("order_id", _L), ("status", _S),
                          ("changed_at", _TS), ("arrived_at", _TS), ("note", _S)),
    "cart_events": _schema(("event_id", _L), ("cart_id", _L), ("user_id", _L), ("command", _S),
                           ("product_id", _L), ("quantity", _I),
                           ("lines", T.ArrayType(LINE_STRUCT)), ("at", _TS),
                           ("arrived_at", _TS)),
    "basket_predictions": _schema(("user_id", _L), ("method", _S),
                                  ("predicted", T.ArrayType(_L)), ("scores", T.ArrayType(_D)),
                                  ("actual", _S), ("generated_at", _TS)),
    "basket_feedback": _schema(("feedback_id", _L), ("user_id", _L), ("given_at", _TS),
                               ("accepted", _B), ("predicted_items", T.ArrayType(_L)),
                               ("accepted_items", T.ArrayType(_L))),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Typed Parquet read of one shop table under ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
