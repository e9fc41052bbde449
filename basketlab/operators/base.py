"""Shared building blocks: de-duplicated inputs and chosen rows.

"First row of a group under an ordering" is written as a min/max over a struct
whose leading fields are the sort keys. That is an aggregate with a partial
(map-side) step before the shuffle, so a hot key costs one partial row per
task instead of shipping and sorting the whole group in one task.

De-duplication of tables whose copies are whole-row copies projects the
needed columns first and then takes ``distinct()``: the scan reads only those
columns and the distinct runs as a hash aggregate. Orders and lines are dealt out by
order first, so the distinct and a following join of both share one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions import columns as C


def asc_nulls_last(c) -> list[Column]:
    """Struct fields that sort ``c`` ascending with nulls last."""
    c = C.col_(c)
    return [c.isNull(), c]


def first_by(df: DataFrame, keys: list[str], order: list[Column], payload: list[str],
             pick=F.min) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest (``pick=F.max``: largest).

    ``order`` lists struct fields compared left to right (Spark orders a null
    field before any value).
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p) for p in payload]
    best = pick(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p)
                                                        for p in payload])


# ------------------------------------------------------------------ orders

#: Order lines a task holds at once; de-duplicating and joining them takes up to 1 KB each.
LINES_PER_TASK = 500_000


def line_partitions(order_lines: DataFrame) -> int:
    """Partitions that keep a task's share of the lines equally small at any scale."""
    return max(order_lines.sparkSession.sparkContext.defaultParallelism,
               math.ceil(order_lines.count() / LINES_PER_TASK))


def distinct_orders(shop_orders: DataFrame, cols=None, partitions: int | None = None) -> DataFrame:
    """One row per order_id (rows equal in order_id are copies of each other).

    With ``cols``, only order_id and those columns are kept before the
    de-duplication, so the scan reads only them and the distinct is a hash
    aggregate on a few keys. Orders that are joined with their lines take the
    ``partitions`` of these, so that the join needs no further shuffle.
    """
    if cols is not None:
        shop_orders = shop_orders.select("order_id", *[c for c in cols if c != "order_id"])
    return shop_orders.repartition(*([partitions] if partitions else []), "order_id").distinct()


def parsed_orders(shop_orders: DataFrame, cols=None, partitions: int | None = None) -> DataFrame:
    """Distinct orders with ``created_ts``, the parsed UTC creation time."""
    keep = None if cols is None else ["created_at", *cols]
    return distinct_orders(shop_orders, keep, partitions).withColumn("created_ts", C.parse_created_at("created_at"))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows counted once."""
    return order_lines.repartition(line_partitions(order_lines), "order_id").distinct()


def lines_with_orders(order_lines: DataFrame, shop_orders: DataFrame,
                      eval_sets: tuple[str, ...] | None = ("prior",),
                      order_cols: tuple[str, ...] = ("user_id", "order_number")) -> DataFrame:
    """Distinct lines joined to their distinct order, optionally only some eval sets.

    Lines of unknown orders drop out (inner join).
    """
    orders = distinct_orders(shop_orders, ["eval_set", *order_cols], line_partitions(order_lines))
    if eval_sets is not None:
        orders = orders.filter(F.col("eval_set").isin(*eval_sets))
    orders = orders.select("order_id", *order_cols)
    return distinct_lines(order_lines).join(orders, "order_id")


# --------------------------------------------------------------- shoppers

def chosen_shoppers(shoppers: DataFrame) -> DataFrame:
    """One shopper row per user_id.

    Identical rows count once. Among several distinct rows of an id, a row
    whose first_name is exactly 'Demo' wins, then the latest last_login (a
    null login is the earliest), then the smallest email address.
    """
    rest = [c for c in shoppers.columns if c != "user_id"]
    order = [~F.coalesce(F.col("first_name") == "Demo", F.lit(False)),
             *asc_nulls_last(-F.unix_micros("last_login")), *asc_nulls_last("email_address")]
    return first_by(shoppers, ["user_id"], order, rest)


# ---------------------------------------------------------------- catalog

ENRICHED_ORDER = ("source_file", "price", "description", "image_url")


def chosen_enriched(enriched: DataFrame) -> DataFrame:
    """One enrichment row per product_id: first by source_file, price, description,
    image_url, all ascending with nulls last."""
    order = [f for c in ENRICHED_ORDER for f in asc_nulls_last(c)]
    payload = ["source_file", "product_name", "description", "price", "image_url"]
    return first_by(enriched, ["product_id"], order, payload)


def distinct_products(products: DataFrame, cols=None) -> DataFrame:
    """One row per product_id (rows equal in product_id are copies); with
    ``cols``, only product_id and those columns are kept first."""
    if cols is None:
        return products.distinct()
    return products.select("product_id", *[c for c in cols if c != "product_id"]).distinct()


def catalog(products: DataFrame, departments: DataFrame, aisles: DataFrame,
            enriched: DataFrame) -> DataFrame:
    """Products with known aisle and department, their names and chosen enrichment.

    Price 0 is shown as null. Columns: product_id, product_name, aisle_id,
    aisle, department_id, department, description, price, image_url.
    """
    e = chosen_enriched(enriched).select(
        "product_id", "description", C.zero_as_null("price").alias("price"), "image_url")
    return (distinct_products(products)
            .join(aisles.select("aisle_id", "aisle"), "aisle_id")
            .join(departments.select("department_id", "department"), "department_id")
            .join(e, "product_id", "left")
            .select("product_id", "product_name", "aisle_id", "aisle", "department_id",
                    "department", "description", "price", "image_url"))


# ----------------------------------------------------------------- status

def valid_status_events(status_log: DataFrame) -> DataFrame:
    """Status events counted once per event_id, with a normalised known status.

    Columns: event_id, order_id, status, changed_at, arrived_at.
    """
    return (status_log.dropDuplicates(["event_id"])
            .select("event_id", "order_id", C.norm_status("status").alias("status"),
                    "changed_at", "arrived_at")
            .filter(F.col("status").isNotNull()))


def current_status(status_log: DataFrame) -> DataFrame:
    """Each order's current event: latest changed_at, then earliest arrival, then smallest id."""
    ev = valid_status_events(status_log)
    order = [F.col("changed_at"), -F.unix_micros("arrived_at"), -F.col("event_id")]
    return first_by(ev, ["order_id"], order, ["status", "changed_at", "event_id"], pick=F.max)
