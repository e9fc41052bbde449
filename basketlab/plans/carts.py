"""Cart jobs: final carts, cart views and totals, checkouts, cart flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.operators import carts as K
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables


def cart_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay all cart commands into each cart's final contents."""
    t = Tables(spark, base_dir)
    return K.fold_carts(t.cart_events, t.products)


def _cart_lines(t: Tables) -> DataFrame:
    lines = K.fold_carts(t.cart_events, t.products)
    cat = B.catalog(t.products, t.departments, t.aisles, t.enriched_products) \
        .select("product_id", "product_name", "price")
    per_cart = lines.groupBy("cart_id").agg(F.count(F.lit(1)).cast("int").alias("total_items"))
    return lines.join(cat, "product_id", "left").join(per_cart, "cart_id")


def cart_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final cart lines with catalog name and price, and lines per cart."""
    return _cart_lines(Tables(spark, base_dir)).select(
        "cart_id", "user_id", "product_id", "quantity", "product_name", "price", "total_items")


# Cart total rules: (rule, tax rate, fee, free-fee threshold or None).
TOTAL_RULES = (("cart", 0.08, 0.0, None), ("order", 0.18, 7.99, None),
               ("checkout", 0.08, 5.99, 50.0))


def totals(lines: DataFrame, rules=TOTAL_RULES) -> DataFrame:
    """Item count, subtotal, tax, fee and total per cart under each rule."""
    per = lines.groupBy("cart_id").agg(
        F.sum("quantity").cast("long").alias("item_count"),
        F.sum(F.coalesce(F.col("price").cast("double"), F.lit(0.0)) * F.col("quantity"))
        .alias("subtotal"))
    levels = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(tax).alias("rate"),
                                F.lit(fee).alias("base_fee"),
                                F.lit(free).cast("double").alias("free_over"))
                       for r, tax, fee, free in rules])
    x = per.select("cart_id", "item_count", "subtotal", F.inline(levels))
    fee = F.when(F.col("free_over").isNotNull() & (F.col("subtotal") > F.col("free_over")),
                 F.lit(0.0)).otherwise(F.col("base_fee"))
    return x.select("cart_id", "rule", "item_count", "subtotal",
                    (F.col("rate") * F.col("subtotal")).alias("tax"), fee.alias("fee")) \
        .withColumn("total", F.col("subtotal") + F.col("tax") + F.col("fee"))


def cart_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart totals under the cart, order and checkout tax and fee rules."""
    return totals(_cart_lines(Tables(spark, base_dir)))


def users_with_active_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shopper: has any cart, and the number of lines in the final cart."""
    t = Tables(spark, base_dir)
    has = t.cart_events.select("user_id").distinct().withColumn("has_cart", F.lit(True))
    lines = K.fold_carts(t.cart_events, t.products).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cart_lines"))
    return t.shoppers.select("user_id").distinct().join(has, "user_id", "left") \
        .join(lines, "user_id", "left").select(
            "user_id", F.coalesce("has_cart", F.lit(False)).alias("has_cart"),
            F.coalesce("cart_lines", F.lit(0)).alias("cart_lines"))


def unknown_cart_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids requested by add, set or replace that the catalog does not know."""
    t = Tables(spark, base_dir)
    ev = t.cart_events.dropDuplicates(["event_id"]).withColumn("cmd", C.norm_text("command"))
    single = ev.filter(F.col("cmd").isin("add", "set")).select("event_id", "cart_id", "product_id")
    many = ev.filter(F.col("cmd") == "replace").select(
        "event_id", "cart_id", F.explode("lines.product_id").alias("product_id"))
    req = single.unionByName(many).filter(F.col("product_id").isNotNull())
    unknown = req.join(t.products.select("product_id").distinct(), "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(F.countDistinct("event_id").alias("events"),
                                             F.countDistinct("cart_id").alias("carts"))


UNKNOWN_CART_PRODUCTS_SQL = r"""
WITH e AS (SELECT *, lower(regexp_replace(command, '^\s+|\s+$', '', 'g')) AS cmd
           FROM (SELECT DISTINCT ON (event_id) * FROM cart_events ORDER BY event_id)),
r AS (SELECT event_id, cart_id, product_id FROM e WHERE cmd IN ('add', 'set')
      UNION ALL SELECT event_id, cart_id, unnest(lines).product_id FROM e WHERE cmd = 'replace')
SELECT product_id, count(DISTINCT event_id) AS events, count(DISTINCT cart_id) AS carts FROM r
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 1
"""


def checkout_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each checkout becomes a pending order with the cart's lines, numbered after
    the user's existing orders. Empty carts and unknown users are quarantined;
    accepted orders and their lines are appended to the order tables, each
    checkout once, also when the job runs again."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "checkout_orders")
    co = K.checkout_contents(t.cart_events, t.products)
    users = t.shoppers.select("user_id").distinct().withColumn("_u", F.lit(True))
    tagged = sinks.write_table(co.join(users, "user_id", "left").withColumn(
        "reason", F.when(F.size("items") == 0, F.lit("empty cart"))
        .when(F.col("_u").isNull(), F.lit("unknown user"))).drop("_u"), f"{out}/checkouts")
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    ok = tagged.filter(F.col("reason").isNull())
    last = t.shop_orders.groupBy("user_id").agg(F.max("order_number").alias("_max"))
    numbered = scan_within(ok, "user_id", [("arrived_at", False), ("event_id", False)], seq="_n")
    orders = numbered.join(last, "user_id", "left").select(
        "event_id", "user_id",
        (F.coalesce("_max", F.lit(0)) + F.col("_n")).cast("int").alias("order_number"),
        F.size("items").cast("int").alias("total_items"), "items",
        F.lit("pending").alias("status"))
    accepted = sinks.write_table(orders, f"{out}/accepted")
    for rows, path in ((accepted, f"{out}/new_orders"),
                       (accepted.select("event_id", F.inline("items")), f"{out}/new_lines")):
        sinks.append_missing(sinks.stored_table(rows, path), rows, ["event_id"], path)
    return accepted


def cart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cart from its first line to its end: ordered, emptied or still open, and what it was worth."""
    t = Tables(spark, base_dir)
    return K.cart_visits(t.cart_events, t.products, B.chosen_enriched(t.enriched_products).select("product_id", "price"))


def suggest_for_carts(cart_lines: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most similar to any product in each cart, but not in it.

    Similarity is the share of orders with either product that hold both.
    ``cart_lines`` has distinct (cart_id, product_id), ``purchases`` distinct
    (order_id, product_id). A suggestion for a cart of n products is among the
    first k + n neighbours of the product it is similar to, since at most n of
    those before it are in the cart; only these are joined with the carts.
    """
    inside = cart_lines.select("product_id").distinct()
    orders = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    both = (purchases.join(inside, "product_id", "left_semi").select("order_id", F.col("product_id").alias("because_of"))
            .join(purchases, "order_id").filter("because_of <> product_id")
            .groupBy("because_of", "product_id").agg(F.count(F.lit(1)).alias("both")))
    similar = (both.join(orders, "product_id")
               .join(orders.select(F.col("product_id").alias("because_of"), F.col("orders").alias("own")), "because_of")
               .withColumn("similarity", F.col("both") / (F.col("orders") + F.col("own") - F.col("both"))))
    sizes = cart_lines.groupBy("cart_id").agg(F.count(F.lit(1)).alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    closest = Window.partitionBy("because_of").orderBy(F.desc("similarity"), "product_id")
    near = similar.withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= k + most).select(
        "because_of", "product_id", "similarity", "place")
    candidates = (cart_lines.select("cart_id", F.col("product_id").alias("because_of")).join(sizes, "cart_id")
                  .join(near, "because_of").filter(F.col("place") <= k + F.col("size"))
                  .join(cart_lines, ["cart_id", "product_id"], "left_anti")
                  .groupBy("cart_id", "product_id")
                  .agg(F.max(F.struct("similarity", (-F.col("because_of")).alias("minus"))).alias("best")))
    best = Window.partitionBy("cart_id").orderBy(F.desc("best.similarity"), "product_id")
    return candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "cart_id", "rank", "product_id", F.col("best.similarity").alias("similarity"),
        (-F.col("best.minus")).alias("because_of"))


def cart_suggestions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Additions for every cart with lines: what is most often bought with its products."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "cart_suggestions")
    lines = sinks.write_table(K.fold_carts(t.cart_events, t.products).select("cart_id", "product_id").distinct(),
                              f"{out}/cart_lines")
    purchases = sinks.write_table(
        t.order_lines.select("order_id", "product_id").join(t.products.select("product_id").distinct(), "product_id", "left_semi")
        .distinct(), f"{out}/purchases")
    return suggest_for_carts(lines, purchases)
