"""Cart command replay, set-wise.

Commands of one cart are ordered by arrival (arrived_at, event_id). Every
clear, checkout or replace starts a new *segment* of the cart's history; a
replace seeds its segment with its lines. Inside a segment the quantity of a
product is linear in the commands: the last set/remove of the product fixes
a value, and every later valid add adds to it. So a segment's contents are a
``groupBy(cart, segment, product)`` over the commands, with no per-cart loop:

    quantity = coalesce(last set/remove value, replace seed, 0)
               + sum(adds after that set/remove)

The final cart is the contents of the cart's last segment; the contents
just before a checkout are those of the segment the checkout closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

COMMANDS = ("add", "set", "remove", "clear", "replace", "checkout")
CART_LEVEL = ("clear", "replace", "checkout")
NO_SEGMENT = -1


def normalized_commands(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct events with a known command, the product's known flag and the segment.

    Columns: event_id, cart_id, user_id, cmd, product_id, quantity, lines,
    at, arrived_at, known, segment (id of the cart-level command that opened the
    segment holding this event, -1 before any), closes (for cart-level
    commands: the segment they close).
    """
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    ev = (cart_events.dropDuplicates(["event_id"])
          .withColumn("cmd", C.norm_text("command"))
          .filter(F.col("cmd").isin(*COMMANDS))
          .join(known, "product_id", "left")
          .withColumn("known", F.coalesce("known", F.lit(False))))
    ev = ev.withColumn("_opener", F.when(F.col("cmd").isin(*CART_LEVEL), F.col("event_id")))
    s = scan_within(ev, "cart_id", [("arrived_at", False), ("event_id", False)],
                    carry={"_seg": "_opener"}, carry_before={"_prev": "_opener"})
    return s.select("event_id", "cart_id", "user_id", "cmd", "product_id", "quantity", "lines",
                    "at", "arrived_at", "known",
                    F.coalesce("_seg", F.lit(NO_SEGMENT)).alias("segment"),
                    F.coalesce("_prev", F.lit(NO_SEGMENT)).alias("closes"))


def line_commands(cmds: DataFrame, products: DataFrame) -> DataFrame:
    """The valid commands on single products, as cart_id, segment, product_id, cmd, q, arrived_at, event_id.

    A product that a replace puts into the cart is a command 'seed' without arrival
    and event: it comes before all others of its segment, whose id is the replace's.
    """
    known = products.select("product_id").distinct()
    seeds = (cmds.filter(F.col("cmd") == "replace")
             .select("cart_id", "segment", F.explode("lines").alias("l"))
             .select("cart_id", "segment", F.col("l.product_id").alias("product_id"),
                     F.col("l.quantity").alias("q"))
             .filter(F.col("q") > 0)
             .join(known, "product_id", "left_semi")
             .groupBy("cart_id", "segment", "product_id").agg(F.sum("q").alias("q"))
             .select("cart_id", "segment", "product_id", F.lit("seed").alias("cmd"),
                     F.col("q").cast("long").alias("q"), F.lit(None).cast("timestamp").alias("arrived_at"),
                     F.lit(None).cast("long").alias("event_id")))
    q = F.col("quantity")
    line_cmds = cmds.filter(
        ((F.col("cmd") == "add") & F.col("known") & q.isNotNull() & (q > 0))
        | ((F.col("cmd") == "set") & F.col("known") & q.isNotNull())
        | ((F.col("cmd") == "remove") & F.col("product_id").isNotNull())
    ).select("cart_id", "segment", "product_id", "cmd",
             F.when(F.col("cmd") == "remove", F.lit(0)).otherwise(F.greatest(q, F.lit(0)))
             .cast("long").alias("q"), "arrived_at", "event_id")
    return line_cmds.unionByName(seeds)


def segment_contents(cmds: DataFrame, products: DataFrame) -> DataFrame:
    """Contents (quantity > 0) of every (cart, segment): cart_id, segment, product_id, quantity."""
    rows = line_commands(cmds, products)
    keys = ["cart_id", "segment", "product_id"]
    order = F.struct("arrived_at", "event_id")
    # Last set/remove per line (an aggregate with a map-side step), joined back
    # so that only later adds are summed.
    resets = rows.filter(F.col("cmd").isin("set", "remove")).groupBy(*keys).agg(
        F.max(order).alias("_reset"), F.max_by(F.col("q"), order).alias("_rv"))
    g = rows.join(resets, keys, "left").groupBy(*keys).agg(
        F.first("_rv", ignorenulls=True).alias("_rv"),
        F.max(F.when(F.col("cmd") == "seed", F.col("q"))).alias("_seed"),
        F.sum(F.when((F.col("cmd") == "add")
                     & (F.col("_reset").isNull() | (order > F.col("_reset"))), F.col("q")))
        .alias("_adds"),
        F.max(F.col("_reset").isNotNull().cast("int")).alias("_has_reset"))
    base = F.when(F.col("_has_reset") == 1, F.col("_rv")).otherwise(
        F.coalesce("_seed", F.lit(0)))
    qty = base + F.coalesce("_adds", F.lit(0))
    return g.select("cart_id", "segment", "product_id", qty.cast("int").alias("quantity")) \
        .filter(F.col("quantity") > 0)


def fold_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Final contents of every cart: cart_id, user_id, product_id, quantity."""
    cmds = normalized_commands(cart_events, products)
    contents = segment_contents(cmds, products)
    last_seg = cmds.groupBy("cart_id").agg(
        F.max_by("segment", F.struct("arrived_at", "event_id")).alias("segment"),
        F.max("user_id").alias("user_id"))
    return contents.join(last_seg, ["cart_id", "segment"]).select(
        "cart_id", "user_id", "product_id", "quantity")


def checkout_contents(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """For each checkout: event_id, cart_id, user_id, arrived_at and the cart's lines
    just before it as ``items`` (product_id, quantity) ordered by product_id (empty if none)."""
    cmds = normalized_commands(cart_events, products)
    contents = segment_contents(cmds, products)
    per_seg = contents.groupBy("cart_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "quantity"))).alias("items"))
    checkouts = cmds.filter(F.col("cmd") == "checkout").select(
        "event_id", "cart_id", "user_id", "arrived_at", F.col("closes").alias("segment"))
    return checkouts.join(per_seg, ["cart_id", "segment"], "left").select(
        "event_id", "cart_id", "user_id", "arrived_at",
        F.coalesce("items", F.array().cast("array<struct<product_id:bigint,quantity:int>>"))
        .alias("items"))


def cart_changes(cmds: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """What each command changes: cart_id, event_id, and the products and cents it adds to the cart.

    ``prices``: product_id and price; products without one are worth nothing. The sums
    are kept in cents, so they stay exact. Commands that change neither are left out.
    """
    order = [("arrived_at", False), ("event_id", False)]
    added = F.when(F.col("cmd").isin("add", "seed"), F.col("q")).otherwise(F.lit(0))
    lines = line_commands(cmds, products).withColumn("line", F.struct("cart_id", "segment", "product_id")) \
        .withColumn("added", added)
    # After a set or remove a quantity is its value and all that was added since.
    sums = scan_within(lines, "line", order, sum_before={"before": "added"}) \
        .withColumn("before", F.coalesce("before", F.lit(0)))
    sums = sums.withColumn("base", F.when(F.col("cmd").isin("set", "remove"), F.col("q") - F.col("before")))
    steps = scan_within(sums, "line", order, carry={"base_now": "base"}, carry_before={"base_then": "base"})
    then = F.coalesce("base_then", F.lit(0)) + F.col("before")
    now = F.coalesce("base_now", F.lit(0)) + F.col("before") + F.col("added")
    cents = F.coalesce((F.col("price") * 100).cast("long"), F.lit(0))
    changed = (steps.select("cart_id", "segment", "product_id", F.coalesce("event_id", "segment").alias("event_id"),
                            then.alias("then"), now.alias("now"))
               .join(prices, "product_id", "left")
               .groupBy("cart_id", "segment", "event_id").agg(
                   F.sum((F.col("now") > 0).cast("int") - (F.col("then") > 0).cast("int")).alias("products"),
                   F.sum((F.col("now") - F.col("then")) * cents).alias("cents")))
    # A command that closes a segment takes out all that is in it.
    emptied = (changed.groupBy("cart_id", "segment").agg(
                   (-F.sum("products")).alias("products"), (-F.sum("cents")).alias("cents"))
               .join(cmds.where(F.col("cmd").isin(*CART_LEVEL)).select("cart_id", F.col("closes").alias("segment"), "event_id"),
                     ["cart_id", "segment"]))
    return changed.unionByName(emptied).groupBy("cart_id", "event_id").agg(
        F.sum("products").alias("products"), F.sum("cents").alias("cents")).where("products <> 0 or cents <> 0")


def cart_visits(cart_events: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Every stretch of commands during which a cart was not empty.

    Returns cart_id, visit (from 1 within the cart), user_id and started_at of the command
    that filled the cart, ended_at and outcome ('ordered' after a checkout, else 'emptied';
    'open' while there is something in it), products and value just before the end, and
    peak_value. Commands count in order of arrival, so a late one may give an ended_at
    before started_at.
    """
    cmds = write_table(normalized_commands(cart_events, products), run_dir(cart_events.sparkSession, "cart_commands"))
    rows = cart_changes(cmds, products, prices).join(
        cmds.select("event_id", "user_id", "cmd", "at", "arrived_at"), "event_id")
    order = [("arrived_at", False), ("event_id", False)]
    held = scan_within(rows, "cart_id", order, sum_before={"had": "products", "had_cents": "cents"}) \
        .fillna(0, ["had", "had_cents"]) \
        .withColumn("has", F.col("had") + F.col("products")).withColumn("has_cents", F.col("had_cents") + F.col("cents")) \
        .withColumn("starts", (F.col("had") == 0).cast("int"))
    counted = scan_within(held, "cart_id", order, sum_before={"earlier": "starts"})
    start, end = F.col("starts") == 1, F.col("has") == 0
    visits = counted.withColumn("visit", (F.coalesce("earlier", F.lit(0)) + F.col("starts")).cast("int")) \
        .groupBy("cart_id", "visit").agg(
            F.max(F.when(start, F.struct("user_id", "at"))).alias("first"),
            F.max(F.when(end, F.struct("at", "cmd", "had", "had_cents"))).alias("end"),
            F.max_by(F.struct("has", "has_cents"), F.struct("arrived_at", "event_id")).alias("last"),
            F.max("has_cents").alias("peak"))
    ended = F.col("end").isNotNull()
    return visits.select(
        "cart_id", "visit", "first.user_id", F.col("first.at").alias("started_at"), F.col("end.at").alias("ended_at"),
        F.when(~ended, "open").when(F.col("end.cmd") == "checkout", "ordered").otherwise("emptied").alias("outcome"),
        F.when(ended, F.col("end.had")).otherwise(F.col("last.has")).cast("int").alias("products"),
        (F.when(ended, F.col("end.had_cents")).otherwise(F.col("last.has_cents")) / 100).alias("value"),
        (F.col("peak") / 100).alias("peak_value"))
