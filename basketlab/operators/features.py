"""Reorder features over all users at once.

Six user-by-product variants exist because the trainers and the serving path
each count differently; they are kept apart on purpose (a model must be fit
and scored on the same variant). Every variant is one ``groupBy`` over the
order lines joined to their orders; per-user and per-product parts are
separate aggregates joined back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B

FEATURE_COLUMNS = ("up_orders", "up_reorder_count", "up_reorder_ratio", "up_orders_since_last",
                   "user_total_orders", "user_avg_days_between_orders",
                   "user_std_days_between_orders", "user_favorite_dow", "user_favorite_hour",
                   "prod_order_count", "prod_reorder_ratio")

PRIOR_ORDER_COLS = ("user_id", "order_number", "days_since_prior_order")


def prior_orders(shop_orders: DataFrame) -> DataFrame:
    """Distinct orders of the 'prior' set."""
    return B.distinct_orders(shop_orders, ["eval_set", *PRIOR_ORDER_COLS, "order_dow",
                                           "order_hour_of_day"]).filter(F.col("eval_set") == "prior")


def prior_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct lines of prior orders with user_id, order_number and the order's gap."""
    return B.lines_with_orders(order_lines, shop_orders, ("prior",), PRIOR_ORDER_COLS)


def product_features(lines: DataFrame) -> DataFrame:
    """prod_order_count = lines per product; prod_reorder_ratio = mean reordered."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prod_order_count"),
        F.avg("reordered").alias("prod_reorder_ratio"))


def user_features(orders: DataFrame) -> DataFrame:
    """Largest order number, mean and sample std of gaps, modal weekday and hour."""
    return orders.groupBy("user_id").agg(
        F.max("order_number").alias("user_total_orders"),
        F.avg("days_since_prior_order").alias("user_avg_days_between_orders"),
        F.stddev_samp("days_since_prior_order").alias("user_std_days_between_orders"),
        F.mode("order_dow", True).alias("user_favorite_dow"),
        F.mode("order_hour_of_day", True).alias("user_favorite_hour"))


def _up_base(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_orders"),
        F.sum("reordered").alias("_reorder_sum"),
        F.max("order_number").alias("_last_number"))


def _user_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(F.max("order_number").alias("_total"))


def up_vectorised(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines per pair, a boolean 'reordered more than once' flag, orders since last."""
    j = _up_base(lines).join(_user_totals(orders), "user_id")
    return j.select("user_id", "product_id", "up_orders",
                    F.coalesce(F.col("_reorder_sum") > 1, F.lit(False)).alias("up_reorder_count"),
                    (F.col("_total") - F.col("_last_number")).cast("int")
                    .alias("up_orders_since_last"))


def up_chunked(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines per pair, reorder sum, that sum over the user's orders, orders since last."""
    j = _up_base(lines).join(_user_totals(orders), "user_id")
    rsum = F.coalesce(F.col("_reorder_sum"), F.lit(0)).cast("long")
    return j.select("user_id", "product_id", "up_orders", rsum.alias("up_reorder_count"),
                    F.try_divide(rsum.cast("double"), F.col("_total").cast("double"))
                    .alias("up_reorder_ratio"),
                    (F.col("_total") - F.col("_last_number")).cast("int")
                    .alias("up_orders_since_last"))


def feature_matrix(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Pair features joined with user and product features, nulls as 0."""
    up = up_chunked(lines, orders)
    users = user_features(orders)
    prods = product_features(lines)
    j = up.join(users, "user_id", "left").join(prods, "product_id", "left")
    fm = j.select("user_id", "product_id", *FEATURE_COLUMNS)
    return fm.fillna(0)


def up_serving(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Serving features from nested history.

    ``orders``: all of a user's distinct orders (any set, with or without
    lines); ``lines``: lines of prior orders with user_id and order_number.
    Null gaps count as 7.
    """
    gap = F.coalesce(F.col("days_since_prior_order"), F.lit(7.0))
    users = orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("user_total_orders"),
        F.max("order_number").alias("_latest"),
        F.avg(gap).alias("user_avg_days_between_orders"),
        F.stddev_samp(gap).alias("user_std_days_between_orders"),
        F.mode("order_dow", True).alias("user_favorite_dow"),
        F.mode("order_hour_of_day", True).alias("user_favorite_hour"))
    pairs = lines.groupBy("user_id", "product_id").agg(
        F.countDistinct("order_id").alias("up_orders"),
        F.count(F.lit(1)).alias("up_reorder_count"),
        F.max("order_number").alias("_last"))
    j = pairs.join(users, "user_id")
    return j.select(
        "user_id", "product_id", "up_orders", "up_reorder_count",
        F.try_divide(F.col("up_reorder_count").cast("double"),
                     F.col("user_total_orders").cast("double")).alias("up_reorder_ratio"),
        (F.col("_latest") - F.col("_last")).cast("int").alias("up_orders_since_last"),
        "user_total_orders", "user_avg_days_between_orders", "user_std_days_between_orders",
        "user_favorite_dow", "user_favorite_hour")


def up_debug_serving(lines: DataFrame) -> DataFrame:
    """Distinct orders holding the product, implied reorders and their rate."""
    g = lines.groupBy("user_id", "product_id").agg(F.countDistinct("order_id").alias("order_count"))
    rs = F.greatest(F.col("order_count") - 1, F.lit(0)).cast("long")
    return g.select("user_id", "product_id", "order_count", rs.alias("reorder_sum"),
                    (rs / F.greatest(F.col("order_count"), F.lit(1))).cast("double")
                    .alias("reorder_rate"))


def up_debug_training(lines: DataFrame) -> DataFrame:
    """Line count, reorder sum and their ratio per pair."""
    g = lines.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("reorder_sum"))
    return g.withColumn("reorder_rate", F.try_divide(F.col("reorder_sum").cast("double"),
                                                     F.col("order_count").cast("double")))


def user_temporal(orders: DataFrame) -> DataFrame:
    """Time habits: rounded gap stats, preferred day and hour, weekend, morning, regularity."""
    g = orders.groupBy("user_id").agg(
        F.max("order_number").alias("user_total_orders"),
        F.coalesce(C.half_even(F.avg("days_since_prior_order"), 2), F.lit(0.0))
        .alias("user_avg_days_between"),
        F.coalesce(C.half_even(F.stddev_samp("days_since_prior_order"), 2), F.lit(0.0))
        .alias("user_std_days_between"),
        F.mode("order_dow", True).alias("user_preferred_dow"),
        F.mode("order_hour_of_day", True).alias("user_preferred_hour"))
    return g.select(
        "*", F.col("user_preferred_dow").isin(0, 6).cast("int").alias("user_is_weekend_shopper"),
        (F.col("user_preferred_hour") < 12).cast("int").alias("user_is_morning_shopper"),
        (1.0 / (1.0 + F.col("user_std_days_between"))).alias("user_shopping_regularity"))


def product_temporal(lines: DataFrame) -> DataFrame:
    """Per product: lines, rounded reorder rate and count, mean cycle, staple, frequent."""
    g = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_total_orders"),
        F.coalesce(C.half_even(F.avg("reordered"), 3), F.lit(14.0)).alias("product_reorder_rate"),
        F.count("reordered").alias("product_reorder_count"),
        F.coalesce(C.half_even(F.avg("days_since_prior_order"), 3), F.lit(14.0))
        .alias("product_avg_reorder_cycle"))
    return g.select(
        "product_id", "product_total_orders", "product_reorder_rate", "product_reorder_count",
        "product_avg_reorder_cycle",
        (F.col("product_reorder_rate") > 0.5).cast("int").alias("product_is_staple"),
        (F.col("product_avg_reorder_cycle") < 7).cast("int").alias("product_is_frequent"))


def up_temporal(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Loyalty and recency per pair: counts, first/last order, cycle, rate, decay."""
    g = lines.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_order_count"),
        F.sum("reordered").cast("long").alias("up_reorder_sum"),
        F.min("order_number").alias("up_first_order"),
        F.max("order_number").alias("up_last_order"),
        C.half_even(F.avg("days_since_prior_order"), 2).alias("up_avg_days_cycle"))
    j = g.join(_user_totals(orders), "user_id", "left")
    since = (F.col("_total") - F.col("up_last_order")).cast("int")
    out = j.select(
        "user_id", "product_id", "up_order_count", "up_reorder_sum", "up_first_order",
        "up_last_order", "up_avg_days_cycle", since.alias("up_orders_since_last"),
        F.try_divide(F.col("up_reorder_sum").cast("double"), F.col("up_order_count").cast("double"))
        .alias("up_reorder_rate"),
        F.try_divide(F.col("up_order_count").cast("double"), F.col("_total").cast("double"))
        .alias("up_loyalty_score"),
        F.exp(-since / 5.0).alias("up_recency_score"),
        (since <= 3).cast("int").alias("up_is_recent"))
    return out.fillna(0)


# ------------------------------------------------------------------ labels

def train_users(shop_orders: DataFrame) -> DataFrame:
    """Users having an order in the 'train' set."""
    return B.distinct_orders(shop_orders, ["user_id", "eval_set"]).filter(F.col("eval_set") == "train") \
        .select("user_id").distinct()


def truth_pairs(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct (user, product) of the lines of 'train' orders: the next basket."""
    return B.lines_with_orders(order_lines, shop_orders, ("train",), ("user_id",)) \
        .select("user_id", "product_id").distinct()


def training_labels(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Candidate pairs (prior pairs of train users) labelled 1 when in the next basket."""
    cands = prior_lines(order_lines, shop_orders).select("user_id", "product_id").distinct() \
        .join(train_users(shop_orders), "user_id", "left_semi")
    truth = truth_pairs(order_lines, shop_orders).withColumn("_t", F.lit(1))
    return cands.join(truth, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.coalesce("_t", F.lit(0)).alias("label"))


def split_side(user, fraction: float = 0.8, seed: int = 17) -> F.Column:
    """'fit' or 'validation' from a hash of the user id alone (any partitioning agrees)."""
    bucket = F.pmod(F.xxhash64(C.col_(user), F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < int(round(fraction * 1_000_000)), F.lit("fit")) \
        .otherwise(F.lit("validation"))


# ------------------------------------------------------------ meta features

BASKET_THRESHOLDS = (0.16, 0.20, 0.26)


def meta_features(scores: DataFrame, thresholds=BASKET_THRESHOLDS,
                  stats=("mean", "max", "min"), prob: str = "probability") -> DataFrame:
    """Per user, for each threshold: statistics of probabilities strictly above it.

    All thresholds in one aggregate pass; a statistic with no probability above
    its threshold is 0.
    """
    aggs = []
    p = F.col(prob)
    for i, t in enumerate(thresholds):
        above = F.when(p > F.lit(t), p)
        for s in stats:
            if s == "mean":
                aggs.append(F.coalesce(F.avg(above), F.lit(0.0)).alias(f"thres{i}_mean"))
            elif s == "max":
                aggs.append(F.coalesce(F.max(above), F.lit(0.0)).alias(f"thres{i}_max"))
            elif s == "min":
                aggs.append(F.coalesce(F.min(above), F.lit(0.0)).alias(f"thres{i}_min"))
            elif s == "count":
                aggs.append(F.count(above).alias(f"thres{i}_count"))
    return scores.groupBy("user_id").agg(*aggs)


def f1_per_user(scores: DataFrame, truth: DataFrame, thresholds=BASKET_THRESHOLDS,
                prob: str = "probability") -> DataFrame:
    """Precision, recall and F1 of each threshold basket against the true basket.

    One row per (user, threshold index) for users with candidates at that
    threshold or with true items; undefined values are 0.
    """
    levels = F.array(*[F.struct(F.lit(i).alias("threshold_index"), F.lit(float(t)).alias("t"))
                       for i, t in enumerate(thresholds)])
    marked = scores.join(truth.withColumn("_hit", F.lit(1)), ["user_id", "product_id"], "left")
    cand = (marked.select("user_id", prob, "_hit", F.inline(levels))
            .filter(F.col(prob) > F.col("t"))
            .groupBy("user_id", "threshold_index")
            .agg(F.count(F.lit(1)).alias("_c"), F.count("_hit").alias("tp")))
    actual = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("_a"))
    act_rows = actual.select("user_id", "_a", F.inline(levels)).drop("t")
    j = cand.join(act_rows, ["user_id", "threshold_index"], "full_outer")
    tp = F.coalesce("tp", F.lit(0)).cast("long")
    prec = C.safe_div(tp, F.col("_c"))
    rec = C.safe_div(tp, F.col("_a"))
    out = j.select("user_id", "threshold_index", tp.alias("tp"), prec.alias("precision"),
                   rec.alias("recall"))
    return out.withColumn("f1", C.safe_div(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))


def best_threshold(f1s: DataFrame, candidates_at_first: DataFrame) -> DataFrame:
    """Per user with a candidate at the first threshold: index of the best F1 (ties lowest)."""
    best = B.first_by(f1s, ["user_id"], [F.col("f1"), -F.col("threshold_index")],
                      ["threshold_index", "f1"], pick=F.max)
    return best.join(candidates_at_first, "user_id", "left_semi").select(
        "user_id", F.col("threshold_index").cast("int").alias("best_index"),
        F.col("f1").alias("best_f1"))
