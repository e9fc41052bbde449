"""Feature, label and split jobs for the next-basket model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.operators import features as FT
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.tables import Tables


def _prior(t: Tables) -> tuple[DataFrame, DataFrame]:
    return FT.prior_lines(t.order_lines, t.shop_orders), FT.prior_orders(t.shop_orders)


# DuckDB text of the prior lines and orders shared by the feature oracles.
PRIOR_CTE = """
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
po AS (SELECT * FROM o WHERE eval_set = 'prior'),
pl AS (SELECT l.*, po.user_id, po.order_number, po.days_since_prior_order
       FROM (SELECT DISTINCT * FROM order_lines) l JOIN po USING (order_id))"""


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: prior lines and mean reorder flag."""
    lines, _ = _prior(Tables(spark, base_dir))
    return FT.product_features(lines)


PRODUCT_FEATURES_SQL = "WITH " + PRIOR_CTE + """
SELECT product_id, count(*) AS prod_order_count, avg(reordered) AS prod_reorder_ratio
FROM pl GROUP BY 1
"""


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: largest prior order number, gap mean and sample deviation, modal day and hour."""
    return FT.user_features(FT.prior_orders(Tables(spark, base_dir).shop_orders))


_MODES_CTE = """
dm AS (SELECT user_id, order_dow AS v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_dow) AS r
       FROM {src} GROUP BY user_id, order_dow),
hm AS (SELECT user_id, order_hour_of_day AS v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_hour_of_day) AS r
       FROM {src} GROUP BY user_id, order_hour_of_day)"""

USER_FEATURES_SQL = "WITH " + PRIOR_CTE + "," + _MODES_CTE.format(src="po") + """,
u AS (SELECT user_id, max(order_number) AS user_total_orders,
             avg(days_since_prior_order) AS user_avg_days_between_orders,
             stddev_samp(days_since_prior_order) AS user_std_days_between_orders FROM po GROUP BY 1)
SELECT u.*, dm.v AS user_favorite_dow, hm.v AS user_favorite_hour
FROM u JOIN dm ON dm.user_id = u.user_id AND dm.r = 1 JOIN hm ON hm.user_id = u.user_id AND hm.r = 1
"""


def up_features_vectorised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair features of the vectorised trainer (boolean reorder flag)."""
    lines, orders = _prior(Tables(spark, base_dir))
    return FT.up_vectorised(lines, orders)


_UP_CTE = """,
ut AS (SELECT user_id, max(order_number) AS total FROM po GROUP BY 1),
up AS (SELECT user_id, product_id, count(*) AS n, sum(reordered) AS rs, max(order_number) AS last_n
       FROM pl GROUP BY 1, 2)"""

UP_FEATURES_VECTORISED_SQL = "WITH " + PRIOR_CTE + _UP_CTE + """
SELECT up.user_id, up.product_id, up.n AS up_orders, coalesce(up.rs > 1, false) AS up_reorder_count,
       CAST(ut.total - up.last_n AS INTEGER) AS up_orders_since_last
FROM up JOIN ut USING (user_id)
"""


def up_features_chunked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair features of the memory-bounded trainer (reorder sum and ratio)."""
    lines, orders = _prior(Tables(spark, base_dir))
    return FT.up_chunked(lines, orders)


UP_FEATURES_CHUNKED_SQL = "WITH " + PRIOR_CTE + _UP_CTE + """
SELECT up.user_id, up.product_id, up.n AS up_orders, CAST(coalesce(up.rs, 0) AS BIGINT) AS up_reorder_count,
       coalesce(up.rs, 0) / ut.total AS up_reorder_ratio,
       CAST(ut.total - up.last_n AS INTEGER) AS up_orders_since_last
FROM up JOIN ut USING (user_id)
"""


def feature_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training feature table from raw orders and lines (prior only), nulls as 0.

    Writes the feature table and the user keysets side by side and returns the
    written feature table.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "feature_matrix")
    lines, orders = _prior(t)
    fm = sinks.write_table(FT.feature_matrix(lines, orders), f"{out}/features")
    keysets(t.shop_orders).write.mode("overwrite").parquet(f"{out}/keysets")
    return fm


FEATURE_MATRIX_CTE = PRIOR_CTE + _UP_CTE + "," + _MODES_CTE.format(src="po") + """,
uf AS (SELECT u.*, dm.v AS user_favorite_dow, hm.v AS user_favorite_hour FROM
       (SELECT user_id, max(order_number) AS user_total_orders,
               avg(days_since_prior_order) AS user_avg_days_between_orders,
               stddev_samp(days_since_prior_order) AS user_std_days_between_orders FROM po GROUP BY 1) u
       JOIN dm ON dm.user_id = u.user_id AND dm.r = 1 JOIN hm ON hm.user_id = u.user_id AND hm.r = 1),
pf AS (SELECT product_id, count(*) AS prod_order_count, avg(reordered) AS prod_reorder_ratio FROM pl GROUP BY 1),
fm AS (SELECT up.user_id, up.product_id, up.n AS up_orders, CAST(coalesce(up.rs, 0) AS BIGINT) AS up_reorder_count,
       coalesce(coalesce(up.rs, 0) / ut.total, 0) AS up_reorder_ratio,
       CAST(ut.total - up.last_n AS INTEGER) AS up_orders_since_last,
       coalesce(uf.user_total_orders, 0) AS user_total_orders,
       coalesce(uf.user_avg_days_between_orders, 0) AS user_avg_days_between_orders,
       coalesce(uf.user_std_days_between_orders, 0) AS user_std_days_between_orders,
       coalesce(uf.user_favorite_dow, 0) AS user_favorite_dow,
       coalesce(uf.user_favorite_hour, 0) AS user_favorite_hour,
       coalesce(pf.prod_order_count, 0) AS prod_order_count,
       coalesce(pf.prod_reorder_ratio, 0) AS prod_reorder_ratio
FROM up JOIN ut USING (user_id) LEFT JOIN uf ON uf.user_id = up.user_id LEFT JOIN pf ON pf.product_id = up.product_id)"""

FEATURE_MATRIX_SQL = "WITH " + FEATURE_MATRIX_CTE + " SELECT * FROM fm"


def up_features_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair features as served from nested history, with the user columns."""
    t = Tables(spark, base_dir)
    orders = B.distinct_orders(t.shop_orders, ["user_id", "order_number", "days_since_prior_order", "order_dow",
                                               "order_hour_of_day"])
    lines, _ = _prior(t)
    return FT.up_serving(lines, orders)


UP_FEATURES_SERVING_SQL = "WITH " + PRIOR_CTE + "," + _MODES_CTE.format(src="o") + """,
u AS (SELECT user_id, count(DISTINCT order_id) AS user_total_orders, max(order_number) AS latest,
             avg(coalesce(days_since_prior_order, 7)) AS user_avg_days_between_orders,
             stddev_samp(coalesce(days_since_prior_order, 7)) AS user_std_days_between_orders FROM o GROUP BY 1),
p AS (SELECT user_id, product_id, count(DISTINCT order_id) AS up_orders, count(*) AS up_reorder_count,
             max(order_number) AS last_n FROM pl GROUP BY 1, 2)
SELECT p.user_id, p.product_id, p.up_orders, p.up_reorder_count, p.up_reorder_count / u.user_total_orders AS up_reorder_ratio,
       CAST(u.latest - p.last_n AS INTEGER) AS up_orders_since_last, u.user_total_orders,
       u.user_avg_days_between_orders, u.user_std_days_between_orders, dm.v AS user_favorite_dow, hm.v AS user_favorite_hour
FROM p JOIN u USING (user_id) JOIN dm ON dm.user_id = p.user_id AND dm.r = 1 JOIN hm ON hm.user_id = p.user_id AND hm.r = 1
"""


def up_features_debug_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """The debug model's three features as served (distinct orders based)."""
    lines, _ = _prior(Tables(spark, base_dir))
    return FT.up_debug_serving(lines)


UP_FEATURES_DEBUG_SERVING_SQL = "WITH " + PRIOR_CTE + """
SELECT user_id, product_id, count(DISTINCT order_id) AS order_count,
       CAST(greatest(count(DISTINCT order_id) - 1, 0) AS BIGINT) AS reorder_sum,
       greatest(count(DISTINCT order_id) - 1, 0) / greatest(count(DISTINCT order_id), 1) AS reorder_rate
FROM pl GROUP BY 1, 2
"""


def up_features_debug_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The debug model's three features as trained, over prior and train lines."""
    t = Tables(spark, base_dir)
    lines = B.lines_with_orders(t.order_lines, t.shop_orders, ("prior", "train"), ("user_id",))
    return FT.up_debug_training(lines)


UP_FEATURES_DEBUG_TRAINING_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id),
l AS (SELECT l.*, o.user_id FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id)
      WHERE o.eval_set IN ('prior', 'train'))
SELECT user_id, product_id, count(*) AS order_count, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorder_sum,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM l GROUP BY 1, 2
"""


def user_temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user time habits from prior orders."""
    return FT.user_temporal(FT.prior_orders(Tables(spark, base_dir).shop_orders))


USER_TEMPORAL_FEATURES_SQL = "WITH " + PRIOR_CTE + "," + _MODES_CTE.format(src="po") + """,
u AS (SELECT user_id, max(order_number) AS user_total_orders,
             coalesce(round_even(avg(days_since_prior_order), 2), 0) AS user_avg_days_between,
             coalesce(round_even(stddev_samp(days_since_prior_order), 2), 0) AS user_std_days_between
      FROM po GROUP BY 1)
SELECT u.*, dm.v AS user_preferred_dow, hm.v AS user_preferred_hour,
       CAST(dm.v IN (0, 6) AS INTEGER) AS user_is_weekend_shopper,
       CAST(hm.v < 12 AS INTEGER) AS user_is_morning_shopper,
       1.0 / (1.0 + u.user_std_days_between) AS user_shopping_regularity
FROM u JOIN dm ON dm.user_id = u.user_id AND dm.r = 1 JOIN hm ON hm.user_id = u.user_id AND hm.r = 1
"""


def product_temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: lines, reorder rate and count, mean cycle, staple and frequent flags."""
    lines, _ = _prior(Tables(spark, base_dir))
    return FT.product_temporal(lines)


PRODUCT_TEMPORAL_FEATURES_SQL = "WITH " + PRIOR_CTE + """,
g AS (SELECT product_id, count(*) AS product_total_orders,
             coalesce(round_even(avg(reordered), 3), 14) AS product_reorder_rate,
             count(reordered) AS product_reorder_count,
             coalesce(round_even(avg(days_since_prior_order), 3), 14) AS product_avg_reorder_cycle
      FROM pl GROUP BY 1)
SELECT *, CAST(product_reorder_rate > 0.5 AS INTEGER) AS product_is_staple,
       CAST(product_avg_reorder_cycle < 7 AS INTEGER) AS product_is_frequent FROM g
"""


def up_temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair loyalty and recency features from prior lines."""
    lines, orders = _prior(Tables(spark, base_dir))
    return FT.up_temporal(lines, orders)


UP_TEMPORAL_FEATURES_SQL = "WITH " + PRIOR_CTE + """,
ut AS (SELECT user_id, max(order_number) AS total FROM po GROUP BY 1),
g AS (SELECT user_id, product_id, count(*) AS c, sum(reordered) AS s, min(order_number) AS f,
             max(order_number) AS l, round_even(avg(days_since_prior_order), 2) AS cyc FROM pl GROUP BY 1, 2)
SELECT g.user_id, g.product_id, g.c AS up_order_count, CAST(coalesce(g.s, 0) AS BIGINT) AS up_reorder_sum,
       g.f AS up_first_order, g.l AS up_last_order, coalesce(g.cyc, 0) AS up_avg_days_cycle,
       CAST(ut.total - g.l AS INTEGER) AS up_orders_since_last,
       coalesce(g.s / g.c, 0) AS up_reorder_rate, g.c / ut.total AS up_loyalty_score,
       exp(-(ut.total - g.l) / 5.0) AS up_recency_score, CAST(ut.total - g.l <= 3 AS INTEGER) AS up_is_recent
FROM g JOIN ut USING (user_id)
"""


# ------------------------------------------------------------------ labels

def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs of training users labelled by the next (train) basket."""
    t = Tables(spark, base_dir)
    return FT.training_labels(t.order_lines, t.shop_orders)


LABELS_CTE = PRIOR_CTE + """,
tu AS (SELECT DISTINCT user_id FROM o WHERE eval_set = 'train'),
cand AS (SELECT DISTINCT user_id, product_id FROM pl WHERE user_id IN (SELECT user_id FROM tu)),
truth AS (SELECT DISTINCT o.user_id, l.product_id FROM (SELECT DISTINCT * FROM order_lines) l
          JOIN o USING (order_id) WHERE o.eval_set = 'train'),
labels AS (SELECT c.user_id, c.product_id, CAST(t.user_id IS NOT NULL AS INTEGER) AS label
           FROM cand c LEFT JOIN truth t USING (user_id, product_id))"""

TRAINING_LABELS_SQL = "WITH " + LABELS_CTE + " SELECT * FROM labels"


def keysets(shop_orders: DataFrame) -> DataFrame:
    """(split, user_id): 'train' and 'valid' for users with a train order, 'test' for test."""
    o = shop_orders.filter(F.col("eval_set").isin("train", "test")).select("user_id", "eval_set").distinct()
    splits = F.when(F.col("eval_set") == "train", F.array(F.lit("train"), F.lit("valid"))) \
        .otherwise(F.array(F.lit("test")))
    return o.select(F.explode(splits).alias("split"), "user_id").distinct()


def user_split_keysets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, validation and test user sets, persisted as the trainer keeps them."""
    out = out_dir or run_dir(spark, "user_split_keysets")
    return sinks.write_table(keysets(Tables(spark, base_dir).shop_orders), f"{out}/keysets")


USER_SPLIT_KEYSETS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id)
SELECT DISTINCT 'train' AS split, user_id FROM o WHERE eval_set = 'train'
UNION SELECT DISTINCT 'valid', user_id FROM o WHERE eval_set = 'train'
UNION SELECT DISTINCT 'test', user_id FROM o WHERE eval_set = 'test'
"""


def train_validation_split(spark: SparkSession, base_dir: str, fraction: float = 0.8) -> DataFrame:
    """Labelled rows split about 80/20 by a hash of the user id: whole users per side."""
    labels = training_labels(spark, base_dir)
    return labels.select("user_id", "product_id",
                         FT.split_side("user_id", fraction).alias("side"))


def user_sample(spark: SparkSession, base_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """n distinct users with orders, drawn by a seeded hash order (a random permutation
    that is the same for any partitioning)."""
    users = Tables(spark, base_dir).shop_orders.select("user_id").distinct()
    key = F.xxhash64(F.col("user_id"), F.lit(seed))
    return users.orderBy(key, "user_id").limit(n)


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, rows, positives, positive rate and feature count of the training table."""
    t = Tables(spark, base_dir)
    lines, orders = _prior(t)
    labels = FT.training_labels(t.order_lines, t.shop_orders)
    train = labels.join(FT.feature_matrix(lines, orders), ["user_id", "product_id"])
    return train.agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positives"),
        C.safe_div(F.count_if(F.col("label") == 1), F.count(F.lit(1))).alias("positive_rate"),
        F.lit(len(FT.FEATURE_COLUMNS)).alias("feature_count"))


TRAINING_SUMMARY_SQL = "WITH " + LABELS_CTE + """
SELECT count(DISTINCT user_id) AS users, count(*) AS row_count, count(*) FILTER (WHERE label = 1) AS positives,
       coalesce(count(*) FILTER (WHERE label = 1) / nullif(count(*), 0), 0) AS positive_rate, 11 AS feature_count
FROM labels
"""
