"""Catalog jobs: loading, search, paging, counts, enrichment and exports.

Each public function takes ``(spark, base_dir)`` (the folder holding the shop
tables) plus keyword parameters and returns a DataFrame. Constants ending in
``_SQL`` state the same answer in DuckDB SQL over the raw tables; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import base as B
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources import sinks
from basketlab.sources.csv import require_columns
from basketlab.sources.tables import Tables


def _catalog(t: Tables) -> DataFrame:
    return B.catalog(t.products, t.departments, t.aisles, t.enriched_products)


# DuckDB text of the catalog rows, reused by the catalog oracles below.
CATALOG_CTE = """
catalog_rows AS (
  SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
         e.description, CASE WHEN e.price <> 0 THEN e.price END AS price, e.image_url
  FROM (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id) p
  JOIN aisles a ON a.aisle_id = p.aisle_id
  JOIN departments d ON d.department_id = p.department_id
  LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file ASC NULLS LAST,
             price ASC NULLS LAST, description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
      FROM enriched_products) WHERE rn = 1) e ON e.product_id = p.product_id
)"""


# ------------------------------------------------------------------ loading

def misplaced_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products that name an unknown aisle or department, with the reason."""
    known_a = aisles.select("aisle_id", F.lit(True).alias("_a"))
    known_d = departments.select("department_id", F.lit(True).alias("_d"))
    checked = B.distinct_products(products).join(known_a, "aisle_id", "left").join(known_d, "department_id", "left")
    reason = F.concat_ws("; ", F.when(F.col("_a").isNull(), F.lit("unknown aisle")),
                         F.when(F.col("_d").isNull(), F.lit("unknown department")))
    return checked.filter(F.col("_a").isNull() | F.col("_d").isNull()).select(*products.columns, reason.alias("reason"))


def load_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the product catalog.

    Products (one per id) with aisle and department names and their chosen
    enrichment row; products naming an unknown aisle or department go to a
    quarantine table with the reason. Writes ``catalog`` and ``quarantine``
    under ``out_dir`` and returns the written catalog.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "load_catalog")
    misplaced_products(t.products, t.aisles, t.departments).write.mode("overwrite").parquet(f"{out}/quarantine")
    return sinks.write_table(_catalog(t), f"{out}/catalog")


LOAD_CATALOG_SQL = "WITH " + CATALOG_CTE + " SELECT * FROM catalog_rows"


def load_enriched_products(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Load the union of enrichment files as one row per known product.

    Fails when a required column is missing; keeps each row's source file;
    rows of unknown products are quarantined; only products not stored yet
    are appended to the stored table (a rerun appends nothing).
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "load_enriched_products")
    enriched = require_columns(t.enriched_products)
    known = B.distinct_products(t.products, ["product_id"]).select("product_id")
    enriched.join(known, "product_id", "left_anti").withColumn(
        "reason", F.lit("unknown product")).write.mode("overwrite").parquet(f"{out}/quarantine")
    chosen = B.chosen_enriched(enriched).join(known, "product_id", "left_semi").select(
        "product_id", "source_file", "product_name", "description", "price", "image_url")
    stored_path = f"{out}/enriched"
    spark.createDataFrame([], chosen.schema).write.mode("ignore").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    sinks.append_missing(stored, chosen, ["product_id"], stored_path)
    return spark.read.parquet(stored_path)


LOAD_ENRICHED_PRODUCTS_SQL = """
SELECT product_id, source_file, product_name, description, price, image_url FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file ASC NULLS LAST,
         price ASC NULLS LAST, description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
  FROM enriched_products WHERE product_id IN (SELECT product_id FROM products)) WHERE rn = 1
"""


# ------------------------------------------------------------------- search

def filter_catalog(cat: DataFrame, product_id=None, department_id=None, aisle_id=None,
                   categories=None, categories_ci=None, search: str | None = None,
                   min_price=None, max_price=None) -> DataFrame:
    """AND of the optional catalog filters; an absent filter does not filter.

    ``categories`` match department names exactly, ``categories_ci`` ignoring
    case. ``search`` is a case-insensitive substring where % and _ are
    wildcards; a term shorter than 2 characters after trimming is rejected.
    Price bounds are inclusive and drop unpriced products.
    """
    cond = F.lit(True)
    if product_id is not None:
        cond = cond & (F.col("product_id") == product_id)
    if department_id is not None:
        cond = cond & (F.col("department_id") == department_id)
    if aisle_id is not None:
        cond = cond & (F.col("aisle_id") == aisle_id)
    if categories is not None:
        cond = cond & F.col("department").isin(*categories)
    if categories_ci is not None:
        cond = cond & F.lower(F.col("department")).isin(*[c.lower() for c in categories_ci])
    if search is not None:
        if len(search.strip()) < 2:
            raise ValueError("search term must have at least 2 characters")
        cond = cond & C.like_contains("product_name", search)
    if min_price is not None:
        cond = cond & (F.col("price") >= F.lit(min_price).cast("decimal(10,2)"))
    if max_price is not None:
        cond = cond & (F.col("price") <= F.lit(max_price).cast("decimal(10,2)"))
    return cat.filter(cond)


def catalog_search(spark: SparkSession, base_dir: str, department_id=1, aisle_id=None,
                   categories=None, search="or", min_price="2.00",
                   max_price="8.00") -> DataFrame:
    """Catalog rows matching every given filter."""
    cat = _catalog(Tables(spark, base_dir))
    return filter_catalog(cat, department_id=department_id, aisle_id=aisle_id,
                          categories=categories, search=search, min_price=min_price,
                          max_price=max_price).select(
        "product_id", "product_name", "department", "aisle", "price")


CATALOG_SEARCH_SQL = "WITH " + CATALOG_CTE + """
SELECT product_id, product_name, department, aisle, price FROM catalog_rows
WHERE department_id = 1 AND lower(product_name) LIKE '%or%'
  AND price >= 2.00 AND price <= 8.00
"""


def page(df: DataFrame, order: list[str], limit: int, offset: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of ``df`` ordered by ``order``,
    each with its 1-based ``position`` and the exact ``total``.

    The total is a global count folded into the same plan (a one-row
    aggregate cross-joined on a literal key); the page itself is a global
    top-(offset+limit) sort, which Spark plans as a bounded take.
    """
    total = df.agg(F.count(F.lit(1)).alias("total"))
    w = Window.orderBy(*order)
    head = df.orderBy(*order).limit(offset + limit)
    ranked = head.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") > offset).crossJoin(total)


def catalog_page(spark: SparkSession, base_dir: str, max_price="10.00", limit: int = 20,
                 offset: int = 40) -> DataFrame:
    """One page of the filtered catalog by product id, with exact total and flags."""
    cat = filter_catalog(_catalog(Tables(spark, base_dir)), max_price=max_price)
    p = page(cat, ["product_id"], limit, offset)
    return p.select("product_id", "product_name", "price", F.col("position").cast("int"),
                    "total", (F.lit(offset + limit) < F.col("total")).alias("has_next"),
                    F.lit(offset > 0).alias("has_prev"))


CATALOG_PAGE_SQL = "WITH " + CATALOG_CTE + """,
m AS (SELECT product_id, product_name, price,
             row_number() OVER (ORDER BY product_id) AS position,
             count(*) OVER () AS total FROM catalog_rows WHERE price <= 10.00)
SELECT product_id, product_name, price, CAST(position AS INTEGER) AS position, total,
       60 < total AS has_next, true AS has_prev
FROM m WHERE position > 40 AND position <= 60
"""


def catalog_page_approx(spark: SparkSession, base_dir: str, max_price="10.00",
                        limit: int = 20, offset: int = 40) -> DataFrame:
    """Gateway-style page: next flag guessed from a full page, page number from offset."""
    cat = filter_catalog(_catalog(Tables(spark, base_dir)), max_price=max_price)
    head = cat.orderBy("product_id").limit(offset + limit)
    rows = head.withColumn("_pos", F.row_number().over(Window.orderBy("product_id"))) \
        .filter(F.col("_pos") > offset)
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    return rows.crossJoin(n).select(
        "product_id", "product_name", "price", F.lit(offset // limit + 1).alias("page"),
        (F.col("_n") == limit).alias("has_next"), F.lit(offset > 0).alias("has_prev"))


CATALOG_PAGE_APPROX_SQL = "WITH " + CATALOG_CTE + """,
m AS (SELECT product_id, product_name, price FROM catalog_rows WHERE price <= 10.00
      ORDER BY product_id LIMIT 20 OFFSET 40)
SELECT product_id, product_name, price, 3 AS page, (SELECT count(*) FROM m) = 20 AS has_next,
       true AS has_prev FROM m
"""


def _distinct_products_named(t: Tables) -> DataFrame:
    return B.distinct_products(t.products, ["product_id", "product_name"]).select("product_id", "product_name")


def product_name_search(spark: SparkSession, base_dir: str, term: str = "Mi_k",
                        limit: int = 50) -> DataFrame:
    """Products whose name contains ``term`` ignoring case, % and _ as wildcards;
    the ``limit`` smallest ids."""
    if len(term.strip()) < 2:
        raise ValueError("search term must have at least 2 characters")
    p = _distinct_products_named(Tables(spark, base_dir))
    return p.filter(C.like_contains("product_name", term)).orderBy("product_id").limit(limit)


PRODUCT_NAME_SEARCH_SQL = """
SELECT DISTINCT product_id, product_name FROM products
WHERE lower(product_name) LIKE '%mi_k%' ORDER BY product_id LIMIT 50
"""


def product_name_search_literal(spark: SparkSession, base_dir: str,
                                term: str = "smoked") -> DataFrame:
    """Products whose lower-cased name contains the lower-cased term as plain text."""
    p = _distinct_products_named(Tables(spark, base_dir))
    return p.filter(F.lower("product_name").contains(term.lower()))


PRODUCT_NAME_SEARCH_LITERAL_SQL = """
SELECT DISTINCT product_id, product_name FROM products
WHERE contains(lower(product_name), 'smoked')
"""


def category_match_ci(spark: SparkSession, base_dir: str,
                      categories=("bakery", "PRODUCE", "Wine & beer")) -> DataFrame:
    """Catalog products whose department is in the list, ignoring case."""
    cat = _catalog(Tables(spark, base_dir))
    return filter_catalog(cat, categories_ci=list(categories)).select("product_id", "department")


CATEGORY_MATCH_CI_SQL = "WITH " + CATALOG_CTE + """
SELECT product_id, department FROM catalog_rows
WHERE lower(department) IN ('bakery', 'produce', 'wine & beer')
"""


def category_match_exact(spark: SparkSession, base_dir: str,
                         categories=("Bakery", "produce", "Wine & Beer")) -> DataFrame:
    """Catalog products whose department equals a list entry exactly."""
    cat = _catalog(Tables(spark, base_dir))
    return filter_catalog(cat, categories=list(categories)).select("product_id", "department")


CATEGORY_MATCH_EXACT_SQL = "WITH " + CATALOG_CTE + """
SELECT product_id, department FROM catalog_rows
WHERE department IN ('Bakery', 'produce', 'Wine & Beer')
"""


# Price ranges checked against the catalog filter: (name, min, max).
PRICE_RANGES = (("min0_max300", "0", "300"), ("min10_max15", "10", "15"),
                ("min20", "20", None), ("max3", None, "3"), ("none", None, None))


def catalog_price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, lowest and highest price for each of the five standard price ranges.

    One pass: every range is a conditional aggregate over the same scan.
    """
    cat = _catalog(Tables(spark, base_dir))
    aggs = []
    for name, lo, hi in PRICE_RANGES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("price") >= F.lit(lo).cast("decimal(10,2)"))
        if hi is not None:
            cond = cond & (F.col("price") <= F.lit(hi).cast("decimal(10,2)"))
        cond = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(cond).alias(f"{name}__n"),
                 F.min(F.when(cond, F.col("price"))).alias(f"{name}__lo"),
                 F.max(F.when(cond, F.col("price"))).alias(f"{name}__hi")]
    wide = cat.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("range_name"), F.col(f"{n}__n").alias("products"),
                              F.col(f"{n}__lo").alias("lowest"), F.col(f"{n}__hi").alias("highest"))
                     for n, _, _ in PRICE_RANGES])
    return wide.select(F.inline(rows))


CATALOG_PRICE_RANGE_SQL = "WITH " + CATALOG_CTE + """
SELECT 'min0_max300' AS range_name, count(*) AS products, min(price) AS lowest, max(price) AS highest
FROM catalog_rows WHERE price >= 0 AND price <= 300
UNION ALL SELECT 'min10_max15', count(*), min(price), max(price) FROM catalog_rows
WHERE price >= 10 AND price <= 15
UNION ALL SELECT 'min20', count(*), min(price), max(price) FROM catalog_rows WHERE price >= 20
UNION ALL SELECT 'max3', count(*), min(price), max(price) FROM catalog_rows WHERE price <= 3
UNION ALL SELECT 'none', count(*), min(price), max(price) FROM catalog_rows
"""


# ------------------------------------------------------------ lists, counts

def department_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each department's and each aisle's products ranked by name, then id.

    A large department is ranked over several tasks (see ``operators.ordered``).
    """
    t = Tables(spark, base_dir)
    p = (B.distinct_products(t.products)
         .join(t.aisles.select("aisle_id"), "aisle_id", "left_semi")
         .join(t.departments.select("department_id"), "department_id", "left_semi"))
    both = p.select(F.inline(F.array(
        F.struct(F.lit("department").alias("grouping"), F.col("department_id").alias("group_id"),
                 "product_id", "product_name"),
        F.struct(F.lit("aisle").alias("grouping"), F.col("aisle_id").alias("group_id"),
                 "product_id", "product_name"))))
    both = both.withColumn("_g", F.concat_ws(":", "grouping", F.col("group_id").cast("string")))
    ranked = scan_within(both, "_g", [("product_name", False), ("product_id", False)], seq="rank")
    return ranked.select("grouping", "group_id", "product_id", F.col("rank").cast("int").alias("rank"))


DEPARTMENT_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id),
k AS (SELECT * FROM p WHERE aisle_id IN (SELECT aisle_id FROM aisles)
        AND department_id IN (SELECT department_id FROM departments))
SELECT 'department' AS grouping, department_id AS group_id, product_id,
       CAST(row_number() OVER (PARTITION BY department_id ORDER BY product_name , product_id) AS INTEGER) AS rank
FROM k
UNION ALL
SELECT 'aisle', aisle_id, product_id,
       CAST(row_number() OVER (PARTITION BY aisle_id ORDER BY product_name , product_id) AS INTEGER)
FROM k
"""


def department_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products per department (0 if none), with the department's rank by name."""
    t = Tables(spark, base_dir)
    counts = t.products.groupBy("department_id").agg(
        F.countDistinct("product_id").alias("products"))
    w = Window.orderBy("department", "department_id")
    return (t.departments.select("department_id", "department")
            .join(counts, "department_id", "left")
            .select("department_id", "department",
                    F.coalesce("products", F.lit(0)).alias("products"),
                    F.row_number().over(w).cast("int").alias("name_rank")))


DEPARTMENT_PRODUCT_COUNTS_SQL = """
SELECT d.department_id, d.department, coalesce(c.products, 0) AS products,
       CAST(row_number() OVER (ORDER BY d.department , d.department_id) AS INTEGER) AS name_rank
FROM departments d LEFT JOIN (SELECT department_id, count(DISTINCT product_id) AS products
                              FROM products GROUP BY 1) c ON c.department_id = d.department_id
"""


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products, departments and aisles, one row."""
    t = Tables(spark, base_dir)
    p = t.products.agg(F.countDistinct("product_id").alias("total_products"))
    d = t.departments.agg(F.countDistinct("department_id").alias("total_departments"))
    a = t.aisles.agg(F.countDistinct("aisle_id").alias("total_aisles"))
    return p.crossJoin(d).crossJoin(a)


CATALOG_SUMMARY_SQL = """
SELECT (SELECT count(DISTINCT product_id) FROM products) AS total_products,
       (SELECT count(DISTINCT department_id) FROM departments) AS total_departments,
       (SELECT count(DISTINCT aisle_id) FROM aisles) AS total_aisles
"""


def price_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest catalog price (price 0 counts as no price)."""
    return _catalog(Tables(spark, base_dir)).agg(F.min("price").alias("min_price"),
                                                  F.max("price").alias("max_price"))


PRICE_BOUNDS_SQL = "WITH " + CATALOG_CTE + """
SELECT min(price) AS min_price, max(price) AS max_price FROM catalog_rows
"""


def department_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched products, priced ones and their mean price per department and overall.

    Grouping sets give the per-department rows and the overall row in one
    aggregate.
    """
    t = Tables(spark, base_dir)
    e = B.chosen_enriched(t.enriched_products).select("product_id", "price")
    p = B.distinct_products(t.products, ["product_id", "department_id"]).select("product_id", "department_id")
    rows = e.join(p, "product_id").join(
        t.departments.select("department_id", "department"), "department_id")
    priced = F.col("price").isNotNull() & (F.col("price") > 0)
    g = rows.rollup("department_id", "department").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(priced).alias("priced"),
        F.avg(F.when(priced, F.col("price").cast("double"))).alias("mean_price"),
        F.grouping_id().alias("_g"))
    return g.filter((F.col("_g") == 0) | (F.col("_g") == 3)).select(
        F.when(F.col("_g") == 0, F.col("department_id")).alias("department_id"),
        F.when(F.col("_g") == 0, F.col("department")).otherwise(F.lit("ALL")).alias("department"),
        "products", "priced", "mean_price")


DEPARTMENT_PRICE_STATS_SQL = """
WITH e AS (SELECT product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_file ASC NULLS LAST,
         price ASC NULLS LAST, description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
  FROM enriched_products) WHERE rn = 1),
p AS (SELECT DISTINCT ON (product_id) product_id, department_id FROM products ORDER BY product_id),
r AS (SELECT p.department_id, d.department, e.price FROM e JOIN p USING (product_id)
      JOIN departments d ON d.department_id = p.department_id)
SELECT department_id, department, count(*) AS products,
       count(*) FILTER (WHERE price > 0) AS priced,
       avg(CAST(price AS DOUBLE)) FILTER (WHERE price > 0) AS mean_price
FROM r GROUP BY department_id, department
UNION ALL
SELECT NULL, 'ALL', count(*), count(*) FILTER (WHERE price > 0),
       avg(CAST(price AS DOUBLE)) FILTER (WHERE price > 0) FROM r
"""


# --------------------------------------------------------------- names, ids

def clean_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup names: trimmed, ' - ' as a space, registered and trademark signs removed."""
    p = _distinct_products_named(Tables(spark, base_dir))
    return p.select("product_id", C.clean_product_name("product_name").alias("clean_name"))


CLEAN_PRODUCT_NAMES_SQL = r"""
SELECT DISTINCT product_id,
  replace(replace(replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), ' - ', ' '), '®', ''), '™', '') AS clean_name
FROM products
"""


def product_details_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every predicted product id named and placed; unknown ids as 'Product {id}'."""
    t = Tables(spark, base_dir)
    ids = t.basket_predictions.select(F.explode("predicted").alias("product_id")).distinct()
    p = (B.distinct_products(t.products)
         .join(t.aisles.select("aisle_id", "aisle"), "aisle_id", "left")
         .join(t.departments.select("department_id", "department"), "department_id", "left"))
    return ids.join(p, "product_id", "left").select(
        "product_id",
        F.coalesce("product_name", F.concat(F.lit("Product "), F.col("product_id").cast("string")))
        .alias("product_name"), "aisle", "department")


PRODUCT_DETAILS_LOOKUP_SQL = """
WITH ids AS (SELECT DISTINCT unnest(predicted) AS product_id FROM basket_predictions),
p AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id)
SELECT i.product_id, coalesce(p.product_name, 'Product ' || CAST(i.product_id AS VARCHAR)) AS product_name,
       a.aisle, d.department
FROM ids i LEFT JOIN p ON p.product_id = i.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
"""


def price_band_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in price from the name's keyword band for products without an enriched price."""
    t = Tables(spark, base_dir)
    priced = t.enriched_products.filter(F.col("price") > 0).select("product_id")
    p = _distinct_products_named(t).join(priced, "product_id", "left_anti")
    low, high = C.price_band("product_name")
    return p.select("product_id", low.alias("price_low"), high.alias("price_high")).withColumn(
        "price", C.price_in_band("product_id", "price_low", "price_high"))


def catalog_export_by_department(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write enriched catalog rows as one sorted output per department plus one
    consolidated sorted output; return what was written per department."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "catalog_export_by_department")
    rows = _catalog(t).join(t.enriched_products.select("product_id").distinct(),
                            "product_id", "left_semi")
    written = sinks.write_table(rows, f"{out}/rows")
    sinks.write_by_group_csv(written, f"{out}/by_department", "department_id", ["product_id"])
    sinks.write_sorted_csv(written, f"{out}/all", ["product_id"])
    per_dept = written.groupBy("department_id").agg(F.count(F.lit(1)).alias("file_rows"))
    return written.select("department_id", "product_id").join(per_dept, "department_id")


CATALOG_EXPORT_BY_DEPARTMENT_SQL = "WITH " + CATALOG_CTE + """
SELECT department_id, product_id, count(*) OVER (PARTITION BY department_id) AS file_rows
FROM catalog_rows WHERE product_id IN (SELECT product_id FROM enriched_products)
"""


# --------------------------------------------------------------- enrichment

PLACEHOLDER_IMAGE = "https://placehold.co/400x400?text=Product"

_HIT_SCHEMA = ("struct<products: array<struct<generic_name_en: string, generic_name: string, "
               "product_name_en: string, product_name: string, brands: string, "
               "categories_en: string, image_url: string, image_front_url: string, "
               "image_small_url: string>>>")
_DESCRIPTION_FIELDS = ("generic_name_en", "generic_name", "product_name_en", "product_name",
                       "brands", "categories_en")
_IMAGE_FIELDS = ("image_url", "image_front_url", "image_small_url")


def enrich_catalog(products: DataFrame, lookups: DataFrame,
                   placeholder: str = PLACEHOLDER_IMAGE) -> DataFrame:
    """Enrich products from stored lookup replies (latest reply per product).

    Description: first reply field whose trimmed text is longer than 10
    characters, trimmed and cut to 200; else a generated one. Image: first
    non-empty image field, else the placeholder. Price band from the name.
    """
    latest = B.first_by(lookups, ["product_id"],
                        [F.col("fetched_at"), F.col("payload")],
                        ["payload"], pick=F.max)
    hit = F.try_element_at(F.from_json("payload", _HIT_SCHEMA).getField("products"), F.lit(1))
    p = B.distinct_products(products).join(latest, "product_id", "left").withColumn("_hit", hit)
    lower_name = F.lower("product_name")
    desc = None
    for f in _DESCRIPTION_FIELDS:
        v = F.trim(F.col("_hit").getField(f))
        pick = F.when(F.length(v) > 10, F.substring(v, 1, 200))
        desc = pick if desc is None else F.coalesce(desc, pick)
    img = F.coalesce(*[F.when(F.length(F.col("_hit").getField(f)) > 0,
                              F.col("_hit").getField(f)) for f in _IMAGE_FIELDS])
    matched = F.col("_hit").isNotNull()
    low, high = C.price_band("product_name")
    return p.select(
        "product_id", "department_id", matched.alias("matched"),
        F.when(matched, F.coalesce(desc, F.concat(F.lit("Premium "), lower_name,
                                                  F.lit(" - high quality grocery product"))))
        .otherwise(F.concat(F.lit("Quality "), lower_name, F.lit(" - fresh grocery product")))
        .alias("description"),
        F.when(matched, F.coalesce(img, F.lit(placeholder))).otherwise(F.lit(placeholder))
        .alias("image_url"),
        low.alias("price_low"), high.alias("price_high"))


def catalog_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       placeholder: str = PLACEHOLDER_IMAGE) -> DataFrame:
    """Enrich every product, write per-department and consolidated outputs ordered
    by product id, and append products not yet in the enrichment table."""
    t = Tables(spark, base_dir)
    out = out_dir or run_dir(spark, "catalog_enrichment")
    enriched = sinks.write_table(enrich_catalog(t.products, t.product_lookups, placeholder),
                                 f"{out}/enriched")
    sinks.write_by_group_csv(enriched, f"{out}/by_department", "department_id", ["product_id"])
    sinks.write_sorted_csv(enriched, f"{out}/all", ["product_id"])
    appended = f"{out}/appended"
    known = t.enriched_products.select("product_id").unionAll(
        sinks.stored_table(enriched, appended).select("product_id"))
    sinks.append_missing(known, enriched, ["product_id"], appended)
    return enriched
