"""CSV sources: typed reads, quarantine of bad rows, and enrichment file sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV read with a declared schema (no inference).

    Quoted values may hold commas, doubled quotes and line breaks; an empty value
    without quotes and ``\\N`` are null. A file with line breaks in values can't be
    split, so large tables should come as a folder of part files.
    """
    return spark.read.schema(schema).options(
        header=True, mode="PERMISSIVE", multiLine=True, lineSep="\n", escape='"', nullValue="\\N").csv(path)


def read_with_quarantine(spark: SparkSession, path: str,
                         schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split a CSV into rows that fit ``schema`` and quarantined rows.

    Every column is read as text and cast with ``try_cast``; a non-empty value
    that does not cast marks the row bad. Bad rows keep their text and a reason
    naming the failed columns. The load never aborts on bad rows.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = read_csv(spark, path, text_schema)
    casted, failed = _casts(schema)
    tagged = raw.withColumn("_failed", failed)
    good = tagged.filter(F.col("_failed") == "").select(*casted)
    bad = (tagged.filter(F.col("_failed") != "")
           .withColumn("reason", F.concat(F.lit("bad value: "), F.col("_failed")))
           .drop("_failed"))
    return good, bad


def _casts(schema: T.StructType) -> tuple[list[Column], Column]:
    """Text columns cast to their types, and the names of those whose value doesn't fit."""
    casts = [F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})") for f in schema]
    failed = [F.when((F.trim(F.col(f.name)) != "") & c.isNull(), F.lit(f.name)) for f, c in zip(schema, casts)]
    return [c.alias(f.name) for f, c in zip(schema, casts)], F.concat_ws(",", *failed)


def stage_csv(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse a CSV once into a Parquet table; return its good rows and the rejected ones.

    Rejected rows have a reason and their text as JSON (``row``). For wide tables
    read several times this is much faster than ``read_with_quarantine``, where
    the optimizer carries every cast into every filter.
    """
    casted, failed = _casts(schema)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    read_csv(spark, path, text).select(
        *casted, failed.alias("_failed"), F.when(failed != "", F.to_json(F.struct(*schema.names))).alias("_row")) \
        .write.mode("overwrite").parquet(out)
    staged = spark.read.parquet(out)
    return (staged.where("_failed = ''").select(*schema.names),
            staged.where("_failed <> ''").select(F.concat(F.lit("bad value: "), "_failed").alias("reason"),
                                                 F.col("_row").alias("row")))


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill missing columns and null or empty values with defaults.

    A column absent from ``df`` is added with its default; an empty string
    counts as missing.
    """
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
        else:
            c = F.col(name)
            blank = c.cast("string").isNull() | (F.trim(c.cast("string")) == "")
            df = df.withColumn(name, F.when(blank, F.lit(value).cast(df.schema[name].dataType))
                               .otherwise(c))
    return df


ENRICHED_REQUIRED = ("product_id", "product_name", "description", "price", "image_url")


def require_columns(df: DataFrame, required=ENRICHED_REQUIRED) -> DataFrame:
    """Fail the load when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df


def read_enriched_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Union of per-department enrichment CSV files with the source file name kept.

    One Spark scan over the glob; ``source_file`` comes from the file
    metadata. The read fails when a required column is missing.
    """
    schema = T.StructType([
        T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)), T.StructField("image_url", T.StringType())])
    header = spark.read.option("header", True).csv(pattern).columns
    require_columns_names(header)
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(pattern)
    return df.select(F.col("_metadata.file_name").alias("source_file"), *[f.name for f in schema])


def require_columns_names(names) -> None:
    missing = [c for c in ENRICHED_REQUIRED if c not in names]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
