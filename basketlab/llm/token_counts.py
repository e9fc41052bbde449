"""Token counts with a cache keyed by digests.

The cache holds one row for each distinct text and tokenizer version. Counting
joins the digests of the texts with it, encodes each distinct text that is
missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.words import slices
from basketlab.session import run_dir

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def _tokenizer(model: bytes):
    """A function from texts to token counts for a SentencePiece model."""
    import sentencepiece
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _cached(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; none before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir) if exists else spark.createDataFrame([], CACHE_SCHEMA)
    # Runs that overlapped may both have stored a text; their counts are equal.
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model_path: str, cache_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text under a SentencePiece model.

    ``cache_dir`` is a folder all executors share; it grows by the texts it did
    not know. The tokenizer version is the digest of the model file, so another
    model never finds old counts. Before hashing, a null text becomes the empty
    one; nothing else is normalised, since it could change the count.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). Equal texts are encoded once; rows that repeat stay.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("digest"), text.alias("text"))

    def encode(batches):
        count = _tokenizer(model)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * part.num_rows), part.column("digest"),
                 pa.array(count(part.column("text").to_pylist()), pa.int64())], ["tokenizer", "digest", "n_tokens"])

    missing = texts.select("digest", "text").join(_cached(spark, cache_dir, version), "digest", "left_anti")
    missing.dropDuplicates(["digest"]).mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return (texts.drop("text").join(_cached(spark, cache_dir, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with a cache of this run's own."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                        run_dir(spark, "token_counts"))
