"""A corpus of raw documents made ready for training, stage by stage.

Every stage takes all documents its predecessor kept and returns those it keeps,
with the columns of documents. Stages are written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.contamination import without_matches
from basketlab.llm.language import identify_language
from basketlab.llm.mixture import sample_mixture
from basketlab.llm.near_copies import near_copies
from basketlab.llm.secrets import mask_secrets
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go, and a missing lang is filled in.

    Where no document has a lang, no language can be learned, and all texts with letters stay.
    """
    found = identify_language(docs, F.lit(False))
    name = F.nullif(F.col("language.name"), F.lit("und"))
    return found.where(name.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn(
        "lang", F.coalesce("lang", name)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies; rows that repeat stay once."""
    copies = near_copies(docs, 5, 80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return mask_secrets(docs, vocabulary).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    key = F.coalesce("doc_id", F.xxhash64("text"))  # documents without an id are told apart by their text
    chosen = sample_mixture(docs.withColumn("doc_id", key)).where("sampled").select(F.col("doc_id").alias("chosen_id"))
    return docs.join(chosen.distinct(), key == F.col("chosen_id"), "left_semi").select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", uncontaminated),
    ("secrets", without_secrets),
    ("mixture", mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), run_dir(spark, "corpus"))
    return docs
