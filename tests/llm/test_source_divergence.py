"""Differences between sources against one SQL statement over dense shares."""

import duckdb
import pytest

from basketlab.llm.source_divergence import SOURCE_DIFFERENCES_SQL, compare_sources, source_differences
from compare import diff, duck_rows, register_views, spark_rows
from llm.made_up import documents, texts
from paths import data_root


def _same(spark, folder):
    con = duckdb.connect()
    register_views(con, folder, ["documents"])
    rows = spark_rows(source_differences(spark, folder))
    assert diff(rows, duck_rows(con, SOURCE_DIFFERENCES_SQL)) is None
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, folder):
    assert _same(spark, f"{data_root()}/{folder}")


def test_made_up_documents_match_sql(spark, scratch):
    """Sources with ties, without terms and without a name, and a language too small to keep a term."""
    rows = [t for t in texts() for _ in range(12)]
    documents(spark, rows).selectExpr(
        "doc_id", "text", "case when doc_id % 90 = 1 then 'few' else lang end lang", "source", "text as term").coalesce(1) \
        .write.parquet(f"{scratch}/documents.parquet")
    rows = _same(spark, scratch)
    assert {r[4] for r in rows if r[0] == "few"} == {0} and any(r[2] == "term" for r in rows)


def test_sources_without_terms_and_no_documents(spark):
    docs = documents(spark, ["", None, "12"])
    assert compare_sources(docs).count() == 0  # every language has one source here
    assert compare_sources(docs.limit(0)).count() == 0
