"""How the vocabulary of each source differs from the others of its language.

Terms are counted per document by a CountVectorizer whose vocabulary is kept per
language; the counts of a group are sums of its documents' sparse vectors. All
figures are whole numbers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm.words import mix, rolling, slices, split_words, text_bytes
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

#: What stands between terms, which are runs of ASCII letters and characters beyond ASCII.
NO_TERM = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Stands between a language and a term in the common vocabulary; no term holds it.
_BETWEEN = "\x00"
_WHOLE = "decimal(38,0)"  # counts times a billion leave the range of a long on large input


def _terms(batches):
    """The distinct terms of each text in lower case, prefixed with the language."""
    pattern = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # NO_TERM
    for part in slices(batches):
        split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), pattern)
        text, terms = pc.list_parent_indices(split), pc.list_flatten(split)
        there = pc.not_equal(terms, "")
        text, coded = text.filter(there).to_numpy(), terms.filter(there).dictionary_encode()
        text, terms = np.divmod(np.unique(text * (1 << 32) + coded.indices.to_numpy()), 1 << 32)
        terms = pc.binary_join_element_wise(part.column("lang").take(text), coded.dictionary.take(terms), _BETWEEN)
        bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, terms)], ["terms"])


def _keys(terms: np.ndarray, langs, lang_of_term: np.ndarray) -> np.ndarray:
    """64-bit keys of terms, given by their hashes, in their languages."""
    data, bounds = text_bytes(langs)
    return mix(terms ^ mix(rolling(data, bounds[:-1], bounds[1:]))[lang_of_term])


def _vector_sums(batches, vocabulary):
    """Sums of the sparse count vectors of documents, for each source in a batch."""
    keys, index = vocabulary.value
    for part in slices(batches):
        words = split_words(part.column("text"), NO_TERM)
        found = _keys(words.hashes(), part.column("lang"), words.text)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        known = keys[at] == found
        # The vectors: a cell for each document and term, and the term's count.
        cells, counts = np.unique(words.text[known] * (1 << 32) + index[at[known]], return_counts=True)
        doc, term = np.divmod(cells, 1 << 32)
        sums = pa.table({"lang": part.column("lang").take(doc), "source": part.column("source").take(doc),
                         "index": term.astype(np.int32), "n": counts}).group_by(["lang", "source", "index"]).aggregate([("n", "sum")])
        yield from sums.rename_columns(["lang", "source", "index", "n"]).to_batches()


def term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """How often each source uses each kept term: lang, source, term and n.

    A term is kept in a language if at least ``min_docs`` of its documents hold it.
    One vectorizer learns the terms of all languages, each prefixed with its
    language. Its vocabulary, only terms of ``min_docs`` documents, passes through
    Spark's driver and to all tasks; nothing else does.
    """
    spark = docs.sparkSession
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=(1 << 31) - 1).fit(
        docs.select("lang", "text").mapInArrow(_terms, "terms array<string>"))
    path = run_dir(spark, "vocabulary")
    model.write().save(path)
    name, term = F.col("name"), F.substring_index("name", _BETWEEN, -1)
    vocabulary = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "name")).select(
        "index", term.alias("term"), F.left(name, F.length(name) - F.length(term) - 1).alias("lang"))
    rows = vocabulary.toArrow()
    if not rows.num_rows:
        return docs.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n")).limit(0)
    keys = _keys(split_words(rows["term"], NO_TERM).hashes(), rows["lang"], np.arange(rows.num_rows))
    order = np.argsort(keys)
    known = spark.sparkContext.broadcast((keys[order], rows["index"].to_numpy()[order].astype(np.int64)))
    counts = docs.select("lang", "source", "text").mapInArrow(
        lambda batches: _vector_sums(batches, known), "lang string, source string, index int, n long")
    counts = counts.groupBy("lang", "source", "index").agg(F.sum("n").alias("n"))
    return counts.join(vocabulary.drop("lang"), "index").select("lang", "source", "term", "n")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Parts per billion that a term with ``count`` has of ``total``, smoothed by 5 for each of all ``terms``."""
    def whole(c):
        return c.cast(_WHOLE)
    return F.call_function("div", whole(F.lit(1_000_000_000)) * whole(count + 5), whole(total + 5 * terms)) + 1


def _pair_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum of their differences over all terms.

    A term that a source lacks has the same share there as any other that it lacks,
    so only terms that both have are joined. The sum takes all terms as absent from
    both, then corrects for those in one, counted by their share, and for those in both.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pair = [F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b")]
    neither = F.abs(F.col("absent") - F.col("other_absent"))
    base = groups.join(other, "lang").where("source < other").select(
        "lang", *pair, F.when(F.col("terms") > 0, neither * F.col("terms")).otherwise(0).alias("part"))
    shares = cells.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("n"))
    one = shares.join(other, "lang").where("source <> other").select(
        "lang", *pair, (F.col("n") * (F.abs(F.col("share") - F.col("other_absent")) - neither)).alias("part"))
    second = cells.select("lang", "term", F.col("source").alias("other"), F.col("share").alias("other_share"),
                          F.col("absent").alias("other_absent"))
    both = cells.join(second, ["lang", "term"]).where("source < other").select(
        "lang", *pair, (F.abs(F.col("share") - F.col("other_share")) - F.abs(F.col("share") - F.col("other_absent"))
                        - F.abs(F.col("other_share") - F.col("absent")) + neither).alias("part"))
    sums = [x.groupBy("lang", "a", "b").agg(F.sum("part").alias("part")) for x in (base, one, both)]
    return sums[0].unionAll(sums[1]).unionAll(sums[2]).groupBy("lang", "a", "b").agg(F.sum("part").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source differs from every other one of its language, and by which terms.

    ``docs`` has text, lang and source; null counts as empty in each, and further columns
    are not read. Shares are smoothed parts per billion of a source's kept terms. Returns
    lang, source, part, item, value and rank. Part ``pair`` has a row for each other
    source, with the sum of differences over all kept terms, the largest first. Part
    ``term`` has the ``top_terms`` terms that the source uses most above its whole
    language. Ties go to the smaller item. Sources without kept terms take part; where a
    language keeps no term, all its sources differ by 0. No documents give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = write_table(term_counts(docs, min_docs), run_dir(spark, "term_counts"))
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (docs.groupBy("lang", "source").agg(F.lit(0).alias("n"))
              .unionAll(counts.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
              .join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
              .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)))
    groups = write_table(groups, run_dir(spark, "sources"))
    cells = write_table(
        counts.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "absent", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share")),
        run_dir(spark, "term_shares"))

    sums = _pair_sums(cells, groups)
    both_ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    pairs = sums.select("lang", F.inline(both_ways), F.lit("pair").alias("part"), "value")
    usual = whole.join(langs, "lang").select(
        "lang", "term", _share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    terms = cells.join(usual, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of the document table."""
    return compare_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))


SOURCE_DIFFERENCES_SQL = r"""
with docs as (
  select doc_id, coalesce(lang, '') lang, coalesce(source, '') source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') words,
         row_number() over () as row
  from documents),
words as (select row, lang, source, unnest(words) term from docs),
kept as (select lang, term, count(*)::hugeint n from words group by 1, 2 having count(distinct row) >= 30),
langs as (select lang, count(*) v, sum(n) total from kept group by 1),
sources as (select distinct lang, source from docs),
used as (select lang, source, term, count(*)::hugeint n from words join kept using (lang, term) group by 1, 2, 3),
totals as (select s.lang, s.source, coalesce(sum(n), 0) total from sources s left join used using (lang, source) group by 1, 2),
shares as (
  select t.lang, t.source, k.term, coalesce(u.n, 0) n,
         1 + 1000000000 * (coalesce(u.n, 0) + 5) // (t.total + 5 * l.v) p, 1 + 1000000000 * (k.n + 5) // (l.total + 5 * l.v) q
  from totals t join kept k using (lang) join langs l using (lang) left join used u using (lang, source, term)),
pairs as (
  select a.lang, a.source, b.source item, coalesce(sum(abs(x.p - y.p)), 0) value
  from sources a join sources b on a.lang = b.lang and a.source <> b.source
  left join shares x on x.lang = a.lang and x.source = a.source
  left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term
  group by 1, 2, 3),
rows as (
  select lang, source, 'pair' part, item, value from pairs
  union all select lang, source, 'term', term, p - q from shares where n > 0 and p > q)
select lang, source, part, item, value::bigint as value, rank::int as rank
from (select *, row_number() over (partition by lang, source, part order by value desc, item) rank from rows)
where part = 'pair' or rank <= 50
"""
