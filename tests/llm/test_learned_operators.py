"""Operators that learn: held-out accuracy, laws of their models, and odd rows."""

import collections
import math
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from basketlab.llm.chunks import remainder
from basketlab.llm.language import NOT_LETTERS, _every_feature, _features, identify_language
from basketlab.llm.mixing_lm import _coded, _contexts, _costs, _grams, fit_mixer, score_texts
from basketlab.llm.mixture import _profiles, rake, sample_mixture, with_topics
from basketlab.llm.toxicity import score_toxicity
from basketlab.llm.words import split_words
from llm.made_up import LOWER, SPACED, documents

# Invented syllables of two languages, and words that make a document offensive.
SYLLABLES = {"xx": ["tha", "wer", "ing", "sho", "ble"], "yy": ["où", "que", "eau", "ñor", "ja"]}


def _prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(["xx", "yy"] * 150)]
    rows += [(900, None, "xx"), (901, "12 34 !", "yy"), (902, "", None), (903, _prose(rng, "xx", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.language.name, r.language.score) for r in
             identify_language(docs, remainder("doc_id", 4) == 2).collect()}
    held_out = [(i, lang) for i, _, lang in rows[:300] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([found[i][0] == lang for i, lang in held_out]) > 0.97
    assert {found[i] for i in (900, 901, 902)} == {("und", 0.0)} and found[903][0] == "xx"
    nothing = identify_language(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert [r[0] for r in nothing.select("language.name").distinct().collect()] == ["und"]


def test_rare_language_is_learned_from_a_large_table(spark):
    rng = random.Random(5)
    rows = [(i, _prose(rng, "yy" if i % 500 == 7 else "xx", 12), "yy" if i % 500 == 7 else "xx") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs, F.lit(False), fit_documents=100).where("lang = 'yy'").select("language.name").collect()
    assert [r[0] for r in found] == ["yy"] * 12


def test_toxicity_finds_documents_and_sentences(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        sentences = [_prose(rng, "xx", 8) for _ in range(rng.randint(1, 9))]
        if i % 5 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["vilexa", "vilexo", "grumbo"])
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (3000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, marks, remainder("doc_id", 5) == 0).collect()}
    held_out = [i for i, _ in rows if got[i].held_out]
    assert np.mean([got[i].predicted == (i % 5 == 0) for i in held_out]) > 0.97
    for i in held_out:
        assert all("vile" in s.sentence or "grumbo" in s.sentence for s in got[i].offending)
    assert got[2000].score == got[2001].score == 0
    none = score_toxicity(docs, marks.limit(0), remainder("doc_id", 5) == 0)
    assert none.where("predicted = 1").count() == 0 and none.count() == 902


def test_toxicity_with_more_labels_than_it_fits_at_once(spark):
    rng = random.Random(8)
    rows = [(i, _prose(rng, "xx", 9) + " vilexa" * (i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(False), fit_documents=200)
    assert {(r.doc_id, r.predicted) for r in got.collect()} == {(i, toxic) for i, _, toxic in rows}


def test_language_model_base_score_and_bits(spark):
    docs = documents(spark)
    rows = [(r.doc_id, SPACED.findall((r.text or "").translate(LOWER)) + ["\n"]) for r in docs.collect()]
    count = collections.Counter(w for i, ws in rows if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(count.values())
    scale = math.log10(total + 0.1 * (len(count) + 1))
    got = sorted(score_texts(docs, remainder("doc_id", 10) == 0).collect(), key=lambda r: r.doc_id)
    for r, (i, words) in zip(got, sorted(rows, key=lambda x: x[0])):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (i, len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10(count[w] + 0.1) - scale for w in words), abs_tol=1e-6)
        assert r.score < 0 and math.isclose(r.bits_per_byte, -r.score / math.log10(2) / r.n_bytes)
    assert sum(r.score for r in got if r.held_out) / sum(r.n_bytes for r in got if r.held_out) > -math.log10(256) * 0.6


def test_mixer_probabilities_lie_between_zero_and_one_and_follow_counts():
    mixer = fit_mixer(pa.array(["the cat sat on the mat " * 5, None, ""]))
    x, level = mixer.inputs(np.array([[[0, 50]] * 4, [[50, 0]] * 4, [[0, 0]] * 4], float))
    one, zero, even = mixer.probability(x, level)
    assert 0 < zero < 0.2 and 0.8 < one < 1 and abs(even - 0.5) < 0.05


def test_every_training_document_has_a_say_in_the_mixer(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng, "xx" if i % 40 else "yy", rng.randint(5, 40)), i % 7 == 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("held_out")).collect()}
    mixer = fit_mixer(pa.array([text for _, text, held_out in rows if not held_out]))
    data, bounds, _, _ = _coded(pa.array([text for _, text, _ in rows]))
    learned = np.repeat([not held_out for _, _, held_out in rows], np.diff(bounds))
    grams, place = np.unique(_grams(data, bounds), return_inverse=True)
    known = _contexts(grams, np.bincount(place, learned, len(grams)).astype(int))
    want = np.add.reduceat(_costs(mixer, known, known.counts)[place], bounds[:-1])
    assert np.allclose([got[i] for i, _, _ in rows], want, rtol=0.01)


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([(s, g, 0, 1 + 10 * s + g) for s in range(3) for g in range(2)],
                                  "source int, lang int, topic int, tokens long")
    targets = {"source": spark.createDataFrame([(0, 2.0), (1, 1.0), (2, 1.0)], "source int, share double"),
               "lang": spark.createDataFrame([(0, 0.5), (1, 0.5)], "lang int, share double")}
    got = rake(cells, targets, 1e-6, 50).toPandas()
    assert np.allclose(got.groupby("source").mass.sum() / got.mass.sum(), [0.5, 0.25, 0.25], atol=1e-4)
    assert np.allclose(got.groupby("lang").mass.sum() / got.mass.sum(), [0.5, 0.5], atol=1e-4)


def test_every_document_has_a_say_in_the_topics(spark):
    rng = random.Random(9)
    rows = [(i, _prose(rng, "xx" if i % 3 else "yy", 40), None, None) for i in range(2600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    profile = _profiles(pa.array([r[1] for r in rows]))[1].astype(float)
    for topics in (docs, docs.repartition(7)):
        got = {r.doc_id: r.topic for r in with_topics(topics, 2).collect()}
        topic = np.array([got[i] for i in range(2600)])
        centres = np.stack([profile[topic == k].sum(0) for k in range(2)])  # of all documents, not of some
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        assert ((profile @ centres.T).argmax(1) == topic).all()


def test_mixture_of_odd_rows(spark):
    docs = documents(spark)
    got = sample_mixture(docs).toPandas()
    assert len(got) == docs.count() and got.probability.between(0, 1).all()
    assert sample_mixture(docs.limit(0)).count() == 0


def test_language_stage_keeps_texts_when_no_language_is_known(spark, scratch):
    docs = spark.createDataFrame([(1, "some words", None), (2, "où", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {1, 2}


def test_language_stage_fills_in_missing_languages(spark, scratch):
    rng = random.Random(7)
    rows = [(i, _prose(rng, lang, 30), lang if i % 5 else None) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, scratch).collect()}
    assert got == {i: ("xx", "yy")[i % 2] for i in range(120)}


def test_mixture_stage_keeps_documents_without_an_id(spark, scratch):
    rng = random.Random(6)
    rows = [(None, _prose(rng, "xx", 20), "xx", "s") for _ in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = corpus_pipeline.mixed(spark, docs, scratch).collect()
    assert 10 < len(got) < 50 and {tuple(r) for r in got} <= set(rows)


def test_pipeline_keeps_columns_and_survives_odd_rows(spark, scratch):
    docs = documents(spark)
    spark.createDataFrame([(1, "nothing like it")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == docs.columns and 0 < got.count() < docs.count()
    assert got.where("text is null or doc_id = 1").count() == 0  # without letters, and a copy
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_features_found_in_pieces_equal_those_found_at_once():
    words = split_words(pa.array(["one two three", None, "", "quatre cinq", "six"]), NOT_LETTERS)
    whole = _features(words, np.arange(len(words.start)))
    for at_once in (1, 4, 100):
        slots, bounds = _every_feature(words, at_once)
        assert slots.tolist() == whole[0].tolist() and bounds.tolist() == whole[1].tolist()
        assert slots.itemsize == 4
