"""Toxicity by multiple-instance learning.

Labels mark whole documents, but a few sentences make a document toxic. Each
sentence gets a score from its words, and a document is toxic unless all its
sentences are harmless (noisy-or). Fitting this to document labels teaches the
model which sentences offend, and it reports them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import fitted, group_starts, remainder, sampled, whole
from basketlab.llm.words import NOT_ALPHANUMERIC, Words, mix, rolling, slices, split_words

SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
#: Besides the word itself, its first so many bytes are features; they catch word families.
STEMS = (4, 5, 6, 7, 8)
FEATURES = 4000  # of the model at most, those most typical of toxic documents


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sentence each word belongs to, and the text each sentence belongs to."""
    if not len(words.start):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.cumsum(SENTENCE_ENDS[words.data])[words.start]
    text = words.text
    new = np.append(True, (ends[1:] != ends[:-1]) | (text[1:] != text[:-1]))
    return np.cumsum(new) - 1, text[new]


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of word positions and their features: the word itself, then its stems."""
    found = [(np.arange(len(words.start)), words.hashes())]
    for size in STEMS:
        long = np.flatnonzero(words.end - words.start > size)
        start = words.start[long]
        found.append((long, mix(rolling(words.data, start, start + size) + np.uint64(size))))
    return found


class SentenceModel:
    """Weights of the features of a sentence, and the bias all sentences share."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def known(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words that have a feature of the model, and which."""
        at, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for place, found in _features(words):
            if len(self.features):
                near = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                same = self.features[near] == found
                at.append(place[same])
                which.append(near[same])
        return np.concatenate(at), np.concatenate(which)

    def log_harmless(self, sentence: np.ndarray, which: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each sentence's score and the logarithm of what it lacks to one."""
        x = np.clip(self.bias + np.bincount(sentence, self.weights[which], n), -30, 30)
        return 1 / (1 + np.exp(-x)), -np.logaddexp(0, x)


def _typical(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Features that occur in clearly more toxic documents than their share of all."""
    n, n_toxic = len(toxic), toxic.sum()
    text, pairs = words.text, []
    for place, found in _features(words):
        order = np.lexsort((text[place], found))
        f, t = found[order], text[place][order]
        new = np.ones(len(f), bool)
        new[1:] = (f[1:] != f[:-1]) | (t[1:] != t[:-1])
        f, t = f[new], t[new]
        starts = group_starts(f)
        if len(starts):
            total, bad = np.diff(np.append(starts, len(f))), np.add.reduceat(toxic[t].astype(float), starts)
            expected = total * n_toxic / n
            score = (bad - expected) / np.sqrt(expected * (1 - n_toxic / n) + 0.5)
            pairs.append((score[(bad >= 3) & (score > 3)], f[starts][(bad >= 3) & (score > 3)]))
    if not pairs:
        return np.empty(0, np.uint64)
    score, found = (np.concatenate(x) for x in zip(*pairs))
    return np.unique(found[np.argsort(-score, kind="stable")[:FEATURES]])


def fit_sentences(texts: pa.Array, toxic: np.ndarray, share: float, steps: int = 300) -> SentenceModel:
    """Fit the noisy-or of sentence scores to document labels.

    ``share`` is the share of toxic documents where the model will be used; the
    classes are weighted to it.
    """
    if not toxic.any() or toxic.all():
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), 30.0 if toxic.any() else -30.0)
    words = split_words(texts, NOT_ALPHANUMERIC)
    model = SentenceModel(_typical(words, toxic), np.empty(0), -5.0)
    model.weights = np.full(len(model.features), 0.5)
    place, which = model.known(words)
    sentence, text = _sentences(words)
    place = sentence[place]
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)
    first, second = np.zeros(len(model.features) + 1), np.zeros(len(model.features) + 1)
    for step in range(1, steps + 1):
        score, log_harmless = model.log_harmless(place, which, len(text))
        clean = np.bincount(text, log_harmless, len(toxic))
        odds = np.where(toxic, 1 / np.maximum(np.expm1(-clean), 1e-9), -1.0) * weight
        slope = odds[text] * score
        pull = np.append(np.bincount(which, slope[place], len(model.features)) - 1e-5 * model.weights, slope.sum())
        first, second = 0.9 * first + 0.1 * pull, 0.99 * second + 0.01 * pull ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model.weights, model.bias = model.weights + move[:-1], model.bias + move[-1]
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out, fit_documents: int = 6000) -> DataFrame:
    """Toxicity of every document and the sentences that cause it.

    ``labels`` has doc_id and toxic (0, 1 or null for unknown); ``held_out`` is a
    column over doc_id of documents whose labels are not learned from. The model
    is fitted on about ``fit_documents`` labelled documents, half of them toxic
    if there are enough.

    Returns doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on) and
    offending (sentences that score 0.5 or more, with their scores). A null or
    empty text has no sentences and scores 0. Without labels of both kinds all
    sentences score alike.
    """
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = sampled(known.where("toxic = 1"), "doc_id", fit_documents // 2).unionAll(
        sampled(known.where("toxic = 0"), "doc_id", fit_documents // 2))

    def fit(batches):
        rows = whole(batches, doc_id=pa.int64(), text=pa.string(), toxic=pa.int32())
        model = fit_sentences(rows["text"], rows["toxic"].to_numpy() == 1, share)
        yield pa.RecordBatch.from_pydict({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()],
                                          "bias": [float(model.bias)]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    features, weights, bias = fitted(sample, fit, "features binary, weights binary, bias double")
    model = SentenceModel(np.frombuffer(features, np.uint64), np.frombuffer(weights), bias)

    def score(batches):
        for part in slices(batches):
            words = split_words(part.column("text"), NOT_ALPHANUMERIC)
            place, which = model.known(words)
            sentence, text = _sentences(words)
            scores, log_harmless = model.log_harmless(sentence[place], which, len(text))
            offending: list[list] = [[] for _ in range(part.num_rows)]
            bounds = np.append(group_starts(sentence), len(sentence))
            for i in np.flatnonzero(scores >= 0.5):
                span = words.data[words.start[bounds[i]]:words.end[bounds[i + 1] - 1]]
                offending[text[i]].append({"sentence": span.tobytes().decode(), "score": float(scores[i])})
            total = -np.expm1(np.bincount(text, log_harmless, part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.clip(total, 0.0, 1.0)),
                 pa.array(offending, _OFFENDING)], ["doc_id", "held_out", "score", "offending"])

    return (docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double, "
                               "offending array<struct<sentence: string, score: double>>")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))


_OFFENDING = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return score_toxicity(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/labels.parquet"), remainder("doc_id", 5) == 0)
