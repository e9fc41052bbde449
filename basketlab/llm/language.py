"""Language of texts by a linear-chain conditional random field over their words.

Each word is labelled with a language from its affixes, its letter trigrams and
the word itself; learned transitions between neighbours let a text change
language in the middle. Forward-backward gives each word's probabilities, and a
text gets the language with the largest share of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import fitted, remainder, whole
from basketlab.llm.words import SMALL, Words, mix, rolling, slices, split_words

NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
AFFIXES = (2, 3, 4)   # bytes at either end of a word
SLOTS = 1 << 17       # of the hashed feature weights
STRETCH = 64          # words labelled together; longer texts are cut into stretches


def _features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of the chosen words, grouped by word, and the bounds between words."""
    start, end = words.start[chosen], words.end[chosen]
    size = end - start
    word, found = [np.arange(len(chosen))], [rolling(words.data, start, end)]
    for affix in AFFIXES:
        word += [np.arange(len(chosen))] * 2
        found.append(rolling(words.data, start, np.minimum(end, start + affix)) + np.uint64(affix))
        found.append(rolling(words.data, np.maximum(start, end - affix), end) + np.uint64(16 + affix))
    room = np.maximum(size - 2, 0)
    at = np.repeat(start - np.cumsum(room) + room, room) + np.arange(room.sum())
    trigram = words.data[at].astype(np.uint64)
    for i in (1, 2):
        trigram |= words.data[at + i].astype(np.uint64) << np.uint64(8 * i)
    word.append(np.repeat(np.arange(len(chosen)), room))
    found.append(trigram + np.uint64(1 << 32))
    word, found = np.concatenate(word), np.concatenate(found)
    order = np.argsort(word, kind="stable")
    return ((mix(found[order]) % np.uint64(SLOTS)).astype(np.int64),
            np.concatenate([[0], np.cumsum(room + 1 + 2 * len(AFFIXES))]))


def _every_feature(words: Words, at_once: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """``_features`` of all words, found for some words at a time, since that takes many times the memory of the result."""
    found, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for i in range(0, len(words.start), at_once):
        slots, bounds = _features(words, np.arange(i, min(i + at_once, len(words.start))))
        found.append(slots.astype(np.int32))
        sizes.append(np.diff(bounds))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def _stretches(words: Words) -> np.ndarray:
    """Word positions in rows of at most STRETCH neighbours of one text; -1 fills up."""
    per_text = -(-words.counts // STRETCH)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.repeat(words.first[:-1], per_text) + number * STRETCH
    stop = np.minimum(start + STRETCH, np.repeat(words.first[1:], per_text))
    at = start[:, None] + np.arange(STRETCH)
    return np.where(at < stop[:, None], at, -1)


class LanguageField:
    """The random field: a weight for each feature and language, and one for each transition."""

    def __init__(self, languages: list[str], weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        n = len(languages)
        self.languages = languages
        self.weights = np.zeros((SLOTS, n), np.float32) if weights is None else weights
        self.steps = np.eye(n) if steps is None else steps

    def emissions(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.empty((0, len(self.languages)))
        return np.add.reduceat(self.weights[slots], bounds[:-1], axis=0)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's languages, and expected transitions, by forward-backward.

        ``scores`` is (time, sequence, language); words past the end have equal scores.
        """
        emit = np.exp(scores - scores.max(-1, keepdims=True))
        step = np.exp(self.steps - self.steps.max())
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(-1, keepdims=True)
        for t in range(1, len(emit)):
            x = (ahead[t - 1] @ step) * emit[t]
            ahead[t] = x / x.sum(-1, keepdims=True)
        for t in range(len(emit) - 2, -1, -1):
            x = (back[t + 1] * emit[t + 1]) @ step.T
            back[t] = x / x.sum(-1, keepdims=True)
        both = ahead * back
        return both / both.sum(-1, keepdims=True), step

    def label(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """All words of the texts and the probabilities of their languages."""
        words = split_words(texts, NOT_LETTERS)
        _, chosen, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        order = np.argsort(chosen)  # spans must be in order to be hashed
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        scores = self.emissions(*_features(words, chosen[order]))
        rows = _stretches(words)
        out = np.empty((len(words.start), len(self.languages)))
        if len(rows):
            by_word = np.concatenate([scores[rank[which]], np.zeros((1, len(self.languages)))])
            probabilities, _ = self.marginals(by_word[rows.T])
            out[rows[rows >= 0]] = probabilities.transpose(1, 0, 2)[rows >= 0]
        return words, out


def fit_field(texts: pa.Array, languages: np.ndarray, passes: int = 4, batch: int = 512) -> LanguageField:
    """Fit the field to texts whose words all have the text's language.

    Stochastic gradient of the conditional log-likelihood: observed less
    expected features and transitions, with step sizes that adapt to each weight.
    """
    names = sorted(set(languages))
    field = LanguageField(names)
    if len(names) < 2:
        return field
    words = split_words(texts, NOT_LETTERS)
    label = np.searchsorted(names, languages)[words.text]
    rows = _stretches(words)
    slots, bounds = _every_feature(words)
    seen, seen_steps, n = np.full(field.weights.shape, 1e-3), np.full(field.steps.shape, 1e-3), len(names)
    random = np.random.default_rng(1)
    for _ in range(passes):
        for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            at = rows[part]
            use = at >= 0
            flat = at[use]
            size = bounds[flat + 1] - bounds[flat]
            own = slots[np.repeat(bounds[flat] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            scores = np.zeros((*at.shape, n))
            scores[use] = field.emissions(own, np.concatenate([[0], np.cumsum(size)]))
            marginal, step = field.marginals(scores.transpose(1, 0, 2))
            marginal = marginal.transpose(1, 0, 2)
            error = np.eye(n)[label[flat]] - marginal[use]
            each = np.repeat(error, size, axis=0)
            slope = np.stack([np.bincount(own, each[:, k], SLOTS) for k in range(n)], 1) / len(part)
            seen += slope ** 2
            field.weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
            pairs = use[:, 1:]
            x, y = marginal[:, :-1][pairs], marginal[:, 1:][pairs]
            observed = np.bincount(label[at[:, :-1][pairs]] * n + label[at[:, 1:][pairs]], minlength=n * n).reshape(n, n)
            # Each pair's expectation, from its marginals coupled by the transition weights.
            joint = x[:, :, None] * step * y[:, None, :]
            expected = (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            slope = (observed - expected) / max(1, pairs.sum())
            seen_steps += slope ** 2
            field.steps = np.clip(field.steps + 0.1 * slope / np.sqrt(seen_steps), -6, 6)
    return field


def _of_each_language(known: DataFrame, n: int, least: int = 50) -> DataFrame:
    """About ``n`` rows, or all if there are fewer, with rare languages in full.

    Languages above a common number of rows are cut to it by a hash of doc_id. It
    is never below ``least``, so that many languages make the sample larger
    instead of leaving some out.
    """
    counts = sorted(known.groupBy("lang").count().collect(), key=lambda r: r["count"])
    left, most = n, 0.0
    for i, row in enumerate(counts):
        most = max(left / (len(counts) - i), least)
        if row["count"] > most:
            break
        left -= row["count"]
    cut = [x for row in counts if row["count"] > most
           for x in (F.lit(row["lang"]), F.lit(int(most / row["count"] * (1 << 30))))]
    if not cut:
        return known
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    return known.where(lot < F.coalesce(F.create_map(*cut)[F.col("lang")], F.lit(1 << 30)))


def identify_language(docs: DataFrame, held_out, fit_documents: int = 1500) -> DataFrame:
    """The columns of ``docs`` and ``language``: its name and score.

    Learns from about ``fit_documents`` documents that have a lang and are not
    ``held_out``, as evenly from all languages as their numbers allow. The name is a lang seen in learning, or "und" where the text is
    null or has no letter, or where there was nothing to learn from; the score
    is the language's share of the words (0 for "und"). Where ``docs`` has a
    column ``language``, it is replaced.
    """
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    def fit(batches):
        rows = whole(batches, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
        field = fit_field(rows["text"], rows["lang"].to_numpy())
        yield pa.RecordBatch.from_pydict({"languages": [field.languages], "weights": [field.weights.tobytes()],
                                          "steps": [field.steps.tobytes()]})

    languages, weights, steps = fitted(_of_each_language(known, fit_documents), fit,
                                       "languages array<string>, weights binary, steps binary")
    n = len(languages)
    field = LanguageField(languages, np.frombuffer(weights, np.float32).reshape(SLOTS, n),
                          np.frombuffer(steps).reshape(n, n))
    docs = docs.withColumn("language", F.lit(None).cast("struct<name: string, score: double>"))
    names = docs.columns

    def label(batches):
        for part in slices(batches, size=SMALL):
            texts = part.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if n:
                words, probability = field.label(texts)
                share = np.stack([np.bincount(words.text, probability[:, k], part.num_rows) for k in range(n)], 1)
                best, score = share.argmax(1), share.max(1) / np.maximum(words.counts, 1)
            found = [{"name": languages[best[i]], "score": min(1.0, float(score[i]))} if n and letters[i]
                     else {"name": "und", "score": 0.0} for i in range(part.num_rows)]
            column = pa.array(found, pa.struct([("name", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([column if x == "language" else part.column(x) for x in names], names)

    return docs.mapInArrow(label, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = remainder("doc_id", 4) == 2
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    return identify_language(docs, held_out).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"))
