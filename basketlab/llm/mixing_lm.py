"""Language-model scores by online logistic mixing of hashed-context predictors.

A text is coded bit by bit. For each of several orders, the bits seen so far in
the current byte and the preceding bytes form a hashed context, whose counts of
ones and zeros over the training corpus predict the next bit. A set of weights,
chosen by how much evidence the two longest contexts have, mixes these
predictions in the logistic domain, and an adaptive probability map refines the
result. Counts, weights and map all come from the whole training corpus: the
weights by Newton's method, whose sums over all texts are a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import from_planes, group_starts, in_chunks, narrow, planes, remainder, widened
from basketlab.llm.words import WHITESPACE, joined, mix, slices, split_words, text_bytes
from basketlab.session import run_dir

#: Lengths of the contexts, in bytes.
ORDERS = (1, 2, 3, 5)
LEVELS = 6          # steps of evidence: 0, 1, 2-3, 4-7, 8-15, 16 or more counts
GATES = LEVELS ** 2
EVEN = 1 / len(ORDERS)  # the weight of every predictor before anything is learned
BINS = 33           # of the adaptive probability map, over log odds from -8 to 8
WORD = np.uint64(1 << 63)  # marks the keys of words; those of contexts lack it
END = WORD                 # the key of the token that ends a text

_LAST = np.arange(7, -1, -1).astype(np.uint64)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes to predict (lower-cased words with a space between them, then an
    end mark) with their bounds, and the keys of all words with theirs."""
    words = split_words(texts, WHITESPACE)
    plain = joined(words, np.ones(len(words.start), bool))
    data, bounds = text_bytes(pc.binary_join_element_wise(plain, pa.scalar("\n", pa.large_string()),
                                                          pa.scalar("", pa.large_string())))
    return data, bounds, words.hashes() & ~np.uint64(1) | WORD, words.first


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte, lowest, below the five bytes before it; nothing reaches into another text."""
    grams = data.astype(np.uint64)
    grams[1:] |= grams[:-1] << np.uint64(8)
    pairs = grams.copy()
    grams[2:] |= pairs[:-2] << np.uint64(16)
    grams[4:] |= pairs[:-4] << np.uint64(32)
    for at in range(max(ORDERS)):
        begins = bounds[:-1][np.diff(bounds) > at] + at
        grams[begins] &= np.uint64((1 << 8 * (at + 1)) - 1)
    return grams


def _tallied(marked: np.ndarray, flag: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys with repetitions, and how many of them carry the flag bit each."""
    marked = np.sort(marked)
    starts = group_starts(marked)
    used = (marked[starts] & np.uint64(flag)) > 0
    return marked[starts] & ~np.uint64(flag), np.diff(np.append(starts, len(marked))) * used


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = group_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


@dataclass
class Contexts:
    """The distinct grams of some texts and the bit contexts they meet.

    Contexts are numbered order by order and bit by bit, so the number of a
    gram's context follows from the gram; a table of all would be far larger.
    """

    grams: np.ndarray
    keys: np.ndarray    # of the contexts
    counts: np.ndarray  # zeros and ones seen in each context
    short: list[tuple[np.ndarray, np.ndarray]]  # for each order, its distinct grams and the place of every gram there
    first: np.ndarray   # order, bit -> its first context

    def index(self, bit: int) -> np.ndarray:
        """The context of every gram at this bit, a column for each order."""
        index = np.empty((len(self.grams), len(ORDERS)), np.int32)
        for i, (short, place) in enumerate(self.short):
            new = np.zeros(len(short), np.int32)
            new[group_starts(short >> np.uint64(8 - bit))[1:]] = 1
            index[:, i] = (np.cumsum(new, dtype=np.int32) + self.first[i, bit])[place]
        return index

    def steps(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Where grams begin that differ before or at this bit, and the bit there.

        Grams between two of them meet the same contexts and the same bit.
        """
        path = self.grams >> _LAST[bit]
        starts = group_starts(path)
        return starts, (path[starts] & np.uint64(1)).astype(np.int32)


def _contexts(grams: np.ndarray, counts: np.ndarray) -> Contexts:
    keys, seen, shorts, n = [], [], [], 0
    first = np.zeros((len(ORDERS), 8), np.int32)
    for i, order in enumerate(ORDERS):
        short, place = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        times = np.bincount(place, counts, len(short)).astype(np.int32)
        shorts.append((short, place.astype(np.int32)))
        for bit in range(8):  # grams with the same context and first bits stand side by side
            path = short >> np.uint64(8 - bit)
            starts = group_starts(path)
            ones = times * ((short >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int32)
            total = np.add.reduceat(times, starts) if len(starts) else times
            ones = np.add.reduceat(ones, starts) if len(starts) else ones
            keys.append(path[starts] | np.uint64((order * 8 + bit) << 56))
            seen.append(np.stack([total - ones, ones], 1))
            first[i, bit] = n
            n += len(starts)
    return Contexts(grams, np.concatenate(keys), np.concatenate(seen), shorts, first)


@dataclass
class Mixer:
    """Weights of the predictors for each gate, and the map that refines their mixture."""

    weights: np.ndarray  # gate, order
    refined: np.ndarray  # gate, bin -> probability

    def inputs(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds from the counts of zeros and ones, and the level of evidence."""
        total = counts.sum(-1)
        level = np.minimum(np.log2(total + 0.5) + 1, LEVELS - 1).astype(np.int8)
        odds = np.log(counts + 0.2)
        return odds[..., 1] - odds[..., 0], level

    def bin(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = (np.clip(x, -7.999, 7.999) + 8) * (BINS - 1) / 16
        return place.astype(np.int64), place % 1

    def gate(self, level: np.ndarray) -> np.ndarray:
        """The set of weights for the evidence of the two longest contexts."""
        return level[..., -1].astype(np.int64) * LEVELS + level[..., -2]

    def mixed(self, x: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weighted log odds of all orders, and the gate that chose the weights."""
        gate = self.gate(level)
        return np.einsum("...k,...k", x, self.weights[gate]), gate

    def probability(self, x: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The probability of a one."""
        mixed, gate = self.mixed(x, level)
        low, part = self.bin(mixed)
        refined = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
        return np.clip((_squash(mixed) + refined) / 2, 1e-6, 1 - 1e-6)


def _evidence(mixer: Mixer, known: Contexts, times: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What some texts say about the mixer, as sums that can be added up over texts.

    ``times`` is how often each gram occurs in them, ``counts`` what the whole
    corpus has in each context. Every position is predicted from the counts of
    all the others: its own occurrence is taken out first, as for a text that was
    never seen. For each gate, the sums are the slope and the curvature of the
    log-likelihood in the weights, and the hits and ones in each bin of the map;
    then come the cost and the number of bytes.
    """
    n, k = len(counts), len(ORDERS)
    slope, curve = np.zeros((GATES, k)), np.zeros((GATES, k, k))
    hits, ones, cost = np.zeros(GATES * BINS), np.zeros(GATES * BINS), 0.0
    x, level = np.empty(2 * n), np.empty(2 * n, np.int8)
    for own in (0, 1):
        rest = counts.astype(np.float32)
        rest[:, own] = np.maximum(rest[:, own] - 1, 0)
        x[own * n:][:n], level[own * n:][:n] = mixer.inputs(rest)
    for bit in range(8 if n else 0):
        starts, value = known.steps(bit)
        uses = np.add.reduceat(times, starts)
        index = known.index(bit)[starts] + value[:, None] * n
        index, value, uses = index[uses > 0], value[uses > 0], uses[uses > 0]
        for at in range(0, len(uses), 1 << 16):
            rows = slice(at, at + (1 << 16))
            gate = mixer.gate(level[index[rows, -2:]])
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            bounds = np.concatenate([[0], np.cumsum(np.bincount(gate, minlength=GATES))])
            gate, odds, use, one = gate[order], x[index[rows][order]], uses[rows][order], value[rows][order]
            used = [(g, slice(bounds[g], bounds[g + 1])) for g in np.flatnonzero(np.diff(bounds))]
            mixed = np.concatenate([odds[own] @ mixer.weights[g] for g, own in used])
            likely = _squash(mixed)
            cost -= float(use @ np.log(np.maximum(np.where(one, likely, 1 - likely), 1e-300)))
            low, part = mixer.bin(mixed)
            cell = gate * BINS + low + (part > 0.5)
            hits += np.bincount(cell, use, GATES * BINS)
            ones += np.bincount(cell, use * one, GATES * BINS)
            error, spread = use * (one - likely), use * likely * (1 - likely)
            for g, own in used:
                slope[g] += error[own] @ odds[own]
                curve[g] += (odds[own] * spread[own, None]).T @ odds[own]
    return np.concatenate([slope.ravel(), curve.ravel(), hits, ones, [cost, times.sum()]])


def learn_mixer(evidence: Callable[[Mixer], np.ndarray], weights: np.ndarray | None = None) -> Mixer:
    """The weights that predict the training texts best, and the map that goes with them.

    ``evidence`` gives the sums of all texts for a mixer. Newton's method stops after a
    step that gains less than 0.00001 nats a byte; a step that went too far is halved.
    """
    k = len(ORDERS)
    plain = np.tile(_squash(np.linspace(-8, 8, BINS)), (GATES, 1))
    mixer = Mixer(np.full((GATES, k), EVEN) if weights is None else weights, plain)
    best, before = np.inf, mixer.weights
    for _ in range(50):
        slope, curve, hits, ones, (cost, n_bytes) = np.split(
            evidence(mixer), np.cumsum([GATES * k, GATES * k * k, GATES * BINS, GATES * BINS]))
        off = mixer.weights - EVEN  # holds the weights of gates that are hardly used
        cost += (off ** 2).sum() / 2
        if cost > best * (1 + 1e-9):
            mixer = Mixer((mixer.weights + before) / 2, plain)
            continue
        slope = slope.reshape(GATES, k) - off
        step = np.linalg.solve(curve.reshape(GATES, k, k) + np.eye(k), slope[..., None])[..., 0]
        best, before = cost, mixer.weights
        mixer = Mixer(before + step, plain)
        if (step * slope).sum() / 2 <= 1e-5 * n_bytes:
            break
    mean = ones / np.maximum(hits, 1)
    return Mixer(mixer.weights, plain + (hits / (hits + 200) * (mean - plain.ravel())).reshape(GATES, BINS))


def fit_mixer(texts: pa.Array) -> Mixer:
    """The mixer learned from a few texts at hand."""
    data, bounds, _, _ = _coded(texts)
    grams, times = np.unique(_grams(data, bounds), return_counts=True)
    known = _contexts(grams, times)
    return learn_mixer(lambda mixer: _evidence(mixer, known, times, known.counts))


def _costs(mixer: Mixer, known: Contexts, counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of every gram after the bytes before it."""
    x, level = mixer.inputs(counts.astype(np.float32))
    cost = np.zeros(len(known.grams))
    for bit in range(8):
        starts, value = known.steps(bit)
        index, each = known.index(bit)[starts], np.empty(len(starts))
        for at in range(0, len(starts), 1 << 16):
            rows = slice(at, at + (1 << 16))
            one = mixer.probability(x[index[rows]], level[index[rows]])
            each[rows] = np.log10(np.where(value[rows], one, 1 - one))
        cost += np.repeat(each, np.diff(np.append(starts, len(cost))))
    return cost


def _array(batch: pa.RecordBatch, name: str, row: int, dtype) -> np.ndarray:
    return from_planes(pa.chunked_array([batch.column(name).slice(row, 1)]), dtype)[0]


def _tables(batches):
    """Chunk by chunk: its row, its contexts, how often its grams are learned from, and the corpus-wide counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            grams, times = _array(batch, "grams", i, np.uint64), _array(batch, "times", i, np.int64)
            counts = np.stack([_array(batch, name, i, np.int64) for name in ("zeros", "ones")], 1)
            yield batch.slice(i, 1), _contexts(grams, times), times, counts


def _corpus_mixer(tables: DataFrame) -> Mixer:
    """The mixer learned from all chunks of a corpus."""
    def evidence(tables: DataFrame) -> Callable[[Mixer], np.ndarray]:
        def total(mixer: Mixer) -> np.ndarray:
            def add(batches):
                for _, known, times, counts in _tables(batches):
                    sums = _evidence(mixer, known, times, counts)
                    place = np.flatnonzero(sums)
                    yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(sums[place])], ["place", "value"])

            out = np.zeros(GATES * (len(ORDERS) * (len(ORDERS) + 1) + 2 * BINS) + 2)
            for place, value in (tables.select("grams", "times", "zeros", "ones").mapInArrow(add, "place int, value double")
                                 .groupBy("place").agg(F.sum("value")).collect()):
                out[place] = value
            return out
        return total

    # A part of the chunks gives a good start, which saves steps over all of them.
    start = learn_mixer(evidence(tables.where("chunk % 16 = 0")))
    return learn_mixer(evidence(tables), start.weights)


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """log10 probability of every document under a model of the training documents.

    ``held_out`` is a column that says which documents are not learned from.
    The mixer and the counts behind its predictions are learned from all training
    documents. A text is its words, A-Z lower-cased, with one space between them
    and an end mark.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (a smoothed unigram model),
    score, n_bytes (coded bytes) and bits_per_byte. A null or empty text is the
    end mark alone. Without training documents every bit is about even.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    chunked, shards = in_chunks(docs, 12 << 20)

    def statistics(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Grams and words of a chunk with their counts; only training documents count."""
        grams, seen, words, times, ends = [], [], [], [], 0
        for part in slices(texts.to_batches()):
            train = ~part.column("held_out").to_numpy(zero_copy_only=False)
            data, bounds, keys, first = _coded(part.column("text"))
            marks = np.repeat(train, np.diff(bounds)).astype(np.uint64)
            found = _tallied(_grams(data, bounds) << np.uint64(1) | marks, 1)
            grams.append(found[0] >> np.uint64(1))
            seen.append(found[1])
            found = _tallied(keys | np.repeat(train, np.diff(first)).astype(np.uint64), 1)
            words.append(found[0])
            times.append(found[1])
            ends += int(train.sum())
        words, times = _summed(np.concatenate([*words, [END]]), np.concatenate([*times, [ends]]))
        return *_summed(np.concatenate(grams), np.concatenate(seen)), words, times

    def dealt(homes: np.ndarray, bit=0) -> tuple[np.ndarray, np.ndarray]:
        """The order that puts keys shard by shard, then bit by bit, and the bounds between shards."""
        shard = (mix(homes) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        place = (shard * np.uint64(9) + np.uint64(bit)).astype(np.uint16 if 9 * shards < 1 << 16 else np.uint32)
        return (np.argsort(place, kind="stable"),
                np.concatenate([[0], np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))]))

    def ask(texts: pa.Table) -> pa.Table:
        """The grams of every order and the words of a chunk. All grams with the same context meet
        in one shard, which works out the bit contexts; those would be several times as many keys."""
        grams, seen, words, times = statistics(texts)
        keys, counts = [], []
        for order in ORDERS:
            short, place = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            keys.append(short | np.uint64(order << 56))
            counts.append(np.bincount(place, seen, len(short)).astype(np.int64))
        keys, counts = np.concatenate([*keys, words]), np.concatenate([*counts, times])
        order, bounds = dealt(np.where(keys < WORD, keys >> np.uint64(8), keys))
        groups = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"chunk": pa.array([texts["chunk"][0].as_py()] * shards, pa.int32()),
                         "shard": pa.array(range(shards), pa.int32()),
                         "keys": pa.array([planes(keys[x]) for x in groups], pa.binary()),
                         "times": pa.array([planes(narrow(counts[x])) for x in groups], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        """The corpus-wide counts of zeros and ones in the contexts that each chunk's grams meet, bit
        by bit, then those of its words; its longest grams and words go back with them."""
        keys, sizes = from_planes(asked["keys"], np.uint64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        times = widened(asked["times"], bounds, sizes, np.int64)
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, times, len(distinct)).astype(np.int64)
        n = int(np.searchsorted(distinct, WORD))
        chunks = [(slice(a, b), place[a:b][keys[a:b] < WORD], place[a:b][keys[a:b] >= WORD])
                  for a, b in zip(bounds[:-1], bounds[1:])]
        counts = [([], []) for _ in chunks]
        for bit in range(8 if n else 0):
            starts = group_starts(distinct[:n] >> np.uint64(8 - bit))
            context = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
            one = total[:n] * ((distinct[:n] >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)
            ones = np.add.reduceat(one, starts)
            zeros = np.add.reduceat(total[:n], starts) - ones
            for (_, grams, _), own in zip(chunks, counts):
                met = context[grams]
                met = met[group_starts(met)]
                own[0].append(zeros[met])
                own[1].append(ones[met])
        columns = {"zeros": [], "ones": [], "own": [], "own_times": []}
        for (rows, _, words), (zeros, ones) in zip(chunks, counts):
            columns["zeros"].append(planes(narrow(np.concatenate([*zeros, 0 * total[words]]))))
            columns["ones"].append(planes(narrow(np.concatenate([*ones, total[words]]))))
            own = keys[rows] >= np.uint64(max(ORDERS) << 56)
            columns["own"].append(planes(keys[rows][own]))
            columns["own_times"].append(planes(narrow(times[rows][own])))
        return pa.table({"chunk": asked["chunk"], "shard": asked["shard"],
                         **{name: pa.array(blobs, pa.binary()) for name, blobs in columns.items()},
                         "words": pa.array([int((total[n:] > 0).sum())] + [0] * (len(sizes) - 1), pa.int64())})

    def gather(answers: pa.Table) -> pa.Table:
        """The answers to a chunk in the order of its contexts and words."""
        answers = answers.sort_by("shard")
        own, sizes = from_planes(answers["own"], np.uint64)
        times = widened(answers["own_times"], np.cumsum(sizes) - sizes, sizes, np.int64)
        order = np.argsort(own)
        own, times = own[order], times[order]
        n = int(np.searchsorted(own, WORD))
        grams, seen, words = own[:n] & np.uint64((1 << 56) - 1), times[:n], own[n:]
        known = _contexts(grams, seen)
        tag = known.keys >> np.uint64(56)
        bit = tag & np.uint64(7)
        homes = (known.keys & np.uint64((1 << 56) - 1)) >> bit | (tag >> np.uint64(3)) << np.uint64(48)
        order, bounds = dealt(np.concatenate([homes, words]), np.concatenate([bit, np.full(len(words), 8, np.uint64)]))
        columns = {"chunk": answers["chunk"][:1], "grams": [planes(grams)], "times": [planes(seen)], "words": [planes(words)]}
        counts = np.empty(len(order), np.int64)
        for name in ("zeros", "ones"):
            counts[order] = widened(answers[name], bounds[:-1], np.diff(bounds), np.int64)
            columns[name] = [planes(counts[:len(known.keys)])]
        return pa.table({**columns, "word_times": [planes(counts[len(known.keys):])],
                         "new_words": [pc.sum(answers["words"]).as_py()]})

    def price(batches):
        for row, known, _, counts in _tables(batches):
            yield pa.RecordBatch.from_arrays(
                [row.column("chunk"), row.column("grams"), pa.array([planes(_costs(mixer, known, counts).astype(np.float32))]),
                 *(row.column(x) for x in ("words", "word_times", "new_words"))],
                ["chunk", "grams", "costs", "words", "word_times", "new_words"])

    def score(texts: pa.Table, priced: pa.Table) -> pa.Table:
        grams_known, words = (from_planes(priced[x], np.uint64)[0] for x in ("grams", "words"))
        cost = from_planes(priced["costs"], np.float32)[0].astype(float)
        times = from_planes(priced["word_times"], np.int64)[0].astype(float)
        out = []
        for part in slices(texts.to_batches()):
            data, bounds, found, first = _coded(part.column("text"))
            # Sorted with the text's number in the low bits, equal grams need one search.
            number = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
            grams = np.sort(_grams(data, bounds) << np.uint64(16) | number)
            starts = group_starts(grams >> np.uint64(16))
            each = cost[np.searchsorted(grams_known, grams[starts] >> np.uint64(16))]
            bits = np.bincount((grams & np.uint64(0xFFFF)).astype(np.int64),
                               np.repeat(each, np.diff(np.append(starts, len(grams)))), part.num_rows)
            seen = times[np.searchsorted(words, found)]
            sums = np.concatenate([[0], np.cumsum(np.log10(seen + 0.1))])[first]
            n_known = np.concatenate([[0], np.cumsum(seen > 0)])[first]
            end = times[np.searchsorted(words, END)]
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": np.diff(first) + 1, "n_known": np.diff(n_known) + int(end > 0),
                "logs": np.diff(sums) + np.log10(end + 0.1), "score": bits, "n_bytes": np.diff(bounds),
                "new_words": np.zeros(part.num_rows, np.int64)}))
        out = pa.concat_tables(out)
        new = np.zeros(len(out), np.int64)
        new[0] = priced["new_words"][0].as_py()
        return out.set_column(7, "new_words", pa.array(new))

    path = run_dir(docs.sparkSession, "mixing_lm")
    (chunked.groupBy("chunk").applyInArrow(ask, "chunk int, shard int, keys binary, times binary")
     .groupBy("shard").applyInArrow(answer, "chunk int, shard int, zeros binary, ones binary, own binary, "
                                            "own_times binary, words long")
     .groupBy("chunk").applyInArrow(gather, "chunk int, grams binary, times binary, words binary, zeros binary, "
                                            "ones binary, word_times binary, new_words long").write.parquet(path))
    tables = docs.sparkSession.read.parquet(path)
    mixer = _corpus_mixer(tables)
    priced = tables.mapInArrow(price, "chunk int, grams binary, costs binary, words binary, word_times binary, new_words long")
    path = run_dir(docs.sparkSession, "mixing_lm")
    (chunked.groupBy("chunk").cogroup(priced.groupBy("chunk"))
     .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, "
                          "score double, n_bytes long, new_words long").write.parquet(path))
    scored = docs.sparkSession.read.parquet(path)
    total, distinct = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("new_words")).first()
    total, distinct = total or 0, distinct or 0
    smooth = F.log10(F.lit(total + 0.1 * (distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * smooth).alias("base_score"), "score", "n_bytes",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a model learned from nine tenths of them."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), remainder("doc_id", 10) == 0)
