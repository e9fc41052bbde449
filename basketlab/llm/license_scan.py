"""Licenses in texts, found by templates with optional and replaceable wording.

A template says which words a license must have, which may be left out, and where
a text may put its own, such as the name of the holder. Every template becomes an
automaton over words. Its mandatory wording must match exactly; case, punctuation
and line breaks do not count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.license_texts import LICENSES, PHRASES
from basketlab.llm.words import NOT_ALPHANUMERIC, covered, group_bounds, slices, split_words

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
_MATCH = re.compile(r'match="(.*?)"')
_LENGTH = re.compile(r"\.\{(\d+),(\d+)\}")
_START, _ANY = -1, -1


class Automaton:
    """Templates as one automaton whose states are their words.

    ``after[state]`` lists the states that may take the next word. A state for
    replaceable wording takes any word and follows itself until its wording is
    ``longest[state]`` bytes long.
    """

    def __init__(self, templates: list[str]):
        self.words, self.longest, self.after = [], [], {_START: []}
        self.accepts: list[tuple[int, int]] = []  # last state of a wording, and its template
        for number, template in enumerate(templates):
            ends = self._wording(template)
            if _START in ends or any(self.words[s] is None for s in self.after[_START]):
                raise ValueError(f"A template must begin with wording of its own and have mandatory wording: {template[:60]}")
            self.accepts += [(s, number) for s in ends]

    def _state(self, word: str | None, longest: int, before: set[int]) -> set[int]:
        state = len(self.words)
        self.words.append(word)
        self.longest.append(longest)
        self.after[state] = [state] if word is None else []
        for s in before:
            self.after[s].append(state)
        return {state}

    def _plain(self, text: str, before: set[int]) -> set[int]:
        for word in _plain_words(text):
            before = self._state(word, 0, before)
        return before

    def _wording(self, template: str) -> set[int]:
        """Add the states of a template; those after which it may end."""
        first, *rest = _MARKUP.split(template)
        before, outside = self._plain(first, {_START}), []
        for tag, attributes, text in zip(rest[::3], rest[1::3], rest[2::3]):
            if tag == "beginOptional":
                outside.append(before)
            elif tag == "endOptional":
                before = before | outside.pop()
            else:
                before = self._variable(_MATCH.search(attributes).group(1), before)
            before = self._plain(text, before)
        return before

    def _variable(self, match: str, before: set[int]) -> set[int]:
        length = _LENGTH.fullmatch(match)
        if length is None:  # alternatives
            return set().union(*(self._plain(x, before) for x in match.split("|")))
        state = self._state(None, int(length[2]), before)
        return state | before if length[1] == "0" else state


def _plain_words(text: str) -> list[str]:
    words = split_words(pa.array([text]), NOT_ALPHANUMERIC)
    return [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]


@dataclass
class Compiled:
    """An automaton as arrays, for all words of a batch at once."""

    vocabulary: np.ndarray  # sorted hashes of the words in templates
    symbol: np.ndarray      # the word of each state, or _ANY
    longest: np.ndarray
    first: np.ndarray       # states after s are after[first[s]:first[s + 1]]; the last s is the start
    after: np.ndarray
    accepts: np.ndarray     # rows of state and template, in order

    @staticmethod
    def of(templates: list[str]) -> Compiled:
        a = Automaton(templates)
        hashes = np.array([0 if w is None else split_words(pa.array([w]), NOT_ALPHANUMERIC).hashes()[0] for w in a.words],
                          np.uint64)
        any_word = np.array([w is None for w in a.words], bool)
        vocabulary = np.unique(hashes[~any_word])
        lists = [sorted(set(a.after[s])) for s in [*range(len(a.words)), _START]]
        return Compiled(vocabulary, np.where(any_word, _ANY, np.searchsorted(vocabulary, hashes)),
                        np.array(a.longest, np.int64), np.cumsum([0, *map(len, lists)]),
                        np.array([s for x in lists for s in x], np.int64), np.array(sorted(a.accepts), np.int64))

    def _next(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``states`` goes on, and to which state, for every way on."""
        n = self.first[states + 1] - self.first[states]
        origin = np.repeat(np.arange(len(states)), n)
        step = np.arange(len(origin)) - np.repeat(np.cumsum(n) - n, n)
        return origin, self.after[self.first[states][origin] + step]

    def matches(self, words) -> np.ndarray:
        """Rows of template, first word and word after the last, for all wordings accepted anywhere."""
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.append(np.where(self.vocabulary[at] == hashes, at, _ANY - 1), _ANY - 1)
        text_end = np.repeat(words.first[1:], words.counts)
        # Every word that can begin a template starts a thread; all threads take their next word together.
        _, openers = self._next(np.array([len(self.symbol)]))
        order = np.argsort(self.symbol[openers], kind="stable")
        openers, symbols = openers[order], self.symbol[openers][order]
        start = np.flatnonzero(np.isin(known, symbols))
        low = np.searchsorted(symbols, known[start])
        n = np.searchsorted(symbols, known[start], "right") - low
        which = np.repeat(np.arange(len(start)), n)
        state = openers[low[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)]
        start, taken, gap = start[which], 1, np.zeros(len(which), np.int64)
        found = []
        while len(start):
            i = np.searchsorted(self.accepts[:, 0], state)
            i[i == len(self.accepts)] = 0
            done = self.accepts[i, 0] == state
            found.append(np.column_stack([self.accepts[i[done], 1], start[done], start[done] + taken]))
            origin, following = self._next(state)
            word = start[origin] + taken
            free = self.symbol[following] == _ANY
            # Replaceable wording begins where a thread enters its state.
            begun = np.where(free & (following != state[origin]), word, gap[origin])
            go = word < text_end[start[origin]]
            word, last = np.where(go, word, 0), len(words.end) - 1
            go &= np.where(free, words.end[word] - words.start[np.minimum(begun, last)] <= self.longest[following],
                           known[word] == self.symbol[following])
            start, state, gap = start[origin][go], following[go], begun[go]
            # Of threads in the same place, the one with the shortest replaceable wording can do all that others can.
            order = np.lexsort([-gap, state, start])
            start, state, gap = start[order], state[order], gap[order]
            new = group_bounds(start, state)
            start, state, gap, taken = start[new], state[new], gap[new], taken + 1
        return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _outermost(rows: np.ndarray) -> np.ndarray:
    """Without places inside another place of the same template, ordered by start."""
    rows = rows[np.lexsort([-rows[:, 2], rows[:, 1], rows[:, 0]])]
    shift = rows[:, 0] * (rows[:, 2].max(initial=0) + 1)  # so that a running maximum begins anew with each template
    reach = np.maximum.accumulate(rows[:, 2] + shift)
    keep = np.append(True, (rows[1:, 2] + shift[1:]) > reach[:-1])[:len(rows)]
    rows = rows[keep]
    return rows[np.lexsort([rows[:, 0], rows[:, 2], rows[:, 1]])]


_PLACE = pa.struct([("label", pa.string()), ("named", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
_SCHEMA = "doc_id long, n_words long, n_covered long, places array<struct<label: string, named: boolean, start: long, end: long>>"


def find_licenses(docs: DataFrame, phrases: dict[str, list[str]] | None = None,
                  licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """The places in each text that match a template.

    ``licenses`` maps labels to templates whose wording puts a text under a license,
    ``phrases`` maps labels to templates that merely name one. Returns, for each row of
    ``docs`` (of which doc_id and text are read), doc_id, n_words, n_covered (words
    inside any place) and places: label, whether it is merely named, and the first word
    and the word after the last, from 0, in order of start. A place inside a longer one
    of the same template is left out. Null and empty texts have no words and no places.
    """
    phrases, licenses = phrases or PHRASES, licenses or LICENSES
    known = [(label, named, t) for named, group in ((True, phrases), (False, licenses)) for label, ts in group.items() for t in ts]
    automaton = Compiled.of([t for _, _, t in known])

    def scan(batches):
        for part in slices(batches):
            words = split_words(part.column("text"), NOT_ALPHANUMERIC)
            rows = _outermost(automaton.matches(words))
            text = np.searchsorted(words.first, rows[:, 1], "right") - 1
            base = words.first[text]
            inside = np.concatenate([[0], np.cumsum(covered(rows[:, 1], rows[:, 2], len(words.start)))])
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            places = pa.StructArray.from_arrays(
                [pa.array([known[t][0] for t in rows[:, 0]], pa.string()), pa.array([known[t][1] for t in rows[:, 0]], pa.bool_()),
                 pa.array(rows[:, 1] - base), pa.array(rows[:, 2] - base)], fields=list(_PLACE))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.array(np.diff(inside[words.first])),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), places)],
                ["doc_id", "n_words", "n_covered", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCHEMA)


def _labels(places):
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names or is under, and the share of its words that say so."""
    found = find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
    named = F.filter("places", lambda p: p["named"])
    starts = F.transform(named, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(named).alias("base_labels"), _labels(F.col("places")).alias("labels"),
        (F.col("n_covered") / F.greatest("n_words", F.lit(1))).alias("score"))
