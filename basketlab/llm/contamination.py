"""Benchmark decontamination by suffix arrays over the training texts.

Training documents are read in shards, each with a suffix array over its words.
Every suffix of every test item is searched in it by bisection, which gives the
places of all windows of the item and its longest verbatim match. Documents are
never shuffled; test items go to the shards in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import group_starts
from basketlab.llm.words import NOT_ALPHANUMERIC, covered, slices, split_words
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

#: Test items are sent to the shards in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in order of their first ``depth`` words at least.

    Prefix doubling: suffixes that tie after 1, 2, 4, ... words are sorted again
    by the rank of the suffix that many words on.
    """
    order = np.argsort(words)
    starts = group_starts(words[order])
    sizes = np.diff(np.append(starts, len(words)))
    rank = np.empty(2 * len(words) + depth, np.uint64)
    rank[len(words):] = 0
    rank[order] = np.repeat(starts, sizes) + 1
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    step = 1
    while step < depth and len(slots):
        at = order[slots]
        keys = rank[at] << np.uint64(32) | rank[np.minimum(at + step, len(words))]
        by = np.argsort(keys)
        at, keys = at[by], keys[by]
        order[slots] = at
        starts = group_starts(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        rank[at] = np.repeat(slots[starts], sizes) + 1
        slots = slots[np.repeat(sizes > 1, sizes)]
        step *= 2
    return order


def _bisect(words, order, low, high, depth, wanted, right: bool) -> np.ndarray:
    """For each range of suffixes, the first whose word at ``depth`` is not below
    (or, with ``right``, is above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        word = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        below = (word <= wanted if right else word < wanted) & open_
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class TestItems:
    """The words of a block of test items, ready to be searched for."""

    __test__ = False

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        self.ids, number = np.unique(items["item_id"].to_numpy(), return_inverse=True)
        self.words, self.item = words.hashes(), number[words.text]
        self.room = words.first[1:][words.text] - np.arange(len(self.words))  # words from here to the item's end
        self.window = np.minimum(words.counts[words.text], window)
        self.longest = int(words.counts.max(initial=0))

    def search(self, words: np.ndarray, order: np.ndarray):
        """Places of all windows (word position, length, item) and, for each
        place, the longest match of a test suffix that starts there."""
        suffix = np.arange(len(self.words))
        low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
        at, length, item, longest = [], [], [], np.zeros(len(words), np.int64)
        for depth in range(self.longest):
            wanted = self.words[suffix + depth]
            low, high = (_bisect(words, order, low, high, depth, wanted, right) for right in (False, True))
            live = low < high
            suffix, low, high = suffix[live], low[live], high[live]
            if not len(suffix):
                break
            full = self.window[suffix] <= depth + 1
            size = (high - low)[full]
            places = order[np.repeat(low[full] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            longest[places] = depth + 1
            new = np.repeat((self.window[suffix] == depth + 1)[full], size)
            at.append(places[new])
            length.append(np.full(new.sum(), depth + 1))
            item.append(np.repeat(self.item[suffix[full]], size)[new])
            more = self.room[suffix] > depth + 1
            suffix, low, high = suffix[more], low[more], high[more]
        empty = [np.empty(0, np.int64)]
        return *(np.concatenate(empty + x) for x in (at, length, item)), longest


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim overlaps of ``docs`` with the texts of ``benchmark``.

    Words are runs of letters and digits, A-Z lower-cased. A window is
    ``window`` consecutive words of an item; a shorter item is one window.
    Returns the columns of ``docs`` and ``matches``: n_words, spans (merged
    intervals of matched words), items (ids of the items found) and longest
    (words of the longest match of any item suffix). A null text has no words.
    Items without id or words match nothing; an item id that occurs twice
    counts once. Where ``docs`` has a column ``matches``, it is replaced.
    """
    docs = docs.withColumn("matches", F.lit(None).cast(_MATCHES))
    benchmark = benchmark.select("item_id", "text").where("item_id is not null")
    total = benchmark.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    names = docs.columns

    def matcher(items: TestItems):
        def match(batches):
            for batch in slices(batches):
                words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
                # One mark between texts, which no test word equals, keeps matches inside them.
                place = np.arange(len(words.start)) + words.text
                stream = np.zeros(len(place) + batch.num_rows, np.uint64)
                stream[place] = words.hashes()
                at, length, item, longest = items.search(stream, suffix_array(stream, items.longest))
                hit = covered(at, at + length, len(stream))
                begins = words.first[:-1] + np.arange(batch.num_rows)
                start = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
                end = np.flatnonzero(hit & ~np.append(hit[1:], False)) + 1
                text = np.searchsorted(begins, start, "right") - 1
                pairs = np.unique((np.searchsorted(begins, at, "right") - 1) * len(items.ids) + item)
                found_in, found = np.divmod(pairs, max(1, len(items.ids)))
                best = np.zeros(batch.num_rows, np.int64)
                places = np.flatnonzero(longest)
                np.maximum.at(best, np.searchsorted(begins, places, "right") - 1, longest[places])
                matches = [{"n_words": int(n), "spans": [], "items": [], "longest": int(b)}
                           for n, b in zip(words.counts, best)]
                for t, a, b in zip(text, start - begins[text], end - begins[text]):
                    matches[t]["spans"].append({"start": int(a), "end": int(b)})
                for t, i in zip(found_in, items.ids[found]):
                    matches[t]["items"].append(int(i))
                for t, old in enumerate(batch.column("matches").to_pylist()):
                    if old:
                        matches[t] = _merged(matches[t], old)
                column = pa.array(matches, _ARROW)
                yield pa.RecordBatch.from_arrays([column if n == "matches" else batch.column(n) for n in names], names)
        return match

    for i in range(blocks):
        block = benchmark if blocks == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        docs = docs.mapInArrow(matcher(TestItems(block.toArrow(), window)), docs.schema)
        if i + 1 < blocks:
            docs = write_table(docs, run_dir(docs.sparkSession, "matches"))
    return docs


def _merged(a: dict, b: dict) -> dict:
    """Matches of one text with two blocks of items as one."""
    spans: list[dict] = []
    for span in sorted(a["spans"] + b["spans"], key=lambda x: x["start"]):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    return {"n_words": a["n_words"], "spans": spans, "items": sorted({*a["items"], *b["items"]}),
            "longest": max(a["longest"], b["longest"])}


_MATCHES = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<long>, longest: long>"
_ARROW = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.int64())), ("longest", pa.int64())])


def without_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    return find_matches(docs, benchmark, window).where(F.size("matches.spans") == 0).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    m = F.col("matches")
    hit = F.aggregate(m["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (find_matches(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{base_dir}/benchmark.parquet"))
            .select("doc_id", m["n_words"].alias("n_words"), hit.alias("n_hit"),
                    F.size(m["items"]).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.array_sort(m["items"].cast("array<string>"))), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated"), m["longest"].alias("longest_match"),
                    m["spans"].alias("spans")))
