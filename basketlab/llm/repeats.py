"""Removal of passages that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. The hashes
are counted over the corpus, and windows that overlap merge into the longest
intervals whose words are removed. Two windows count as equal when their 64-bit
hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import gathered, group_starts, in_chunks, parts, shard_bounds
from basketlab.llm.words import covered, joined, slices, split_words, windows


def _window_hashes(texts: pa.Table, width: int) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for part in slices(texts.select(["text"]).to_batches()):
        words = split_words(part.column("text"), lower=False)
        found.append(windows(words.hashes(), words.first, width)[0])
    return np.concatenate(found)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and which of them occur more than once."""
    ordered = np.sort(hashes)
    starts = group_starts(ordered)
    return ordered[starts], np.diff(np.append(starts, len(ordered))) > 1


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Each document without the words of its repeated windows.

    Returns doc_id, n_words, n_removed, removed (the intervals taken out, as
    word positions with exclusive ends) and text (the kept words with one space
    between them). A null text has no words and gives an empty text; a text of
    fewer than ``width`` words stays whole. All places of a repeated passage
    are removed, the first one too, and a row that occurs twice repeats all of
    its windows. Rows keep no column but doc_id.
    """
    chunked, shards = in_chunks(docs.select("doc_id", "text"))

    def ask(texts: pa.Table) -> pa.Table:
        keys, often = _distinct(_window_hashes(texts, width))
        bounds = shard_bounds(keys, shards)
        return pa.table({"chunk": pa.array([texts["chunk"][0].as_py()] * shards, pa.int32()),
                         "shard": pa.array(range(shards), pa.int32()),
                         "keys": pa.array(parts(keys, bounds), pa.binary()),
                         "often": pa.array(parts(often, bounds), pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        keys, sizes = gathered(asked["keys"], np.uint64)
        often, _ = gathered(asked["often"], np.bool_)
        order = np.argsort(keys)
        starts = group_starts(keys[order])
        if len(starts):
            size = np.diff(np.append(starts, len(keys)))
            repeated = np.logical_or.reduceat(often[order], starts) | (size > 1)
            often = often.copy()
            often[order] = np.repeat(repeated, size)
        return pa.table({"chunk": asked["chunk"], "shard": asked["shard"],
                         "repeated": pa.array([np.packbits(x).tobytes() for x in
                                               np.split(often, np.cumsum(sizes)[:-1])], pa.binary())})

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _distinct(_window_hashes(texts, width))
        size = np.diff(shard_bounds(keys, shards))
        flags = dict(zip(answers["shard"].to_pylist(), answers["repeated"]))
        repeated = np.concatenate([np.unpackbits(np.frombuffer(flags[i].as_buffer(), np.uint8), count=n)
                                   if n else np.empty(0, np.uint8) for i, n in enumerate(size)])
        repeated = keys[repeated.astype(bool)]
        out = [_schema.empty_table()]
        for part in slices(texts.to_batches()):
            words = split_words(part.column("text"), lower=False)
            hashes, at = windows(words.hashes(), words.first, width)
            if len(repeated):
                near = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                at = at[repeated[near] == hashes]
            else:
                at = at[:0]
            gone = covered(at, at + width, len(words.start))
            # Intervals end where a text ends, though the next may begin with one.
            edge = np.zeros(len(gone) + 1, bool)
            edge[words.first] = True
            begin = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])[:len(gone)]))
            finish = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[:len(gone)])) + 1
            per_text = np.searchsorted(begin, words.first)
            base = np.repeat(words.first[:-1], np.diff(per_text))
            spans = pa.StructArray.from_arrays([pa.array(begin - base, pa.int64()), pa.array(finish - base, pa.int64())],
                                               ["start", "end"])
            total = np.concatenate([[0], np.cumsum(gone)])
            out.append(pa.table([
                part.column("doc_id"), pa.array(words.counts, pa.int64()),
                pa.array(np.diff(total[words.first]), pa.int64()),
                pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), spans),
                joined(words, ~gone).cast(pa.string())], schema=_schema))
        return pa.concat_tables(out)

    answers = (chunked.groupBy("chunk").applyInArrow(ask, "chunk int, shard int, keys binary, often binary")
               .groupBy("shard").applyInArrow(answer, "chunk int, shard int, repeated binary"))
    return (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, "
                                  "removed array<struct<start: long, end: long>>, text string"))


_span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("removed", pa.list_(_span)), ("text", pa.string())])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that repeat
    anywhere in the corpus, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
