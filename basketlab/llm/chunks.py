"""Documents in chunks that ask shards of a key space about their keys.

Some operators must know, for every key of every text, something about all
other texts: how often a window or a word occurs anywhere. A row for each key
would make shuffles many times larger than the input. Here documents are dealt
into chunks by a hash of their id, each chunk sends every distinct key once, as
one sorted array for each shard of the key space, and gets one array back in
the same order. A key that a third of all documents share still reaches its
shard once for each chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk; a task holds one chunk and its keys in memory.
CHUNK_BYTES = 16 << 20


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with the chunk of each document, and the number of chunks.

    The number follows the total length of the texts, so chunks stay equally
    large at any scale.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(2 * docs.sparkSession.sparkContext.defaultParallelism, math.ceil(total / chunk_bytes))
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)).cast("int")), n


def remainder(key: str, divisor: int) -> Column:
    """The remainder of a key's crc32, taken of its text; splits rows the same way everywhere."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def whole(batches, **columns: pa.DataType) -> pa.Table:
    """All batches of a bounded sample as one table, in the order of their first column."""
    batches, schema = list(batches), pa.schema(columns.items())
    table = pa.Table.from_batches(batches).cast(schema) if batches else schema.empty_table()
    return table.sort_by(schema.names[0])


def sampled(rows: DataFrame, key: str, n: int) -> DataFrame:
    """About ``n`` rows, or all if there are fewer, chosen by a hash of their key."""
    share = n / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted 64-bit ``keys`` begins, and the end."""
    borders = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])


def parts(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The bytes of an array for each shard."""
    return [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def fitted(sample: DataFrame, fit, schema: str) -> tuple:
    """The one row that ``fit``, a function for mapInArrow, makes of a bounded sample."""
    row = sample.repartition(1).mapInArrow(fit, schema).first()  # coalesce would read the whole table in one task
    if row is None:  # Spark runs no task for an empty table
        row = next(fit(iter(()))).to_pylist()[0].values()
    return tuple(row)


def planes(rows: np.ndarray) -> bytes:
    """The compressed bytes of an array, all first bytes first.

    The counts are mostly small and the high bytes of keys mostly equal. Entropy
    coding makes use of that, which the codec of Spark's shuffles lacks.
    """
    return zstandard.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(-1, rows.itemsize).T), 1)


def _unpacked(blob: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob.as_buffer()), np.uint8)


def from_planes(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows of a column made by ``planes`` end to end, and the length of each."""
    size = np.dtype(dtype).itemsize
    blobs = [_unpacked(x).reshape(size, -1) for chunk in column.chunks for x in chunk]
    rows = np.concatenate([x.T for x in blobs]) if blobs else np.empty((0, size), np.uint8)
    return np.ascontiguousarray(rows).view(dtype).ravel(), np.array([x.shape[1] for x in blobs], np.int64)


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def widened(column: pa.ChunkedArray, starts: np.ndarray, lengths: np.ndarray, dtype) -> np.ndarray:
    """One array of all narrow counts in a column made by ``planes``, each row's from its start on."""
    out = np.empty(int(lengths.sum()), dtype)
    for blob, at, n in zip((x for chunk in column.chunks for x in chunk), starts.tolist(), lengths.tolist()):
        if n:
            rows = _unpacked(blob).reshape(-1, n)
            out[at:at + n] = np.ascontiguousarray(rows.T).view(f"u{len(rows)}").ravel()
    return out


def gathered(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows of a binary column end to end, and the length of each."""
    blobs = [np.frombuffer(x.as_buffer(), dtype) for chunk in column.chunks for x in chunk]
    return (np.concatenate(blobs) if blobs else np.empty(0, dtype)), np.array([len(x) for x in blobs], np.int64)


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Positions at which a sorted array takes a new value."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
