"""Words of a text column as numpy arrays.

Texts are split and hashed bytewise over whole Arrow batches, without a Python
object per word. A word is a run of bytes that are not separators; bytes of
multi-byte UTF-8 characters are never separators, so the runs are whole
characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Texts are hashed in stretches of about this many bytes, so memory stays small.
STRETCH = 1 << 18

#: Bytes of text to take at once where every byte needs dozens more while it is worked on.
SMALL = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, STRETCH + 1024), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have


def rolling(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` for many spans at once.

    ``values`` are 64-bit codes; the hash is a polynomial modulo 2**64 that
    does not depend on where the span lies. Starts and ends must not fall.
    """
    inverse = pow(_BASE, -1, 1 << 64)
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        lo = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, lo + STRETCH, "right")))
        hi = int(end[j - 1])
        codes = values[lo:hi]
        if codes.dtype == np.uint8:
            codes = _CODES[codes]
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, hi - lo)[:hi - lo], out=total[1:])
        a, b = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (total[b] - total[a]) * _power(inverse, hi - lo + 1)[a]
        i = j
    return mix(out + (end - start).astype(np.uint64))


@dataclass
class Words:
    """All words of a batch of texts, in order."""

    data: np.ndarray   # the bytes of all texts
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # words of text i are first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return rolling(self.data, self.start, self.end)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITESPACE,
                lower: bool = True) -> Words:
    """Words of every text; with ``lower``, A-Z become a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word that touches a border between two texts ends there, and another begins.
    border = bounds[1:-1]
    border = border[inside[border] & inside[border + 1]]
    starts[border] = ends[border] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def release_memory() -> None:
    """Give memory that Arrow, numpy and Python have freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch] | list[pa.RecordBatch], column: str = "text",
           size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most 60,000 rows with about ``size`` bytes of text.

    A longer text stands alone. After the last run, memory that was freed goes
    back to the system, since Spark keeps Python workers for later tasks.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right")))
            j = min(j, i + 60_000)
            yield batch.slice(i, j - i)
            i = j
    batch = None
    release_memory()


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of one text, and the word each window starts at."""
    room = np.maximum(np.diff(first) - width + 1, 0)
    at = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room) + np.arange(room.sum())
    return rolling(hashes, at, at + width), at


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans."""
    depth = np.zeros(n + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def joined(words: Words, keep: np.ndarray) -> pa.LargeStringArray:
    """Each text as its kept words with one space between them."""
    text, start, end = words.text[keep], words.start[keep], words.end[keep]
    inner = np.append(text[1:] == text[:-1], False)[:len(text)]  # another word of the same text follows
    stop = end + inner
    change = np.zeros(len(words.data) + 1, np.int8)
    change[start] = 1
    change[stop] -= 1
    data = words.data.copy()
    data[end[inner]] = 0x20
    data = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    before = np.concatenate([[0], np.cumsum(stop - start)])
    bounds = before[np.searchsorted(text, np.arange(len(words.counts) + 1))]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(data))


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before them."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new
