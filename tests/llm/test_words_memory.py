"""Texts are worked on in little memory, and it goes back to the system afterwards."""

import re
import tracemalloc

import pyarrow as pa

from basketlab.llm.words import slices, split_words


def _resident_mb() -> float:
    with open("/proc/self/status") as f:
        return int(re.search(r"RssAnon:\s+(\d+)", f.read())[1]) / 1024


def test_hashing_words_takes_little_memory():
    words = split_words(pa.array(["some words " * 100_000] * 4))
    words.hashes()  # powers of the base are kept from here on
    tracemalloc.start()
    result = words.hashes().nbytes
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3 * result + (10 << 20)


def test_memory_freed_by_a_task_goes_back_to_the_system():
    before, last = _resident_mb(), []
    for _ in slices([pa.RecordBatch.from_pydict({"text": ["a text"]})]):
        blocks = [b"x" * 20_000 for _ in range(10_000)]  # 200 MB in blocks that the allocator keeps for itself
        assert _resident_mb() > before + 100
        last.append(blocks[-1])  # still in use, above all the freed ones
        del blocks
    assert _resident_mb() < before + 40
