"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. Its sketch holds, for each of 128
buckets of the hash space, the least hash as a count of leading zeros and ten
mantissa bits. Bands of registers bring similar documents together, an estimate
of the Jaccard similarity corrected for register collisions drops unlikely
pairs, and the rest are compared on their full sets.

Documents with equal sets form a class and are compared once. Within a band's
bucket documents are first linked to one member only; the pairs that remain are
those between different components, so a group of thousands of near copies
costs a few comparisons for each member, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.chunks import group_starts
from basketlab.llm.components import components
from basketlab.llm.words import SMALL, mix, slices, split_words, windows
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

REGISTERS = 128
BAND = 4            # registers in a band
MANTISSA = 10       # bits
MEMBERS = 512       # of a bucket that are compared with each other in one group


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and the bounds between texts.

    A text with fewer words than ``width``, but not none, is one shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    found, at = windows(hashes, words.first, width)
    text = np.searchsorted(words.first, at, "right") - 1
    for short in range(1, width):
        few = np.flatnonzero(words.counts == short)
        if len(few):
            whole, _ = windows(hashes[np.isin(words.text, few)], np.arange(len(few) + 1) * short, short)
            found, text = np.append(found, whole), np.append(text, few)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(words.counts) + 1))


def _registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketch of each set, one row of registers each."""
    n = len(bounds) - 1
    bucket = (hashes >> np.uint64(57)).astype(np.int64) + np.repeat(np.arange(n), np.diff(bounds)) * REGISTERS
    # Hashes of a set are in order, so the first of each bucket is its least.
    starts = group_starts(bucket)
    least = hashes[starts] << np.uint64(7) >> np.uint64(11)  # 53 bits: exact as a float
    _, size = np.frexp(least.astype(float))
    zeros = 53 - size
    mantissa = (least << np.minimum(zeros + 1, 53).astype(np.uint64) & np.uint64((1 << 53) - 1)) >> np.uint64(53 - MANTISSA)
    sketch = np.full(n * REGISTERS, 0xFFFF, np.uint16)
    sketch[bucket[starts]] = zeros.astype(np.uint16) << MANTISSA | mantissa.astype(np.uint16)
    sketch = sketch.reshape(n, REGISTERS)
    # An empty bucket borrows from the first full one of a fixed random walk of its own.
    full = sketch != 0xFFFF
    row, empty = np.nonzero(~full & full.any(1)[:, None])
    step = 0
    while len(row):
        step += 1
        source = (mix(empty.astype(np.uint64) << np.uint64(32) | np.uint64(step)) % np.uint64(REGISTERS)).astype(np.int64)
        found = full[row, source]
        sketch[row[found], empty[found]] = sketch[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return sketch


def _collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that a register of two unrelated sets of these sizes is equal anyway."""
    level = np.arange(54)
    def at(size):
        rate = np.maximum(size, 1)[..., None] / REGISTERS
        return np.exp(-rate * 0.5 ** (level + 1)) - np.exp(-rate * 0.5 ** level)
    return (at(a) * at(b)).sum(-1) / (1 << MANTISSA)


def possible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches may reach the similarity.

    The estimate may fall short of it by five standard deviations.
    """
    chance = _collisions(size_a, size_b)
    estimate = ((a == b).mean(-1) - chance) / (1 - chance)
    wanted = percent / 100
    spread = np.sqrt(wanted * (1 - wanted) / np.minimum(REGISTERS, np.minimum(size_a, size_b)))
    return ((estimate >= wanted - 5 * spread)
            & (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set (low, high) and its sketch."""
    def sketch(batches):
        for part in slices(batches, size=SMALL):
            hashes, bounds = shingles(part.column("text"), width)
            total = np.concatenate([np.zeros((1, 2), np.uint64),
                                    np.cumsum(np.stack([mix(hashes), mix(hashes ^ np.uint64(0x5BD1E995))], 1), 0)])
            digest = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(digest[:, 0]),
                 pa.array(digest[:, 1]), pa.array([x.tobytes() for x in _registers(hashes, bounds)], pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, low long, high long, sketch binary")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, the document's shingle hashes, and the same cut to 32 bits."""
    def sets(batches):
        for part in slices(batches, size=SMALL):
            hashes, bounds = shingles(part.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                                 pa.array(hashes.view(np.int64))),
                 pa.array([np.unique(hashes[a:b].astype(np.uint32)).tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                          pa.binary())], ["doc_id", "shingles", "short"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>, short binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _common(sets: pa.BinaryArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, as a product of incidence matrices."""
    lengths = pc.binary_length(sets).to_numpy() // 4
    _, column, times = np.unique(np.frombuffer(b"".join(sets.to_pylist()), np.uint32), return_inverse=True,
                                 return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = times[column] > 1  # others are in one set only
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        block = slice(*np.searchsorted(column, [start, start + 4096]))
        incidence = np.zeros((len(sets), 4096), np.float32)
        incidence[row[block], column[block] - start] = 1
        total += incidence[left] @ incidence[right].T
    return total


def _joining(a: np.ndarray, b: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links a - b that join components not yet joined by others."""
    _, first = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
    root: dict[int, int] = {}

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x

    kept = []
    for i, j in zip(a[first].tolist(), b[first].tolist()):
        x, y = find(int(component[i])), find(int(component[j]))
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((i, j))
    return kept


def _across(members: DataFrame, content: DataFrame, percent: int) -> DataFrame:
    """Links between different components of one bucket, as many as join them.

    ``members`` has key, doc_id and component; ``content`` has each document's
    n_shingles, sketch and short (the set with its hashes cut to 32 bits). Members outside
    a bucket's largest component are compared with all its members, in groups of about
    MEMBERS rows of each. Contents join the members last, so they are shuffled into groups only once.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all")).select(
        "key", F.col("most.component").alias("main"), F.ceil(F.col("all") / MEMBERS).cast("int").alias("parts"),
        F.ceil((F.col("all") - F.col("most.n")) / MEMBERS).cast("int").alias("outside_parts"))
    members = members.join(largest, "key")

    def dealt(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        places = {own: F.pmod(F.xxhash64("doc_id"), F.col(own + "s")).cast("int"),
                  other: F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))}
        return rows.select("key", *(places[c].alias(c) for c in ("part", "outside_part")),
                           F.lit(outside).alias("outside"), "doc_id", "component")

    groups = dealt(members, "part", "outside_part", False).unionAll(
        dealt(members.where("component <> main"), "outside_part", "part", True)).join(content, "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        ids, component, size = (group[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        outside = group["outside"].to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        likely = np.zeros((len(left), len(right)), bool)
        for n, i in enumerate(left):
            other = np.flatnonzero(component[right] != component[i])
            likely[n, other] = possible(sketch[right[other]], sketch[i], size[right[other]], size[i:i + 1], percent)
        left, right, likely = left[likely.any(1)], right[likely.any(0)], likely[likely.any(1)][:, likely.any(0)]
        links = []
        if len(left):
            used = np.concatenate([left, right])
            common = _common(group["short"].combine_chunks().take(pa.array(used)), np.arange(len(left)),
                             np.arange(len(left), len(used)))
            union = size[left][:, None] + size[right] - common
            a, b = np.nonzero(likely & (100 * common >= percent * union))
            links = _joining(left[a], right[b], component)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return groups.groupBy("key", "part", "outside_part").applyInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether the document is that one). A document without
    words has an empty set and is linked with nothing. Rows with the same
    doc_id share their group; a row without doc_id stands alone and is kept.
    """
    spark = docs.sparkSession
    sketched = write_table(sketches(docs, width), run_dir(spark, "near_copies"))
    known = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("class"))
    # Members of a class have the same sketch; the row with the smallest id stands for all.
    chosen = write_table(
        known.join(classes, ["n_shingles", "low", "high"])
        .select("doc_id", "class", "n_shingles", "sketch"), run_dir(spark, "near_copies"))
    first = chosen.where("doc_id = class").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch")
    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.col("sketch").substr(i * (2 * BAND) + 1, F.lit(2 * BAND))))
    bands = first.select("doc_id", F.explode(keys).alias("key"))
    # The centre of a bucket is its member with the least hash of id and bucket,
    # so a group of similar documents gets different centres in different bands.
    centres = (bands.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id", "key").alias("h"), "doc_id")).alias("c"),
                                        F.count("*").alias("n")).where("n > 1")
               .select("key", F.col("c.doc_id").alias("centre")))
    shared = write_table(bands.join(centres, "key"), run_dir(spark, "near_copies"))
    suspects = shared.select("doc_id").distinct()
    sets = write_table(_sets(docs.join(suspects, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]),
                       run_dir(spark, "near_copies"))
    # Each document is compared with the centres it meets in most bands.
    met = shared.where("doc_id <> centre").groupBy("doc_id", "centre").count()
    best = met.groupBy("doc_id").agg(F.max(F.struct("count", "centre")).alias("best")).select(
        F.col("doc_id").alias("a"), F.col("best.centre").alias("b"))
    links = _confirmed(best, sets, percent)
    label = components(links)
    placed = shared.select("key", "doc_id").join(label.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = write_table(placed.join(mixed.select("key"), "key", "left_semi"), run_dir(spark, "near_copies"))
    content = first.join(sets.select("doc_id", "short"), "doc_id")
    more = write_table(_confirmed(_across(rest, content, percent), sets, percent), run_dir(spark, "near_copies"))
    label = components(label.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    label = label.select(F.col("node").alias("class"), "component")
    known = chosen.select("doc_id", "class").join(label, "class", "left").select(
        "doc_id", F.coalesce("component", "class").alias("component_id"))
    groups = known.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"), 2, 80)
