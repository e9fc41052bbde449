"""Exact nearest vectors by inner product from an impact-ordered index.

Vectors are integers. For each dimension the index lists all vectors by value,
so the entries that add most to a query's score stand together at one end.
Entries are read in rounds of falling impact over all dimensions. After each
round, vectors that can no longer reach the best scores are proven out; those
that still can are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 8192             # vectors in one index, and queries that meet it in one task
ROUNDS = (0.6, 0.4, 0.25)  # least impact read in each round, as parts of the largest


class ImpactIndex:
    """Posting lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.lists, 1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; ties go to smaller ids."""
        n = len(self.ids)
        alive = np.flatnonzero(self.ids != own)
        ends = query[:, None] * self.values[:, [0, -1]]
        # Impacts count from the least a dimension can add, so none is negative.
        base, span = ends.min(1), np.ptp(ends, axis=1)
        reached, seen, done = np.zeros(n), np.zeros(n), np.zeros(len(query), np.int64)
        for part in ROUNDS:
            if len(alive) <= 10 * k:
                break
            least = part * span.max()
            rows, impacts = [], []
            for d in np.flatnonzero(span >= max(least, 1)):
                border = (least + base[d]) / query[d]
                if query[d] > 0:
                    stop = n - int(np.searchsorted(self.values[d], border))
                    new = slice(n - stop, n - done[d])
                else:
                    stop = int(np.searchsorted(self.values[d], border, "right"))
                    new = slice(done[d], stop)
                rows.append(self.lists[d, new])
                impacts.append(query[d] * self.values[d, new] - base[d])
                done[d] = stop
            if rows:
                rows = np.concatenate(rows)
                reached += np.bincount(rows, np.concatenate(impacts), n)
                seen += np.bincount(rows, minlength=n)
            # In every dimension where a vector was not read yet it adds less than ``least``.
            most = reached + np.minimum((len(query) - seen) * least, np.minimum(span, least).sum())
            floor = np.partition(reached[alive], -k)[-k]
            alive = alive[most[alive] >= floor]
        scores = self.vectors[alive] @ query
        best = np.lexsort((alive, -scores))[:k]
        return self.ids[alive[best]], scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of equal width; shorter vectors end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have vec_id and vector (an array of integers). Rows with a null
    id, vector or component take no part; rows with the same id count as one,
    the smallest vector; a shorter vector is filled up with zeros. A query never
    finds the vector with its own id. Returns query_id, rank (from 1), vec_id
    and score, fewer than ``k`` rows where there are fewer vectors. Queries and
    vectors meet block by block, so no task holds more than one block of each.
    """
    def clean(table: DataFrame) -> DataFrame:
        whole = table.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        return whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    vectors, queries = clean(vectors), clean(queries)
    n_vectors, n_queries = (max(1, math.ceil(t.count() / BLOCK)) for t in (vectors, queries))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (block, asked))
            index = ImpactIndex(block["vec_id"].to_numpy(), _matrix(block["vector"], width))
            for own, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"], width)):
                ids, scores = index.search(own, query, k) if width else (index.ids[index.ids != own][:k], np.zeros(k))
                found["query_id"] += [own] * len(ids)
                found["vec_id"] += ids.tolist()
                found["score"] += scores[:len(ids)].astype(np.int64).tolist()
        return pa.table(found, pa.schema([(c, pa.int64()) for c in found]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt(vectors, "block", n_vectors, "part", n_queries).groupBy("block", "part")
            .cogroup(dealt(queries, "part", n_queries, "block", n_vectors).groupBy("block", "part"))
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, over all embeddings,
    with components in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
