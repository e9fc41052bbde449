"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The tokens of the
cells are scaled in turn to the wanted share of every source, every language and
every topic until all three hold together. Documents are then sampled with
probabilities in proportion to these weights, calibrated to a token budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.words import NOT_ALPHANUMERIC, SMALL, slices, split_words
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

PROFILE = 256  # hash buckets of a document's word profile
UNIT = 65535  # length of a profile; sums of whole numbers don't depend on the order of rows
DIMENSIONS = ("source", "lang", "topic")


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of texts and their word profiles as vectors of equal length."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    n = len(words.counts)
    cell = words.text * PROFILE + (words.hashes() % np.uint64(PROFILE)).astype(np.int64)
    profile = np.sqrt(np.bincount(cell, minlength=n * PROFILE).reshape(n, PROFILE))
    return words.counts, np.rint(UNIT * profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)).astype(np.uint16)


def _nearest(column: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The profiles of a binary column and the centre nearest to each."""
    profile = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PROFILE)
    return profile, (profile @ centres.T).argmax(1)


def _first_centres(profiles: DataFrame, topics: int) -> np.ndarray:
    """The profiles of documents at equal distances in the order of doc_id; no profile where there are too few."""
    lot = F.xxhash64("profile").alias("lot")
    step = max(1, profiles.count() // topics)
    placed = scan_within(profiles.select(F.lit(0).alias("all"), "doc_id", lot), "all", [("doc_id", True), ("lot", False)], seq="at")
    lots = [r["lot"] for r in placed.where(((F.col("at") - 1) % step == 0) & (F.col("at") <= step * topics)).orderBy("at").collect()]
    found = {r["lot"]: r["profile"] for r in profiles.where(lot.isin(lots)).groupBy(lot).agg(F.min("profile").alias("profile")).collect()}
    centres = np.zeros((topics, PROFILE))
    for i, chosen in enumerate(lots):
        centres[i] = np.frombuffer(found[chosen], np.uint16) / UNIT
    return centres


def fit_topics(profiles: DataFrame, topics: int, rounds: int = 15) -> np.ndarray:
    """Centres of spherical k-means over the word profiles of all documents.

    ``profiles`` has doc_id and profile. In each round every task adds up the profiles
    nearest to each centre, so only these sums reach the driver. Stops when the
    centres stay where they are, or after ``rounds`` rounds.
    """
    centres = _first_centres(profiles, topics)
    for _ in range(rounds):
        def added(batches, centres=centres):
            sums = np.zeros((topics, PROFILE), np.int64)
            for batch in slices(batches, "profile", SMALL):
                profile, nearest = _nearest(batch.column(0), centres)
                for i in range(topics):
                    sums[i] += profile[nearest == i].sum(0, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

        parts = profiles.select("profile").mapInArrow(added, "sums binary").collect()
        sums = np.sum([np.frombuffer(r[0], np.int64) for r in parts], axis=0, dtype=np.int64).reshape(-1, PROFILE) if parts else centres
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(size > 0, sums / np.maximum(size, 1e-9), centres)
        if np.array_equal(before, centres):
            break
    return centres


def with_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """doc_id, source and lang (null as empty text), topic and n_tokens (words) of each document.

    Topics are clusters of the word profiles of all documents.
    """
    def profiled(batches):
        for part in slices(batches, size=SMALL):
            counts, profile = _profiles(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "source", "lang")), pa.array(counts, pa.int64()),
                 pa.array([row.tobytes() for row in profile], pa.binary())],
                ["doc_id", "source", "lang", "n_tokens", "profile"])

    profiles = write_table(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), "text")
        .mapInArrow(profiled, "doc_id long, source string, lang string, n_tokens long, profile binary"),
        run_dir(docs.sparkSession, "mixture"))
    centres = fit_topics(profiles, topics)

    def assign(batches):
        for batch in slices(batches, "profile", SMALL):
            topic = pa.array(_nearest(batch.column("profile"), centres)[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), topic, batch.column("n_tokens")],
                                             ["doc_id", "source", "lang", "topic", "n_tokens"])

    return profiles.mapInArrow(assign, "doc_id long, source string, lang string, topic int, n_tokens long")


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares that lie between the observed ones (power 1) and equal ones (power 0)."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, sweeps: int = 12) -> DataFrame:
    """``cells`` with ``mass``, their tokens scaled to the target shares of every dimension.

    ``targets`` has a table of values and their share for each dimension; shares
    need not add up to one, and values without a target keep nothing. Stops when
    a sweep moves less than ``tolerance`` of the mass, or after ``sweeps``
    sweeps, since targets that contradict each other never settle.
    """
    spark = cells.sparkSession
    table = write_table(cells.withColumn("mass", F.col("tokens").cast("double")), run_dir(spark, "mixture"))
    shares = {}
    for name, target in targets.items():
        total = target.agg(F.sum("share")).first()[0] or 1.0
        shares[name] = write_table(target.select(name, (F.col("share") / total).alias("share")), run_dir(spark, "mixture"))
    for _ in range(sweeps):
        table = table.withColumn("before", F.col("mass"))
        for name, share in shares.items():  # written each time, as the plan would double with every dimension
            now = table.groupBy(name).agg(F.sum("mass").alias("now"))
            factor = now.join(share, name).select(name, (F.col("share") / F.nullif("now", F.lit(0.0))).alias("factor"))
            table = write_table(table.join(factor, name, "left").withColumn(
                "mass", F.col("mass") * F.coalesce("factor", F.lit(0.0))).drop("factor"), run_dir(spark, "mixture"))
        total, moved = table.agg(F.sum("before"), F.sum(F.abs(F.col("mass") - F.col("before")))).first()
        table = table.drop("before")
        if not total or moved < tolerance * total:
            break
    return table


def calibrated(cells: DataFrame, keep: float) -> float:
    """The scale at which sampling each cell with probability min(1, scale * mass / tokens)
    keeps the share ``keep`` of all tokens, or as much of it as the masses allow."""
    low, high = -40.0, 40.0
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for _ in range(3):  # each pass tries 32 scales at once
        powers = np.linspace(low, high, 32)
        kept = cells.agg(*(F.sum(F.least(F.col("tokens").cast("double"), F.col("mass") * float(2.0 ** p)))
                           for p in powers)).first()
        above = int(np.searchsorted(np.array([x or 0.0 for x in kept]), budget))
        low, high = powers[max(0, above - 1)], powers[min(31, above)]
    return float(2.0 ** high)


def sample_mixture(docs: DataFrame, keep: float = 0.5, power: float = 0.5,
                   targets: dict[str, DataFrame] | None = None, seed: int = 1) -> DataFrame:
    """A weight and a sampling decision for every document.

    ``targets`` gives wanted shares for source, lang or topic; other dimensions
    get their observed shares raised to ``power``. About ``keep`` of all tokens
    are kept. Returns doc_id, source, lang, topic, n_tokens, weight (of a token),
    probability and sampled. A document without words has weight 1 and the
    probability ``keep``. The decision depends on doc_id and ``seed`` alone, so rows that
    repeat are kept or dropped together.
    """
    spark = docs.sparkSession
    placed = write_table(with_topics(docs), run_dir(spark, "mixture"))
    cells = placed.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    wanted = {d: (targets or {}).get(d) or tempered(cells, d, power) for d in DIMENSIONS}
    raked = rake(cells, wanted)
    total = raked.agg(F.sum("tokens")).first()[0] or 0
    scale = calibrated(raked, keep)
    rate = raked.select(*DIMENSIONS, (F.col("mass") / F.col("tokens")).alias("rate"))
    lot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    none = F.col("n_tokens") == 0
    return (placed.join(rate, list(DIMENSIONS), "left")
            .withColumn("weight", F.when(none, 1.0).otherwise(F.coalesce("rate", F.lit(0.0)) * total))
            .withColumn("probability", F.when(none, keep).otherwise(F.least(F.lit(1.0), F.coalesce("rate", F.lit(0.0)) * scale)))
            .select("doc_id", *DIMENSIONS, "n_tokens", "weight", "probability", (lot < F.col("probability")).alias("sampled")))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling weights of all documents that even out sources, languages and topics."""
    return sample_mixture(spark.read.parquet(f"{base_dir}/documents.parquet"))
