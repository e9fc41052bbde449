"""The tree of openings that conversations share.

Conversations that begin with the same turns share the nodes of those turns. A tour
around the tree enters and leaves every node once; running sums along the tour give
each subtree's figures as a difference of two, however deep or wide the tree is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.list_ranking import running_sums
from basketlab.operators.ordered import scan_within
from basketlab.session import run_dir
from basketlab.sources.sinks import write_table

#: Ids this close together are joined to one text before a node's ids are hashed.
ID_BLOCK = 1 << 16


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, position, role and text of every turn.

    Positions count from 1 in order of turn, null first; equal turns come in order of
    role, then text. Null roles and texts become empty. Rows without a conv_id belong
    to no conversation and go.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return scan_within(turns, "conv_id", [(c, False) for c in ("turn", "role", "text")], seq="position").drop("turn")


def _digest_of_ids(batches):
    """The SHA-256 of each node's ids, from blocks of ids that come in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "key2", "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    out.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(out)
    if node:
        yield _digest_rows([[*node, digest.hexdigest()]])


def _digest_rows(rows):
    types = {"depth": pa.int64(), "key": pa.decimal128(38, 0), "key2": pa.decimal128(38, 0), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _ends(prefixes: DataFrame, turnless: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "key2")).alias("end")).select("conv_id", "end.*")
    blocks = last.unionByName(turnless).groupBy(
        "depth", "key", "key2", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (blocks.repartition("depth", "key", "key2").sortWithinPartitions("depth", "key", "key2", "block")
            .mapInArrow(_digest_of_ids, "depth long, key decimal(38,0), key2 decimal(38,0), ends_sha256 string"))


def _arc(conv_id: str | Column, depth: Column, leaving: bool) -> Column:
    return F.struct(F.col(conv_id).alias("conv_id") if isinstance(conv_id, str) else conv_id.alias("conv_id"),
                    depth.alias("depth"), F.lit(leaving).alias("leaving"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """n_leaves and saved of each node's subtree, and where the tour enters and leaves it."""
    up, here, down = F.col("depth") - 1, F.col("depth"), F.col("depth") + 1
    siblings = scan_within(nodes.where("depth > 0").withColumn("parent", F.struct("depth", "parent_conv_id")),
                           "parent", [("conv_id", False)], lag={"sibling": "conv_id"}).drop("parent")
    siblings = siblings.unionByName(nodes.where("depth = 0").withColumn("sibling", F.lit(None).cast("long")))
    weight = F.array(F.lit(1).cast("long"), (F.col("n_children") == 0).cast("long"), F.col("saved"))
    entered = F.when(F.col("sibling").isNotNull(), _arc("sibling", here, True)).when(
        F.col("depth") > 0, _arc("parent_conv_id", up, False))
    left = F.when(F.col("last_child").isNotNull(), _arc("last_child", down, True)).otherwise(_arc("conv_id", here, False))
    nothing = F.array(F.lit(1).cast("long"), *[F.lit(0).cast("long")] * 2)
    tour = siblings.select(F.inline(F.array(
        F.struct(_arc("conv_id", here, False).alias("item"), entered.alias("previous"), weight.alias("sums")),
        F.struct(_arc("conv_id", here, True).alias("item"), left.alias("previous"), nothing.alias("sums")))))
    place, leaves, saved = (F.col("sums")[i] for i in range(3))
    return running_sums(tour).select("item.*", place.alias("place"), leaves.alias("l"), saved.alias("s")).groupBy(
        "conv_id", "depth").agg((F.max("l") - F.min("l")).alias("below"), (F.max("s") - F.min("s")).alias("saved_below"),
                                F.min("place").alias("entered_at"), F.max("place").alias("left_at"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of all conversations' first turns.

    ``turns`` has conv_id, position (1, 2, ... in each conversation), role and text, as
    ``in_order`` returns them. ``conversations`` has the conv_id of all conversations,
    and is needed only if some have no turns. A node stands for a distinct sequence of
    roles and texts from the start; its members are the conversations that begin with
    it. Returns, for each node:

    - conv_id (its smallest member) and depth (turns in the sequence; the root has 0),
    - parent_conv_id (null for the root), n_convs and n_children,
    - n_leaves, nodes without children in its subtree, itself included,
    - saved_tokens, what storing each turn of its subtree once saves: the UTF-8 bytes of
      a node's last text for every member but the first,
    - ends_sha256, the SHA-256 of the ids of the members that end there, in order,
    - entered_at and left_at: the nodes of its subtree are those entered in between.

    No conversations have no nodes.
    """
    spark = turns.sparkSession
    own = [F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")]
    narrow = turns.select("conv_id", F.col("position").cast("long").alias("depth"), F.octet_length("text").cast("long").alias("bytes"),
                          *[h.cast("decimal(20,0)").alias(f"own{i}") for i, h in enumerate(own)])
    # Sums of hashes that depend on the position identify a sequence.
    sums = scan_within(narrow, "conv_id", [("depth", False)], sum_before={"before": "own0", "before2": "own1"})
    whole = "decimal(38,0)"
    before = [F.coalesce(F.col(c).cast(whole), F.lit(0).cast(whole)) for c in ("before", "before2")]
    prefixes = write_table(sums.select(
        "conv_id", "depth", "bytes", before[0].alias("above"), before[1].alias("above2"),
        (before[0] + F.col("own0")).cast(whole).alias("key"), (before[1] + F.col("own1")).cast(whole).alias("key2")),
        run_dir(spark, "prefixes"))
    with_turns = prefixes.select("conv_id").distinct()
    ids = with_turns if conversations is None else conversations.where("conv_id is not null").select("conv_id").distinct()
    root = [F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast(whole).alias(c) for c in ("key", "key2")]]
    turnless = ids.join(with_turns, "conv_id", "left_anti").select("conv_id", *root)

    nodes = prefixes.groupBy("depth", "key", "key2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.max("above").alias("above"), F.max("above2").alias("above2"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *root, "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"), *[F.lit(None).cast(whole).alias(c) for c in ("above", "above2")])
    nodes = write_table(nodes.unionByName(top), run_dir(spark, "prefix_nodes"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("key2").alias("above2"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "above", "above2"], "left")
    nodes = write_table(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), run_dir(spark, "prefix_nodes"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.max("conv_id").alias("last_child"))
    nodes = write_table(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), run_dir(spark, "prefix_nodes"))

    return (nodes.join(_subtrees(nodes), ["conv_id", "depth"]).join(_ends(prefixes, turnless), ["depth", "key", "key2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("below") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                    (F.col("saved_below") + F.col("saved")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "entered_at", "left_at"))
