"""The tree of shared openings, and sums along lists, against plain Python."""

import collections
import hashlib
import random

import pytest

from basketlab.llm.list_ranking import running_sums
from basketlab.llm.prefix_tree import in_order, prefix_tree


def _tree(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[k] for k in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_tree_equals_plain_python(spark):
    """Turns made up for the test: shared openings, copies, odd rows and conversations without turns."""
    rng, rows = random.Random(4), []
    for c in [*range(-3, 60), 70_000, 140_000]:
        turns = [(t, rng.choice(["user", "assistant", None]), rng.choice(["hello", "é", "", None, "yes " * 9]))
                 for t in rng.sample([None, 1, 2, 5, 9, -4], rng.randint(1, 4))]
        rows += [(c, *t, "x") for t in turns]
    rows += [(100 + i, t, "user", "the same again", "x") for i in range(40) for t in range(3)]  # copies
    rows += [(500, t, "user", str(t), "x") for t in range(300)]  # a long one
    rows += [(500, 7, "user", "7", "x"), (None, 1, "user", "hello", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    plain = collections.defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            plain[c].append((role or "", text or ""))
    got = prefix_tree(in_order(turns))
    found = {tuple(r)[:2]: tuple(r)[2:8] for r in got.collect()}
    assert found == _tree(plain) and got.count() == len(found)

    plain |= {1000: [], 1001: []}
    everyone = spark.createDataFrame([(c,) for c in [*plain, None, 1000]], "conv_id long")
    assert {tuple(r)[:2]: tuple(r)[2:8] for r in prefix_tree(in_order(turns), everyone).collect()} == _tree(plain)
    assert prefix_tree(in_order(turns.limit(0)), everyone.limit(0)).count() == 0


def test_tour_places_enclose_subtrees(spark):
    turns = spark.createDataFrame([(1, 1, "u", "a"), (1, 2, "u", "b"), (2, 1, "u", "a"), (2, 2, "u", "c"), (3, 1, "u", "d")],
                                  "conv_id long, position int, role string, text string")
    at = {(r.conv_id, r.depth): (r.entered_at, r.left_at) for r in prefix_tree(turns).collect()}
    assert at == {(1, 0): (1, 10), (1, 1): (2, 7), (1, 2): (3, 4), (2, 2): (5, 6), (3, 1): (8, 9)}


@pytest.mark.parametrize("n,short", [(0, 5), (1, 5), (400, 5), (400, 1000)])
def test_running_sums(spark, n, short):
    order = random.Random(n).sample(range(n), n)
    rows = [(x, order[i - 1] if i else None, [1, x]) for i, x in enumerate(order)]
    items = spark.createDataFrame(rows, "item long, previous long, sums array<long>")
    got = {r["item"]: list(r["sums"]) for r in running_sums(items, short).collect()}
    assert got == {x: [i + 1, sum(order[:i + 1])] for i, x in enumerate(order)}
