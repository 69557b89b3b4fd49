"""The prefix tree against a plain count of all prefixes; the conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from pagewise.llm.prefix_tree import decompose, number_turns, prefix_tree

SCHEMA = "conv long, turn long, role string, text string, owner string, depth int"


def brute(rows, alone=()):
    """One row per distinct prefix, from lists of all members."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()} | {c: [] for c in alone if c not in turns}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            prefix = tuple(turns[c][:d])
            members[prefix].append(c)
            if d:
                children[prefix[:-1]].add(prefix)
    out = set()
    for top, held in members.items():
        below = [p for p in members if p[: len(top)] == top]
        leaves = sum(not children[p] for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in held if len(turns[c]) == len(top))
        parent = members[top[:-1]][0] if top else None
        out.add((held[0], len(top), parent, len(held), len(children[top]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int, conversations: int, longest: int):
    rng = random.Random(seed)
    return [
        (c * 7 % 101, t if t else None, rng.choice(["user", None]), rng.choice(["", "yes", "no", None]), "x", 1)
        for c in range(conversations)
        for t in range(rng.randrange(1, longest))
    ]


def test_tree_equals_all_prefixes_counted(spark):
    long_one = [(500, t, "user", f"turn {t % 3}", "x", 1) for t in range(90)]
    copies = [(600 + c, t, "user", "same", "x", 1) for c in range(40) for t in range(3)]
    ties = [(7, 1, "user", "b", "x", 1), (7, 1, "user", "a", "x", 1), (7, 1, "user", "a", "x", 1), (None, 1, "user", "lost", "x", 1)]
    rows = made_up(3, 60, 6) + long_one + copies + ties
    turns = number_turns(spark.createDataFrame(rows, SCHEMA), "conv", "turn", "role", "text")
    alone = spark.createDataFrame([(900,), (500,), (None,)], "conv long")
    want = brute(rows, [900, 500])
    for piece in (1 << 20, 60):  # all in one task, and most of it cut by joins
        got = [tuple(r) for r in prefix_tree(turns, alone, piece).collect()]
        assert len(got) == len(want) and set(got) == want


def test_tree_without_conversations(spark):
    turns = number_turns(spark.createDataFrame([], SCHEMA), "conv", "turn", "role", "text")
    assert prefix_tree(turns).collect() == []


def test_decomposition_of_many_trees():
    rng = np.random.default_rng(1)
    tree, parent = [], []
    for t, n in enumerate([1, 2, 300, 40, 1000]):
        base = len(parent)
        deep = t % 2 == 0
        parent += [-1] + [base + (i - 1 if deep and rng.random() < 0.95 else int(rng.integers(i))) for i in range(1, n)]
        tree += [t] * n
    order = rng.permutation(len(parent))
    at = np.argsort(order)
    tree, parent = np.array(tree)[order], np.array([at[p] if p >= 0 else -1 for p in np.array(parent)[order]])
    values = rng.integers(0, 1 << 40, (len(parent), 2))
    size, want = np.zeros(len(parent), np.int64), np.zeros_like(values)
    for i in range(len(parent)):
        up = i
        while up >= 0:
            size[up] += 1
            want[up] += values[i]
            up = parent[up]
    assert (decompose(tree, parent, size, values) == want).all()
