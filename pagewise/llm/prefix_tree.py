"""The tree of conversation prefixes, and totals over its subtrees.

Conversations that begin with the same turns share nodes: a node is a distinct
sequence of first turns.  It is named by the smallest conversation that starts
with it and by its depth, so each conversation names one unbroken run of nodes
and the turns of a node can be looked up.

Totals come from a centroid decomposition.  In each component of the tree the
node is taken whose subtree is the smallest to hold half of it; what lies in
that subtree is added up and added to the nodes from there to the component's
top; then the node is removed and each part is a component of its own.  Parts
halve, so a conversation of any length takes few rounds.  Components of more
than ``piece`` nodes are cut by Spark joins, smaller ones are finished in tasks,
many at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import saved
from pagewise.operators.ranking import global_rank

BLOCK = 4096  # turns whose running sums one window takes
LOW = (1 << 32) - 1


def number_turns(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """``conv, place, role, text``: turns of each conversation from place 0, by turn with nulls first.

    Null roles and texts are empty; equal turn numbers go by role, then text;
    repeated rows stay.  Rows without a conversation are left out.  The order
    comes from one range sort, so a long conversation spreads over tasks.
    """
    text = lambda c: F.coalesce(turns[c].cast("string"), F.lit(""))
    rows = turns.select(turns[id_column].alias("conv"), turns[turn_column].alias("turn"), text(role_column).alias("role"), text(text_column).alias("text")).filter("conv IS NOT NULL")
    ranked = global_rank(rows, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")
    first = ranked.groupBy("conv").agg(F.min("place").alias("first"))
    return ranked.join(first, "conv").select("conv", (F.col("place") - F.col("first")).alias("place"), "role", "text")


def follow_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv, depth, owner, parent, n_convs, chars``: the node that each conversation passes at each depth.

    ``turns`` is what ``number_turns`` gives; ``conversations`` has further ids
    in ``conv``, of conversations without turns.  ``owner`` names the node,
    ``parent`` the one above it; ``chars`` is the length of its last text.  A
    prefix is known by 128 bits: the sums of its turns' hashes, each taken with
    its place.
    """
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    halves = [part.alias(f"s{i}") for i, part in enumerate(p for h in hashes for p in (h.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(h, 32)))]
    rows = turns.select("conv", "place", F.floor(F.col("place") / BLOCK).alias("block"), F.char_length("text").cast("long").alias("chars"), *halves)
    sums = [f"s{i}" for i in range(4)]
    inside = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv", "block").agg(*[F.sum(s).alias(s) for s in sums])
    carried = carried.select("conv", "block", *[F.sum(s).over(before).alias(f"c{s}") for s in sums]).filter("block > 0")
    running = rows.select("conv", "place", "block", "chars", *[F.sum(s).over(inside).alias(s) for s in sums]).join(carried, ["conv", "block"], "left")
    part = lambda s: (F.col(s) + F.coalesce(f"c{s}", F.lit(0))).bitwiseAND(F.lit(LOW))
    pair = lambda a, b: F.shiftleft(part(a), 32).bitwiseOR(part(b))
    steps = running.select("conv", (F.col("place") + 1).alias("depth"), pair("s0", "s1").alias("k1"), pair("s2", "s3").alias("k2"), "chars")
    everyone = turns.select("conv") if conversations is None else turns.select("conv").unionByName(conversations.select("conv").dropna())
    zero = F.lit(0).cast("long")
    steps = saved(steps.unionByName(everyone.distinct().select("conv", zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), zero.alias("chars"))), "prefix-steps")
    nodes = steps.groupBy("depth", "k1", "k2").agg(F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"))
    named = saved(steps.join(nodes, ["depth", "k1", "k2"]).select("conv", "depth", "owner", "n_convs", "chars"), "prefix-named")
    above = named.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    return saved(named.join(above, ["conv", "depth"], "left"), "prefix-paths")


def subtree_sizes(paths: DataFrame) -> DataFrame:
    """``owner, depth, size``: how many nodes each subtree has, its top included.

    Each conversation passing a node adds the nodes that it names from there on.
    """
    runs = paths.groupBy("conv").agg(F.max("depth").alias("last"), F.count_if(F.col("conv") == F.col("owner")).alias("named"))
    adds = F.when(F.col("conv") == F.col("owner"), F.col("last") - F.col("depth") + 1).otherwise(F.col("named"))
    return paths.join(runs, "conv").groupBy("owner", "depth").agg(F.sum(adds).alias("size"))


def _cut(open_: DataFrame, paths: DataFrame, large: DataFrame, values: list[str]) -> DataFrame:
    """``open_`` after the centroid of each ``large`` component has handed up its totals and gone."""
    top = ["top", "top_depth"]
    half = open_.join(large, top).filter(F.col("size") * 2 >= F.col("held"))
    centre = half.groupBy(*top).agg(F.min_by(F.struct("owner", "depth", "parent"), "size").alias("c"), F.min("size").alias("c_size"))
    centre = saved(centre.select(*top, F.col("c.owner").alias("c_owner"), F.col("c.depth").alias("c_depth"), "c_size"), "prefix-centroids")
    # Conversations that go on below a centroid, and the child of it that they pass.
    ways = paths.select("conv", F.col("owner").alias("child"), (F.col("depth") - 1).alias("c_depth"), F.col("parent").alias("c_owner"))
    ways = ways.join(centre, ["c_owner", "c_depth"]).select(F.col("conv").alias("owner"), *top, "child", "c_depth")
    rows = open_.join(centre.select(*top, "c_owner", F.col("c_depth").alias("at"), "c_size"), top, "left").join(ways, ["owner", *top], "left")
    is_centre = F.coalesce((F.col("owner") == F.col("c_owner")) & (F.col("depth") == F.col("at")), F.lit(False))
    below = F.coalesce(F.col("depth") > F.col("c_depth"), F.lit(False))
    rows = saved(rows.withColumn("is_centre", is_centre).withColumn("below", below & ~is_centre), "prefix-split")
    totals = rows.filter("is_centre OR below").groupBy(*top).agg(*[F.sum(v).alias(f"t_{v}") for v in values])
    # The way from a centroid to its top: the nodes that its own conversation passes.
    up = paths.join(centre, paths["conv"] == centre["c_owner"]).filter("depth <= c_depth AND depth >= top_depth")
    up = up.select("owner", "depth", *top, F.lit(True).alias("above")).join(totals, top)
    out = rows.join(up, ["owner", "depth", *top], "left")
    add = [(F.col(f"sum_{v}") + F.coalesce(f"t_{v}", F.lit(0))).alias(f"sum_{v}") for v in values]
    size = F.col("size") - F.when(F.col("above") & ~F.col("is_centre"), F.col("c_size")).otherwise(0)
    new_top = F.when(F.col("below"), F.col("child")).otherwise(F.col("top"))
    new_depth = F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth"))
    return out.select("owner", "depth", "parent", new_top.alias("top"), new_depth.alias("top_depth"), size.alias("size"), *values, *add, F.col("is_centre").alias("done"))


def decompose(tree: np.ndarray, parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of ``values`` (one row per node) in many trees at once.

    ``tree`` numbers each node's tree, ``parent`` is the row of the node above
    it or -1, and ``size`` its subtree's number of nodes.
    """
    n = len(tree)
    # Number nodes so that each subtree is a range: after the parent come its children, each with all below it.
    order = np.argsort(parent, kind="stable")
    ahead = np.cumsum(size[order]) - size[order]
    new = np.r_[True, parent[order][1:] != parent[order][:-1]]
    place = np.empty(n, np.int64)
    place[order] = ahead - ahead[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
    place[parent < 0] = 0
    jump = np.where(parent < 0, np.arange(n), parent)
    while (jump != jump[jump]).any():
        place, jump = place + place[jump], jump[jump]
    end = place + size
    size, part, totals, rows = size.copy(), tree.copy(), np.zeros_like(values), np.arange(n)
    while len(rows):
        _, part_of = np.unique(part[rows], return_inverse=True)
        held = np.bincount(part_of)
        half = np.flatnonzero(2 * size[rows] >= held[part_of])
        half = half[np.lexsort((size[rows[half]], part_of[half]))]
        centre = rows[half[np.r_[True, part_of[half][1:] != part_of[half][:-1]]]]  # one per component, in order
        mine = centre[part_of]
        below = (place[rows] >= place[mine]) & (place[rows] < end[mine])
        above = (place[rows] <= place[mine]) & (end[rows] > place[mine])
        sums = np.zeros((len(centre), values.shape[1]), values.dtype)
        np.add.at(sums, part_of[below], values[rows[below]])
        totals[rows[above]] += sums[part_of[above]]
        lost = size[centre]
        size[rows[above]] -= lost[part_of[above]]
        # Below the centroid, each child's range is a new component.
        tops = np.flatnonzero((parent[rows] == mine) & below)
        key = part_of * np.int64(n + 1) + place[rows]
        tops = tops[np.argsort(key[tops])]
        under = np.flatnonzero(below & (rows != mine))
        part[rows] = part_of
        part[rows[under]] = len(centre) + np.searchsorted(key[tops], key[under], side="right") - 1
        rows = rows[rows != mine]
    return totals


def _finish(values: int):
    """Reads nodes sorted by component and yields their totals; holds one batch and one component."""

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        import pandas as pd

        top, top_depth, owner, depth, parent, size = rows[:, :6].T
        _, tree = np.unique(np.stack([top, top_depth], 1), axis=0, return_inverse=True)
        above = pd.MultiIndex.from_arrays([owner, depth]).get_indexer(pd.MultiIndex.from_arrays([parent, depth - 1]))
        above = np.where((owner == top) & (depth == top_depth), -1, above)
        sums = rows[:, 6 + values :] + decompose(tree.ravel(), above, size, rows[:, 6 : 6 + values])
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (owner, depth, *sums.T)], names=["owner", "depth", *[f"v{i}" for i in range(values)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6 + 2 * values), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)])
            if len(held):
                last = int(np.argmax((held[:, :2] == held[-1, :2]).all(axis=1)))
                if last:
                    yield solve(held[:last])
                    held = held[last:]
        if len(held):
            yield solve(held)

    return run


def add_up(nodes: DataFrame, paths: DataFrame, values: list[str], piece: int = 8192) -> DataFrame:
    """``owner, depth`` and the sum of each of ``values`` (longs) over the node's subtree.

    ``nodes`` has ``owner, depth, parent`` and the values, ``paths`` is what
    ``follow_prefixes`` gives.
    """
    root = nodes.filter("depth = 0").select(F.col("owner").alias("top"), F.col("depth").alias("top_depth"))
    zeros = [F.lit(0).cast("long").alias(f"sum_{v}") for v in values]
    open_ = nodes.join(subtree_sizes(paths), ["owner", "depth"]).crossJoin(F.broadcast(root))  # the one root
    open_ = saved(open_.select("owner", "depth", F.coalesce("parent", "owner").alias("parent"), "top", "top_depth", "size", *values, *zeros, F.lit(False).alias("done")), "prefix-open")
    sums = [F.col(f"sum_{v}").alias(v) for v in values]
    done = []
    while True:
        large = open_.groupBy("top", "top_depth").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > piece)
        large = saved(large, "prefix-large")
        if large.isEmpty():
            break
        cut = saved(_cut(open_, paths, large, values), "prefix-open")
        done.append(cut.filter("done").select("owner", "depth", *sums))
        open_ = cut.filter("NOT done")
    columns = ["top", "top_depth", "owner", "depth", "parent", "size", *values, *[f"sum_{v}" for v in values]]
    parts = open_.select(*columns).repartition("top", "top_depth").sortWithinPartitions("top", "top_depth")
    schema = ", ".join(["owner long", "depth long", *[f"v{i} long" for i in range(len(values))]])
    out = parts.mapInArrow(_finish(len(values)), schema).toDF("owner", "depth", *values)
    for d in done:
        out = out.unionByName(d)
    return out


def _listed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id; holds no list of them."""
    key, state = None, None
    row = lambda: {"owner": int(key[0]), "depth": int(key[1]), "digest": state.hexdigest()}
    for batch in batches:
        owner, depth, conv = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(owner):
            continue
        edges = np.r_[0, np.flatnonzero((owner[1:] != owner[:-1]) | (depth[1:] != depth[:-1])) + 1, len(owner)]
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            text = ",".join(map(str, conv[a:b].tolist())).encode()
            if (owner[a], depth[a]) == key:
                state.update(b"," + text)
                continue
            if key is not None:
                out.append(row())
            key, state = (owner[a], depth[a]), hashlib.sha256(text)
        if out:
            yield pa.RecordBatch.from_pylist(out)
    if key is not None:
        yield pa.RecordBatch.from_pylist([row()])


def ending_digests(paths: DataFrame) -> DataFrame:
    """``owner, depth, digest``: SHA-256 of the ascending ids of the conversations that end at each node."""
    last = paths.groupBy("conv").agg(F.max("depth").alias("depth"))
    ends = paths.join(last, ["conv", "depth"]).select("owner", "depth", "conv")
    ends = ends.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv")
    return ends.mapInArrow(_listed_digests, "owner long, depth long, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, piece: int = 8192) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``conv_id`` is the smallest conversation that starts with the node's turns,
    ``n_convs`` how many do.  ``n_leaves`` counts the childless nodes of its
    subtree, and ``saved_tokens`` the characters that storing each shared turn
    once saves there.  The root has no turns; without conversations there is no
    node.  Arguments are those of ``follow_prefixes``.
    """
    paths = follow_prefixes(turns, conversations)
    nodes = paths.filter("conv = owner")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["owner", "depth"], "left").select(
        "owner", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    nodes = saved(nodes, "prefix-nodes")
    totals = add_up(nodes.select("owner", "depth", "parent", "n_leaves", "saved_tokens"), paths, ["n_leaves", "saved_tokens"], piece)
    out = nodes.drop("n_leaves", "saved_tokens").join(totals, ["owner", "depth"]).join(ending_digests(paths), ["owner", "depth"], "left")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return out.select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", none).alias("ends_sha256")
    )
