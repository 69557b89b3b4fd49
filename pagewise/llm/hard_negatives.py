"""Hard negatives: rows of another label that score almost as high as a true match.

Scores are inner products of whole numbers.  A vector is cut into segments, and
of each its mean and its deviation (the norm of what the mean leaves) are kept.
The means' products give two vectors' score up to the product of their
deviations, so a score lies within known bounds.  Segments are halved level by
level; pairs whose upper bound cannot reach what is wanted, or whose lower
bound lies above it, drop out, and only what remains is scored exactly.

Anchors meet all rows in blocks: a first search finds each anchor's best rows
of its own label, a second one the best other rows within the range of scores
that each of these sets.  A block hands on only the best few per anchor and
range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import saved
from pagewise.llm.vector_copies import finite

EXACT = 1 << 53  # doubles hold every whole number up to here


class Summaries:
    """Means and deviations of row segments, for 1, 2, 4, ... segments per row."""

    def __init__(self, rows: np.ndarray, levels: int = 5):
        self.levels = []
        for level in range(levels):
            parts = min(1 << level, rows.shape[1])
            edges = np.arange(parts + 1) * rows.shape[1] // max(1, parts)
            sizes = np.diff(edges)
            if rows.shape[1] == 0:
                break
            mean = np.add.reduceat(rows, edges[:-1], axis=1) / sizes
            rest = rows - np.repeat(mean, sizes, axis=1)
            deviation = np.sqrt(np.add.reduceat(rest * rest, edges[:-1], axis=1))
            # Scaled by the root of its size, a mean's product is the segment's share of the score.
            self.levels.append((mean * np.sqrt(sizes), deviation))
            if parts == rows.shape[1]:
                break

    def bounds(self, other: Summaries, level: int, mine, others) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each chosen row of ours with each chosen row of ``other``."""
        (mean, deviation), (mean2, deviation2) = self.levels[level], other.levels[level]
        centre, spread = mean[mine] @ mean2[others].T, deviation[mine] @ deviation2[others].T
        slack = 1e-9 * (np.abs(centre) + spread) + 1e-6  # for rounding
        return centre - spread - slack, centre + spread + slack


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as longs."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def filtered_scores(a: np.ndarray, b: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, summaries: tuple[Summaries, Summaries], k: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(scores, open)``: exact scores where a pair is allowed and may lie from ``least`` to ``most`` of its row of ``a``.

    With ``k``, pairs that ``k`` others of the same row surely beat drop out as well.
    """
    left, right = summaries
    open_ = allowed.copy()
    for level in range(len(left.levels)):
        mine, others = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(mine) or not len(others):
            break
        low, high = left.bounds(right, level, mine, others)
        some = open_[np.ix_(mine, others)]
        floor = least[mine]
        if k and len(others) > k:
            sure = np.where(some, low, -np.inf)
            floor = np.maximum(floor, np.partition(sure, -k, axis=1)[:, -k])
        open_[np.ix_(mine, others)] = some & (high >= floor[:, None]) & (low <= most[mine, None])
    scores = np.zeros(open_.shape, np.int64)
    mine, others = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
    if len(mine) and len(others):
        scores[np.ix_(mine, others)] = exact_scores(a[mine], b[others])
    return scores, open_


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _frame(parts: list[tuple], names: list[str]):
    """A pandas frame of columns that come in parts."""
    import pandas as pd

    return pd.DataFrame({name: np.concatenate([p[i] for p in parts]) if parts else [] for i, name in enumerate(names)})


def _steps(asked, cells: int) -> Iterator:
    """Slices of ``asked`` whose scores against ``cells`` rows take about 8 MB."""
    step = max(1, (1 << 20) // max(1, cells))
    for at in range(0, len(asked), step):
        yield asked.iloc[at : at + step]


def _matches(k: int):
    """The best ``k`` rows of one block with each anchor's own label."""

    def run(block, asked):
        out = []
        if len(block) and len(asked):
            rows, ids, labels = np.stack(block["vec"].to_numpy()), block["id"].to_numpy(), block["label"].to_numpy()
            held = Summaries(rows)
            for some in _steps(asked, len(block)):
                anchors, own = np.stack(some["vec"].to_numpy()), some["id"].to_numpy()
                allowed = (some["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids)
                anywhere = np.full(len(some), np.inf)
                scores, open_ = filtered_scores(anchors, rows, allowed, -anywhere, anywhere, (Summaries(anchors), held), k)
                for anchor, row, there in zip(own, scores, open_, strict=True):
                    at = np.flatnonzero(there)
                    at = at[_best(row[at], ids[at], k)]
                    out.append((np.full(len(at), anchor), ids[at], row[at]))
        return _frame(out, ["anchor_id", "id", "score"])

    return run


def _negatives(k: int, low: int, high: int):
    """The best ``k`` rows of one block with another label, for each range of scores that an anchor's matches set."""

    def run(block, asked):
        out = []
        if len(block) and len(asked):
            rows, ids, labels = np.stack(block["vec"].to_numpy()), block["id"].to_numpy(), block["label"].to_numpy()
            held = Summaries(rows)
            for some in _steps(asked, len(block)):
                anchors = np.stack(some["vec"].to_numpy())
                allowed = some["label"].to_numpy()[:, None] != labels
                wanted = [np.array([p["score"] for p in found], np.int64) for found in some["found"]]
                least = np.array([low * float(w.min()) / 100 for w in wanted])
                most = np.array([high * float(w.max()) / 100 for w in wanted])
                scores, open_ = filtered_scores(anchors, rows, allowed, least, most, (Summaries(anchors), held))
                for anchor, found, row, there in zip(some["id"], some["found"], scores, open_, strict=True):
                    near = np.flatnonzero(there)
                    for match in found:
                        p, n = int(match["score"]), row[near]
                        # Whole-number forms of low * p <= 100 * n <= high * p, which cannot overflow.
                        at = near[(n >= -(-low * p // 100)) & (n <= high * p // 100)]
                        at = at[_best(row[at], ids[at], k)]
                        out.append((np.full(len(at), anchor), np.full(len(at), match["id"]), np.full(len(at), p), ids[at], row[at]))
        return _frame(out, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, id_column: str, vector_column: str, label_column: str, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, block: int = 16384
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the rows of its label that score highest with it;
    its negatives for each are the highest-scoring rows of other labels with
    ``low`` to ``high`` percent of the positive's score.  Ties go to the smaller
    id.  ``anchors`` names rows of ``vectors`` by ``id_column``.

    Vectors hold whole numbers whose products fit a long.  Rows with a null id
    or label, or a vector that is null or holds null or non-finite numbers, take
    no part, nor do vectors of another length than most.  Of rows with equal
    ids, the one with the smallest label and vector counts.
    """
    vector = vectors[vector_column].cast("array<double>")
    rows = vectors.select(vectors[id_column].alias("id"), vectors[label_column].alias("label"), vector.alias("vec")).filter(finite(F.col("vec"))).dropna()
    size = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vec") == (size["n"] if size else 0)).groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row")).select("id", "row.*")
    rows = saved(rows, "negatives-rows")
    spark, total = vectors.sparkSession, rows.count()
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-total // block))
    asked = saved(rows.join(anchors.select(anchors[id_column].alias("id")).distinct(), "id", "left_semi"), "negatives-anchors")
    # Anchors come in groups of bounded size too: each group meets each block once.
    groups = max(1, -(-asked.count() // 50_000))
    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    spread = lambda df: df.withColumn("group", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    meet = lambda some, search, schema: held.groupBy("block", "group").cogroup(spread(some).groupBy("block", "group")).applyInPandas(search, schema)
    kind = rows.schema["id"].dataType.simpleString()

    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id")).cast("int")
    matches = meet(asked, _matches(positives), f"anchor_id {kind}, id {kind}, score long").withColumn("rank", best("anchor_id")).filter(F.col("rank") <= positives)
    matches = matches.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("found"))  # at most ``positives`` each
    ranged = saved(asked.join(matches, "id"), "negatives-matches")
    found = meet(ranged, _negatives(negatives, low, high), f"anchor_id {kind}, positive_id {kind}, positive_score long, id {kind}, score long")
    found = found.withColumn("rank", best("anchor_id", "positive_id")).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
