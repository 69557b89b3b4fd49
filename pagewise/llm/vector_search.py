"""Nearest vectors by inner product over an inverted multi-index.

Vectors are cut into two halves, each half is quantised to its own centroids,
and a vector is filed under its pair of centroids.  A query visits pairs in
falling order of their summed inner products, taken from a heap, until it has
seen a set share of all vectors; these are then compared exactly.  The share is
the one at which the index finds ``recall`` of the nearest vectors within its
sample, so clustered vectors need few visits and formless ones many.

Equal vectors are one entry with the smallest ids that carry it, so a vector
that a third of all rows share costs no more than any other.  Cells are joined
or split into blocks of bounded size, each compared in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import saved


def usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vec`` (doubles) of vectors that are not null, zero, or holding null or non-finite numbers."""
    vec = F.col("vec")
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = df.select(df[id_column].alias("id"), df[vector_column].cast("array<double>").alias("vec"))
    return rows.filter(vec.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vec, lambda x: x != 0))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """``vec, ids``: each vector once, with the smallest ``ids`` ids that carry it; saved, with a ``point`` number."""
    rank = F.dense_rank().over(Window.partitionBy("vec").orderBy("id"))
    kept = rows.dropna().withColumn("rank", rank).filter(F.col("rank") <= ids)
    grouped = kept.groupBy("vec").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return saved(grouped.withColumn("point", F.monotonically_increasing_id()), "vectors-distinct")


def centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows of ``sample``; fewer if it has fewer rows."""
    rng = np.random.default_rng(5)
    centre = sample[rng.permutation(len(sample))[:k]].copy()
    for _ in range(rounds):
        near = np.argmin((centre**2).sum(1) - 2 * sample @ centre.T, axis=1)
        total = np.zeros_like(centre)
        np.add.at(total, near, sample)
        n = np.bincount(near, minlength=len(centre))
        centre[n > 0] = total[n > 0] / n[n > 0, None]
    return centre


class MultiIndex:
    """Centroids of both halves, and how many entries each pair of them holds."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.left, self.right = centroids(sample[:, : self.half], k), centroids(sample[:, self.half :], k)
        self.sizes = np.zeros(len(self.left) * len(self.right), np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        near = [
            np.argmin((c**2).sum(1) - 2 * part @ c.T, axis=1)
            for c, part in ((self.left, vectors[:, : self.half]), (self.right, vectors[:, self.half :]))
        ]
        return near[0] * len(self.right) + near[1]

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Cells in falling order of the summed inner products of their centroids."""
        a, b = -(self.left @ vector[: self.half]), -(self.right @ vector[self.half :])
        by_a, by_b = np.argsort(a), np.argsort(b)
        a, b, n = a[by_a].tolist(), b[by_b].tolist(), len(self.right)
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(by_a[i]) * n + int(by_b[j])
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def visit(self, vector: np.ndarray, share: float) -> list[int]:
        """The first cells of the walk that hold ``share`` of all entries."""
        found, held, enough = [], 0, share * self.sizes.sum()
        for cell in self.walk(vector):
            if self.sizes[cell]:
                found.append(cell)
                held += self.sizes[cell]
            if held >= enough:
                break
        return found

    def share_for(self, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> float:
        """The share of entries to visit to find ``recall`` of the ``k`` nearest, measured within ``sample``."""
        cells = self.cells(sample)
        sizes = np.bincount(cells, minlength=len(self.sizes))
        needed = []
        for q in range(0, len(sample), max(1, len(sample) // queries)):
            scores = sample @ sample[q]
            scores[q] = -np.inf
            near = np.argsort(-scores)[: min(k, len(sample) - 1)]
            order = np.fromiter(self.walk(sample[q]), np.int64, len(sizes))
            seen = np.empty(len(sizes))
            seen[order] = np.cumsum(sizes[order])
            needed.append(seen[cells[near]])
        needed = np.concatenate(needed) if needed else np.zeros(0)
        return float(np.quantile(needed, recall)) / len(sample) if len(needed) else 1.0

    def blocks(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """First block of each cell and how many it has; small neighbouring cells share one."""
        first, count = np.zeros(len(self.sizes), np.int64), np.ones(len(self.sizes), np.int64)
        block, held = 0, 0
        for cell in np.flatnonzero(self.sizes):
            size = self.sizes[cell]
            if held and held + size > most:
                block, held = block + 1, 0
            first[cell], count[cell] = block, -(-size // most)
            held += size
            if size > most:
                block, held = block + count[cell], 0
        return first, count


def _compare(k: int):
    """The best ``k`` of one block for each query that visits it, from the cells that it visits."""

    def run(block, visiting):
        import pandas as pd

        empty = pd.DataFrame({"query": [], "score": [], "ids": []})
        if not len(block) or not len(visiting):
            return empty
        held, ids = np.stack(block["vec"].to_numpy()), block["ids"].to_numpy()
        first = np.array([i[0] for i in ids])
        cells, place = np.unique(block["cell"].to_numpy(), return_inverse=True)
        out = [empty]
        for at in range(0, len(visiting), 512):
            some = visiting.iloc[at : at + 512]
            scores = np.stack(some["vec"].to_numpy()) @ held.T
            for query, visited, row in zip(some["query"], some["cells"], scores, strict=True):
                open_ = np.flatnonzero(np.isin(cells, visited)[place])
                row = row[open_]
                if len(row) > k:
                    best = np.flatnonzero(row >= np.partition(row, -k)[-k])
                    best = best[np.lexsort((first[open_[best]], -row[best]))[:k]]
                else:
                    best = np.arange(len(row))
                out.append(pd.DataFrame({"query": query, "score": row[best], "ids": ids[open_[best]]}))
        return pd.concat(out)

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 20, recall: float = 0.97, sample: int = 20_000, per_cell: int = 200, block: int = 8192
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, except itself.

    Equal scores rank by the smaller id.  Centroids and the share to visit are
    fitted to at most ``sample`` distinct vectors, drawn by a hash of the
    vector; every vector is indexed.  Vectors of another length than most have
    no part, nor have those that ``usable`` drops or that have no id.
    """
    entries, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    size = entries.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 1
    points = distinct_vectors(entries.filter(F.size("vec") == size), k + 1)
    asked = asked.dropna().filter(F.size("vec") == size)
    drawn = np.array([r[0] for r in points.select("vec").orderBy(F.xxhash64("vec"), "vec").limit(sample).collect()] or [[0.0] * size])
    index = MultiIndex(drawn, max(1, min(1024, round((points.count() / per_cell) ** 0.5))))
    share = index.share_for(drawn, k, recall)

    @F.pandas_udf("int")
    def cell_of(vecs):
        import pandas as pd

        return pd.Series(index.cells(np.stack(vecs.to_numpy())) if len(vecs) else [], dtype="int32")

    filed = saved(points.withColumn("cell", cell_of("vec")), "vectors-filed")
    for r in filed.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        index.sizes[r["cell"]] = r["count"]
    first, count = index.blocks(block)

    @F.pandas_udf("long")
    def block_of(cells, numbers):
        return first[cells] + numbers % count[cells]

    @F.pandas_udf("array<struct<block:long,cells:array<int>>>")
    def visits(vecs):
        import pandas as pd

        def one(vector):
            by_block: dict[int, list[int]] = {}
            for cell in index.visit(vector, share):
                for b in range(first[cell], first[cell] + count[cell]):
                    by_block.setdefault(int(b), []).append(cell)
            return [{"block": b, "cells": c} for b, c in by_block.items()]

        return pd.Series([one(v) for v in vecs])

    about = saved(asked.select("vec").distinct().withColumn("query", F.monotonically_increasing_id()), "vectors-queries")
    # Queries come in groups of bounded size as well; each group meets each block once.
    groups = max(1, -(-about.count() // 50_000))
    left = filed.select("vec", "ids", "cell", block_of("cell", F.pmod(F.xxhash64("point"), F.lit(1 << 30))).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    right = about.select("query", "vec", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), F.explode(visits("vec")).alias("visit"))
    right = right.select("query", "vec", "group", "visit.*")
    kind = points.schema["ids"].dataType.simpleString()
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(_compare(k + 1), f"query long, score double, ids {kind}")
    flat = found.select("query", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    top = flat.withColumn("place", best).filter(F.col("place") <= k + 1)
    named = asked.distinct().join(about, "vec").select(F.col("id").alias("query_id"), "query")
    others = named.join(top, "query").filter(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return others.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
