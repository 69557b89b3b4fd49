"""Near copies among embeddings: sign hashes find candidates, exact cosines decide.

Random hyperplanes give each vector a few bits per table; two vectors at the
least cosine agree in one table with a known chance, and there are as many
tables as it takes for a pair to be missed by all with a chance of ``miss``.
What shares a table's bits is compared exactly.

Equal vectors are one point with a weight.  Only points that share a bucket
with another one travel with their vector.  A bucket of more than ``block``
points is cut into blocks, and each pair of blocks is one cell, so no task
holds more than two blocks.  A cell yields one row per linked point (how many
others it links to, and one that leads to the rest), never its pairs; a pair
counts only in the first table that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.components import components
from pagewise.llm.saved import saved


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def plan_tables(points: int, cosine: float, miss: float) -> tuple[int, int]:
    """``(tables, bits)``: about one unrelated point per bucket, and a pair at ``cosine`` missed with chance ``miss``."""
    bits = min(40, max(4, math.ceil(math.log2(points + 1))))
    agree = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return (1 if agree >= 1 else math.ceil(math.log(miss) / math.log1p(-agree))), bits


def signs(units: np.ndarray, tables: int, bits: int, seed: int = 7) -> np.ndarray:
    """Which side of each hyperplane the rows of ``units`` lie on, as one number per table."""
    planes = np.random.default_rng([seed, units.shape[1]]).standard_normal((units.shape[1], tables * bits))
    return ((units @ planes > 0).reshape(len(units), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _signed(tables: int, bits: int):
    """Adds the unit vector and the table numbers to points; vectors of any lengths may be mixed."""

    @F.pandas_udf("struct<unit:array<double>,signs:array<long>>")
    def run(vectors):
        import pandas as pd

        out = pd.DataFrame({"unit": [None] * len(vectors), "signs": [None] * len(vectors)}, dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = _unit(np.stack(vectors.iloc[rows].to_numpy()))
            out.iloc[rows, 0] = pd.Series(list(units), index=rows)
            out.iloc[rows, 1] = pd.Series(list(signs(units, tables, bits)), index=rows)
        return out

    return run


def _cell_links(units: np.ndarray, table: int, marks: np.ndarray, weights: np.ndarray, side: np.ndarray | None, cosine: float):
    """``(row, leader, count)`` of linked rows: a row that leads to all they reach here, and the weight of new links."""
    linked = units @ units.T >= cosine
    if side is not None:  # two blocks: pairs within one are compared in its own cell
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return rows, rows, rows
    linked, marks = linked[np.ix_(rows, rows)], marks[rows]
    leader = np.arange(len(rows))
    while True:
        least = np.minimum(leader, np.where(linked, leader[None, :], len(rows)).min(axis=1))
        least = least[least]
        if (least == leader).all():
            break
        leader = least
    for earlier in range(table):
        linked &= marks[:, None, earlier] != marks[None, :, earlier]
    return rows, rows[leader], linked @ weights[rows]


def _compare(cosine: float):
    """Reads points sorted by cell and yields the links of each; holds one batch and one cell."""

    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        plain = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(7)]
        lists = np.empty((2, batch.num_rows), object)
        for k in (0, 1):
            cut = batch.column(7 + k)
            flat, offsets = cut.flatten().to_numpy(zero_copy_only=False), cut.offsets.to_numpy()
            offsets = offsets - offsets[0]
            for i in range(batch.num_rows):
                lists[k, i] = flat[offsets[i] : offsets[i + 1]]
        return [*plain, *lists]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def links(rows: list[np.ndarray], last: bool):
            """Links of all whole cells, and the rows of the last one unless it is whole too."""
            keys = np.stack(rows[:3], 1)
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            found = []
            for a, b in zip(edges[:-1], edges[1:] if last else edges[1:-1], strict=False):
                if b - a > 1:
                    side, table, point, weight, units, marks = (r[a:b] for r in rows[3:])
                    at, to, count = _cell_links(np.stack(units), int(table[0]), np.stack(marks), weight, side.astype(bool) if keys[a, 1] != keys[a, 2] else None, cosine)
                    if len(at):
                        found.append((point[at], point[to], count))
            out = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)] if found else None
            return out, None if last else [r[edges[-2] :] for r in rows]

        for batch in batches:
            if batch.num_rows:
                rows = columns(batch)
                rows = [np.concatenate([h, r]) for h, r in zip(held, rows, strict=True)] if held else rows
                out, held = links(rows, last=False)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["u", "v", "links"])
        if held:
            out, _ = links(held, last=True)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["u", "v", "links"])

    return run


def find_links(points: DataFrame, tables: int, cosine: float, block: int) -> DataFrame:
    """``u, v, links``: points that link to others, partly counted, with links ``u, v`` that connect all of them.

    ``points`` has ``point, weight, kind, unit, signs``; only points of one kind are compared.
    """
    filed = points.select("point", "kind", F.posexplode("signs").alias("table", "sign"))
    shared = filed.groupBy("kind", "table", "sign").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    shared = saved(shared.withColumn("bucket", F.monotonically_increasing_id()), "vector-buckets")
    blocks = F.ceil(F.col("held") / block)
    near = filed.join(shared, ["kind", "table", "sign"]).select("point", "table", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("point"), blocks).alias("own"))
    near = near.join(points.select("point", "weight", "unit", "signs"), "point")
    cells = near.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.select("bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).alias("side"), "table", "point", "weight", "unit", "signs")
    return cells.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b").mapInArrow(_compare(cosine), "u long, v long, links long")


def near_copy_groups(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, cosine: float = 0.98, miss: float = 1e-4, block: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Rows link if their labels are equal and their cosine is ``cosine`` or more.
    ``n_links`` counts the other rows that a row links to, ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the row that has it.
    Rows with a null label link with nothing, nor do vectors that are null,
    empty, zero or hold a null or non-finite number, or differ in length.
    Repeated rows count as rows of their own; a null id is never the smallest
    unless its group has no other.
    """
    vector = vectors[vector_column].cast("array<double>")
    usable = finite(vector) & F.exists(vector, lambda x: x != 0) & vectors[label_column].isNotNull()
    same = [F.when(usable, F.xxhash64(F.lit(seed), vectors[label_column], vector)).alias(f"h{seed}") for seed in (1, 2)]
    rows = vectors.select(vectors[id_column].alias("vec_id"), *same)
    full = vectors.select(vectors[id_column].alias("vec_id"), vectors[label_column].alias("label"), vector.alias("vec"), *same).filter("h1 IS NOT NULL")
    # Digests of 128 bits stand for label and vector, so later joins stay narrow.
    points = full.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("vec").alias("vec"))
    points = saved(points.withColumn("point", F.monotonically_increasing_id()), "vector-points")
    tables, bits = plan_tables(points.count(), cosine, miss)
    signed = points.select("point", "weight", F.xxhash64("label", F.size("vec")).alias("kind"), _signed(tables, bits)("vec").alias("s"))
    signed = saved(signed.select("point", "weight", "kind", "s.unit", "s.signs"), "vector-signs")
    links = saved(find_links(signed, tables, cosine, block), "vector-links")
    counts = links.groupBy(F.col("u").alias("point")).agg(F.sum("links").alias("links"))
    named = points.select("point", "least").join(components(links).withColumnRenamed("id", "point"), "point")
    roots = saved(named.groupBy("label").agg(F.min("least").alias("root")), "vector-roots")
    roots = named.join(roots, "label").select("point", "root")
    told = points.select("h1", "h2", "point", "weight", "least").join(counts, "point", "left").join(roots, "point", "left")
    told = told.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("root", "least").alias("root"))
    out = rows.join(told, ["h1", "h2"], "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
