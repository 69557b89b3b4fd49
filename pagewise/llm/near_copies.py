"""Near-copy groups by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the text's word shingles.  Two texts are linked if their fingerprints
differ in at most ``distance`` bits, and a group is whatever links connect.

The search cuts fingerprints into ``distance // 2 + 1`` segments, so two linked
fingerprints differ by at most one bit in some segment.  Every fingerprint is
filed under each of its segment values and looked up under each value within
one bit; of two values one bit apart, one has the bit set, so looking up the
values with one set bit cleared finds every such pair.  What meets under a
value is compared over the whole 64 bits.

Copies with equal fingerprints count once in the search.  A value shared by
more than ``block`` fingerprints is dealt out in blocks, and each block emits
links that connect what it found, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import free_name, saved
from pagewise.operators.fuzzy import connected_components

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number; 0 without words."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    del words
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: 1 - shingle or None]
    ends = ends[shingle - 1 :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 15):
        spans = zip(starts[i : i + (1 << 15)].tolist(), ends[i : i + (1 << 15)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a long holding the 64 bits.

    Only A-Z are lower-cased; words end at ASCII white space; a text of fewer
    words than a shingle is one shingle; null and wordless texts give 0.
    """

    @F.pandas_udf("long")
    def of(texts):
        import pandas as pd

        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of each segment."""
    n = distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _entries(prints: DataFrame, distance: int) -> DataFrame:
    """``segment, value, home, print``: where each fingerprint is filed (home) and looked up."""
    parts = []
    for k, (shift, width) in enumerate(_segments(distance)):
        mask = (1 << width) - 1 if width < BITS else -1
        value = F.shiftrightunsigned("print", shift).bitwiseAND(F.lit(mask).cast("long"))
        v, bits = F.col("v"), [F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(width)]
        near = [F.when(v.bitwiseAND(b) != 0, v.bitwiseXOR(b)) for b in bits]
        parts.append(
            prints.select("print", F.lit(k).alias("segment"), value.alias("v")).select(
                "print", "segment", "v", F.explode(F.array_compact(F.array(v, *near))).alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("segment", "value", (F.col("v") == F.col("value")).alias("home"), "print")


def _connect(homes: np.ndarray, others: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that connect all that are linked, at most one per fingerprint."""
    root = np.arange(len(homes))
    out: list[tuple[int, int]] = []
    step = max(1, (1 << 22) // max(1, len(homes)))
    for i in range(0, len(others), step):
        some = others[i : i + step]
        col, row = np.nonzero(np.bitwise_count(some[:, None] ^ homes[None, :]) <= distance)
        if not len(col):
            continue
        first = np.r_[True, col[1:] != col[:-1]]
        out += [(int(some[c]), int(homes[r])) for c, r in zip(col[first], row[first], strict=True) if some[c] != homes[r]]
        # Homes that the same fingerprint links: join their trees once.
        lead = row[first][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([root[lead], root[row]], 1), axis=0)
        for a, b in pairs[pairs[:, 0] != pairs[:, 1]]:
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                out.append((int(homes[a]), int(homes[b])))
        while (root != root[root]).any():
            root = root[root]
    return out


def _linker(distance: int):
    """Reads rows sorted by bucket, homes first, and yields links; holds one block of homes at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None
        held_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            home = batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
            prints = batch.column(4).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            starts = np.flatnonzero(new)
            ends = np.r_[starts[1:], len(keys)]
            links: list[tuple[int, int]] = []
            carried = held is not None and bool((keys[0] == held_key).all())
            busy = np.flatnonzero((ends - starts > 1) & home[starts])
            if carried and 0 not in busy:
                busy = np.r_[0, busy]
            last = held if carried else None
            for g in busy:
                a, b = starts[g], ends[g]
                inside = prints[a:b]
                homes = inside[home[a:b]]
                if g == 0 and carried:
                    homes = np.r_[held, homes]
                links += _connect(homes, inside, distance)
                if g == len(starts) - 1:
                    last = homes
            final = starts[-1]
            if len(starts) > 1 or not carried:
                last = prints[final:][home[final:]]
            held, held_key = (last, keys[-1]) if last is not None and len(last) else (None, None)
            if links:
                both = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["u", "v"])

    return run


def links(prints: DataFrame, distance: int, block: int = 4096) -> DataFrame:
    """``u, v``: links that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one long column ``print`` of distinct fingerprints.
    """
    entries = _entries(prints, distance)
    full = (
        entries.filter("home").groupBy("segment", "value").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).filter("blocks > 1")
    )
    full = saved(full, "simhash-full")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    dealt = entries.join(full, ["segment", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.select(
        "segment", "value", "home", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("cell")
    )
    rows = dealt.select("segment", "value", "cell", (F.col("home") & (F.col("own") == F.col("cell"))).alias("home"), "print")
    return (
        rows.repartition("segment", "value", "cell")
        .sortWithinPartitions("segment", "value", "cell", F.desc("home"))
        .mapInArrow(_linker(distance), "u long, v long")
    )


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """``print, label``: a label for every fingerprint that is linked to another one; equal in a group."""
    found = saved(links(prints, distance).distinct(), "simhash-links")
    nodes = found.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return connected_components(nodes, found).select(F.col("id").alias("print"), "label")


def near_copy_groups(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` for each row: its fingerprint and the smallest id of its group.

    Every row comes back, repeated rows and null ids included; a null id is
    never the smallest, unless its group has no other.
    """
    rows = saved(docs.select(docs[id_column].alias("doc_id"), fingerprint(docs[text_column], shingle).alias("print")), "simhash-prints")
    least = saved(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    labels = least.join(groups(least.select("print"), distance), "print")
    roots = labels.groupBy("label").agg(F.min("least").alias("root"))
    moved = saved(labels.join(roots, "label").select("print", "root"), "simhash-groups")
    named = least.join(moved, "print", "left").select("print", F.coalesce("root", "least").alias("component_id"))
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest id, then the first in the table.

    Columns and order of columns stay as they are.  Rows without words are one
    group, as their fingerprints are equal.

    The texts themselves are not saved: a row is known by its id and the hash of
    its text, and only rows that share both are told apart by their place.
    """
    doc, content = docs[id_column], F.xxhash64(docs[text_column])
    place = F.monotonically_increasing_id()
    rows = saved(docs.select(doc.alias("id"), content.alias("content"), fingerprint(docs[text_column], shingle).alias("print"), place.alias("row")), "simhash-prints")
    least = saved(rows.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row", "content")).alias("least")), "simhash-distinct")
    labels = least.join(groups(least.select("print"), distance), "print")
    winners = labels.groupBy("label").agg(F.min("least").alias("root"))
    moved = saved(labels.join(winners, "label").select("print", "root"), "simhash-groups")
    best = least.join(moved, "print", "left").select("print", F.coalesce("root", "least").alias("best"))
    of_id, of_content, again = (free_name(docs, c) for c in ("dropped_id", "dropped_content", "dropped_but_one"))
    same = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("content") == F.col("best.content"))
    losers = rows.join(best, "print").filter(F.col("row") != F.col("best.row"))
    losers = saved(losers.select(F.col("id").alias(of_id), F.col("content").alias(of_content), same.alias(again)).distinct(), "simhash-dropped")
    lost = doc.eqNullSafe(losers[of_id]) & (content == losers[of_content])
    kept = docs.join(losers, lost, "left_anti")
    if losers.filter(again).isEmpty():
        return kept
    number = free_name(docs, "row_number_in_table")
    repeated = docs.withColumn(number, place).join(losers.filter(again), lost)
    first = Window.partitionBy(of_id, of_content).orderBy(number)
    nth = free_name(repeated, "nth")
    return kept.unionByName(repeated.withColumn(nth, F.row_number().over(first)).filter(F.col(nth) == 1).select(*docs.columns))
