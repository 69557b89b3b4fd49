"""Packing of tokenised documents into training sequences of one length.

A document longer than a window is first cut into full windows.  What is left
goes, longest first, into the open window that it fills best; a segment tree
over remaining capacities finds that window.  Each task packs the documents it
reads, a bounded number of tokens at a time, so nothing is shuffled and no task
holds more than ``buffer`` tokens besides one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pagewise.llm.byte_tokens import ByteTokenizer

WINDOW = 1024
END = (0).to_bytes(4, "little")


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that says which capacities exist."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, number: int) -> None:
        self.at[capacity].append(number)
        node = self.leaves + capacity
        while node and not self.some[node]:
            self.some[node] = True
            node //= 2

    def take(self, least: int) -> tuple[int, int] | None:
        """``(capacity, number)`` of the tightest window that has room for ``least``."""
        node = self.leaves + least
        if not self.some[node]:
            while node > 1 and (node % 2 or not self.some[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.some[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        number = self.at[capacity].pop()
        if not self.at[capacity]:
            self.some[node] = False
            while node > 1:
                node //= 2
                self.some[node] = self.some[2 * node] or self.some[2 * node + 1]
        return capacity, number


def best_fit(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """``(window number, offset)`` for each length, and the number of windows."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = windows.take(lengths[i])
        if found is None:
            found = (window, count)
            count += 1
        capacity, number = found
        places[i] = (number, window - capacity)
        if capacity > lengths[i]:
            windows.add(capacity - lengths[i], number)
    return places, count


def pack(docs: DataFrame, id_column: str, text_column: str, window: int = WINDOW, buffer: int = 2_000_000, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document, in no order.

    ``doc_id``; ``start`` and ``length`` of the piece in its document's ids;
    ``ids``, the piece as little-endian unsigned 32-bit ids; ``doc_tokens``, all
    ids of the document; ``sequence_id`` and ``offset``, where it was packed.
    Every document ends with id 0, so a null or empty text is one id.
    ``tokenizer`` is the path of a rank file on every machine.
    """
    schema = docs.select(docs[id_column].alias("doc_id")).schema
    schema = schema.add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = ByteTokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []
        tokens = 0

        def batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(rows), 1024):
                columns = zip(*rows[i : i + 1024], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        names, kinds = schema.fieldNames(), []
        for part in batches:
            kinds = [part.column(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + END
                total = len(ids) // 4
                for start in range(0, total - window + 1, window):
                    rows.append((key, start, window, ids[4 * start : 4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if total % window:
                    start = total - total % window
                    waiting.append((key, start, total % window, ids[4 * start :], total))
                    tokens += total % window
                if len(rows) >= 1024:
                    yield from batch(rows, names, kinds)
                    rows = []
                if tokens >= buffer:
                    places, count = best_fit([w[2] for w in waiting], window)
                    yield from batch([(*w, sequence + n, at) for w, (n, at) in zip(waiting, places, strict=True)], names, kinds)
                    waiting, tokens, sequence = [], 0, sequence + count
        yield from batch(rows, names, kinds)
        places, _ = best_fit([w[2] for w in waiting], window)
        yield from batch([(*w, sequence + n, at) for w, (n, at) in zip(waiting, places, strict=True)], names, kinds)

    return docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text")).mapInArrow(run, schema)
