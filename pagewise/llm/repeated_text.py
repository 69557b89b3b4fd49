"""Removal of passages that an earlier document already has.

Texts are cut into units: lines and sentences, of which long ones are cut again
at words that their own neighbourhood chooses, so equal passages are cut alike
wherever they stand.  Units are compared by the digest of their words, letter
case and white space aside, and each one is linked to its earliest occurrence.
Links in a row make a run, and the run is extended word by word on both sides
as long as the two texts agree.  This also finds passages pasted into the
middle of a sentence.  Runs of ``least_words`` words or more are removed.

A single equal word across a sentence end is mostly chance, as many sentences
start alike: if a passage ends one word into a sentence, or starts with the
last word of one, that word stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import Scratch, free_name, saved
from pagewise.llm.spans import replace_spans

LEAST_WORDS = 25

_WORD = re.compile(r"\S+")
_BASE = 0x9E3779B97F4A7C15
_UNITS = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("digest", pa.int64())])
_ENDS = pa.schema(
    [("doc", pa.int64()), ("row", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("side", pa.int8())]
    + [("digest", pa.int64()), ("n", pa.int32()), ("lead", pa.int32()), ("start", pa.int32()), ("words", pa.string())]
)
_SPANS = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("run", pa.int32()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("first_doc", pa.int64()), ("equal", pa.bool_())])
FIRST, LEFT, RIGHT, COPY = range(4)  # values of ``side``


class _WordHashes(dict):
    """Hashes of words, remembered up to a bound; the lowest bit says whether the word ends a sentence."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) & ~1 | (word[-1] in ".!?")
        return value


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


def _spread(at: np.ndarray, ends: np.ndarray, digests: np.ndarray, least_words: int) -> np.ndarray:
    """Which units to keep of each stretch of equal ones.

    The first two, one in each further unit's length, and the last that has
    ``least_words`` words up to the end of the stretch find what all would.
    """
    begins = np.append(True, digests[1:] != digests[:-1])
    stretch, first = np.cumsum(begins) - 1, np.flatnonzero(begins)
    steps = (at - at[first][stretch]) // (ends - at)
    room = at + least_words <= ends[np.append(first[1:], len(at)) - 1][stretch]
    kept = begins | np.append(False, begins[:-1]) | (room & ~np.append(room[1:] & ~begins[1:], False))
    kept[1:] |= steps[1:] != steps[:-1]
    return kept


def units(text: str, least_words: int, known: _WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, word counts and digests of the units of a text.

    Each stretch of ``(least_words - 1) // 2`` words has the start of a unit: that
    of a line or sentence if there is one, else the word with the least hash.
    Any ``least_words`` equal words thus hold a whole unit.  A unit shorter
    than a third of ``least_words`` takes in the words after it.  Where words
    repeat over and over, most units that overlap an equal one are left out.
    """
    lines = [line.split() for line in text.lower().split("\n")]
    line_starts = np.cumsum([0, *map(len, lines)])
    n = int(line_starts[-1])
    if n < least_words:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(lines)), np.uint64, n)
    begins = np.concatenate([[True], (hashes[:-1] & np.uint64(1)).astype(bool)])
    begins[line_starts[line_starts < n]] = True
    order = np.where(begins, hashes >> np.uint64(1), hashes >> np.uint64(1) | np.uint64(1 << 63))
    stretches = np.lib.stride_tricks.sliding_window_view(order, max(1, (least_words - 1) // 2))
    at = np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))
    ends = np.maximum(np.append(at[1:], n), at + max(1, least_words // 3))
    at, ends = at[ends <= n], ends[ends <= n]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n)[:n], dtype=np.uint64)])
    digests = (sums[ends] - sums[at]) * _powers(pow(_BASE, -1, 1 << 64), n)[at]
    kept = _spread(at, ends, digests, least_words)
    return at[kept], (ends - at)[kept], digests[kept]


def _unit_rows(least_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, rows = _WordHashes(), [], 0

        def batch() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)).cast(f.type) for c, f in zip(columns, _UNITS, strict=True)], schema=_UNITS)

        for part in batches:
            for row, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                at, *others = units(text.as_py() or "", least_words, known)
                if len(at):
                    held.append((np.full(len(at), row, np.int64), at, *others))
                    rows += len(at)
                if rows >= 50_000:
                    yield batch()
                    held, rows = [], 0
        if held:
            yield batch()

    return of


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def _runs(links: list[dict]) -> Iterator[tuple[dict, dict]]:
    """First and last unit of each run of links that lead to neighbouring units of one text."""
    first = last = None
    for link in sorted(links, key=lambda u: u["at"]):
        if link["of_row"] is None:  # the earliest occurrence itself
            continue
        if last and link["at"] <= last["at"] + last["n"] and (link["of_row"], link["of_at"] - link["at"]) == (last["of_row"], last["of_at"] - last["at"]):
            last = link
            continue
        if last:
            yield first, last
        first = last = link
    if last:
        yield first, last


def _end_rows(least_words: int):
    """The words around earliest occurrences and around both ends of runs; one row for a text that an earlier document has as a whole."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in batches:
                for doc, row, text, first_doc, is_first, links in zip(*[part.column(i) for i in range(6)], strict=True):
                    doc, row, text = doc.as_py(), row.as_py(), text.as_py() or ""
                    places = [m.span() for m in _WORD.finditer(text)]
                    n = len(places)
                    if n < least_words:
                        continue
                    if not is_first.as_py():
                        yield doc, row, 0, n, COPY, first_doc.as_py(), n, places[-1][1], places[0][0], None
                        continue

                    def around(unit: dict, side: int, run: tuple[int, int]) -> tuple:
                        at, end = unit["at"], unit["at"] + unit["n"]
                        low = at if side == RIGHT else max(0, at - least_words)
                        high = end if side == LEFT else min(n, end + least_words)
                        # One character more shows whether the last word ends a line.
                        start, stop = places[low][0], places[high][0] if high < n else len(text)
                        return doc, row, *run, side, unit["digest"], unit["n"], at - low, start, text[start:stop]

                    links = links.as_py() or []
                    for unit in links:
                        if unit["of_row"] is None:
                            yield around(unit, FIRST, (unit["at"], unit["at"] + unit["n"]))
                    for first, last in _runs(links):
                        run = first["at"], last["at"] + last["n"]
                        yield around(first, LEFT, run)
                        yield around(last, RIGHT, run)

        return _batches(rows(), _ENDS)

    return of


def _common(a: list[str], b: list[str]) -> int:
    """Length of the common start."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far the end of each run extends, by comparing words with those around the earliest occurrence."""

    def rows() -> Iterator[tuple]:
        for part in batches:
            for doc, row, first_word, end_word, side, n, lead, start, text, of_doc, of_lead, of_text in zip(*[c.to_pylist() for c in part.columns], strict=True):
                places = [m.span() for m in _WORD.finditer(text)]
                words, others = text.lower().split(), of_text.lower().split()
                equal = words[lead : lead + n] == others[of_lead : of_lead + n]
                closes = lambda i: text[places[i][1] - 1] in ".!?" or "\n" in text[places[i][1] : places[i + 1][0] if i + 1 < len(places) else None]
                if side == LEFT:
                    i = lead - _common(words[:lead][::-1], others[:of_lead][::-1])
                    i += closes(i)
                    yield doc, row, first_word, first_word - lead + i, None, start + places[i][0], None, of_doc, equal
                else:
                    i = n + _common(words[n:], others[of_lead + n :])
                    i -= i > 1 and closes(i - 2)
                    yield doc, row, first_word, None, end_word - n + i, None, start + places[i - 1][1], of_doc, equal

    return _batches(rows(), _SPANS)


def repeated_spans(rows: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc, row, start, end, words, first_doc`` of each passage to remove.

    ``rows`` has ``doc`` (long; smaller is earlier, null last), ``row`` (a hash
    of the text) and ``text``.  Rows equal in both are one document.
    ``first_doc`` is the smallest document that a unit of the passage occurs in
    first, or the first one with the same text.  Offsets count code points of
    the text; the end is exclusive.  Copies inside one document count as well:
    of words that repeat over and over, one round stays.  Null and empty texts
    and texts below ``least_words`` words have no passages.
    """
    rows = rows.select("doc", "row", "text")
    with Scratch(rows.sparkSession, "passages") as scratch:
        found = scratch.saved(rows.select("row", "text").mapInArrow(_unit_rows(least_words), "row long, at int, n int, digest long"))
        # Whole copies of a text have their units in the same place, so they do not make a unit shared.
        place = F.col("row").bitwiseXOR(F.col("at").cast("long"))
        shared = scratch.saved(found.groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b").select("digest"))
        earliest = F.struct(F.col("doc").isNull().alias("none"), "doc")
        texts = scratch.saved(rows.groupBy("row").agg(F.min(earliest).alias("first"), F.max(earliest).alias("last")))
        shared = scratch.saved(found.join(shared, "digest").distinct().join(texts.select("row", "first"), "row"))
        scratch.drop(found)
        of = shared.groupBy("digest").agg(F.min(F.struct("first", "row", "at")).alias("of"))
        is_of = (F.col("row") == F.col("of.row")) & (F.col("at") == F.col("of.at"))
        link = F.struct("at", "n", "digest", F.when(~is_of, F.col("of.row")).alias("of_row"), F.when(~is_of, F.col("of.at")).alias("of_at"))
        links = shared.join(of, "digest").groupBy("row").agg(F.collect_list(link).alias("links"))
        # Written as tables, so that Spark can split the rows of a frequent text or unit among tasks.
        texts = scratch.saved(texts.join(links, "row", "left").filter("links IS NOT NULL OR first <> last").select("row", F.col("first.doc").alias("first_doc"), "links"))
        near = rows.join(texts, "row").select("doc", "row", "text", "first_doc", F.col("doc").eqNullSafe(F.col("first_doc")).alias("is_first"), "links")
        fields = "doc long, row long, first_word int, end_word int, side byte, digest long, n int, lead int, start int, words string"
        near = scratch.saved(near.mapInArrow(_end_rows(least_words), fields))

        firsts = scratch.saved(near.filter(F.col("side") == FIRST).groupBy("digest").agg(F.min(F.struct("doc", "lead", "words")).alias("of")))
        ends = near.filter(F.col("side").isin(LEFT, RIGHT)).join(firsts, "digest")
        ends = ends.select("doc", "row", "first_word", "end_word", "side", "n", "lead", "start", "words", F.col("of.doc").alias("of_doc"), F.col("of.lead").alias("of_lead"), F.col("of.words").alias("of_words"))
        fields = "doc long, row long, run int, first_word int, end_word int, start int, end int, first_doc long, equal boolean"
        runs = ends.mapInArrow(_extended, fields).groupBy("doc", "row", "run").agg(
            *[F.min(c).alias(c) for c in ("first_word", "start", "first_doc", "equal")], *[F.max(c).alias(c) for c in ("end_word", "end")]
        )
        runs = runs.filter(F.col("equal") & (F.col("end_word") - F.col("first_word") >= least_words))
        before = Window.partitionBy("doc", "row").orderBy("first_word", "end_word")
        begins = F.coalesce(F.col("first_word") > F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
        passages = (
            runs.withColumn("begins", begins.cast("int"))
            .withColumn("passage", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "row", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("end_word") - F.min("first_word")).alias("words"), F.min("first_doc").alias("first_doc"))
            .drop("passage")
        )
        copies = near.filter(F.col("side") == COPY).select("doc", "row", "start", F.col("lead").alias("end"), F.col("n").alias("words"), F.col("digest").alias("first_doc"))
        return saved(passages.unionByName(copies.distinct()), "passages-found")


def find_repeated_passages(docs: DataFrame, id_column: str, text_column: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, start, end, words, first_doc_id`` of each passage that an earlier document has."""
    rows = docs.select(docs[id_column].cast("long").alias("doc"), F.xxhash64(docs[text_column]).alias("row"), docs[text_column].alias("text"))
    return repeated_spans(rows, least_words).select(
        F.col("doc").alias("doc_id"), F.col("start").cast("long"), F.col("end").cast("long"), "words", F.col("first_doc").alias("first_doc_id")
    )


def remove_repeated_passages(docs: DataFrame, id_column: str, text_column: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with such passages cut out of the text; all rows and other columns stay, in the same order of columns."""
    cuts = free_name(docs, "passages_to_cut")
    doc, row = docs[id_column].cast("long"), F.xxhash64(docs[text_column])
    spans = repeated_spans(docs.select(doc.alias("doc"), row.alias("row"), docs[text_column].alias("text")), least_words)
    of_doc, of_row = free_name(docs, "cut_document"), free_name(docs, "cut_text")
    per_row = spans.groupBy(F.col("doc").alias(of_doc), F.col("row").alias(of_row)).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", F.lit("").alias("fill")))).alias(cuts)
    )
    joined = docs.join(saved(per_row, "passages-cuts"), doc.eqNullSafe(F.col(of_doc)) & (row == F.col(of_row)), "left")
    clean = replace_spans(joined[text_column], F.col(cuts))
    return joined.select(*[clean.alias(c) if c == text_column else joined[c] for c in docs.columns])
