"""The PDF text-layer reader and writer, intake validation and document backends."""

from __future__ import annotations

import os
import tempfile
import zlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagewise import backends
from pagewise.functions import pdf
from pagewise.operators import intake
from pagewise.plans import files
from pagewise.sources import tables

# Made-up page texts with the characters a writer must escape.
ODD_PAGES = [
    ["Subject: Zoé (O'Neil) \\ back", "tab\there", "x" * 3000, ""],
    [],
    ["Ünïcödé ł and € sign", "(nested (parens))"],
]


def test_round_trip_paged():
    data = pdf.write_pdf(pdf.layout(ODD_PAGES, wrap=False, overflow=False))
    texts = pdf.page_texts(data)
    assert len(texts) == 3
    for got, lines in zip(texts, ODD_PAGES):
        assert got == "\n".join(pdf.latin1(x) for x in lines)


def test_wrapped_flow_keeps_words():
    lines = ["word " * 400, "short line"]
    data = pdf.write_pdf(pdf.layout([lines], wrap=True, overflow=True))
    words = " ".join(pdf.page_texts(data)).split()
    assert words == " ".join(lines).split()
    assert pdf.page_count(data) >= 1


def test_wrapped_lines_fit_the_margins():
    for line in ("WIDE CAPITALS MAKE LONG LINES " * 20, "W" * 500 + " end", "iiii " * 200, "É" * 90, "  two  spaces " * 30):
        parts = pdf.wrap_line(line)
        assert all(pdf.text_width(p) <= pdf.PAGE_W - 2 * pdf.MARGIN for p in parts)
        assert "".join(parts).replace(" ", "") == line.replace(" ", "")
    assert len(pdf.wrap_line("i" * 150)) == 1


def packed_pdf(content: bytes, options: bytes = b"") -> bytes:
    """A made-up one-page file that keeps its page tree in a compressed object stream."""
    parts = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>", b"<< /Type /Page /Parent 2 0 R /Contents 5 0 R >>"]
    offsets = [sum(len(p) + 1 for p in parts[:i]) for i in range(3)]
    head = b" ".join(b"%d %d" % (i + 1, at) for i, at in enumerate(offsets)) + b"\n"
    packed = zlib.compress(head + b"\n".join(parts))
    return (
        b"%%PDF-1.5\n4 0 obj\n<< /Type /ObjStm /N 3 /First %d /Length %d /Filter /FlateDecode >>\nstream\n" % (len(head), len(packed))
        + packed
        + b"\nendstream\nendobj\n5 0 obj\n<< /Length %d %s >>\nstream\n" % (len(content), options)
        + content
        + b"\nendstream\nendobj\n6 0 obj\n<< /Type /XRef /Root 1 0 R /Length 0 >>\nstream\n\nendstream\nendobj\n%%EOF\n"
    )


def test_compressed_object_streams():
    data = packed_pdf(b"BT (packed page) Tj ET")
    assert intake.check_bytes(data)[:2] == ("ok", 1)
    assert pdf.page_texts(data) == ["packed page"]


def test_undecodable_pages_are_not_blank():
    assert pdf.page_texts(packed_pdf(b"")) == [""]
    assert pdf.page_texts(packed_pdf(b"???", b"/Filter /LZWDecode")) == [None]
    assert pdf.page_texts(packed_pdf(b"???", b"/Filter /FlateDecode")) == [None]


def test_mixed_files_are_readable(medium):
    rows = duckdb.sql(f"SELECT content FROM read_parquet('{medium}/scan_files.parquet')").fetchall()
    statuses = [intake.check_bytes(content)[0] for (content,) in rows]
    ended = [content.startswith(b"%PDF-") and b"%%EOF" in content[-1024:] for (content,) in rows]
    assert [s == "ok" for s in statuses] == ended and any(ended)


def test_check_statuses():
    good = pdf.write_pdf([["a"]])
    empty_tree = pdf.write_pdf([])
    cases = {
        "ok": good,
        "zero_pages": empty_tree,
        "bad_header": b"hello" + good,
        "truncated": good[: len(good) // 2],
        "unreadable": b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog >>\nendobj\n%%EOF\n",
    }
    for status, data in cases.items():
        assert intake.check_bytes(data)[0] == status


def test_selection_rule(spark):
    rows = [("/a/x.pdf", 1), ("/a/Y.PDF", 1), ("/a/_h.pdf", 1), ("/a/.h.pdf", 1), ("/a/z.pdf", 0), ("/a/n.txt", 1), ("/a/b c (1).pdf", 3)]
    df = spark.createDataFrame(rows, "path string, length long")
    got = {r.path for r in df.filter(intake.is_selected(F.col("path"), F.col("length"))).collect()}
    assert got == {"/a/x.pdf", "/a/Y.PDF", "/a/b c (1).pdf"}


def test_workers_get_a_few_megabytes_of_files_at_once(spark, tmp_path):
    content = F.encode(F.repeat(F.lit("x"), F.lit(100_000)), "utf-8")
    spark.range(0, 300, 1, 1).select(F.col("id").cast("string").alias("path"), content.alias("content")).write.parquet(f"{tmp_path}/pdf_files.parquet")

    def sizes(batches):
        for b in batches:
            yield pd.DataFrame({"size": [b["content"].map(len).sum()]})

    got = [r.size for r in tables.pdf_files(spark, str(tmp_path)).mapInPandas(sizes, "size long").collect()]
    assert sum(got) == 300 * 100_000 and max(got) < 6_000_000


@pytest.mark.parametrize("write", [files.write_text_pdfs, files.write_paged_pdfs])
def test_every_recognised_file_is_written(spark, small, write):
    scans = tables.ocr_pages(spark, small).filter("content IS NOT NULL").select("path").distinct()
    written = write(spark, small)
    assert written.select("path").exceptAll(scans).isEmpty() and scans.exceptAll(written.select("path")).isEmpty()


def test_written_texts_read_back_the_same(spark, small):
    assert files.pdf_round_trip_check(spark, small).isEmpty()


class _Unsteady:
    """A made-up endpoint: the second request of each task fails once."""

    def __init__(self):
        self.requests = []

    def reply(self, prompts):
        self.requests.append(prompts[0])
        if len(self.requests) == 2:
            raise ConnectionError("reset")
        return [f"{p} asked {self.requests.count(prompts[0])}" for p in prompts]


def test_base64_ends_with_its_text(spark):
    texts = spark.createDataFrame([("a", "AAA="), ("b", "AAA\n"), ("c", "AAAA\n"), ("d", ""), ("e", None)], "path string, t string")
    got = {r.path: r.content and bytes(r.content) for r in intake.decode_base64(texts).collect()}
    assert got == {"a": b"\0\0", "b": None, "c": None, "d": b"", "e": None}
