"""Folder ingestion into named tables, with counting backends; files and names are made up."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from pagewise.operators.answers import ask_once
from pagewise.plans.folder import follow_folder_to_table, ingest_folder_to_table
from pagewise.sources.catalog import publish


def pdf(*pages: str) -> bytes:
    """A small PDF with a line of text per page."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"}
    kids = []
    for i, text in enumerate(pages):
        page, stream = 4 + 2 * i, f"BT /F1 12 Tf 72 720 Td ({text}) Tj ET".encode()
        kids.append(f"{page} 0 R")
        objects[page] = f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 595 842] /Resources << /Font << /F1 3 0 R >> >> /Contents {page + 1} 0 R >>".encode()
        objects[page + 1] = b"<< /Length %d >>\nstream\n%s\nendstream" % (len(stream), stream)
    objects[2] = f"<< /Type /Pages /Kids [{' '.join(kids)}] /Count {len(pages)} >>".encode()
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % (n, o) for n, o in sorted(objects.items()))
    return b"%PDF-1.4\n" + body + b"trailer << /Root 1 0 R /Size %d >>\n%%%%EOF\n" % (max(objects) + 1)


class Counted:
    """A backend that leaves one file per request, so requests from all tasks can be counted."""

    def __init__(self, folder):
        self.folder = str(folder)
        os.makedirs(self.folder, exist_ok=True)

    def note(self):
        open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()

    def count(self) -> int:
        return len(os.listdir(self.folder))


class Ocr(Counted):
    def recognise(self, image):
        from pagewise.backends import png_text

        self.note()
        return png_text(image)


class Model(Counted):
    def reply(self, prompts):
        for _ in prompts:
            self.note()
        return [json.dumps({"firstname": p.split()[-2], "lastname": p.split()[-1]}) for p in prompts]


@pytest.fixture
def name(spark):
    made = f"pages_{uuid.uuid4().hex[:8]}"
    yield made
    for table in (made, f"{made}_quarantine"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_folder_becomes_a_named_table(spark, tmp_path, name):
    from pagewise.backends import TextLayerRenderer

    folder = tmp_path / "in take"
    (folder / "a é" / "b").mkdir(parents=True)
    files = {"a é/one (1).pdf": pdf("Hello Ada Byron", "Next Max Born"), "a é/b/COPY.PDF": pdf("Hello Ada Byron", "Next Max Born"), "long.pdf": pdf(*["Same Ada Byron"] * 130), "cut.pdf": pdf("x")[:60], "_tmp.pdf": pdf("x"), "note.txt": b"x", "none.pdf": b""}
    for path, data in files.items():
        (folder / path).write_bytes(data)
    ocr, model = Ocr(tmp_path / "ocr"), Model(tmp_path / "model")
    run = lambda: ingest_folder_to_table(spark, str(folder), name, TextLayerRenderer(), ocr, model, store=name)
    run()
    got = {(r.path, r.page_number): (r.content.strip(), r.extract.lastname) for r in spark.sql(f"SELECT * FROM {name}").collect()}
    assert len(got) == 134
    assert got["/a é/one (1).pdf", 2] == got["/a é/b/COPY.PDF", 2] == ("Next Max Born", "Born")
    assert got["/long.pdf", 130] == ("Same Ada Byron", "Byron")
    bad = spark.table(f"{name}_quarantine").collect()
    assert [r.path for r in bad] == ["/cut.pdf"] and bad[0].error
    assert (ocr.count(), model.count()) == (132, 3)  # equal files and equal prompts are paid for once
    (folder / "new.pdf").write_bytes(pdf("Hello Ada Byron", "New Eva Crane"))
    os.remove(folder / "long.pdf")
    before = spark.table(name)
    assert run().count() == 6 and spark.sql(f"SELECT * FROM {name}").count() == 6
    assert (ocr.count(), model.count()) == (134, 4)
    assert before.count() == 134  # who still reads the old table is not disturbed


def test_table_follows_its_folder(spark, tmp_path, name):
    from pagewise.backends import TextLayerRenderer

    folder = tmp_path / "live"
    folder.mkdir()
    ocr, model = Ocr(tmp_path / "ocr"), Model(tmp_path / "model")

    def write(path, at, *pages):
        (folder / path).write_bytes(pdf(*pages) if pages else b"%PDF-broken")
        os.utime(folder / path, (at, at))

    def run():
        follow_folder_to_table(spark, str(folder), name, TextLayerRenderer(), ocr, model, store=name)
        rows = spark.sql(f"SELECT * FROM {name}").collect()
        return {(r.path, r.page_number): (r.content.strip(), r.run) for r in rows}, ocr.count(), model.count()

    write("a.pdf", 1000, "One Ada Byron", "Two Ada Byron")
    write("b.pdf", 1000, "Three Max Born")
    write("bad.pdf", 1000)
    assert run() == ({("/a.pdf", 1): ("One Ada Byron", 1), ("/a.pdf", 2): ("Two Ada Byron", 1), ("/b.pdf", 1): ("Three Max Born", 1)}, 3, 3)
    write("a.pdf", 900, "Four Ada Byron")  # rewritten, with an older time
    write("late.pdf", 10, "Five Eva Crane")
    wave = {("/a.pdf", 1): ("Four Ada Byron", 2), ("/b.pdf", 1): ("Three Max Born", 1), ("/late.pdf", 1): ("Five Eva Crane", 2)}
    assert run() == (wave, 5, 5)
    os.remove(folder / "b.pdf")
    del wave["/b.pdf", 1]
    assert run() == run() == (wave, 5, 5)
    assert [r.path for r in spark.table(f"{name}_quarantine").collect()] == ["/bad.pdf"]


def test_published_names(spark, name):
    publish(spark.range(3), name)
    publish(spark.range(5), name)
    assert spark.table(name).count() == 5
    publish(spark.range(2).selectExpr("id", "'it''s' AS other"), name)
    assert spark.table(name).columns == ["id", "other"]


def test_prompts_are_asked_once(spark, tmp_path, name):
    model = Model(tmp_path / "model")
    rows = [("a", 1, "who is Ada Byron"), ("a", 2, "who is Ada Byron"), ("b", 1, None), ("b", 2, "who is Max Born")]
    prompts = spark.createDataFrame(rows, "path string, page_number int, prompt string")
    for _ in range(2):
        got = {(r.path, r.page_number): r.reply and json.loads(r.reply)["lastname"] for r in ask_once(prompts, model, name).collect()}
        assert got == {("a", 1): "Byron", ("a", 2): "Byron", ("b", 1): None, ("b", 2): "Born"}
        assert model.count() == 2
