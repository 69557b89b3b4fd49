"""Files that mix scanned and digital pages."""

from __future__ import annotations

import math
import zlib
from collections import Counter

from pagewise.functions import pdf
from pagewise.plans import files


def image(width: int, height: int, bits: int, rows: bytes, more: bytes = b"") -> bytes:
    packed = zlib.compress(rows)
    head = b"<< /Type /XObject /Subtype /Image /Width %d /Height %d /BitsPerComponent %d %s /Length %d /Filter /FlateDecode >>" % (width, height, bits, more, len(packed))
    return head + b"\nstream\n" + packed + b"\nendstream"


def page_with(content: bytes, *objects: bytes) -> tuple[bytes, dict, int]:
    """A made-up page whose names /X5, /X6... stand for ``objects``."""
    names = b" ".join(b"/X%d %d 0 R" % (i, i) for i in range(5, 5 + len(objects)))
    bodies = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [3 0 R] /Count 1 /Resources << /XObject << " + names + b" >> >> >>",
        b"<< /Type /Page /Parent 2 0 R /Contents 4 0 R >>",
        b"<< /Length %d >>\nstream\n" % len(content) + content + b"\nendstream",
        *objects,
    ]
    data = b"%PDF-1.4\n" + b"".join(b"%d 0 obj\n" % i + b + b"\nendobj\n" for i, b in enumerate(bodies, 1)) + b"trailer << /Root 1 0 R >>\n%%EOF\n"
    objs, pages = pdf.page_tree(data)
    return data, objs, pages[0]


def test_mixed_files(spark, medium):
    class Recogniser:
        def recognise(self, image):
            return "recognised"

    got = files.ingest_mixed_pdfs(spark, medium, ocr=Recogniser()).collect()
    kinds = Counter(r.source for r in got)
    assert kinds["text"] and kinds["scan"] and len({(r.path, r.page_number) for r in got}) == len(got)
    for r in got:
        assert r.content == {"text": r.layer_text, "scan": "recognised", "blank": ""}[r.source]
        assert bool(r.layer_text.strip()) == (r.source == "text")
    quality = {(r.path, r.page_number): r for r in files.assess_scan_quality(spark, medium).collect()}
    assert quality.keys() == {(r.path, r.page_number) for r in got if r.source == "scan"}
    for r in quality.values():
        assert min(abs(r.dpi - d) for d in (100, 150, 200)) < 1 and 0 <= r.dark_share < 0.5 and math.isclose(r.height / r.width, 842 / 595, rel_tol=0.01)
