"""Pluggable per-page work that runs inside Spark tasks: rendering, recognition, the model.

A backend is a small picklable object; Spark ships it to the executors with
the task.  The defaults here need no third-party library: the renderer draws
a blank raster of the right size and carries the page's text layer with it,
the recogniser reads that text back, and the model answers from a rule.
They make the jobs runnable end to end and their counts checkable; they say
nothing about image or model quality.  Adapters for PyMuPDF and Tesseract
are used only when those libraries are installed, and fail loudly otherwise.
"""

from __future__ import annotations

import functools
import json
import struct
import zlib

from pagewise.functions import pdf

_TEXT_KEY = b"pagewise:text"


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


@functools.lru_cache(maxsize=16)
def _blank_idat(width: int, height: int) -> bytes:
    comp = zlib.compressobj(9)
    row = b"\x00" + b"\xff" * width
    out = bytearray()
    for _ in range(height):
        out += comp.compress(row)
    out += comp.flush()
    return bytes(out)


def blank_png(width: int, height: int, text: str | None = None) -> bytes:
    """A white 8-bit grey PNG; ``text`` rides along in an iTXt chunk."""
    head = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    parts = [b"\x89PNG\r\n\x1a\n", _chunk(b"IHDR", head)]
    if text is not None:
        parts.append(_chunk(b"iTXt", _TEXT_KEY + b"\x00\x00\x00\x00\x00" + text.encode("utf-8")))
    parts.append(_chunk(b"IDAT", _blank_idat(width, height)))
    parts.append(_chunk(b"IEND", b""))
    return b"".join(parts)


def png_size(image: bytes) -> tuple[int, int]:
    return struct.unpack(">II", image[16:24])


def png_text(image: bytes) -> str | None:
    i = 8
    while i + 8 <= len(image):
        (length,) = struct.unpack(">I", image[i : i + 4])
        kind = image[i + 4 : i + 8]
        data = image[i + 8 : i + 8 + length]
        if kind == b"iTXt" and data.startswith(_TEXT_KEY + b"\x00"):
            return data[len(_TEXT_KEY) + 5 :].decode("utf-8")
        i += 12 + length
    return None


class TextLayerRenderer:
    """Test renderer: a blank raster of the page's size at ``dpi``, carrying its text layer."""

    def pages(self, data: bytes, dpi: int = 300, first: int = 1, last: int | None = None):
        """``(page_number, image)`` for pages ``first``..``last`` (all by default)."""
        objs, page_nums = pdf.page_tree(data)
        for i, num in enumerate(page_nums, start=1):
            if i < first or (last is not None and i > last):
                continue
            w, h = pdf.media_box(objs, num)
            text = pdf.page_text(data, objs, num)
            yield i, blank_png(round(w * dpi / 72.0), round(h * dpi / 72.0), text)


class PyMuPdfRenderer:
    """Renders with PyMuPDF; needs the library on every executor."""

    def pages(self, data: bytes, dpi: int = 300, first: int = 1, last: int | None = None):
        import fitz

        with fitz.open(stream=data, filetype="pdf") as doc:
            end = len(doc) if last is None else min(last, len(doc))
            for i in range(first, end + 1):
                yield i, doc.load_page(i - 1).get_pixmap(dpi=dpi).tobytes("png")


class TextChunkOcr:
    """Test recogniser: returns the text the test renderer stored in the image."""

    def recognise(self, image: bytes) -> str | None:
        return png_text(image)


class RecognitionError(Exception):
    """A page image that a recogniser cannot read; the page gets a null text.  Any other error ends the job."""


class TesseractOcr:
    """Recognises with Tesseract at default settings; needs pytesseract and Pillow."""

    def recognise(self, image: bytes) -> str | None:
        import io

        import pytesseract
        from PIL import Image

        try:
            return pytesseract.image_to_string(Image.open(io.BytesIO(image)))
        except pytesseract.TesseractNotFoundError:
            raise
        except (pytesseract.TesseractError, OSError) as error:
            raise RecognitionError(str(error)) from error


class RuleModel:
    """Test model: names the person after the last ': ' on the page's first text line.

    ``calls`` counts requests made by this instance, so tests can check that
    each page is asked once.
    """

    def __init__(self, marker: str = "Page text:\n"):
        self.marker = marker
        self.calls = 0

    def reply(self, prompts: list) -> list:
        out = []
        for p in prompts:
            self.calls += 1
            if p is None:
                out.append(None)
                continue
            text = p.split(self.marker, 1)[-1]
            first = text.split("\n", 1)[0]
            person = first.rsplit(": ", 1)[-1] if ": " in first else ""
            parts = person.split()
            answer = {
                "firstname": parts[0] if parts else None,
                "lastname": " ".join(parts[1:]) if len(parts) > 1 else None,
            }
            out.append(json.dumps(answer, ensure_ascii=False))
        return out


def default_renderer():
    return TextLayerRenderer()


def default_ocr():
    return TextChunkOcr()


def default_model():
    return RuleModel()
