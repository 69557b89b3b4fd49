"""A small PDF text-layer reader and writer for text-only files.

Reader: finds the objects of a file, those in compressed object streams
included, walks the page tree from the trailer's root and returns each page's
shown strings (``Tj``, ``'``, ``"`` and ``TJ``), one line per string or array,
decoded as WinAnsi.  A page whose content stream is neither plain nor Flate, or
is damaged, has no text (None), unlike a blank one.

Writer: 12-point Helvetica text, one ``Tj`` per line, with optional wrapping
at the right margin and optional flowing onto new pages.  Characters outside
Latin-1 are written as '?'.

Both work on bytes in memory, one file at a time, inside Spark tasks.
"""

from __future__ import annotations

import re
import unicodedata
import zlib

_OBJ = re.compile(rb"(?<![0-9])(\d+)\s+(\d+)\s+obj\b")
_REF = re.compile(rb"(\d+)\s+(\d+)\s+R\b")


class PdfError(ValueError):
    """The bytes are not a PDF this reader understands."""


def _objects(data: bytes) -> dict:
    objs: dict = {}
    places: dict = {}
    for m in _OBJ.finditer(data):
        start = m.end()
        end_obj = data.find(b"endobj", start)
        stream_at = data.find(b"stream", start)
        if end_obj < 0:
            continue
        places[int(m.group(1))] = start
        if 0 <= stream_at < end_obj:
            head = data[start:stream_at]
            body_start = stream_at + len(b"stream")
            if data[body_start : body_start + 2] == b"\r\n":
                body_start += 2
            elif data[body_start : body_start + 1] in (b"\n", b"\r"):
                body_start += 1
            objs[int(m.group(1))] = (head, body_start)
        else:
            objs[int(m.group(1))] = (data[start:end_obj], None)
    packs = [num for num, (head, body) in objs.items() if body is not None and re.search(rb"/Type\s*/ObjStm\b", head)]
    for pack in sorted(packs, key=places.__getitem__):
        for num, body in _packed_objects(data, objs, pack):
            # Of two objects with one number, the later in the file counts.
            if places.get(num, -1) < places[pack]:
                objs[num], places[num] = (body, None), places[pack]
    return objs


def _packed_objects(data: bytes, objs: dict, pack: int) -> list[tuple[int, bytes]]:
    """Numbers and bytes of the objects in an object stream; none if it is damaged."""
    first = re.search(rb"/First\s+(\d+)", objs[pack][0])
    try:
        body = _stream(data, objs, pack)
        start = int(first.group(1))
        numbers = [int(x) for x in body[:start].split()]
    except (AttributeError, KeyError, ValueError):
        return []
    offsets = [start + x for x in numbers[1::2]]
    return [(num, body[a:b]) for num, a, b in zip(numbers[::2], offsets, [*offsets[1:], len(body)])]


def _stream(data: bytes, objs: dict, num: int) -> bytes:
    head, body_start = objs[num]
    if body_start is None:
        raise PdfError(f"object {num} is not a stream")
    m = re.search(rb"/Length\s+(\d+)(\s+(\d+)\s+R)?", head)
    if m is None:
        raise PdfError("stream without length")
    if m.group(2):
        length = int(objs[int(m.group(1))][0].strip().split()[0])
    else:
        length = int(m.group(1))
    raw = data[body_start : body_start + length]
    filt = re.search(rb"/Filter\s*\[?\s*/(\w+)", head)
    if filt is None:
        return raw
    if filt.group(1) == b"FlateDecode":
        try:
            return zlib.decompress(raw)
        except zlib.error as exc:
            raise PdfError(f"bad compressed stream: {exc}") from exc
    raise PdfError(f"unsupported filter {filt.group(1).decode()}")


def page_tree(data: bytes) -> tuple[dict, list[int]]:
    """The file's objects and its page objects in document order."""
    objs = _objects(data)
    root = None
    trailers = list(re.finditer(rb"/Root\s+(\d+)\s+\d+\s+R", data))
    if trailers:
        root = int(trailers[-1].group(1))
    else:
        for num, (head, _) in objs.items():
            if re.search(rb"/Type\s*/Catalog", head):
                root = num
    if root is None or root not in objs:
        raise PdfError("no document catalog")
    m = re.search(rb"/Pages\s+(\d+)\s+\d+\s+R", objs[root][0])
    if m is None:
        raise PdfError("catalog without page tree")
    pages: list[int] = []
    seen: set = set()
    stack = [int(m.group(1))]
    while stack:
        num = stack.pop()
        if num in seen or num not in objs:
            raise PdfError(f"broken page tree at object {num}")
        seen.add(num)
        head = objs[num][0]
        if re.search(rb"/Type\s*/Pages\b", head):
            kids = re.search(rb"/Kids\s*\[(.*?)\]", head, re.S)
            if kids is None:
                raise PdfError("page tree node without kids")
            stack.extend(reversed([int(k.group(1)) for k in _REF.finditer(kids.group(1))]))
        elif re.search(rb"/Type\s*/Page\b", head):
            pages.append(num)
        else:
            raise PdfError(f"object {num} is not a page tree node")
    return objs, pages


def page_count(data: bytes) -> int:
    return len(page_tree(data)[1])


def media_box(objs: dict, num: int) -> tuple[float, float]:
    """Width and height in points of a page (inherited boxes are looked up in parents)."""
    seen: set = set()
    while num in objs and num not in seen:
        seen.add(num)
        head = objs[num][0]
        m = re.search(rb"/MediaBox\s*\[\s*([-\d.]+)\s+([-\d.]+)\s+([-\d.]+)\s+([-\d.]+)\s*\]", head)
        if m:
            x0, y0, x1, y1 = (float(v) for v in m.groups())
            return abs(x1 - x0), abs(y1 - y0)
        parent = re.search(rb"/Parent\s+(\d+)\s+\d+\s+R", head)
        if parent is None:
            break
        num = int(parent.group(1))
    return 612.0, 792.0


_ESC = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b", ord("f"): b"\f"}


def _literal(s: bytes, i: int) -> tuple[bytes, int]:
    """Parse a literal string starting after '(' at ``i``; returns bytes and the next index."""
    out = bytearray()
    depth = 1
    n = len(s)
    while i < n:
        c = s[i]
        if c == 0x5C:  # backslash
            i += 1
            if i >= n:
                break
            e = s[i]
            if e in _ESC:
                out += _ESC[e]
                i += 1
            elif 0x30 <= e <= 0x37:
                j = i
                while j < n and j < i + 3 and 0x30 <= s[j] <= 0x37:
                    j += 1
                out.append(int(s[i:j], 8) & 0xFF)
                i = j
            elif e in (0x0A, 0x0D):
                i += 1
                if e == 0x0D and i < n and s[i] == 0x0A:
                    i += 1
            else:
                out.append(e)
                i += 1
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return bytes(out), i + 1
        out.append(c)
        i += 1
    raise PdfError("unterminated string")


_DELIM = b"()<>[]{}/%"
_WS = b" \t\r\n\f\x00"


def _tokens(s: bytes):
    i, n = 0, len(s)
    while i < n:
        c = s[i]
        if c in _WS:
            i += 1
        elif c == 0x25:  # comment
            while i < n and s[i] not in b"\r\n":
                i += 1
        elif c == 0x28:
            val, i = _literal(s, i + 1)
            yield ("str", val)
        elif c == 0x3C and i + 1 < n and s[i + 1] == 0x3C:
            yield ("op", b"<<")
            i += 2
        elif c == 0x3E and i + 1 < n and s[i + 1] == 0x3E:
            yield ("op", b">>")
            i += 2
        elif c == 0x3C:
            j = s.find(b">", i)
            if j < 0:
                raise PdfError("unterminated hex string")
            hexs = re.sub(rb"\s", b"", s[i + 1 : j])
            if len(hexs) % 2:
                hexs += b"0"
            yield ("str", bytes.fromhex(hexs.decode("ascii")))
            i = j + 1
        elif c in b"[]":
            yield ("op", bytes([c]))
            i += 1
        else:
            j = i + 1 if c in _DELIM else i
            while j < n and s[j] not in _WS and s[j] not in _DELIM:
                j += 1
            if j == i:
                j = i + 1
            yield ("word", s[i:j])
            i = j


def _decode(b: bytes) -> str:
    try:
        return b.decode("cp1252")
    except UnicodeDecodeError:
        return "".join(bytes([x]).decode("cp1252", errors="ignore") or chr(x) for x in b)


def shown_lines(content: bytes) -> list[str]:
    """Strings shown by Tj, ', \" (one line each) and TJ (its strings joined)."""
    lines: list[str] = []
    operands: list = []
    array: list | None = None
    for kind, val in _tokens(content):
        if kind == "op" and val == b"[":
            array = []
        elif kind == "op" and val == b"]":
            operands.append(("arr", array or []))
            array = None
        elif array is not None:
            if kind == "str":
                array.append(val)
        elif kind == "str":
            operands.append(("str", val))
        elif kind == "word" and val in (b"Tj", b"'", b'"'):
            strs = [v for k, v in operands if k == "str"]
            if strs:
                lines.append(_decode(strs[-1]))
            operands = []
        elif kind == "word" and val == b"TJ":
            arrs = [v for k, v in operands if k == "arr"]
            if arrs:
                lines.append(_decode(b"".join(arrs[-1])))
            operands = []
        elif kind == "word" and not re.fullmatch(rb"[-+.\d]+|/.*|true|false|null", val):
            operands = []
        else:
            operands.append((kind, val))
    return lines


def page_text(data: bytes, objs: dict, num: int) -> str | None:
    """The text layer of a page, lines joined by LF; '' for a page without contents, None if they cannot be decoded."""
    try:
        return "\n".join(shown_lines(_page_contents(data, objs, num)))
    except KeyError:  # a reference to an object that the file lacks stands for nothing
        return ""
    except ValueError:
        return None


def _page_contents(data: bytes, objs: dict, num: int) -> bytes:
    head = objs[num][0]
    single = re.search(rb"/Contents\s+(\d+)\s+\d+\s+R", head)
    if single:
        return _stream(data, objs, int(single.group(1)))
    many = re.search(rb"/Contents\s*\[(.*?)\]", head, re.S)
    if many:
        return b"\n".join(_stream(data, objs, int(r.group(1))) for r in _REF.finditer(many.group(1)))
    return b""


def page_texts(data: bytes) -> list[str | None]:
    """``page_text`` of every page."""
    objs, pages = page_tree(data)
    return [page_text(data, objs, p) for p in pages]


# --- writer -----------------------------------------------------------------

PT_PER_MM = 72.0 / 25.4
PAGE_W, PAGE_H = 595.28, 841.89  # A4 in points
MARGIN = 10 * PT_PER_MM
BOTTOM = 15 * PT_PER_MM
LINE_H = 10 * PT_PER_MM
FONT_PT = 12
# Helvetica's advance widths in thousandths of an em: each width with its characters.
ADVANCES = {
    191: "'", 222: "ijl", 260: "|", 278: " !,./:;I[\\]ft", 333: "()-`r", 334: "{}", 355: '"', 389: "*", 469: "^",
    500: "Jcksvxyz", 556: "#$0123456789?L_abdeghnopqu", 584: "+<=>~", 611: "FTZ", 667: "&ABEKPSVXY",
    722: "CDHNRUw", 778: "GOQ", 833: "Mm", 889: "%", 944: "W", 1015: "@",
}
_ADVANCE = {ch: width for width, chars in ADVANCES.items() for ch in chars}


def latin1(s: str) -> str:
    """Replace every character outside Latin-1 with '?'."""
    return "".join(ch if ord(ch) < 256 else "?" for ch in s)


def _escape(s: str) -> bytes:
    b = latin1(s).encode("latin-1")
    return b.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)").replace(b"\r", b"\\r")


def text_width(text: str) -> float:
    """Width in points; accented letters are as wide as plain ones, other characters count as the widest."""
    plain = (unicodedata.normalize("NFD", ch)[0] for ch in latin1(text))
    return sum(_ADVANCE.get(ch, 1015) for ch in plain) * FONT_PT / 1000


def wrap_line(line: str, width_pt: float = PAGE_W - 2 * MARGIN) -> list[str]:
    """Split a line at spaces to fit the text width; a word wider than that is cut."""
    if text_width(line) <= width_pt:
        return [line]
    out, cur, used = [], "", 0.0
    space = text_width(" ")
    for i, word in enumerate(line.split(" ")):
        width = text_width(word)
        if i and used + space + width <= width_pt:
            cur, used = f"{cur} {word}", used + space + width
            continue
        if i:
            out.append(cur)
        while width > width_pt:
            n, part = 0, 0.0
            while part + text_width(word[n]) <= width_pt:
                part += text_width(word[n])
                n += 1
            out.append(word[:n])
            word, width = word[n:], width - part
        cur, used = word, width
    return [*out, cur]


def layout(pages: list[list[str]], wrap: bool, overflow: bool) -> list[list[str]]:
    """Lines per output page: wrapped if asked, and continued on new pages if asked."""
    per_page = max(1, int((PAGE_H - MARGIN - BOTTOM) / LINE_H))
    out = []
    for lines in pages:
        flat = [piece for ln in lines for piece in (wrap_line(ln) if wrap else [ln])]
        if overflow and len(flat) > per_page:
            out.extend(flat[i : i + per_page] for i in range(0, len(flat), per_page))
        else:
            out.append(flat)
    return out


def write_pdf(pages: list[list[str]]) -> bytes:
    """A PDF with one page per list of lines, each line one ``Tj``."""
    objs: list[bytes] = []
    n_pages = len(pages)
    font_id = 3 + 2 * n_pages
    kids = " ".join(f"{3 + 2 * i} 0 R" for i in range(n_pages))
    objs.append(b"<< /Type /Catalog /Pages 2 0 R >>")
    objs.append(f"<< /Type /Pages /Kids [{kids}] /Count {n_pages} >>".encode())
    for i, lines in enumerate(pages):
        body = bytearray(f"BT /F1 {FONT_PT} Tf {LINE_H:.2f} TL {MARGIN:.2f} {PAGE_H - MARGIN - FONT_PT:.2f} Td\n".encode())
        for ln in lines:
            body += b"(" + _escape(ln) + b") Tj T*\n"
        body += b"ET\n"
        stream = zlib.compress(bytes(body))
        objs.append(
            f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 {PAGE_W:.2f} {PAGE_H:.2f}] "
            f"/Resources << /Font << /F1 {font_id} 0 R >> >> /Contents {4 + 2 * i} 0 R >>".encode()
        )
        objs.append(f"<< /Length {len(stream)} /Filter /FlateDecode >>\nstream\n".encode() + stream + b"\nendstream")
    objs.append(b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")
    out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    offsets = []
    for i, body in enumerate(objs, start=1):
        offsets.append(len(out))
        out += f"{i} 0 obj\n".encode() + body + b"\nendobj\n"
    xref = len(out)
    out += f"xref\n0 {len(objs) + 1}\n0000000000 65535 f \n".encode()
    for off in offsets:
        out += f"{off:010d} 00000 n \n".encode()
    out += f"trailer\n<< /Size {len(objs) + 1} /Root 1 0 R >>\nstartxref\n{xref}\n%%EOF\n".encode()
    return bytes(out)
