"""SentencePiece encoding and decoding in numpy.

Texts are cut where no piece can cross, and each distinct cut is encoded once.
Cuts of equal length advance together, one character at a time: the hashes of
all substrings that end there are looked up among the sorted hashes of the
pieces, and the best admissible piece is kept with a pointer back.

For unigram models the best piece is the one with the highest total score.  BPE
models join the best pair first instead, so there a piece is admissible only if
the pair it forms with the piece before it would not have been joined in another
way.  Exactly one piece is admissible then, and the ids are the library's own.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNIT = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of the rows of ``codes``."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4").reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """The pieces of a model file, ready to be sent to tasks; its size is that of the vocabulary."""

    def __init__(self, path: str | None = None):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        if lib.normalize(" a  ﬁ\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ\n":
            raise ValueError("the model changes texts in other ways than by marking spaces")
        count = lib.piece_size()
        names = [lib.id_to_piece(i) for i in range(count)]
        self.unknown = lib.unk_id()
        self.byte_ids = np.zeros(256, np.uint32)
        self.plain: list[bytes] = []
        usable = []
        for i, name in enumerate(names):
            if lib.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.plain.append(bytes([int(name[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i):
                self.plain.append(b"")
            else:
                usable.append(i)
                self.plain.append(name.replace(SPACE, " ").encode())
        self.has_bytes = any(lib.is_byte(i) for i in range(count))
        if any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] for i in usable):
            raise ValueError("the model has pieces that go on after a space or a line end")
        self.score = np.array([lib.get_score(i) for i in range(count)])
        own = self.score[usable]
        self.score[self.unknown] = own.min() - 10
        # BPE models score a piece by its rank.
        self.merges = bool((own == np.round(own)).all()) and len({*own.tolist()}) > 0.9 * len(own)
        self.longest = max(len(names[i]) for i in usable)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, _BASE, np.uint64)], dtype=np.uint64)
        hashed = np.array([_hashes(_codes([names[i]]))[0, -1] for i in usable], np.uint64)
        order = np.argsort(hashed)
        self.keys, self.ids = hashed[order], np.array(usable, np.int64)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        # Results of earlier pair tests: the pair's number times two, plus one if it stays apart.
        self.tested = np.full(1 << 20, -1, np.int64)
        if self.merges:
            self._trace({i: names[i] for i in usable})

    def _trace(self, names: dict[int, str]) -> None:
        """How each piece comes about: its first and last symbols over time, and the scores of the joins that changed them."""
        rank = {name: self.score[i] for i, name in names.items()}
        n, none = len(self.score), -np.inf
        traces: dict[int, tuple[list, list]] = {}
        self.whole = np.zeros(n, bool)
        self.whole[self.unknown] = True
        for i, name in names.items():
            parts = list(name)
            left, right = [(parts[0], 0.0)], [(parts[-1], 0.0)]
            while len(parts) > 1:
                best, at = max((rank.get(parts[k] + parts[k + 1], none), -k) for k in range(len(parts) - 1))
                if best == none:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                if at == 0:
                    left.append((parts[0], best))
                if -at == len(parts) - 1:
                    right.append((parts[-1], best))
            self.whole[i] = len(parts) == 1
            traces[i] = (left, right)
        depth = 1 + max(len(side) for pair in traces.values() for side in pair)
        self.symbols = np.zeros((2, n, depth), np.uint64)
        self.lengths = np.ones((2, n, depth), np.int64)
        self.since = np.full((2, n, depth + 1), none)
        known = {name: _hashes(_codes([name]))[0, -1] for name in {s for pair in traces.values() for side in pair for s, _ in side}}
        for i, pair in traces.items():
            for side, steps in enumerate(pair):
                for k, (symbol, score) in enumerate(steps):
                    self.symbols[side, i, k], self.lengths[side, i, k], self.since[side, i, k] = known[symbol], len(symbol), score

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """Ids of pieces by hash, -1 where there is none; few hashes pass the first test without being a piece's."""
        out = np.full(len(hashed), -1, np.int64)
        rows = np.flatnonzero(self.maybe[hashed >> np.uint64(44)])
        some = hashed[rows]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[rows] = np.where(self.keys[at] == some, self.ids[at], -1)
        return out

    def stays_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces as it is; remembers what it has tested."""
        pair = first * len(self.score) + second
        slot = (pair * 0x9E3779B1 >> 12) & (len(self.tested) - 1)
        held = self.tested[slot]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            fresh, back = np.unique(pair[new], return_inverse=True)
            apart = self._test_pairs(fresh // len(self.score), fresh % len(self.score))[back]
            held[new] = 2 * pair[new] + apart
            self.tested[slot[new]] = held[new]
        return (held & 1).astype(bool)

    def _test_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        apart = np.ones(len(first), bool)
        rows = np.flatnonzero((first != self.unknown) & (second != self.unknown))
        i, j = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        while len(rows):
            a, b = first[rows], second[rows]
            across = self.find(self.symbols[1, a, i] * self.powers[np.minimum(self.lengths[0, b, j], self.longest)] + self.symbols[0, b, j])
            score = np.where(across >= 0, self.score[across], -np.inf)
            next_a, next_b = self.since[1, a, i + 1], self.since[0, b, j + 1]
            joined = (across >= 0) & (score > next_a) & (score >= next_b)
            apart[rows[joined]] = False
            on = ~joined & np.isfinite(np.maximum(next_a, next_b))
            left = next_a >= next_b
            rows, i, j = rows[on], (i + left)[on], (j + ~left)[on]
        return apart

    def encode_equal(self, words: list[str]) -> list[bytes]:
        """Ids of words that all have the same length."""
        codes = _codes(words)
        n, size = codes.shape
        hashed = np.ascontiguousarray(_hashes(codes).T)
        last, back = np.full((size + 1, n), self.unknown), np.zeros((size + 1, n), np.int64)
        total = np.zeros((size + 1, n))
        for end in range(1, size + 1):
            best, rows = np.full(n, -np.inf), np.arange(n)
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                piece = self.find(hashed[end][rows] - hashed[start][rows] * self.powers[length])
                if length == 1:  # a character without a piece stands for itself
                    piece[piece < 0] = self.unknown
                hit = np.flatnonzero(piece >= 0)
                if self.merges:
                    hit = hit[self.whole[piece[hit]]]
                    if start:
                        hit = hit[self.stays_apart(last[start][rows[hit]], piece[hit])]
                    value = np.zeros(len(hit))
                else:
                    value = total[start][rows[hit]] + self.score[piece[hit]]
                better = value > best[rows[hit]]
                hit, value = hit[better], value[better]
                at = rows[hit]
                best[at], last[end, at], back[end, at] = value, piece[hit], start
                if self.merges and len(hit):  # no other piece is admissible there
                    rows = np.delete(rows, hit)
                    if not len(rows):
                        break
            total[end] = best
        out = []
        for word, pieces, starts in zip(words, last.T.tolist(), back.T.tolist(), strict=True):
            ids: list[int] = []
            end = size
            while end:
                start, piece = starts[end], pieces[end]
                if piece == self.unknown and self.has_bytes:
                    ids += self.byte_ids[list(word[start:end].encode("utf-8", "replace"))][::-1].tolist()
                else:
                    ids.append(piece)
                end = start
            out.append(struct.pack(f"<{len(ids)}I", *reversed(ids)))
        return out

    def encode(self, texts: Iterable[str | None], known: dict[str, bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; ``known`` remembers cuts between calls."""
        cut = []
        for text in texts:
            cut.append(_UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [])
        if len(known) > 400_000:
            known.clear()
        by_length: dict[int, list[str]] = {}
        for unit in {u for units in cut for u in units if u not in known}:
            by_length.setdefault(len(unit), []).append(unit)
        for length, units in by_length.items():
            step = max(1, 400_000 // length)
            for i in range(0, len(units), step):
                some = units[i : i + step]
                known.update(zip(some, self.encode_equal(some), strict=True))
        return [b"".join([known[u] for u in units]) for units in cut]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        plain = self.plain
        text = b"".join([plain[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_texts(docs: DataFrame, id_column: str, text_column: str, model: PieceModel) -> DataFrame:
    """``doc_id``, its ``ids`` (little-endian unsigned 32-bit) and whether decoding gives the text back.

    Null and empty texts have no ids.
    """
    kept: dict[str, bytes] = {}

    @F.pandas_udf("ids binary, restored boolean")
    def of(texts):
        import pandas as pd

        out, back = [], []
        for i in range(0, len(texts), 500):
            some = [t or "" for t in texts.iloc[i : i + 500]]
            ids = model.encode(some, kept)
            out += ids
            back += [model.decode(x) == t for x, t in zip(ids, some, strict=True)]
        return pd.DataFrame({"ids": out, "restored": back})

    return docs.select(docs[id_column].alias("doc_id"), of(docs[text_column].cast("string")).alias("of")).select("doc_id", "of.*")
