"""Token ids of byte-level BPE vocabularies, with each distinct word encoded once."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: How these vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space after other white space: there a cut before the space would change the ids.
_WIDE = re.compile(r"\s ")
#: A single space between words.
_CUT = re.compile(r"(?<=\S)(?= \S)")

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Strings that are one token wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
_SPECIAL = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``path`` names a rank file and may default to ``byte_bpe_50k.tiktoken`` in
    the folder that ``TOKENIZER_DIR`` names.  Special strings become
    their ids.  Texts are cut at single spaces, which are always
    token starts, and the ids of up to ``keep`` cuts are remembered.
    """

    def __init__(self, path: str | None = None, keep: int = 100_000):
        import tiktoken

        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._keep = keep
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text and len(parts := _SPECIAL.split(text)) > 1:
            return b"".join(SPECIAL[p].to_bytes(4, "little") if i % 2 else self.encode(p) for i, p in enumerate(parts))
        if _WIDE.search(text):
            cuts = _CUT.split(text)
        else:
            first, *rest = text.split(" ")
            cuts = [first, *[" " + w for w in rest]]
        known = self._known
        try:
            return b"".join([known[c] for c in cuts])
        except KeyError:
            pass
        if len(known) > self._keep:
            known.clear()
        out = []
        for c in cuts:
            ids = known.get(c)
            if ids is None:
                ids = np.array(self._encode(c), "<u4").tobytes()
                if len(c) < 64:
                    known[c] = ids
            out.append(ids)
        return b"".join(out)
