"""The blocked similarity join and best-match search against brute force."""

from __future__ import annotations

import random

import pytest

from pagewise.functions import best_names
from pagewise.functions.best_names import best_in_block


def _names(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    firsts = ["Mara", "Mara", "Jonas", "Jona", "Zoé", "Zoe", "Ida", "Maximiliana", "Orla", "Lee", "O'Neil", "ß"]
    lasts = ["Quill", "Quil", "Hartmann", "Harman", "Roux", "Lee", "Lee", "Lee", "van der Berg", "al-Amin", ""]
    out = []
    for _ in range(n):
        f, l = rng.choice(firsts), rng.choice(lasts)
        name = f"{f} {l}".strip() if rng.random() < 0.8 else f"{l} {f}".strip()
        if rng.random() < 0.2:
            name = name.upper()
        if rng.random() < 0.15:
            i = rng.randrange(len(name))
            name = name[:i] + name[i + 1 :]
        if rng.random() < 0.1:
            name = "  " + name + " "
        out.append(name or "x")
    return out


def _roots(count, pairs):
    root = list(range(count))
    for a, b in pairs:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def _random_names(count: int) -> list[str]:
    """Made-up names of syllables, hardly any two of them similar."""
    rng = random.Random(8)
    parts = [a + b for a in ("b", "ch", "d", "g", "kl", "l", "m", "pr", "r", "st", "th", "v") for b in ("an", "ei", "or", "u", "y")]
    return [" ".join("".join(rng.choices(parts, k=3)).title() for _ in range(2)) for _ in range(count)]


def test_best_in_block_aligns_few_of_all_pairs(monkeypatch):
    pairs = []
    align = best_names.aligned
    monkeypatch.setattr(best_names, "aligned", lambda *args: pairs.append(len(args[3])) or align(*args))
    rows = list(enumerate(_random_names(3000)))
    best_in_block(rows, rows, earlier=True)
    assert sum(pairs) < 0.3 * len(rows) ** 2 / 2
