"""Join keys of names: two names that score at least ``theta`` share one.

The weighted score (see ``scoring``) is the best of a few comparisons, and each
of them leaves only so many characters unmatched.  Cut the shorter text into one
more piece than that: at least one piece appears intact in the longer text.  So
the shorter name offers its pieces, the longer one every place where they may
lie, and an equi-join of the two finds all pairs that can reach the score.

* Whole texts (plain, and with sorted tokens): piece number ``j`` can be chosen
  so that exactly ``j`` unmatched characters precede it and the rest of them
  follow.  That fixes its place up to a few shifts, and the key also holds both
  lengths.
* Part of a longer text: the piece may lie anywhere.
* Shared tokens: they must carry most of one name, or the other tokens must
  share a piece, or the lengths must differ enough for any shared token to reach
  the score.

Texts over ``LONG`` characters leave the place out of the key, as the number of
keys would grow with the cube of the length.

A key is short, so among many names chance brings together far more pairs than
are similar.  Each comparison also limits how many characters of the name that
owns the key the other one may lack.  ``letters`` packs a name's characters into
one number, which lets a join count the missing ones before it makes a pair.
"""

from __future__ import annotations

import math

LONG = 64
GRAM = 8
TOKEN_GRAM = 4
MANY_TOKENS = 24
ANY = 64
_EPS = 1e-9


def _pieces(s: str, count: int) -> list[tuple[int, str]]:
    cuts = [len(s) * i // count for i in range(count + 1)]
    return [(a, s[a:b]) for a, b in zip(cuts, cuts[1:])]


def _unmatched(n: int, m: int, t: float) -> int:
    """Most characters that texts of ``n`` and ``m`` may leave unmatched at ratio ``t``; it has the parity of ``n + m``."""
    d = math.floor((1 - t) * (n + m) + _EPS)
    return d - (d - n - m) % 2


def _free_pieces(s: str, unmatched: int) -> set[str]:
    return {piece[:GRAM] for _, piece in _pieces(s, min(unmatched + 1, len(s)))}


def _grams(s: str) -> set[str]:
    return {s[i : i + q] for q in range(1, GRAM + 1) for i in range(len(s) - q + 1)}


def _whole(s: str, t: float) -> tuple[set[str], set[str]]:
    """Keys of ``s`` as the shorter and as the longer of two texts whose ratio is at least ``t``."""
    n = len(s)
    short, long_ = set(), set()
    if not n:
        return short, long_
    most = math.floor(n * (2 - t) / t + _EPS)
    for m in range(n, min(most, LONG) + 1):
        d = _unmatched(n, m, t)
        if d >= n:
            short |= {f"{n},{m}:{c}" for c in s}
        else:
            short |= {f"{n},{m},{j}:{piece}" for j, (_, piece) in enumerate(_pieces(s, d + 1))}
    if most > LONG:
        short |= {f"*{p}" for p in _free_pieces(s, _unmatched(n, most, t))}
    if n > LONG:
        return short, {f"*{g}" for g in _grams(s)}
    for k in range(max(1, math.ceil(n * t / (2 - t) - _EPS)), n + 1):
        d = _unmatched(k, n, t)
        if d >= k:
            long_ |= {f"{k},{n}:{c}" for c in s}
            continue
        cuts = [k * i // (d + 1) for i in range(d + 2)]
        for j in range(d + 1):
            size = cuts[j + 1] - cuts[j]
            for shift in range(-j, j + 1, 2):
                at = cuts[j] + shift
                if abs(n - k - shift) <= d - j and 0 <= at <= n - size:
                    long_.add(f"{k},{n},{j}:{s[at:at + size]}")
    return short, long_


def _shared_most(tokens: list[str], t: float) -> tuple[set[str], set[str]]:
    """Keys for names whose shared tokens make up a text of ratio ``t`` to one of them."""
    heavy = sorted(tokens, key=lambda x: (-len(x), x))
    total = sum(len(x) + 1 for x in tokens)
    needed = t / (2 - t) * (total - 1) + 1 - _EPS
    if len(heavy) > 1 and total - len(heavy[1]) - 1 < needed:
        pair = "\t".join(sorted(heavy[:2]))
        own = {f"2{pair}", f"3{heavy[0]}"}
    else:
        own, rest = set(), total
        for token in heavy:
            if rest < needed:
                break
            own.add(f"1{token}")
            rest -= len(token) + 1
    offered = {f"1{x}" for x in tokens}
    if len(tokens) > MANY_TOKENS:
        offered |= {f"3{x}" for x in tokens}
    else:
        order = sorted(tokens)
        offered |= {f"2{a}\t{b}" for i, a in enumerate(order) for b in order[i + 1 :]}
    return own, offered


def _shared_some(tokens: list[str], t: float) -> tuple[set[str], set[str]]:
    """Keys for names that share a token and differ little in the others, in any order.

    The own side is the longer of the two.  Its pieces lie within single tokens,
    as the order of tokens may differ.
    """
    own, offered = set(), set()
    unmatched = math.floor(2 * (sum(len(x) + 1 for x in tokens) - 1) * (1 - t) + _EPS)
    for token in tokens:
        others = [x for x in tokens if x != token]
        size = next((q for q in range(TOKEN_GRAM, 0, -1) if sum(len(x) // q for x in others) > unmatched), 0)
        chunks = [x[i : i + size] for x in others for i in range(0, len(x) - size + 1, size)] if size else [""]
        own |= {f"{token}\t{x}" for x in chunks[: unmatched + 1]}
        offered.add(f"{token}\t")
        offered |= {f"{token}\t{x[i:i + q]}" for x in others for q in range(1, TOKEN_GRAM + 1) for i in range(len(x) - q + 1)}
    return own, offered


def name_keys(name: str, theta: float) -> tuple[list[str], list[str]]:
    """``(own, offered)`` keys of ``name``.

    If two names score at least ``theta`` (above 0), an own key of one is an
    offered key of the other.
    """
    t = theta / 100.0
    tokens = name.split()
    ordered, unique = " ".join(sorted(tokens)), sorted(set(tokens))
    n = len(name)
    own, offered = set(), set()

    def add(kind: str, keys: tuple[set[str], set[str]]) -> None:
        own.update(kind + k for k in keys[0])
        offered.update(kind + k for k in keys[1])

    if not n:
        return [], []
    add("R", _whole(name, t))
    if t <= 0.95 and unique:
        for view in {ordered, " ".join(unique)}:
            add("S", _whole(view, t / 0.95))
        add("T", _shared_most(unique, t / 0.95))
        add("U", _shared_some(unique, t / 0.95))
    if t <= 0.9:
        add("P", (_free_pieces(name, math.floor(2 * n * (1 - t / 0.9) + _EPS)), _grams(name)))
    if t <= 0.95 * 0.9 and ordered:
        rest = math.floor(2 * len(ordered) * (1 - t / 0.95 / 0.9) + _EPS)
        add("P", (_free_pieces(ordered, rest), _grams(ordered)))
        least = 1 if t <= 0.95 * 0.6 else max(1, -(-n // 8))
        add("K", ({f"{n}:{x}" for x in unique}, {f"{k}:{x}" for k in range(least, n * 2 // 3 + 1) for x in unique}))
    return list(own), list(offered)


def letters(name: str) -> int:
    """The characters of ``name`` as the bits of a signed 64-bit number, repeats as bits of their own, white space left out.

    A bit of one name that another lacks stands for at least one character it lacks.
    """
    seen: dict[str, int] = {}
    bits = 0
    for ch in "".join(name.split()):
        seen[ch] = seen.get(ch, -1) + 1
        bits |= 1 << (ord(ch) + 29 * seen[ch]) % 64
    return bits - (bits >> 63 << 64)


def most_missing(name: str, theta: float) -> dict[str, int]:
    """By kind of own key: the most characters of ``name`` that a name found by it and scoring ``theta`` can lack.

    A text of ``n`` characters that reaches ratio ``t`` with one at least as long
    leaves at most ``(1 - t) * n`` unmatched, and with a shorter one
    ``2 * (1 - t) / (2 - t) * n``.  Kinds not listed have no limit.
    """
    t, n, tokens = theta / 100.0, len(name), name.split()
    limits = {"R": (1 - t) * n}
    if t <= 0.9:
        limits["P"] = 2 * (1 - t / 0.9) / (2 - t / 0.9) * n
    if t <= 0.95 and len(set(tokens)) == len(tokens):
        limits["S"] = (1 - t / 0.95) * n
        limits["U"] = 2 * (1 - t / 0.95) / (2 - t / 0.95) * n
    return {kind: min(ANY, math.floor(limit + _EPS)) for kind, limit in limits.items()}
