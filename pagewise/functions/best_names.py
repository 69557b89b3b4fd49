"""The best match of each name within a block of names, whatever its score.

A name's characters are bits of two machine words.  For names of one length, the
best score found so far says how many of these bits a better match must share, so
counting shared bits rules out nearly all pairs at a few steps each.  Pairs that
can still win are aligned together, one array step per character.  Only odd names
(repeated tokens, over 64 characters) are scored one by one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from pagewise.functions.alignment import WORD, aligned, masks_of, part_ratio
from pagewise.functions.scoring import UNBASE_SCALE, weighted, weighted_many

FIRST = 512
SEEDS = 4
CHUNK = 8192
TILE = 1 << 17
TOGETHER = 1 << 19
_BITS = 128
_SLACK = 1e-3


class _Block:
    """Names as arrays: lengths, character codes of the plain and the token-sorted text, and tokens."""

    def __init__(self, names: list[str], codes: dict[str, int]):
        self.names = names
        self.tokens = [set(x.split()) for x in names]
        ordered = [" ".join(sorted(x.split())) for x in names]
        self.size = np.array([len(x) for x in names])
        self.count = np.array([len(x.split()) for x in names])
        self.ordered_size = np.array([len(x) for x in ordered])
        # The shortest text that any comparison makes of the name.
        self.least = np.array([max(sum(map(len, t)) + len(t) - 1, 1) for t in self.tokens])
        self.plain = (self.ordered_size == self.least) & (self.size <= WORD)
        self.text, self.ordered = self._coded(names, codes), self._coded(ordered, codes)

    @staticmethod
    def _coded(texts: list[str], codes: dict[str, int]) -> np.ndarray:
        """One row per character position, 0 past the end of a text."""
        out = np.zeros((min(WORD, max(map(len, texts), default=0)), len(texts)), np.int64)
        for i, x in enumerate(texts):
            out[: len(x), i] = [codes.setdefault(ch, len(codes) + 1) for ch in x[:WORD]]
        return out


def _counted(names: list[str], column: dict[tuple[str, int], int], grow: bool) -> np.ndarray:
    """One row per name with a 1 for each character it has, repeats in columns of their own."""
    found = []
    for i, name in enumerate(names):
        seen: dict[str, int] = {}
        for ch in name:
            seen[ch] = seen.get(ch, 0) + 1
            at = column.setdefault((ch, seen[ch]), len(column)) if grow else column.get((ch, seen[ch]))
            if at is not None:
                found.append((i, at))
    out = np.zeros((len(names), len(column)), np.float32)
    if found:
        out[tuple(np.array(found).T)] = 1
    return out


def _holders(block: _Block) -> dict[str, np.ndarray]:
    """The names that have each token."""
    having = defaultdict(list)
    for i, tokens in enumerate(block.tokens):
        for token in tokens:
            having[token].append(i)
    return {token: np.array(found) for token, found in having.items()}


def _sharing(holders: dict[str, np.ndarray], right: _Block, some: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of the holders' names and ``some`` right ones that share tokens, and the length of those tokens joined by spaces."""
    found = [(holders[t], j, len(t) + 1) for j in some for t in right.tokens[j] if t in holders]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    times = [len(i) for i, _, _ in found]
    count = len(right.names)
    pair, at = np.unique(np.concatenate([i for i, _, _ in found]) * count + np.repeat([j for _, j, _ in found], times), return_inverse=True)
    joined = np.bincount(at, np.repeat([n for _, _, n in found], times), len(pair)) - 1
    return *np.divmod(pair, count), joined


def _bounds(left: _Block, right: _Block, held: np.ndarray, column: dict) -> np.ndarray:
    """An upper bound of each pair's weighted score."""
    common = held @ _counted(right.names, column, grow=False).T
    a, b = left.least.astype(np.float32)[:, None], right.least.astype(np.float32)[None, :]
    bounds = np.minimum(200 * common / np.maximum(a + b, 1), 100)
    n, m = left.size[:, None], right.size[None, :]
    far = np.nonzero(2 * np.maximum(n, m) >= 3 * np.minimum(n, m))
    short = np.minimum(left.least[far[0]], right.least[far[1]])
    matched = np.minimum(common[far], short)
    bounds[far] = np.maximum(bounds[far], 0.9 * 200 * matched / np.maximum(short + matched, 1))
    i, j, joined = _sharing(_holders(left), right, range(len(right.names)))
    part = 200 * joined / (joined + np.minimum(left.least[i], right.least[j]))
    bounds[i, j] = np.maximum(bounds[i, j], UNBASE_SCALE * part)
    long_ = 2 * np.maximum(left.size[i], right.size[j]) >= 3 * np.minimum(left.size[i], right.size[j])
    bounds[i[long_], j[long_]] = np.maximum(bounds[i[long_], j[long_]], UNBASE_SCALE * 90)
    return bounds


def score_bounds(left: list[str], right: list[str]) -> np.ndarray:
    """An upper bound of the weighted score of every pair of names.

    No comparison matches more characters than two names have in common,
    wherever these stand, nor more tokens than they share.
    """
    codes, column = {}, {}
    held = _counted(left, column, grow=True)
    return _bounds(_Block(left, codes), _Block(right, codes), held, column) + _SLACK


def _marks(names: list[str], bits: dict[tuple[str, int], int]) -> np.ndarray:
    """The characters of each name as the bits of two words, repeats as bits of their own; rare ones share the last bit."""
    out = np.zeros((2, len(names)), np.uint64)
    for i, name in enumerate(names):
        seen: dict[str, int] = {}
        held = 0
        for ch in re.sub(r"\s", " ", name):
            seen[ch] = seen.get(ch, 0) + 1
            held |= 1 << bits.get((ch, seen[ch]), _BITS - 1)
        out[0, i], out[1, i] = held & (1 << 64) - 1, held >> 64
    return out


def _neighbours(block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """The adjacent characters of each name as the bits of four words, and how many adjacent characters have no bit of their own."""
    out = np.zeros((4, len(block.names)), np.uint64)
    rows = np.arange(len(block.names))
    for one, two in zip(block.text, block.text[1:]):
        at = (one * 37 + two * 101) % 256
        out[at >> 6, rows] |= np.where(two > 0, np.uint64(1) << (at & 63).astype(np.uint64), np.uint64(0))
    return out, block.size - 1 - np.bitwise_count(out).sum(axis=0, dtype=np.int64)


def _intact(ratio: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Fewest adjacent characters that two texts have in common if they reach ``ratio`` (0 to 1) and are ``length`` long together.

    Of ``k`` matched characters at least ``k - 1`` less the unmatched ones follow each other in both texts.
    """
    return np.where(ratio <= 1 + 1e-9, (1.5 * ratio - 1) * length - 1 - 1e-6, np.inf)


def _frequent(names: list[str]) -> dict[tuple[str, int], int]:
    """A bit for each of the most frequent characters of ``names``, repeats counted apart."""
    found = Counter((ch, k) for name in names for ch, n in Counter(re.sub(r"\s", " ", name)).items() for k in range(1, n + 1))
    return {x: at for at, (x, _) in enumerate(found.most_common(_BITS - 1))}


def best_in_block(queries: list[tuple[int, str]], names: list[tuple[int, str]], earlier: bool) -> list[tuple[int, int, float]]:
    """``(query id, name id, score)`` of each query's best name, ties to the least id, scores of 0 left out.

    With ``earlier``, only names with a smaller id than the query's count.
    """
    codes: dict[str, int] = {}
    wanted = np.array([i for i, _ in queries])
    left = _Block([x for _, x in queries], codes)
    letters = len(codes) + 1
    masks, ordered_masks = masks_of(left.text, letters), masks_of(left.ordered, letters)
    bits = _frequent(left.names)
    marks = _marks(left.names, bits)
    # Characters that share a bit with another of the same name.
    hidden = left.size - np.bitwise_count(marks).sum(axis=0, dtype=np.int64)
    near_marks, repeated = _neighbours(left)
    holders = _holders(left)
    best, winner = np.zeros(len(queries)), np.full(len(queries), np.iinfo(np.int64).max)

    def keep(i: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        some = (score > 0) & (score >= best[i])
        i, ids, score = i[some], ids[some], score[some]
        order = np.lexsort((ids, -score, i))
        first = order[np.unique(i[order], return_index=True)[1]]
        i, ids, score = i[first], ids[first], score[first]
        won = (score > best[i]) | (ids < winner[i])
        best[i[won]], winner[i[won]] = score[won], ids[won]

    def search(chunk: list[tuple[int, str]], seed: bool) -> None:
        ids = np.array([i for i, _ in chunk])
        right = _Block([x for _, x in chunk], codes)
        text, ordered = (np.where(t < letters, t, 0) for t in (right.text, right.ordered))
        theirs = _marks(right.names, bits)
        right_masks = masks_of(text, letters), masks_of(ordered, letters)

        def common(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            """At least as many characters as each pair has in common."""
            return hidden[i] + sum(np.bitwise_count(x[i] & y[j]) for x, y in zip(marks, theirs))

        def part(turned: bool, a: np.ndarray, b: np.ndarray, goal: np.ndarray) -> np.ndarray:
            """Partial ratio of plain (or token-sorted) texts, the shorter of each pair within the longer; 0 for some that are below their goal."""
            n, m = (left.ordered_size, right.ordered_size) if turned else (left.size, right.size)
            mine, theirs = (left.ordered, ordered) if turned else (left.text, text)
            out, first = np.zeros(len(a)), n[a] <= m[b]
            out[first] = part_ratio(ordered_masks if turned else masks, n, theirs, m, a[first], b[first], goal[first])
            out[~first] = part_ratio(right_masks[turned], m, mine, n, b[~first], a[~first], goal[~first])
            return out

        def look(i: np.ndarray, j: np.ndarray) -> None:
            """Score pairs by all comparisons but those of shared tokens."""
            together = left.plain[i] & right.plain[j]
            a, b = i[together], j[together]
            n, m = left.size[a], right.size[b]
            same = aligned(masks, left.size, text[: m.max(initial=0)], a, b)
            keep(a, ids[b], 200.0 * same / (n + m))
            far = 2 * np.maximum(n, m) >= 3 * np.minimum(n, m)
            most = 200 * common(a, b) / (left.least[a] + right.least[b])
            live = far | (UNBASE_SCALE * most + _SLACK >= best[a])
            a, b, same, far, n, m = a[live], b[live], same[live], far[live], n[live], m[live]
            crossed = aligned(ordered_masks, left.ordered_size, ordered[: m.max(initial=0)], a, b)
            keep(a[~far], ids[b[~far]], UNBASE_SCALE * (200.0 * crossed / (left.ordered_size[a] + right.ordered_size[b]))[~far])
            for turned, matched in (False, same), (True, crossed):
                # A part of a text matches no more characters than the whole.
                most = 180.0 * matched / (np.minimum(left.least[a], right.least[b]) + matched)
                some = far & ((UNBASE_SCALE if turned else 1) * most + _SLACK >= best[a])
                x, y, k = a[some], b[some], np.where(np.maximum(n, m) <= 8 * np.minimum(n, m), 0.9, 0.6)[some]
                k = UNBASE_SCALE * k if turned else k
                keep(x, ids[y], k * part(turned, x, y, (best[x] - _SLACK) / k))
            for x, y in zip(i[~together], j[~together]):
                keep(np.array([x]), ids[[y]], np.array([weighted(left.names[x], right.names[y])]))

        if seed:
            # A few promising names each give most queries a score that rules out nearly all others.
            column: dict[tuple[str, int], int] = {}
            held = _counted(left.names, column, grow=True)
            bounds = _bounds(left, right, held, column)
            if earlier:
                bounds[ids[None, :] >= wanted[:, None]] = 0
            for _ in range(min(SEEDS, len(chunk))):
                rows, top = np.arange(len(queries)), bounds.argmax(axis=1)
                some = bounds[rows, top] > 0
                look(rows[some], top[some])
                bounds[rows, top] = 0

        for start in range(0, len(chunk), FIRST):
            i, j, joined = _sharing(holders, right, range(start, min(start + FIRST, len(chunk))))
            n, m, short = left.size[i], right.size[j], np.minimum(left.least[i], right.least[j])
            far = 2 * np.maximum(n, m) >= 3 * np.minimum(n, m)
            # Shared tokens as a text of their own; with all other tokens, no more than the characters in common.
            held = np.minimum(common(i, j), short)
            reach = np.maximum(200 * joined / (joined + short), 200 * held / (left.least[i] + right.least[j]))
            some = UNBASE_SCALE * np.where(far, 90, reach) + _SLACK >= best[i]
            if earlier:
                some &= ids[j] < wanted[i]
            i, j = i[some], j[some]
            for at in range(0, len(i), TOGETHER):
                a, b = i[at : at + TOGETHER], j[at : at + TOGETHER]
                keep(a, ids[b], weighted_many([left.names[x] for x in a], [right.names[y] for y in b]))


        near_theirs = _neighbours(right)[0]

        def likely(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            """Whether each pair has enough adjacent characters in common to win by any comparison."""
            goal = (best[i] - _SLACK) / 100
            a, b = left.least[i], right.least[j]
            intact = repeated[i] + sum(np.bitwise_count(x[i] & y[j]) for x, y in zip(near_marks, near_theirs))
            # Sorting tokens moves the characters next to white space.
            moved = 2 * (np.minimum(left.count[i], right.count[j]) - 1)
            whole = (common(i, j) >= goal * (a + b) / 2) & (intact >= np.minimum(_intact(goal, a + b), _intact(goal / UNBASE_SCALE, a + b) - moved))
            far = 2 * np.maximum(left.size[i], right.size[j]) >= 3 * np.minimum(left.size[i], right.size[j])
            short = np.minimum(a, b)
            one, two = goal / 0.9, goal / 0.9 / UNBASE_SCALE
            within = np.minimum(_intact(one, 2 * short / (2 - one)), _intact(two, 2 * short / (2 - two)) - moved)
            return whole | far & (intact >= within) | (left.size[i] > WORD) | (right.size[j] > WORD)

        shape = right.size * (right.least.max() + 1) + right.least
        by_shape = np.argsort(shape, kind="stable")
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for group in np.split(by_shape, np.nonzero(np.diff(shape[by_shape]))[0] + 1):
            size, least = right.size[group[0]], right.least[group[0]]
            goal = np.maximum(best - _SLACK, _SLACK)
            needed = goal * (left.least + least) / 200
            short = np.minimum(left.least, least)
            part_needed = np.where(goal <= 90, goal * short / (180 - np.minimum(goal, 90)), np.inf)
            far = 2 * np.maximum(left.size, size) >= 3 * np.minimum(left.size, size)
            needed = np.where(far, np.minimum(needed, part_needed), needed)
            # White space apart, no text holds more characters than the name.
            least_bits = np.clip(np.ceil(needed - 1e-9) - hidden, 0, _BITS + 1).astype(np.uint8)
            rows = max(1, TILE // len(group))
            one, two = theirs[0, group], theirs[1, group]
            found = []
            for start in range(0, len(queries), rows):
                at = slice(start, start + rows)
                shared = np.bitwise_count(marks[0, at, None] & one)
                shared += np.bitwise_count(marks[1, at, None] & two)
                hit = np.flatnonzero(shared >= least_bits[at, None])
                found.append(hit + start * len(group))
            i, j = np.divmod(np.concatenate(found), len(group))
            j = group[j]
            if earlier:
                some = ids[j] < wanted[i]
                i, j = i[some], j[some]
            some = likely(i, j)
            waiting.append((i[some], j[some]))
            if sum(len(x) for x, _ in waiting) >= TOGETHER:
                look(*map(np.concatenate, zip(*waiting)))
                waiting = []
        if waiting:
            look(*map(np.concatenate, zip(*waiting)))

    search(names[:FIRST], True)
    for start in range(FIRST, len(names), CHUNK):
        search(names[start : start + CHUNK], False)
    return [(int(q), int(w), float(s)) for q, w, s in zip(wanted, winner, best) if s > 0]
