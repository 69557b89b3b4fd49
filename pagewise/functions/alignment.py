"""Alignment of many short texts at once, one array step per character.

A text of at most ``WORD`` characters fits one machine word, so the recurrence
of ``scoring.lcs`` runs on arrays that hold one word per pair.  Texts are given
as codes: one row per character position, 0 past the end of a text.
"""

from __future__ import annotations

import numpy as np

PAIRS = 1 << 15
WORD = 64


def coded(texts: list[list[str]]) -> tuple[list[np.ndarray], int]:
    """The codes of each list of texts, numbered alike in all of them, and how many codes there are."""
    points = [np.array(x, dtype=str) for x in texts]
    points = [x.view(np.uint32).reshape(len(x), -1).T for x in points]
    used = np.zeros(max(int(x.max(initial=0)) for x in points) + 1, bool)
    for x in points:
        used[x] = True
    used[0] = False
    number = np.cumsum(used) * used
    return [number[x] for x in points], int(used.sum()) + 1


def masks_of(text: np.ndarray, letters: int) -> np.ndarray:
    """For each text and character code, the places of that character as bits."""
    out = np.zeros((text.shape[1], letters), np.uint64)
    for at, row in enumerate(text):
        out[np.arange(len(row)), row] |= np.uint64(1 << at)
    out[:, 0] = 0
    return out


def aligned(masks: np.ndarray, size: np.ndarray, text: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each pair ``i, j``; see ``scoring`` for the recurrence."""
    out = np.zeros(len(i), np.int64)
    flat = masks.ravel()
    for start in range(0, len(i), PAIRS):
        a, b = i[start : start + PAIRS], j[start : start + PAIRS]
        v, row = np.full(len(a), ~np.uint64(0)), a * masks.shape[1]
        for codes in text:
            u = v & flat[row + codes[b]]
            v = (v + u) | (v - u)
        used = ~np.uint64(0) >> (WORD - np.maximum(size[a], 1)).astype(np.uint64)
        out[start : start + PAIRS] = np.bitwise_count(~v & used)
    return out


def _reach(held: np.ndarray, m: int, length: np.ndarray) -> np.ndarray:
    """An upper bound of each pair's part ratio: as if all characters of a window that occur in the short text matched.

    ``held`` has a row per position of the longer text: the places of its character in the short one, of ``m`` characters.
    """
    seen, width = held, 1
    while width < m:
        step = min(width, m - width)
        seen = np.concatenate([seen[:-step] | seen[step:], seen[-step:]]) if step < len(seen) else np.bitwise_or.accumulate(seen[::-1])[::-1]
        width += step
    count = np.bitwise_count(seen)
    # Windows cut short at an end lie within the first or the last whole one.
    edge = np.maximum(count[0], count[np.maximum(length - m, 0), np.arange(len(length))]).astype(float)
    return np.maximum(100.0 * count.max(axis=0) / m, 200.0 * edge / (m + edge))


def part_ratio(
    short: np.ndarray, size: np.ndarray, text: np.ndarray, length: np.ndarray, i: np.ndarray, j: np.ndarray, goal: np.ndarray | None = None
) -> np.ndarray:
    """``scoring.partial_ratio`` of short texts ``i`` (given by their masks) and longer texts ``j``.

    Pairs that cannot reach their ``goal`` may get 0.
    """
    out = np.zeros(len(i))
    flat = short.ravel()
    for m in np.unique(size[i]):
        group = np.nonzero(size[i] == m)[0]
        if goal is not None and m > 0:
            live = []
            for begin in range(0, len(group), PAIRS // 4):
                at = group[begin : begin + PAIRS // 4]
                n = length[j[at]]
                held = flat[i[at] * short.shape[1] + text[: n.max(), j[at]]]
                live.append(at[_reach(held, m, n) >= goal[at]])
            group = np.concatenate(live)
        for begin in range(0, len(group), PAIRS):
            at = group[begin : begin + PAIRS]
            n, row = length[j[at]], i[at] * short.shape[1]
            held = [flat[row + codes[j[at]]] for codes in text[: n.max()]]
            used, best = ~np.uint64(0) >> np.uint64(WORD - m), np.zeros(len(at))
            for first in range(1 - m, len(held)):
                v = np.full(len(at), ~np.uint64(0))
                for mask in held[max(first, 0) : first + m]:
                    u = v & mask
                    v = (v + u) | (v - u)
                width = np.minimum(n, first + m) - max(first, 0)
                best = np.maximum(best, 200.0 * np.bitwise_count(~v & used) / (m + width.clip(0)))
            out[at] = best
    return out
