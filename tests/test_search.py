"""Words and names in pages, and agreement of endpoints, against row-at-a-time versions."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
from pagewise.functions.text import _search_key, whole_word_starts
from pagewise.operators import search
from pagewise.plans import pages, registry
from tests import brute
from tests.conftest import data_dir
from tests.reply_reading import parse

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def in_word(ch: str) -> bool:
    return unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"


def words(text: str) -> list[str]:
    return "".join(ch if in_word(ch) else " " for ch in text).split()


def starts(text: str, phrase: str) -> set[int]:
    padded = f" {text} "
    size = len(phrase)
    return {i for i in range(len(text) - size + 1) if text[i : i + size] == phrase and not in_word(padded[i]) and not in_word(padded[i + size + 1])}


def test_whole_word_starts():
    assert list(whole_word_starts("ann anna ann", "ann")) == [0, 9]
    assert list(whole_word_starts("a a a", "a a")) == [0, 2]
    assert list(whole_word_starts("x", "")) == []


@SCALES
def test_ground_extracts(spark, scale):
    root = data_dir(scale)
    expected = {}
    for key, page in brute.page_table(root).items():
        parts = [_search_key(x) or "" for x in page["extract"] or ()]
        if any(parts):
            text = _search_key(page["content"] or "")
            expected[key] = tuple(bool(starts(text, p)) if p else None for p in parts)
    got = pages.ground_extracts(spark, root).collect()
    assert {(r.path, r.page_number): (r.firstname_found, r.lastname_found) for r in got} == expected
    assert len(got) == len(expected)


@SCALES
def test_search_index(spark, scale):
    root = data_dir(scale)
    texts = {key: Counter(words(_search_key(p["content"] or ""))) for key, p in brute.page_table(root).items()}
    mean = sum(t.total() for t in texts.values()) / len(texts)
    spread = Counter(term for t in texts.values() for term in t)
    expected = {}
    for key, terms in texts.items():
        for term, tf in terms.items():
            idf = math.log(1 + (len(texts) - spread[term] + 0.5) / (spread[term] + 0.5))
            expected[term, *key] = (tf, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * terms.total() / mean)))
    got = {(r.term, r.path, r.page_number): (r.occurrences, r.weight) for r in pages.build_search_index(spark, root).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], w) for k, (n, w) in expected.items())


@SCALES
def test_registry_mentions(spark, scale):
    root = data_dir(scale)
    texts = {key: _search_key(p["content"]) for key, p in brute.page_table(root).items() if p["content"] is not None}
    expected = {}
    for person in registry.current_people(spark, root).collect():
        first, last = _search_key(person.first_name), _search_key(person.last_name)
        names = {f"{first} {last}", f"{last}, {first}"} if first and last else set()
        names |= {_search_key(a) for a in person.aliases or () if a is not None} - {""}
        for key, text in texts.items():
            places = set().union(*(starts(text, n) for n in names if n in text))
            if places:
                expected[person.person_id, *key] = len(places)
    got = registry.tag_registry_mentions(spark, root).collect()
    assert {(r.person_id, r.path, r.page_number): r.mentions for r in got} == expected
    assert len(got) == len(expected)


def test_mentions_of_odd_names(spark):
    # Made-up people and pages: names without letters, with marks at their ends, and of one word.
    people = spark.createDataFrame(
        [(1, None, None, ["--"]), (2, "'t", "Hooft", None), (3, "A", "A", ["a"]), (4, " ", "B", [None, ""])],
        "person_id long, first_name string, last_name string, aliases array<string>",
    )
    texts = ["x -- y --- z", "Hooft, 'T and 't  hooft", "a a a", None, ""]
    current = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], "path string, page_number int, content string")
    got = {(r.person_id, r.page_number): r.mentions for r in search.person_mentions(current, people).collect()}
    assert got == {(1, 0): 3, (2, 1): 2, (3, 2): 3}
