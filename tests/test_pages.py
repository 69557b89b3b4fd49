"""Page-table jobs compared with direct Python readings of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pagewise.plans import names, pages
from tests import brute
from tests.conftest import data_dir, norm

SCALES = ["sf0.01", "odd"]


def _ext(e):
    return None if e is None else (e["firstname"], e["lastname"])


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = data_dir(request.param)
    return root, brute.page_table(root)


def test_page_table(spark, case):
    root, want = case
    got = {(r.path, r.page_number): (r.content, _ext(r.extract)) for r in pages.page_table(spark, root).collect()}
    assert got == {k: (v["content"], v["extract"]) for k, v in want.items()}


def test_group_pages_by_person(spark, case):
    root, want_pages = case
    want = {k: ([c for _, c in v], [n for n, _ in v]) for k, v in brute.groups(want_pages).items()}
    got = {(r.path, r.firstname, r.lastname): (list(r.contents), list(r.pages)) for r in pages.group_pages_by_person(spark, root).collect()}
    assert got == want


def test_person_page_ranges(spark, case):
    root, want_pages = case
    want = set()
    for (path, fn, ln), items in brute.groups(want_pages).items():
        nums = [n for n, _ in items]
        start = prev = nums[0]
        for n in nums[1:] + [None]:
            if n is not None and n == prev + 1:
                prev = n
                continue
            want.add((path, fn, ln, start, prev, prev - start + 1))
            if n is not None:
                start = prev = n
    got = {tuple(r) for r in pages.person_page_ranges(spark, root).collect()}
    assert got == want


def _named(e):
    return e is not None and any(x is not None and x.strip() != "" for x in e)


def test_persons_per_file(spark, case):
    root, want_pages = case
    per = defaultdict(list)
    for (path, n), p in want_pages.items():
        per[path].append((n, p["extract"]))
    want = {}
    for path, items in per.items():
        named = [(n, e) for n, e in items if _named(e)]
        counts = Counter(e for _, e in named)
        lowest = {}
        for n, e in named:
            lowest[e] = min(lowest.get(e, n), n)
        primary = min(counts, key=lambda e: (-counts[e], lowest[e])) if counts else (None, None)
        want[path] = (len(items), len(named), len(counts), primary[0], primary[1])
    got = {r.path: (r.pages, r.named_pages, r.persons, r.primary_firstname, r.primary_lastname) for r in pages.persons_per_file(spark, root).collect()}
    assert got == want


def test_pages_without_person(spark, case):
    root, want_pages = case
    want = {}
    for key, p in want_pages.items():
        e = p["extract"]
        if e is None or all(x is None or x.strip() == "" for x in e):
            if not p["has_reply"]:
                reason = "no_reply"
            elif p["corrupt"]:
                reason = "corrupt"
            elif p["reply"] is None or p["reply"].strip() == "":
                reason = "blank"
            else:
                reason = "no_name"
            want[key] = reason
    got = {(r.path, r.page_number): r.reason for r in pages.pages_without_person(spark, root).collect()}
    assert got == want


def test_distinct_entities_and_full_names(spark, case):
    root, want_pages = case
    want = brute.entities(want_pages)
    got = {
        _ext(r.extract): ((r.first_path, r.first_page_number), r.pages, r.seen_rank)
        for r in names.distinct_entities(spark, root).collect()
    }
    assert got == {e: (v["first"], v["pages"], v["rank"]) for e, v in want.items()}
    full = {_ext(r.extract): (r.full_name, r.matchable) for r in names.full_names(spark, root).collect()}
    for e in want:
        fn = brute.full_name(e)
        assert full[e] == (fn, fn != "")


def test_reply_reports(spark, case):
    root, _ = case
    calls = {r["call_id"]: r for r in brute.load(root, "model_replies")}
    per_page = defaultdict(set)
    for r in calls.values():
        if r["status"] == "ok":
            per_page[(r["path"], r["page_number"])].add(brute.parse(r["reply"])[0])
    want = {k: len(v) for k, v in per_page.items() if len(v) >= 2}
    got = {(r.path, r.page_number): r.distinct_extracts for r in pages.reply_disagreements(spark, root).collect()}
    assert got == want
    corrupt = {cid for cid, r in calls.items() if r["status"] == "ok" and brute.parse(r["reply"])[1]}
    assert {r.call_id for r in pages.corrupt_replies(spark, root).collect()} == corrupt


def test_search_pages(spark, medium):
    import unicodedata

    def m(s):
        s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
        return " ".join(s.lower().split())

    want_pages = brute.page_table(medium)
    first = min(brute.entities(want_pages).items(), key=lambda kv: kv[1]["rank"])[0]
    q = m(brute.full_name(first))
    want = {}
    for key, p in want_pages.items():
        if p["content"] is not None and q and q in m(p["content"]):
            want[key] = m(p["content"]).count(q)
    got = {(r.path, r.page_number): r.occurrences for r in names.search_pages_by_name(spark, medium).collect()}
    assert got == want


def test_runs_and_gaps_across_blocks(spark):
    from pagewise.operators import groups as g

    nums = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 13, 16, 17, 18, 19, 20, 21, 40, 43, 44]
    df = spark.createDataFrame([("f", n) for n in nums] + [("f", 3), ("g", 2)], "path string, page_number int")
    runs = {(r.first, r.last, r.size) for r in g.consecutive_runs(df.distinct(), ["path"], "page_number", block=4).filter("path = 'f'").collect()}
    assert runs == {(1, 9, 9), (12, 13, 2), (16, 21, 6), (40, 40, 1), (43, 44, 2)}
    gaps = {(r.path, r.page_number) for r in g.page_numbering_gaps(df, block=4).collect()}
    assert gaps == {("f", m) for m in range(1, 44) if m not in nums} | {("g", 1)}
