"""Estimates stay within their stated error; intake classification and orphan calls."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pagewise.functions import pdf
from pagewise.operators import intake
from pagewise.plans import approx, files
from tests import brute
from tests.conftest import data_dir
from tests.reply_reading import parse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def _utc_day(ts):
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def test_distinct_names_daily(spark, root):
    calls = {r["call_id"]: r for r in brute.load(root, "model_replies")}
    per_day = defaultdict(set)
    for r in calls.values():
        if r["status"] != "ok":
            continue
        fields, _ = parse(r["reply"])
        if fields is None:
            continue
        name = brute.full_name(fields)
        if name:
            per_day[_utc_day(r["requested_at"])].add(name)
    got = {r.day: r.distinct_names for r in approx.approx_distinct_names_daily(spark, root).collect()}
    assert set(got) == set(per_day)
    for day, names in per_day.items():
        exact = len(names)
        assert abs(got[day] - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_latency_percentiles(spark, root):
    calls = {r["call_id"]: r for r in brute.load(root, "model_replies")}
    lat = defaultdict(list)
    for r in calls.values():
        if r["latency_ms"] is not None:
            lat[r["endpoint"]].append(r["latency_ms"])
    got = {r.endpoint: r for r in approx.approx_latency_percentiles(spark, root).collect()}
    assert set(got) == set(lat)
    for ep, xs in lat.items():
        xs.sort()
        n = len(xs)
        assert got[ep].calls == n
        for q, v in ((0.5, got[ep].p50), (0.95, got[ep].p95), (0.99, got[ep].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_frequent_names(spark, root):
    pages = brute.page_table(root)
    counts = Counter()
    for p in pages.values():
        if p["extract"] is not None:
            name = brute.full_name(p["extract"])
            if name:
                counts[name] += 1
    total = len(pages)
    got = {r.full_name: r.pages for r in approx.approx_frequent_names(spark, root).collect()}
    for name, c in counts.items():
        if c >= 0.005 * total:
            assert name in got
    for name, c in got.items():
        assert counts[name] >= 0.004 * total
        assert abs(c - counts[name]) <= 0.001 * total


def test_classify_matches_direct_checks(spark, root):
    rows = brute.load(root, "pdf_files")
    latest = {}
    for r in rows:
        if r["path"] not in latest or r["modificationTime"] > latest[r["path"]]["modificationTime"]:
            latest[r["path"]] = r
    want = {}
    for path, r in latest.items():
        name = path.rsplit("/", 1)[-1]
        data = bytes(r["content"])
        if name.startswith(("_", ".")):
            status = "skipped"
        elif not name.lower().endswith(".pdf"):
            status = "not_pdf"
        elif r["length"] == 0:
            status = "empty"
        elif not data.startswith(b"%PDF-"):
            status = "bad_header"
        elif b"%%EOF" not in data[-1024:]:
            status = "truncated"
        else:
            try:
                status = "zero_pages" if pdf.page_count(data) == 0 else "ok"
            except Exception:
                status = "unreadable"
        versions = len({x["modificationTime"] for x in rows if x["path"] == path})
        listed = sum(1 for x in rows if x["path"] == path)
        want[path] = (status, versions, listed)
    got = {r.path: (r.status, r.versions, r.listed) for r in files.classify_intake_files(spark, root).collect()}
    assert got == want


def test_orphans(spark, root):
    existing = {(r["path"], r["page_number"]) for r in brute.load(root, "ocr_pages")}
    for r in files.pdf_text_layer(spark, root).collect():
        existing.add((r.path, r.page_number))
    calls = {r["call_id"]: r for r in brute.load(root, "model_replies")}
    want = {cid for cid, r in calls.items() if (r["path"], r["page_number"]) not in existing}
    assert {r.call_id for r in files.orphan_replies(spark, root).collect()} == want


def test_reingest_keeps_latest_versions(spark, root):
    rows = brute.load(root, "pdf_files")
    latest = {}
    for r in rows:
        if r["path"] not in latest or r["modificationTime"] > latest[r["path"]]["modificationTime"]:
            latest[r["path"]] = r
    want = {}
    for path, r in latest.items():
        name = path.rsplit("/", 1)[-1]
        data = bytes(r["content"])
        if not name.lower().endswith(".pdf") or name.startswith(("_", ".")) or r["length"] == 0:
            continue
        if intake.check_bytes(data)[0] not in ("ok", "zero_pages"):
            continue
        for i, text in enumerate(pdf.page_texts(data), start=1):
            want[(path, i)] = (r["modificationTime"], text)
    got = {(x.path, x.page_number): (x.modificationTime, x.content) for x in files.reingest_rewritten_files(spark, root).collect()}
    assert got == want
