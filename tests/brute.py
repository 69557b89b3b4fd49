"""Row-at-a-time versions of the page-table rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb

from tests.reply_reading import parse


def load(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = dict(zip(cols, row))
        for k, v in rec.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                rec[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(rec)
    return out


def page_table(root: str) -> dict:
    """(path, page) -> dict(content, ocr_at, reply, has_reply, extract, corrupt)."""
    pages: dict = {}
    for r in load(root, "ocr_pages"):
        key = (r["path"], r["page_number"])
        if key not in pages or r["ocr_at"] > pages[key]["ocr_at"]:
            pages[key] = {"content": r["content"], "ocr_at": r["ocr_at"]}
    chosen: dict = {}
    for r in load(root, "model_replies"):
        if r["status"] != "ok":
            continue
        key = (r["path"], r["page_number"])
        if key not in chosen or (r["requested_at"], r["call_id"]) > chosen[key][0]:
            chosen[key] = ((r["requested_at"], r["call_id"]), r["reply"])
    for key, p in pages.items():
        reply = chosen.get(key, (None, None))[1]
        fields, corrupt = parse(reply)
        p.update(has_reply=key in chosen, reply=reply, extract=fields, corrupt=corrupt)
    return pages


def groups(pages: dict) -> dict:
    out = defaultdict(list)
    for (path, n), p in pages.items():
        fn, ln = p["extract"] if p["extract"] is not None else (None, None)
        out[(path, fn, ln)].append((n, p["content"]))
    return {k: sorted(v) for k, v in out.items()}


def full_name(fields) -> str:
    return " ".join(x for x in fields if x is not None)


def entities(pages: dict) -> dict:
    first: dict = {}
    count: dict = defaultdict(int)
    for (path, n), p in pages.items():
        e = p["extract"]
        if e is None:
            continue
        count[e] += 1
        if e not in first or (path, n) < first[e]:
            first[e] = (path, n)
    ordered = sorted(first, key=lambda e: first[e])
    return {e: {"first": first[e], "pages": count[e], "rank": i + 1} for i, e in enumerate(ordered)}
