"""The learned page extractor on made-up pages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagewise.operators import extractor as ex

SCHEMA = "path string, page_number int, content string, extract struct<firstname:string,lastname:string>"


def made_up_pages(n: int):
    """The page's person stands after 'Tenant:' or 'about'; a clerk signs every page."""
    rng = random.Random(3)
    name = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)).capitalize()
    rows = []
    for i in range(n):
        first, last, clerk = name(), name(), f"{name()} {name()}"
        head = rng.choice([f"Tenant: {first} {last}", f"Tenant: {last}, {first}", f"A letter about {first.upper()} {last.upper()}"])
        rows.append((f"/f{i // 4}", i % 4, f"The rent is due.\n{head}\nthe matter is open.\nSigned by {clerk} today.", (first, last)))
    return rows


def test_extractor_finds_held_out_people(spark):
    rows = made_up_pages(400)
    odd = [("/odd", 1, None, None), ("/odd", 2, "", ("Ada", "Byron")), ("/odd", 3, "no names here", ("Ada", "Byron")), ("/odd", 4, "x" * 200_000, None)]
    pages = spark.createDataFrame([*rows, *odd], SCHEMA).cache()
    named, truth = ex.candidates(pages).cache(), ex.labelled(pages).cache()
    test = ex.held_out(F.col("path"))
    model = ex.train(named, truth.filter(~test))
    told = ex.predict(pages, named, model).cache()
    report = ex.report(told, truth.filter(test & (F.col("path") != "/odd"))).first()
    assert report.pages > 50 and report.right_share > 0.95
    got = {(r.path, r.page_number): (r.firstname, r.lastname, r.p) for r in told.collect()}
    assert len(got) == 404 and all(got["/odd", i] == (None, None, 0.0) for i in range(1, 5))
    commas = [(r[0], r[1], *r[3]) for r in rows if ", " in r[2]]
    assert sum(got[p, n][:2] == (first, last) for p, n, first, last in commas) > 0.9 * len(commas)


def test_extractor_without_answered_pages(spark):
    pages = spark.createDataFrame([("/a", 1, "to Ada Byron", None)], SCHEMA)
    named = ex.candidates(pages)
    model = ex.train(named, ex.labelled(pages))
    row = ex.predict(pages, named, model).first()
    assert model is None and (row.firstname, row.lastname, row.p) == ("Ada", "Byron", 1.0)
