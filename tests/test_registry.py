"""Registry jobs compared with direct Python readings of their rules."""

from __future__ import annotations

import unicodedata

import pytest
from pagewise.plans import registry
from tests import brute
from tests.conftest import data_dir


def N(s):
    return None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split())


def _people(spark, root):
    return registry.current_people(spark, root).collect()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_exact_lookup(spark, root):
    pages = brute.page_table(root)
    people = _people(spark, root)
    want = set()
    for (path, n), p in pages.items():
        fn, ln = p["extract"] if p["extract"] is not None else (None, None)
        if fn is None or ln is None:
            continue
        for q in people:
            if q.first_name is not None and q.last_name is not None and N(fn) == N(q.first_name) and N(ln) == N(q.last_name):
                want.add((path, n, q.person_id))
    got = {tuple(r) for r in registry.registry_exact_lookup(spark, root).collect()}
    assert got == want


def _person_names(people, aliases=True):
    out = []
    for q in people:
        main = " ".join(x for x in (N(q.first_name), N(q.last_name)) if x is not None)
        names = [main] + ([N(a) for a in (q.aliases or [])] if aliases else [])
        out.extend((q.person_id, x) for x in names if x)
    return out
