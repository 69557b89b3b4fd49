"""The vote of model replies against a count of all pairs of calls."""

from __future__ import annotations

from collections import defaultdict

from pagewise.operators import votes
from pagewise.plans import pages
from pagewise.sources import tables


def test_settled_people_equal_counted_pairs(spark, medium):
    given = votes.answers(tables.model_replies(spark, medium)).collect()
    by_page = defaultdict(list)
    for a in given:
        by_page[a.path, a.page_number].append(a)
    pairs, agree = defaultdict(int), defaultdict(int)
    for held in by_page.values():
        for i, a in enumerate(held):
            for j, b in enumerate(held):
                if i != j:
                    pairs[a.endpoint] += 1
                    agree[a.endpoint] += a.form == b.form
    weight = {a.endpoint: agree[a.endpoint] / pairs[a.endpoint] if pairs[a.endpoint] else 1.0 for a in given}
    want = {}
    for page, held in by_page.items():
        sums = defaultdict(float)
        for a in held:
            sums[a.form] += weight[a.endpoint]
        top = max(sums.values()) - 1e-9
        last = max((a for a in held if sums[a.form] >= top), key=lambda a: a.asked)
        want[page] = (last.extract.firstname, last.extract.lastname, len(held), sum(a.form == last.form for a in held))
    got = {(r.path, r.page_number): (r.firstname, r.lastname, r.answers, r.agreeing) for r in pages.settle_page_person(spark, medium).collect()}
    assert got == want and len(want) > 100
