"""Merging near-duplicate people on a small made-up page table."""

from __future__ import annotations

from pagewise.operators import entities as ent
from pagewise.operators import fuzzy

# Made-up people; k orders their first appearance.
PEOPLE = [
    ("Mara", "Quill"), ("Mara", "Quil"), ("Quill", "Mara"),
    ("Jonas", "Hartmann"), ("Jonas", "Harman"), ("Jona", "Harmon"),
    ("Zoé", "Roux"), ("Zoe", "Roux"), ("Ida", "Lee"),
    ("Maximiliana", "Lee"), ("Orla", None), (None, None),
]


def _pages(spark):
    rows = []
    for k, (f, l) in enumerate(PEOPLE):
        for p in range(1, 3):
            rows.append((f"doc_{k:03d}.pdf", p, f"page {p}", (f, l)))
    rows.append(("doc_999.pdf", 1, None, None))
    return spark.createDataFrame(rows, "path string, page_number int, content string, extract struct<firstname:string,lastname:string>")


def test_fuzzy_map_and_chains(spark):
    pages = _pages(spark)
    entities = ent.distinct_entities(pages)
    full = ent.full_names(entities)
    best = fuzzy.best_earlier(full, fuzzy.best_similar(fuzzy.similar_name_pairs(full)))
    fmap = fuzzy.fuzzy_name_map(full, best)
    got = {r.seen_rank: r.target_rank for r in fmap.collect()}
    # rank = k + 1; expected targets from the weighted scores of each name.
    want = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 5, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11, 12: 12}
    assert got == want
    roots = {r.seen_rank: (r.root_rank, r.hops) for r in fuzzy.resolve_chains(fmap).collect()}
    assert roots[6] == (4, 2)
    assert roots[3] == (1, 1)
    assert roots[12] == (12, 0)
    attached = fuzzy.attach_fuzzy_matches(pages, fmap)
    assert attached.count() == pages.count()
    assert attached.filter("extract IS NULL AND fuzzy_match IS NULL").count() == 1


def test_clusters_are_components(spark):
    pages = _pages(spark)
    full = ent.full_names(ent.distinct_entities(pages))
    pairs = fuzzy.similar_name_pairs(full)
    clusters = {r.seen_rank: (r.cluster_rank, r.cluster_size) for r in fuzzy.name_clusters(full, pairs).collect()}
    assert clusters[6] == (4, 3)
    assert clusters[10] == (9, 2)
    assert 12 not in clusters


def test_connected_components_long_chain(spark):
    n = 300
    nodes = spark.range(1, n + 1).select("id")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "u long, v long")
    labels = {r.id: r.label for r in fuzzy.connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {1}
