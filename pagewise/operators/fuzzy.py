"""Merging near-duplicate people: similar pairs, best earlier match, the name map,
chains, clusters and reports over merged people.

Entities are numbered by first appearance (``seen_rank``); that number is
also the join key of every step here.  A name is matched only against names
seen before it, and every name joins the candidate set whether or not it
matched, so no decision depends on another: the sequential definition is a
self-join plus a top-1 per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators import similarity
from pagewise.session import cut_lineage

THRESHOLD = 85.0


def _names(full: DataFrame) -> DataFrame:
    return full.filter(F.col("matchable")).select(F.col("seen_rank").alias("id"), F.col("full_name").alias("name"))


def similar_name_pairs(full: DataFrame, theta: float = THRESHOLD) -> DataFrame:
    """Every (entity, earlier candidate) pair of matchable entities scoring >= theta."""
    pairs = similarity.self_similar_pairs(_names(full), theta)
    ext = full.select(F.col("seen_rank").alias("id"), "extract")
    return (
        pairs.join(ext.withColumnRenamed("id", "lid"), "lid")
        .join(ext.select(F.col("id").alias("rid"), F.col("extract").alias("candidate")), "rid")
        .select(
            "extract",
            F.col("lid").alias("seen_rank"),
            "candidate",
            F.col("rid").alias("candidate_rank"),
            "score",
        )
    )


def linking_pairs(full: DataFrame) -> DataFrame:
    """``seen_rank, candidate_rank, score`` of the similar pairs that decide best matches and clusters."""
    return similarity.linking_pairs(_names(full)).select(F.col("lid").alias("seen_rank"), F.col("rid").alias("candidate_rank"), "score")


def best_similar(pairs: DataFrame) -> DataFrame:
    """``seen_rank, best_rank, score``: the best of each entity's similar earlier ones."""
    best = similarity.best_of(pairs.select(F.col("seen_rank").alias("lid"), F.col("candidate_rank").alias("rid"), "score"))
    return best.select(F.col("lid").alias("seen_rank"), F.col("rid").alias("best_rank"), "score")


def best_earlier(full: DataFrame, near: DataFrame) -> DataFrame:
    """``seen_rank, best_rank, score`` for each matchable entity with an earlier matchable one.

    ``near`` holds the matches already known from ``best_similar``; only the other
    entities are searched for a weaker one.
    """
    names = cut_lineage(_names(full))
    known = near.select(F.col("seen_rank").alias("lid"), F.col("best_rank").alias("rid"), "score")
    open_names = names.join(known.select(F.col("lid").alias("id")), "id", "left_anti")
    best = cut_lineage(known.unionByName(similarity.best_any_score(open_names, names, earlier=True)))
    # Entities sharing no character with any earlier name score 0 against all
    # of them; the tie goes to the first matchable entity.
    first_id = names.agg(F.min("id")).first()[0]
    rest = (
        names.join(best.select(F.col("lid").alias("id")), "id", "left_anti")
        .filter(F.col("id") > F.lit(first_id))
        .select(F.col("id").alias("lid"), F.lit(first_id).cast("long").alias("rid"), F.lit(0.0).alias("score"))
    )
    return best.unionByName(rest).select(F.col("lid").alias("seen_rank"), F.col("rid").alias("best_rank"), "score")


def best_earlier_match(full: DataFrame, best: DataFrame) -> DataFrame:
    ext = full.select("seen_rank", "extract")
    return best.join(ext, "seen_rank").join(
        ext.select(F.col("seen_rank").alias("best_rank"), F.col("extract").alias("best")), "best_rank"
    ).select("extract", "seen_rank", "best", "best_rank", "score")


def fuzzy_name_map(full: DataFrame, best: DataFrame, theta: float = THRESHOLD) -> DataFrame:
    """``extract, seen_rank, target_rank, fuzzy_match, score`` for every entity (one hop)."""
    ext = full.select("seen_rank", "extract")
    joined = full.select("seen_rank", "extract").join(best, "seen_rank", "left")
    target = F.when(F.col("score") >= theta, F.col("best_rank")).otherwise(F.col("seen_rank"))
    return (
        joined.withColumn("target_rank", target)
        .join(ext.select(F.col("seen_rank").alias("target_rank"), F.col("extract").alias("fuzzy_match")), "target_rank")
        .select("extract", "seen_rank", "target_rank", "fuzzy_match", "score")
    )


def attach_fuzzy_matches(pages: DataFrame, fmap: DataFrame) -> DataFrame:
    """Each page with its entity's merged person; null extracts get a null match.

    The join key is the extract struct itself: Spark compares struct keys
    field by field, and a null struct matches nothing, which is what a page
    without a person needs.
    """
    m = fmap.select("extract", "fuzzy_match")
    return pages.join(m, "extract", "left").select("extract", "path", "page_number", "content", "fuzzy_match")


def resolve_chains(fmap: DataFrame) -> DataFrame:
    """``seen_rank, root_rank, hops`` by pointer jumping: each round doubles the links followed.

    Targets always have a lower rank, so chains end; the number of rounds is
    the logarithm of the longest chain.  Each round is checkpointed.
    """
    state = cut_lineage(
        fmap.select(
            "seen_rank",
            F.col("target_rank").alias("ptr"),
            F.when(F.col("target_rank") == F.col("seen_rank"), 0).otherwise(1).alias("hops"),
        )
    )
    while True:
        nxt = state.select(F.col("seen_rank").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("hops").alias("hops2"))
        stepped = state.join(nxt, "ptr").select(
            "seen_rank", F.col("ptr2").alias("ptr"), (F.col("hops") + F.col("hops2")).alias("hops"), (F.col("ptr2") != F.col("ptr")).alias("moved")
        )
        stepped = cut_lineage(stepped)
        if stepped.filter("moved").isEmpty():
            state = stepped.drop("moved")
            break
        state = stepped.drop("moved")
    return state.select("seen_rank", F.col("ptr").alias("root_rank"), F.col("hops").cast("int").alias("hops"))


def name_chains(fmap: DataFrame, roots: DataFrame) -> DataFrame:
    ext = fmap.select("seen_rank", "extract")
    return roots.join(ext, "seen_rank").join(
        ext.select(F.col("seen_rank").alias("root_rank"), F.col("extract").alias("root")), "root_rank"
    ).select("extract", "root", "hops")


def preferred_spelling(entities: DataFrame, roots: DataFrame) -> DataFrame:
    """Per entity: its root, the cluster's most-paged member, cluster pages and members."""
    members = roots.join(entities.select("seen_rank", "extract", "pages"), "seen_rank")
    per_cluster = members.groupBy("root_rank").agg(
        F.max(F.struct("pages", (-F.col("seen_rank")).alias("neg_rank"))).alias("best"),
        F.sum("pages").cast("long").alias("cluster_pages"),
        F.count(F.lit(1)).alias("members"),
    ).select("root_rank", (-F.col("best.neg_rank")).alias("preferred_rank"), "cluster_pages", "members")
    ext = entities.select("seen_rank", "extract")
    return (
        members.select("seen_rank", "extract", "root_rank")
        .join(per_cluster, "root_rank")
        .join(ext.select(F.col("seen_rank").alias("root_rank"), F.col("extract").alias("root")), "root_rank")
        .join(ext.select(F.col("seen_rank").alias("preferred_rank"), F.col("extract").alias("preferred")), "preferred_rank")
        .select("extract", "seen_rank", "root_rank", "root", "preferred", "cluster_pages", "members")
    )


def page_clusters(pages: DataFrame, full: DataFrame, roots: DataFrame) -> DataFrame:
    """Pages with the root rank of their matchable entity (others left out)."""
    m = full.filter("matchable").select("extract", "seen_rank").join(roots.select("seen_rank", "root_rank"), "seen_rank")
    return pages.join(m, "extract").select("path", "page_number", "root_rank")


def top_people_by_pages(preferred: DataFrame, pages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clusters with the most pages (ties to the lower root rank), ranked 1..k."""
    clusters = preferred.select("root_rank", "preferred", "cluster_pages").dropDuplicates(["root_rank"])
    top = clusters.orderBy(F.col("cluster_pages").desc(), F.col("root_rank")).limit(k)
    member_pages = pages.join(preferred.select("extract", "root_rank"), "extract").join(
        F.broadcast(top.select("root_rank")), "root_rank"
    )
    files = member_pages.groupBy("root_rank").agg(F.count_distinct("path").alias("files"))
    ranked = top.join(files, "root_rank", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("cluster_pages").desc(), F.col("root_rank"))).cast("int")
    )
    return ranked.select("rank", "preferred", "cluster_pages", F.coalesce("files", F.lit(0)).cast("long").alias("files"))


def person_cooccurrence(clustered_pages: DataFrame, min_files: int = 2) -> DataFrame:
    """Pairs of clusters appearing together in at least ``min_files`` files.

    Clusters in fewer than ``min_files`` files cannot qualify and are dropped
    before the pairing join on path.
    """
    per_file = clustered_pages.select("root_rank", "path").distinct()
    spread = per_file.groupBy("root_rank").agg(F.count(F.lit(1)).alias("nf")).filter(F.col("nf") >= min_files)
    kept = per_file.join(spread.select("root_rank"), "root_rank")
    a = kept.select(F.col("root_rank").alias("a_rank"), "path")
    b = kept.select(F.col("root_rank").alias("b_rank"), "path")
    return (
        a.join(b, "path")
        .filter(F.col("a_rank") < F.col("b_rank"))
        .groupBy("a_rank", "b_rank")
        .agg(F.count(F.lit(1)).alias("files"))
        .filter(F.col("files") >= min_files)
    )


def person_timeline(clustered_pages: DataFrame, current: DataFrame) -> DataFrame:
    """Per cluster: first and last recognition time, files and pages."""
    return (
        clustered_pages.join(current.select("path", "page_number", "ocr_at"), ["path", "page_number"])
        .groupBy("root_rank")
        .agg(
            F.min("ocr_at").alias("first_seen"),
            F.max("ocr_at").alias("last_seen"),
            F.count_distinct("path").alias("files"),
            F.count(F.lit(1)).alias("pages"),
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label``: the least id of each node's component (large-star / small-star rounds).

    ``edges`` holds undirected pairs ``(u, v)``.  Each round is two
    aggregations and joins (Kiveris et al., SoCC 2014); the edge set shrinks
    to stars around each component's least node.
    """
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter("u != v").distinct()
    e = cut_lineage(e)
    while True:
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter("u != v").distinct()
        down = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m2 = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            m2.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
        nxt = cut_lineage(
            small.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).filter("u != v").distinct()
        )
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    labels = e.groupBy("v").agg(F.min("u").alias("label")).select(F.col("v").alias("id"), "label")
    roots = e.select(F.col("u").alias("id")).distinct().join(labels, "id", "left_anti").withColumn("label", F.col("id"))
    labelled = labels.unionByName(roots)
    return nodes.select("id").join(labelled, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def name_clusters(full: DataFrame, pairs: DataFrame) -> DataFrame:
    """Transitive clusters of matchable entities over pairs scoring >= the threshold (``linking_pairs`` are enough)."""
    nodes = full.filter("matchable").select(F.col("seen_rank").alias("id"), "extract")
    edges = pairs.select(F.col("seen_rank").alias("u"), F.col("candidate_rank").alias("v"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "label")
        .join(nodes, "id")
        .select("extract", F.col("id").alias("seen_rank"), F.col("label").alias("cluster_rank"), "cluster_size")
    )
