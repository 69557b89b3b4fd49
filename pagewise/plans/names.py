"""Jobs over extracted people: entities, similarity, merging and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions.scoring import ratio_score, weighted_score
from pagewise.operators import entities as ent
from pagewise.operators import fuzzy, pages
from pagewise.plans.pages import page_table
from pagewise.session import cut_lineage
from pagewise.sources import tables


class NameWork:
    """The shared steps of the name jobs for one input folder, computed lazily once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict = {}

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    @property
    def pages(self) -> DataFrame:
        """``path, page_number, extract`` of every page, materialised once (no page text)."""
        return self._get(
            "pages", lambda: cut_lineage(page_table(self.spark, self.root).select("path", "page_number", "extract"))
        )

    @property
    def pages_with_text(self) -> DataFrame:
        """The full page table, recomputed from the inputs when needed."""
        return self._get("pages_text", lambda: page_table(self.spark, self.root))

    @property
    def entities(self) -> DataFrame:
        return self._get("entities", lambda: ent.distinct_entities(self.pages))

    @property
    def full(self) -> DataFrame:
        return self._get("full", lambda: ent.full_names(self.entities))

    @property
    def best(self) -> DataFrame:
        return self._get("best", lambda: cut_lineage(fuzzy.best_earlier(self.full, self.near)))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pairs", lambda: cut_lineage(fuzzy.similar_name_pairs(self.full)))

    @property
    def linking_pairs(self) -> DataFrame:
        return self._get("linking", lambda: cut_lineage(fuzzy.linking_pairs(self.full)))

    @property
    def near(self) -> DataFrame:
        return self._get("near", lambda: cut_lineage(fuzzy.best_similar(self.linking_pairs)))

    @property
    def fmap(self) -> DataFrame:
        return self._get("fmap", lambda: cut_lineage(fuzzy.fuzzy_name_map(self.full, self.best)))

    @property
    def links(self) -> DataFrame:
        """The name map as far as names match: enough for chains and merged pages, without the search for weaker matches."""
        return self._get("links", lambda: cut_lineage(fuzzy.fuzzy_name_map(self.full, self.near)))

    @property
    def roots(self) -> DataFrame:
        return self._get("roots", lambda: fuzzy.resolve_chains(self.links))

    @property
    def preferred(self) -> DataFrame:
        return self._get("preferred", lambda: cut_lineage(fuzzy.preferred_spelling(self.entities, self.roots)))

    @property
    def clustered_pages(self) -> DataFrame:
        return self._get("clustered", lambda: fuzzy.page_clusters(self.pages, self.full, self.roots))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return NameWork(spark, root).entities


def full_names(spark: SparkSession, root: str) -> DataFrame:
    return NameWork(spark, root).full


def similar_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    return NameWork(spark, root).pairs


def best_earlier_match(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return fuzzy.best_earlier_match(w.full, w.best)


def fuzzy_name_map(spark: SparkSession, root: str) -> DataFrame:
    return NameWork(spark, root).fmap.select("extract", "fuzzy_match", "score")


def attach_fuzzy_matches(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return fuzzy.attach_fuzzy_matches(w.pages_with_text, w.links)


def resolve_name_chains(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return fuzzy.name_chains(w.links, w.roots)


def preferred_spelling(spark: SparkSession, root: str) -> DataFrame:
    return NameWork(spark, root).preferred.select("extract", "root", "preferred", "cluster_pages", "members")


def name_clusters(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return fuzzy.name_clusters(w.full, w.linking_pairs)


def top_people_by_pages(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return fuzzy.top_people_by_pages(w.preferred, w.pages)


def person_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return fuzzy.person_cooccurrence(NameWork(spark, root).clustered_pages)


def person_timeline(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    current = pages.current_ocr_pages(tables.ocr_pages(spark, root))
    return fuzzy.person_timeline(w.clustered_pages, current)


def review_names(reviews: DataFrame) -> DataFrame:
    """Reviews with each side's name parts joined by one space ('' when both are null)."""
    return reviews.withColumn("left_name", F.concat_ws(" ", "left_firstname", "left_lastname")).withColumn(
        "right_name", F.concat_ws(" ", "right_firstname", "right_lastname")
    )


def score_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    reviews = review_names(tables.match_reviews(spark, root))
    return reviews.select(
        "review_id",
        "left_name",
        "right_name",
        ratio_score("left_name", "right_name").alias("ratio"),
        weighted_score("left_name", "right_name").alias("weighted"),
    )


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall of ``weighted >= t`` for t = 50..100 over reviewed pairs."""
    reviews = review_names(tables.match_reviews(spark, root)).filter(F.col("verdict").isin("match", "no_match"))
    scored = reviews.select(
        (F.col("verdict") == "match").alias("is_match"),
        F.floor(weighted_score("left_name", "right_name")).cast("int").alias("bucket"),
    )
    # A review is predicted a match at integer t exactly when floor(score) >= t.
    hist = scored.select("is_match", F.least(F.greatest("bucket", F.lit(49)), F.lit(100)).alias("bucket")).groupBy("bucket").agg(
        F.sum(F.col("is_match").cast("int")).cast("long").alias("m"), F.sum((~F.col("is_match")).cast("int")).cast("long").alias("nm")
    )
    totals = hist.agg(F.coalesce(F.sum("m"), F.lit(0)).alias("tm"), F.coalesce(F.sum("nm"), F.lit(0)).alias("tn")).first()
    spine = spark.range(50, 101).select(F.col("id").cast("int").alias("threshold"))
    w = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per_t = spine.join(hist.withColumnRenamed("bucket", "threshold"), "threshold", "left").fillna(0, ["m", "nm"])
    cum = per_t.select("threshold", F.sum("m").over(w).alias("tp"), F.sum("nm").over(w).alias("fp"))
    tm, tn = int(totals["tm"]), int(totals["tn"])
    return cum.select(
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.lit(tm) - F.col("tp")).cast("long").alias("fn"),
        (F.lit(tn) - F.col("fp")).cast("long").alias("tn"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.lit(tm) > 0, F.col("tp") / F.lit(tm)).alias("recall"),
    )


def search_pages_by_name(spark: SparkSession, root: str, query: str | None = None) -> DataFrame:
    """Pages whose folded text mentions ``query``; by default the first-seen person's full name."""
    from pagewise.operators.search import search_pages

    if query is None:
        first = NameWork(spark, root).full.filter(F.col("seen_rank") == 1).select("full_name").first()
        query = first[0] if first is not None else ""
    current = pages.current_ocr_pages(tables.ocr_pages(spark, root))
    return search_pages(current, query)
