"""The person registry: applying its change feed, its history, and linking pages to people.

Events per person are its registry row (at ``updated_at``) and its changes
(at ``changed_at``), ordered by time, then registry row before change, then
``change_id``.  Ordering a struct of those three keys lets a single
``max`` pick each person's last event, with no per-person sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import name_key
from pagewise.operators.entities import full_name
from pagewise.operators.ranking import global_rank
from pagewise.session import cut_lineage

THRESHOLD = 85.0
REGISTRY_COLUMNS = ["person_id", "first_name", "middle_name", "last_name", "aliases", "birth_date", "source", "updated_at"]


def registry_events(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """``person_id, t, kind, change_id, op, first_name, last_name, aliases``; kind 0 registry, 1 change."""
    reg = registry.select(
        "person_id",
        F.col("updated_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("string").alias("op"),
        "first_name",
        "last_name",
        "aliases",
    )
    chg = changes.dropDuplicates(["change_id"]).select(
        "person_id",
        F.col("changed_at").alias("t"),
        F.lit(1).alias("kind"),
        "change_id",
        "op",
        "first_name",
        "last_name",
        "aliases",
    )
    return reg.unionByName(chg)


def _event_order():
    return F.struct("t", "kind", F.coalesce("change_id", F.lit(-(2**62))).alias("cid"))


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Each person's current record after the change feed; deleted people removed."""
    last = (
        registry_events(registry, changes)
        .groupBy("person_id")
        .agg(F.max(F.struct(_event_order().alias("o"), "op", "first_name", "last_name", "aliases")).alias("e"))
    )
    base = registry.select("person_id", "middle_name", "birth_date", "source", F.col("updated_at").alias("reg_updated"))
    from_change = F.col("e.o.kind") == 1
    return (
        last.filter(F.coalesce(F.col("e.op"), F.lit("")) != "delete")
        .join(base, "person_id", "left")
        .select(
            "person_id",
            F.col("e.first_name").alias("first_name"),
            "middle_name",
            F.col("e.last_name").alias("last_name"),
            F.col("e.aliases").alias("aliases"),
            "birth_date",
            "source",
            F.when(from_change, F.col("e.o.t")).otherwise(F.col("reg_updated")).alias("updated_at"),
        )
    )


def registry_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of each person's names: one version per registry row, insert or update."""
    ev = registry_events(registry, changes).withColumn("o", _event_order())
    w = Window.partitionBy("person_id").orderBy("o")
    starts = F.col("op").isNull() | F.col("op").isin("insert", "update")
    ev = (
        ev.withColumn("valid_to", F.lead("t").over(w))
        .withColumn("starts", starts)
        .withColumn("version", F.sum(F.col("starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return ev.filter("starts").select(
        "person_id",
        F.col("version").cast("int").alias("version"),
        "first_name",
        "last_name",
        "aliases",
        F.col("t").alias("valid_from"),
        "valid_to",
        "change_id",
        F.col("valid_to").isNull().alias("is_current"),
    )


def person_names(people: DataFrame, aliases: bool = True) -> DataFrame:
    """``person_id, name``: normalised 'first last' (null parts skipped) and, optionally, each alias."""
    main = people.select(
        "person_id", F.concat_ws(" ", name_key(F.col("first_name")), name_key(F.col("last_name"))).alias("name")
    )
    if aliases:
        alias = people.select("person_id", F.explode("aliases").alias("a")).select("person_id", name_key(F.col("a")).alias("name"))
        main = main.unionByName(alias)
    return main.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def exact_lookup(page_names: DataFrame, people: DataFrame) -> DataFrame:
    """Pages linked to people whose first and last names equal theirs after normalising."""
    p = page_names.select(
        "path", "page_number", name_key(F.col("firstname")).alias("fk"), name_key(F.col("lastname")).alias("lk")
    ).filter(F.col("fk").isNotNull() & F.col("lk").isNotNull())
    r = people.select(
        "person_id", name_key(F.col("first_name")).alias("fk"), name_key(F.col("last_name")).alias("lk")
    ).filter(F.col("fk").isNotNull() & F.col("lk").isNotNull())
    return p.join(r, ["fk", "lk"]).select("path", "page_number", "person_id")


def match_registry_people(pages: DataFrame, best: DataFrame) -> DataFrame:
    """Every page with its entity's registry person and score (nulls without a matchable name)."""
    return pages.join(best.select("extract", "person_id", "score"), "extract", "left").select(
        "path", "page_number", "person_id", "score"
    )


def unmatched_page_names(best: DataFrame, entities: DataFrame) -> DataFrame:
    """Matchable entities no registry person matches, with page count and best score."""
    return (
        best.filter(F.col("person_id").isNull())
        .join(entities.select("extract", "pages"), "extract")
        .select("extract", "pages", F.col("score").alias("best_score"))
    )


def person_document_index(matched: DataFrame) -> DataFrame:
    """Per (person, file): sorted distinct page numbers and their count."""
    return (
        matched.filter(F.col("person_id").isNotNull())
        .groupBy("person_id", "path")
        .agg(F.array_sort(F.collect_set("page_number")).alias("pages"))
        .select("person_id", "path", "pages", F.size("pages").cast("long").alias("page_count"))
    )
