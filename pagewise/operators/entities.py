"""Distinct extracted people, their first-seen order and full names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.operators.ranking import global_rank


def full_name(extract: Column) -> Column:
    """Non-null name parts joined by one space, '' when both are null; nothing trimmed."""
    return F.concat_ws(" ", extract["firstname"], extract["lastname"])


def distinct_entities(pages: DataFrame) -> DataFrame:
    """``extract, first_path, first_page_number, pages, seen_rank`` for each distinct non-null extract.

    Structs compare field by field with null equal to null, which is how
    Spark groups them.  ``seen_rank`` orders entities by their first page.
    """
    grouped = (
        pages.filter(F.col("extract").isNotNull())
        .groupBy("extract")
        .agg(F.min(F.struct("path", "page_number")).alias("first"), F.count(F.lit(1)).alias("pages"))
        .select(
            "extract",
            F.col("first.path").alias("first_path"),
            F.col("first.page_number").alias("first_page_number"),
            "pages",
        )
    )
    return global_rank(grouped, ["first_path", "first_page_number"], "seen_rank")


def full_names(entities: DataFrame) -> DataFrame:
    """``extract, seen_rank, full_name, matchable`` for each entity."""
    name = full_name(F.col("extract"))
    return entities.select("extract", "seen_rank", name.alias("full_name"), (name != "").alias("matchable"))
