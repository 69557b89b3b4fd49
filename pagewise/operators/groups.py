"""Grouping operators: pages per (file, person), runs of pages, per-file profiles.

Runs of consecutive page numbers are found in two levels so that no task has
to sort a whole file: pages are first cut into fixed blocks of numbers and
runs are found per block, then only the pieces touching a block edge (at most
two per block) are stitched together per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import is_blank
from pagewise.operators.pages import PAGE_KEY
from pagewise.operators.replies import named

# Page numbers per block when finding runs; bounds the rows one window sorts.
RUN_BLOCK = 4096


def group_pages_by_person(pages: DataFrame) -> DataFrame:
    """One row per (path, firstname, lastname) with page numbers and texts in page order.

    A null extract counts as two null name parts.  One sorted list of
    ``(page_number, content)`` structs is collected, so both arrays line up
    and null texts stay as null elements.
    """
    collected = F.array_sort(F.collect_list(F.struct("page_number", "content"))).alias("items")
    return (
        pages.select(
            "path",
            F.col("extract.firstname").alias("firstname"),
            F.col("extract.lastname").alias("lastname"),
            "page_number",
            "content",
        )
        .groupBy("path", "firstname", "lastname")
        .agg(collected)
        .select(
            "path",
            "firstname",
            "lastname",
            F.transform("items", lambda x: x["content"]).alias("contents"),
            F.transform("items", lambda x: x["page_number"]).alias("pages"),
        )
    )


def persons_per_file(pages: DataFrame) -> DataFrame:
    """Per file: pages, pages naming someone, distinct people and the main person.

    The main person is the pair on most named pages, ties to the pair whose
    lowest page number is least.
    """
    e = F.col("extract")
    per_pair = (
        pages.select(
            "path",
            "page_number",
            e["firstname"].alias("firstname"),
            e["lastname"].alias("lastname"),
            named(e).alias("is_named"),
        )
        .groupBy("path", "firstname", "lastname", "is_named")
        .agg(F.count(F.lit(1)).alias("n"), F.min("page_number").alias("first_page"))
    )
    best = F.max(
        F.when(F.col("is_named"), F.struct(F.col("n"), (-F.col("first_page")).alias("neg_first"), "firstname", "lastname"))
    ).alias("best")
    return (
        per_pair.groupBy("path")
        .agg(
            F.sum("n").cast("long").alias("pages"),
            F.sum(F.when(F.col("is_named"), F.col("n")).otherwise(0)).cast("long").alias("named_pages"),
            F.count(F.when(F.col("is_named"), F.lit(1))).alias("persons"),
            best,
        )
        .select(
            "path",
            "pages",
            "named_pages",
            "persons",
            F.col("best.firstname").alias("primary_firstname"),
            F.col("best.lastname").alias("primary_lastname"),
        )
    )


def consecutive_runs(df: DataFrame, keys: list[str], num: str, block: int = RUN_BLOCK) -> DataFrame:
    """Maximal runs of consecutive integers of column ``num`` within each ``keys`` group.

    Returns ``keys + [first, last, size]``.  ``df`` must hold each
    (keys, num) once.  Work is split by blocks of ``block`` numbers, and only
    pieces that touch a block edge are merged in a second, small pass.
    """
    blk = F.floor(F.col(num) / F.lit(block)).alias("_blk")
    w = Window.partitionBy(*keys, "_blk").orderBy(num)
    pieces = (
        df.select(*keys, F.col(num), blk)
        .withColumn("_isl", F.col(num) - F.row_number().over(w))
        .groupBy(*keys, "_blk", "_isl")
        .agg(F.min(num).alias("first"), F.max(num).alias("last"), F.count(F.lit(1)).alias("size"))
    )
    touches = (F.col("first") == F.col("_blk") * block) | (F.col("last") == F.col("_blk") * block + (block - 1))
    inner = pieces.filter(~touches).select(*keys, "first", "last", "size")
    edge = pieces.filter(touches)
    w2 = Window.partitionBy(*keys).orderBy("first")
    starts = F.when(F.lag("last").over(w2) == F.col("first") - 1, 0).otherwise(1)
    stitched = (
        edge.withColumn("_start", starts)
        .withColumn("_run", F.sum("_start").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("size").cast("long").alias("size"))
        .select(*keys, "first", "last", "size")
    )
    return inner.unionByName(stitched)


def person_page_ranges(pages: DataFrame) -> DataFrame:
    """First and last page of each unbroken run of one person's pages in a file."""
    flat = pages.select(
        "path", F.col("extract.firstname").alias("firstname"), F.col("extract.lastname").alias("lastname"), "page_number"
    )
    runs = consecutive_runs(flat, ["path", "firstname", "lastname"], "page_number")
    return runs.select(
        "path",
        "firstname",
        "lastname",
        F.col("first").cast("int").alias("first_page"),
        F.col("last").cast("int").alias("last_page"),
        F.col("size").cast("long").alias("pages"),
    )


def page_numbering_gaps(ocr: DataFrame, block: int = RUN_BLOCK) -> DataFrame:
    """Missing page numbers m, 1 <= m < max_page, of each recognised file.

    Each file's range 1..max_page-1 is cut into blocks of ``block`` numbers;
    blocks are shuffled on (path, block) and expanded there, then the
    numbers present are removed with an anti-join.  A very long file is thus
    spread over many tasks and no task sorts a whole file.
    """
    present = ocr.select("path", "page_number").distinct()
    maxes = present.groupBy("path").agg(F.max("page_number").alias("max_page")).filter(F.col("max_page") > 1)
    blocks = maxes.select(
        "path", "max_page", F.explode(F.sequence(F.lit(0), F.floor((F.col("max_page") - 1) / block).cast("int"))).alias("_blk")
    ).repartition("path", "_blk")
    lo = F.greatest(F.lit(1), F.col("_blk") * block)
    hi = F.least(F.col("max_page") - 1, F.col("_blk") * block + (block - 1))
    wanted = blocks.filter(hi >= lo).select(
        "path", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("page_number"), F.col("max_page").cast("int").alias("max_page")
    )
    return wanted.join(present, ["path", "page_number"], "left_anti")


def file_page_stats(current: DataFrame) -> DataFrame:
    """Per recognised file: pages, characters, blank pages, longest line, mean confidence."""
    line_max = F.array_max(F.transform(F.split(F.col("content"), "\n", -1), lambda x: F.char_length(x)))
    return (
        current.select(
            "path",
            F.char_length("content").alias("chars"),
            is_blank(F.col("content")).alias("blank"),
            line_max.alias("longest"),
            "confidence",
        )
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("chars"),
            F.sum(F.col("blank").cast("int")).cast("long").alias("blank_pages"),
            F.coalesce(F.max("longest"), F.lit(0)).cast("long").alias("longest_line"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
