"""Page-level operators: current recognitions, chosen replies and the page table.

Every operator keys on ``(path, page_number)``.  The aggregations below all
group by that key, so Spark hash-partitions once per input and the join that
builds the page table reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.replies import INSTRUCTION, build_prompt, parse_reply

PAGE_KEY = ["path", "page_number"]


def current_ocr_pages(ocr: DataFrame) -> DataFrame:
    """Newest recognition of each page, with how many times it was recognised.

    Identical repeated rows count once: ``recognitions`` counts distinct
    ``ocr_at`` values.
    """
    latest = F.max(F.struct("ocr_at", "content", "ocr_engine", "confidence")).alias("latest")
    return (
        ocr.groupBy(*PAGE_KEY)
        .agg(latest, F.size(F.collect_set("ocr_at")).cast("long").alias("recognitions"))
        .select(
            *PAGE_KEY,
            F.col("latest.content").alias("content"),
            F.col("latest.ocr_engine").alias("ocr_engine"),
            F.col("latest.confidence").alias("confidence"),
            F.col("latest.ocr_at").alias("ocr_at"),
            "recognitions",
        )
    )


def chosen_replies(replies: DataFrame, extra: tuple = ("endpoint",)) -> DataFrame:
    """Per page, the latest successful reply (greatest requested_at, then call_id).

    Only ``extra`` columns beyond call_id, requested_at and reply are carried,
    so the scan reads no more than the caller needs.
    """
    fields = ["requested_at", "call_id", *extra, "reply"]
    latest = F.max(F.struct(*fields)).alias("chosen")
    return (
        replies.filter(F.col("status") == "ok")
        .groupBy(*PAGE_KEY)
        .agg(latest)
        .select(*PAGE_KEY, *[F.col(f"chosen.{f}").alias(f) for f in fields])
    )


def latest_recognitions(ocr: DataFrame) -> DataFrame:
    """``path, page_number, content, ocr_at`` of each page's newest recognition (narrow scan)."""
    latest = F.max(F.struct("ocr_at", "content")).alias("latest")
    return ocr.groupBy(*PAGE_KEY).agg(latest).select(
        *PAGE_KEY, F.col("latest.content").alias("content"), F.col("latest.ocr_at").alias("ocr_at")
    )


def page_table_with_replies(ocr: DataFrame, replies: DataFrame) -> DataFrame:
    """The page table plus the chosen reply and its parse flags.

    Columns: path, page_number, content, ocr_at, has_reply, reply, corrupt, extract.
    Replies about pages that were never recognised are dropped by the left join.
    """
    pages = latest_recognitions(ocr)
    chosen = chosen_replies(replies, extra=()).select(*PAGE_KEY, "call_id", "reply")
    parsed = parse_reply(F.col("reply"))
    return (
        pages.join(chosen, PAGE_KEY, "left")
        .withColumn("parsed", parsed)
        .select(
            *PAGE_KEY,
            "content",
            "ocr_at",
            F.col("call_id").isNotNull().alias("has_reply"),
            "reply",
            F.col("parsed.corrupt").alias("corrupt"),
            F.col("parsed.extract").alias("extract"),
        )
    )


def build_page_table(ocr: DataFrame, replies: DataFrame) -> DataFrame:
    """``path, page_number, content, extract``: text of each page and the person named."""
    return page_table_with_replies(ocr, replies).select(*PAGE_KEY, "content", "extract")


def build_prompts(pages: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """``path, page_number, prompt`` for every page of a page table."""
    return pages.select(*PAGE_KEY, build_prompt(F.col("content"), instruction).alias("prompt"))


def dedupe_identical_prompts(prompts: DataFrame) -> DataFrame:
    """One row per distinct prompt, keyed by its SHA-256, with its first page.

    Grouping on the 64-character digest instead of the prompt keeps long page
    texts out of the shuffle.
    """
    return (
        prompts.filter(F.col("prompt").isNotNull())
        .select(F.sha2(F.col("prompt"), 256).alias("prompt_sha256"), *PAGE_KEY)
        .groupBy("prompt_sha256")
        .agg(F.count(F.lit(1)).alias("pages"), F.min(F.struct(*PAGE_KEY)).alias("first"))
        .select(
            "prompt_sha256",
            "pages",
            F.col("first.path").alias("first_path"),
            F.col("first.page_number").alias("first_page_number"),
        )
    )


def page_names(pages: DataFrame) -> DataFrame:
    """``path, page_number, firstname, lastname`` for every page, repeats kept."""
    return pages.select(*PAGE_KEY, F.col("extract.firstname").alias("firstname"), F.col("extract.lastname").alias("lastname"))
