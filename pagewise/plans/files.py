"""Jobs over the intake folder: listing, validation, pages, PDF writing and ingestion.

The intake folder arrives as a table in binary-file layout (one row per file
version seen); :func:`pagewise.operators.intake.read_folder` gives the same
layout for a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise import backends
from pagewise.functions.replies import build_prompt, parse_reply
from pagewise.operators import documents as docs
from pagewise.operators import intake
from pagewise.operators.answers import ask_once
from pagewise.operators.pages import current_ocr_pages
from pagewise.session import cut_lineage, run_dir
from pagewise.sources import tables

READABLE = ("ok", "zero_pages")


def listing(spark: SparkSession, root: str) -> DataFrame:
    return tables.pdf_files(spark, root)


def list_pdf_paths(spark: SparkSession, root: str) -> DataFrame:
    return intake.selected_files(listing(spark, root)).select("path")


def read_current_files(spark: SparkSession, root: str) -> DataFrame:
    return intake.selected_files(listing(spark, root))


def classify_intake_files(spark: SparkSession, root: str) -> DataFrame:
    """Classify every current entry and write the ones that will not be ingested to quarantine."""
    classified = cut_lineage(intake.classify(listing(spark, root)))
    tables.save_table(classified.filter(F.col("status") != "ok"), tables.scoped(root, "quarantine_intake"))
    return classified.select("path", "modificationTime", "length", "versions", "listed", "status")


def readable_files(files: DataFrame) -> DataFrame:
    """Selected files whose page tree parses (zero pages included), with ``page_count``."""
    checked = files.withColumn("c", intake.check_pdf(F.col("content")))
    return checked.filter(F.col("c.status").isin(*READABLE)).select(
        "path", "modificationTime", "length", "content", F.col("c.page_count").alias("page_count")
    )


def readable(spark: SparkSession, root: str) -> DataFrame:
    return readable_files(intake.selected_files(listing(spark, root)))


def split_pdf_pages(spark: SparkSession, root: str) -> DataFrame:
    return docs.split_pages(readable(spark, root))


def render_pages(spark: SparkSession, root: str) -> DataFrame:
    return docs.render_pages(readable(spark, root))


def ocr_page_images(spark: SparkSession, root: str) -> DataFrame:
    """Text of every page image, recognised where it is rendered, so that no image is saved or shuffled."""
    return docs.pdf_to_text(readable(spark, root))


def pdf_text_layer(spark: SparkSession, root: str) -> DataFrame:
    return docs.text_layer(readable(spark, root))


def ingest_mixed_pdfs(spark: SparkSession, root: str, renderer=None, ocr=None) -> DataFrame:
    """Page table of files with scanned and digital pages; saved, as are the unreadable files with their errors."""
    files = tables.read_table(spark, root, "scan_files")
    checked = files.select("path", intake.check_pdf(F.col("content")).alias("c"))
    bad = checked.filter(~F.col("c.status").isin(*READABLE)).select("path", F.coalesce("c.error", "c.status").alias("error"))
    tables.save_table(bad, tables.scoped(root, "quarantine_mixed"))
    pages = docs.read_mixed(files, renderer or backends.default_renderer(), ocr or backends.default_ocr())
    return tables.save_table(pages, tables.scoped(root, "mixed_pages"))


def assess_scan_quality(spark: SparkSession, root: str) -> DataFrame:
    """Resolution and ink of each scanned page, to skip blank backs and redo poor scans."""
    return docs.scan_quality(tables.read_table(spark, root, "scan_files"))


def file_version_history(spark: SparkSession, root: str) -> DataFrame:
    return intake.version_history(listing(spark, root))


def encode_file_base64(spark: SparkSession, root: str) -> DataFrame:
    return intake.encode_base64(read_current_files(spark, root))


def duplicate_file_contents(spark: SparkSession, root: str) -> DataFrame:
    return intake.duplicate_contents(read_current_files(spark, root))


def write_text_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """Write each recognised file's text as one flowed PDF under a new output folder."""
    current = current_ocr_pages(tables.ocr_pages(spark, root))
    return cut_lineage(docs.write_pdfs(current, run_dir(spark, "text_pdfs"), paged=False, wrap=True, overflow=True))


def write_paged_pdfs(spark: SparkSession, root: str, wrap: bool = False, overflow: bool = False) -> DataFrame:
    """Write each recognised file as a PDF with one page per source page."""
    current = current_ocr_pages(tables.ocr_pages(spark, root))
    written = cut_lineage(docs.write_pdfs(current, run_dir(spark, "paged_pdfs"), paged=True, wrap=wrap, overflow=overflow))
    return written.select("path", "out_path", "page_count", "length")


def expected_page_text(content):
    """Source text as a text layer returns it: LF lines, CR and FF dropped, non-Latin-1 as '?'."""
    cleaned = F.regexp_replace(F.regexp_replace(content, "[\r\f]", ""), "[^\\x{0}-\\x{FF}]", "?")
    return cleaned


def pdf_round_trip_check(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose text does not survive writing to PDF and reading the text layer back."""
    current = current_ocr_pages(tables.ocr_pages(spark, root)).filter(F.col("content").isNotNull())
    out = run_dir(spark, "round_trip")
    written = cut_lineage(docs.write_pdfs(current, out, paged=True, wrap=False, overflow=False))
    files = intake.read_folder(spark, out)
    source = F.substring_index("path", out.rsplit("/", 1)[-1], -1)
    back = docs.text_layer(files.select(source.alias("path"), "content"))
    w = Window.partitionBy("path").orderBy("page_number")
    src = current.select("path", "page_number", expected_page_text(F.col("content")).alias("expected")).withColumn(
        "i", F.row_number().over(w)
    )
    got = back.select("path", F.col("page_number").alias("i"), F.col("content").alias("got"))
    joined = src.join(got, ["path", "i"], "full_outer")
    problem = (
        F.when(F.col("got").isNull(), "missing_in_pdf")
        .when(F.col("expected").isNull(), "extra_pdf_page")
        .when(F.col("got") != F.col("expected"), "text_differs")
    )
    written.count()
    return joined.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "path", F.coalesce("page_number", "i").cast("int").alias("page_number"), "problem"
    )


def call_model(spark: SparkSession, root: str, model=None) -> DataFrame:
    """The model's reply to each page of the page table; equal prompts are sent once, and answered ones not again."""
    from pagewise.plans.pages import page_table

    prompts = page_table(spark, root).select("path", "page_number", build_prompt(F.col("content")).alias("prompt"))
    model = model or backends.default_model()
    return ask_once(prompts, model, tables.scoped(root, f"answers-{type(model).__name__}"))


def ingest(files: DataFrame, renderer=None, ocr=None, model=None) -> tuple[DataFrame, DataFrame]:
    """Selected files -> (page table ``path, page_number, content, extract``, quarantine ``path, error``).

    Pages are rendered and recognised once and the model is asked once per
    page; both results are materialised before they are used, so a retried
    or repeated action does not call the backends again.
    """
    status = cut_lineage(files.select("path", intake.check_pdf(F.col("content")).alias("c")))
    readable_paths = status.filter(F.col("c.status").isin(*READABLE)).select("path")
    good = files.join(readable_paths, "path", "left_semi").select("path", "content")
    bad = status.filter(~F.col("c.status").isin(*READABLE)).select("path", F.col("c.error").alias("error"))
    texts = cut_lineage(docs.pdf_to_text(good, renderer, ocr))
    prompts = texts.select("path", "page_number", build_prompt(F.col("content")).alias("prompt"))
    replies = cut_lineage(docs.call_model(prompts, model))
    pages = texts.join(replies, ["path", "page_number"], "left").select(
        "path", "page_number", "content", parse_reply(F.col("reply"))["extract"].alias("extract")
    )
    return pages, bad


def batch_ingest_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """Current PDF files of the intake folder -> the saved page table (replaced on each run)."""
    pages, bad = ingest(intake.selected_files(listing(spark, root)))
    tables.save_table(bad, tables.scoped(root, "quarantine_files"))
    return tables.save_table(pages, tables.scoped(root, "pdf_pages"))


def reingest_rewritten_files(spark: SparkSession, root: str) -> DataFrame:
    """Keep the text-layer page table current as intake files are rewritten."""
    from pagewise.operators.merge import merge_file_pages

    versions = listing(spark, root).dropDuplicates(["path", "modificationTime"])
    return merge_file_pages(versions, tables.scoped(root, "text_layer_pages"))


def orphan_replies(spark: SparkSession, root: str) -> DataFrame:
    """Logged calls about pages that no recognised page or current readable PDF has."""
    ocr = tables.ocr_pages(spark, root).select("path", "page_number")
    numbers = F.explode(F.sequence(F.lit(1), "page_count"))
    layer = readable(spark, root).filter("page_count > 0").select("path", numbers.alias("page_number"))
    existing = ocr.unionByName(layer).distinct()
    calls = tables.model_replies(spark, root).dropDuplicates(["call_id"])
    return calls.join(existing, ["path", "page_number"], "left_anti").select(
        "call_id", "path", "page_number", "status", "requested_at"
    )


# SQL statements of these results (DuckDB, input tables registered as views under their names).

_CURRENT_FILES = """
  SELECT DISTINCT f.* FROM pdf_files f
  JOIN (SELECT path, max(modificationTime) AS m FROM pdf_files GROUP BY path) l
    ON f.path = l.path AND f.modificationTime = l.m
"""

_SELECTED = """
  lower(regexp_extract(path, '[^/]*$')) LIKE '%.pdf'
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND length > 0
"""

LIST_PDF_PATHS_SQL = f"SELECT path FROM ({_CURRENT_FILES}) WHERE {_SELECTED}"

READ_CURRENT_FILES_SQL = f"SELECT path, modificationTime, length, content FROM ({_CURRENT_FILES}) WHERE {_SELECTED}"

ENCODE_FILE_BASE64_SQL = f"SELECT path, to_base64(content) AS b64 FROM ({READ_CURRENT_FILES_SQL})"

DUPLICATE_FILE_CONTENTS_SQL = f"""
SELECT sha256(content) AS sha256, list_sort(list(path)) AS paths, count(*) AS copies
FROM ({READ_CURRENT_FILES_SQL}) WHERE length > 0
GROUP BY content HAVING count(*) >= 2
"""

FILE_VERSION_HISTORY_SQL = """
SELECT path, count(*) AS listed, count(DISTINCT modificationTime) AS versions,
       min(modificationTime) AS first_modified, max(modificationTime) AS last_modified,
       arg_max(length, modificationTime) AS current_length,
       count(DISTINCT content) > 1 AS changed
FROM pdf_files GROUP BY path
"""
