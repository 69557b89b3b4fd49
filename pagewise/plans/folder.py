"""From a folder of PDF files to a page table that SQL reads by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.replies import build_prompt, parse_reply
from pagewise.operators import folder as fo
from pagewise.operators.answers import ask_once
from pagewise.plans.files import READABLE
from pagewise.session import cut_lineage, ship_package
from pagewise.sources import tables
from pagewise.sources.catalog import publish

KEY = ["path", "page_number"]
FILES = "path string, location string, digest string, status string, page_count int, error string, modificationTime timestamp, length long, run int"


def _publish_errors(files: DataFrame, table: str) -> None:
    bad = files.filter(~F.col("status").isin(*READABLE)).select("path", F.coalesce("error", "status").alias("error"))
    publish(bad, f"{table}_quarantine")


def _page_rows(files: DataFrame, renderer, ocr, model, store: str) -> DataFrame:
    """``path, page_number, content, extract`` of inspected files; only what ``store`` lacks goes to the backends."""
    texts = cut_lineage(fo.recognise_files(files, renderer, ocr, f"{store}/texts"))
    replies = ask_once(texts.select(*KEY, build_prompt(F.col("content")).alias("prompt")), model, f"{store}/replies")
    return texts.join(replies, KEY, "left").select(*KEY, "content", parse_reply(F.col("reply"))["extract"].alias("extract"))


def ingest_folder_to_table(spark: SparkSession, folder: str, table: str, renderer, ocr, model, store: str = "answers") -> DataFrame:
    """Turn the PDF files below ``folder`` into the table ``table`` and return it.

    One row per page: ``path`` (from the folder on), ``page_number``,
    ``content`` and the person that the model names, ``extract``.  The table
    replaces the one of that name in one step.  Files that cannot be read are
    listed with their error in ``<table>_quarantine``.  ``renderer``, ``ocr``
    and ``model`` are the caller's (see ``pagewise.backends``); what they return
    is kept under ``store``, so use another store for other backends.
    """
    ship_package(spark)
    files = fo.inspect(fo.list_pdfs(spark, folder))
    _publish_errors(files, table)
    return publish(_page_rows(files, renderer, ocr, model, store), table)


def follow_folder_to_table(spark: SparkSession, folder: str, table: str, renderer, ocr, model, store: str = "answers") -> DataFrame:
    """Bring the table ``table`` in step with the PDF files below ``folder`` and return it.

    Run it again whenever the folder may have changed.  Files are known by
    path, time and length: only new and rewritten ones are opened, and pages of
    removed ones go.  Besides the columns of ``ingest_folder_to_table`` each row
    has ``run``, the number of the run that read its file.  What was read is
    noted after the table is published, so a run that stops is made up for by
    the next one, which finds the texts and replies it had got in ``store``.
    """
    ship_package(spark)
    notes = f"{store}/files-of-{table}"
    run = tables.latest_version(spark, notes) + 1
    listed = cut_lineage(fo.list_pdfs(spark, folder))
    version = ["path", "modificationTime", "length"]
    known = tables.read_versioned(spark, notes, FILES).join(listed.select(version), version, "left_semi")
    fresh = listed.join(known.select(version), version, "left_anti")
    read = fo.inspect(fresh).join(fresh.select(version), "path").withColumn("run", F.lit(run))
    files = cut_lineage(known.unionByName(read))
    _publish_errors(files, table)
    pages = _page_rows(files, renderer, ocr, model, store).join(files.select("path", "run"), "path")
    out = publish(pages, table)
    tables.write_versioned(files, notes, version=run)
    return out
