"""Reading a folder of PDF files by path, so that no file's bytes go through a shuffle.

Spark lists the folder and plans ranges of pages; each task opens the files of
its ranges itself.  Files with equal bytes are read once, and texts are kept by
the digest of the file, so a later run recognises only what is new.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise import backends
from pagewise.operators import intake
from pagewise.operators.answers import keep
from pagewise.operators.documents import PAGES_PER_TASK
from pagewise.session import cut_lineage
from pagewise.sources import tables
from pagewise.sources.storage import open_store

TEXTS = T.StructType([T.StructField("digest", T.StringType()), T.StructField("page_number", T.IntegerType()), T.StructField("content", T.StringType())])


def _read(location: str) -> bytes:
    store, path = open_store(location)
    with store.open_input_stream(path) as f:
        return f.read()


def list_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """``path, location, modificationTime, length`` of the PDF files below ``folder``; ``path`` starts there.

    Hidden, temporary and empty files are left out.  No file is opened.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", intake.PDF_GLOB).option("recursiveFileLookup", "true")
    files = reader.load(folder).select(F.col("path").alias("location"), "modificationTime", "length")
    base = intake.strip_scheme(F.lit(folder.rstrip("/")))
    path = F.expr("substring(plain, length(base) + 1)")
    files = files.withColumn("plain", intake.strip_scheme(F.col("location"))).withColumn("base", base).withColumn("path", path)
    return files.filter(intake.is_selected(F.col("path"), F.col("length"))).select("path", "location", "modificationTime", "length")


def inspect(files: DataFrame) -> DataFrame:
    """``path, location, digest, status, page_count, error`` of each listed file, each opened once."""
    schema = "path string, location string, digest string, status string, page_count int, error string"

    def run(batches):
        for b in batches:
            for path, location in zip(b["path"], b["location"], strict=True):
                data = _read(location)
                yield pd.DataFrame([(path, location, hashlib.sha256(data).hexdigest(), *intake.check_bytes(data))], columns=["path", "location", "digest", "status", "page_count", "error"])

    return cut_lineage(files.select("path", "location").repartition("location").mapInPandas(run, schema))


def recognise_files(inspected: DataFrame, renderer, ocr, store: str, dpi: int = 300, per_task: int = PAGES_PER_TASK) -> DataFrame:
    """``path, page_number, content`` of all pages of readable files.

    Long files are cut into ranges of ``per_task`` pages for separate tasks.  A
    page that the recogniser cannot read has a null text.
    """
    spark = inspected.sparkSession
    good = inspected.filter("page_count > 0")
    known = tables.read_batches(spark, store, TEXTS).select("digest").distinct()
    fresh = good.groupBy("digest").agg(F.min("location").alias("location"), F.first("page_count").alias("pages")).join(known, "digest", "left_anti")
    ranges = fresh.withColumn("first", F.explode(F.sequence(F.lit(1), "pages", F.lit(per_task))))
    ranges = ranges.select("digest", "location", "first", F.least(F.col("first") + per_task - 1, "pages").alias("last")).repartition("digest", "first")

    def run(batches):
        for b in batches:
            for digest, location, first, last in zip(b["digest"], b["location"], b["first"], b["last"], strict=True):
                rows = []
                for number, image in renderer.pages(_read(location), dpi, int(first), int(last)):
                    try:
                        rows.append((digest, number, ocr.recognise(image)))
                    except backends.RecognitionError:
                        rows.append((digest, number, None))
                yield pd.DataFrame(rows, columns=TEXTS.fieldNames())

    keep(ranges.mapInPandas(run, TEXTS), store)
    texts = tables.read_batches(spark, store, TEXTS).dropDuplicates(["digest", "page_number"])
    return good.select("path", "digest").join(texts, "digest").select("path", "page_number", "content")
