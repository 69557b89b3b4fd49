"""The intake folder: current files, selection, validation and version history.

The input is a binary-file listing (``path, modificationTime, length,
content``) -- either Spark's ``binaryFile`` source over a folder or a table of
the same shape that logs every version seen.  A path's current file is its
row with the latest ``modificationTime``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pagewise.functions import pdf
from pagewise.schemas import BINARY_FILE

PDF_GLOB = "*.[pP][dD][fF]"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder (nested folders included) as a binary-file table of PDF names.

    Spark's listing skips names starting with '_' or '.'; paths lose their URI
    scheme and authority.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", PDF_GLOB)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(strip_scheme(F.col("path")).alias("path"), "modificationTime", "length", "content")
    )


def strip_scheme(path):
    """``file:/a/b`` and ``hdfs://host/a/b`` become ``/a/b``; plain paths are unchanged."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def file_name(path):
    return F.substring_index(path, "/", -1)


def is_selected(path, length):
    """PDF name in any case, not hidden or temporary, not empty."""
    name = file_name(path)
    return F.lower(name).endswith(".pdf") & ~name.startswith("_") & ~name.startswith(".") & (length > 0)


def current_files(listing: DataFrame) -> DataFrame:
    """Each path's latest row; identical repeats count once."""
    latest = listing.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    return listing.join(latest, ["path", "modificationTime"], "left_semi").dropDuplicates(["path"])


def selected_files(listing: DataFrame) -> DataFrame:
    cur = current_files(listing)
    return cur.filter(is_selected(F.col("path"), F.col("length"))).select("path", "modificationTime", "length", "content")


_CHECK = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("page_count", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def check_bytes(data) -> tuple:
    """``(status, page_count, error)`` of one file's bytes."""
    if data is None:
        return ("empty", None, None)
    b = bytes(data)
    if len(b) == 0:
        return ("empty", None, None)
    if not b.startswith(b"%PDF-"):
        return ("bad_header", None, "no %PDF- header")
    if b"%%EOF" not in b[-1024:]:
        return ("truncated", None, "no %%EOF in the last 1024 bytes")
    try:
        n = pdf.page_count(b)
    except Exception as exc:
        return ("unreadable", None, f"{type(exc).__name__}: {exc}")
    return ("zero_pages" if n == 0 else "ok", n, None)


@pandas_udf(_CHECK)
def check_pdf(content: pd.Series) -> pd.DataFrame:
    """``status, page_count, error`` of PDF bytes: header, end marker and page tree."""
    rows = [check_bytes(c) for c in content.tolist()]
    return pd.DataFrame(rows, columns=["status", "page_count", "error"])


def classify(listing: DataFrame) -> DataFrame:
    """Every current path with version counts and why it will or will not be ingested."""
    counts = listing.groupBy("path").agg(
        F.count_distinct("modificationTime").alias("versions"), F.count(F.lit(1)).alias("listed")
    )
    cur = current_files(listing).join(counts, "path")
    name = file_name(F.col("path"))
    checked = check_pdf(F.col("content"))
    pre = (
        F.when(name.startswith("_") | name.startswith("."), "skipped")
        .when(~F.lower(name).endswith(".pdf"), "not_pdf")
        .when(F.col("length") == 0, "empty")
    )
    # The PDF checks run only for files that pass the name and size checks.
    with_pre = cur.withColumn("pre", pre)
    done = with_pre.filter(F.col("pre").isNotNull()).select(
        "path", "modificationTime", "length", "versions", "listed", F.col("pre").alias("status"),
        F.lit(None).cast("int").alias("page_count"), F.lit(None).cast("string").alias("error"),
    )
    probed = (
        with_pre.filter(F.col("pre").isNull())
        .withColumn("c", checked)
        .select("path", "modificationTime", "length", "versions", "listed", "c.status", "c.page_count", "c.error")
    )
    return done.unionByName(probed)


def version_history(listing: DataFrame) -> DataFrame:
    """Per path: rows listed, versions, first and last time, current length, content changed."""
    hashed = listing.select("path", "modificationTime", "length", F.sha2(F.col("content"), 256).alias("h"))
    return hashed.groupBy("path").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_distinct("modificationTime").alias("versions"),
        F.min("modificationTime").alias("first_modified"),
        F.max("modificationTime").alias("last_modified"),
        F.max(F.struct("modificationTime", "length"))["length"].alias("current_length"),
        (F.count_distinct("h") > 1).alias("changed"),
    )


def encode_base64(files: DataFrame) -> DataFrame:
    """``path, b64``: standard base64 with padding and no line breaks."""
    return files.select("path", F.regexp_replace(F.base64(F.col("content")), r"[\r\n]", "").alias("b64"))


def decode_base64(texts: DataFrame, column: str = "t") -> DataFrame:
    """``path, content``: the bytes a base64 text encodes; null for text that is not valid base64."""
    t = F.col(column)
    valid = t.rlike(r"^[A-Za-z0-9+/]*={0,2}\z") & (F.char_length(t) % 4 == 0)
    return texts.select("path", F.when(valid, F.try_to_binary(t, F.lit("base64"))).alias("content"))


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Distinct byte contents held by two or more paths, with the sorted paths."""
    return (
        files.filter(F.col("length") > 0)
        .select("path", F.sha2(F.col("content"), 256).alias("sha256"))
        .groupBy("sha256")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"))
        .withColumn("copies", F.size("paths").cast("long"))
        .filter(F.col("copies") >= 2)
    )
