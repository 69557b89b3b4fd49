"""Read the workload's Parquet tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    from pagewise.session import ship_package

    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ocr_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ocr_pages")


def model_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def pdf_files(spark: SparkSession, root: str) -> DataFrame:
    from pagewise.session import hand_over_few_files

    hand_over_few_files(spark)
    return read_table(spark, root, "pdf_files")


def person_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_registry")


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_changes")


def match_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_reviews")


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Where the saved table ``name`` lives: ``<root>/<name>``, by default in the shared folder."""
    from pagewise.session import shared_dir

    base = (root or f"{shared_dir(spark)}/tables").rstrip("/")
    return f"{base}/{name}"


def save_table(df: DataFrame, name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace the saved table ``name`` with ``df`` and return the saved table.

    Overwriting the same location leaves one copy however often it runs.
    """
    spark = df.sparkSession
    location = table_location(spark, name, root)
    df.write.mode("overwrite").format(fmt).save(location)
    return spark.read.format(fmt).load(location)


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder on its store."""
    fs, path = _fs(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def folder_names(spark: SparkSession, location: str) -> set[str]:
    """Names of what lies directly in the folder ``location``."""
    fs, path = _fs(spark, location)
    return {entry.getPath().getName() for entry in fs.listStatus(path)}


def latest_version(spark: SparkSession, name: str, root: str | None = None, before: int | None = None) -> int:
    """Number of the newest committed version (below ``before``, if given), 0 when there is none."""
    fs, path = _fs(spark, table_location(spark, name, root))
    if not fs.exists(path):
        return 0
    best = 0
    for st in fs.listStatus(path):
        leaf = st.getPath().getName()
        if leaf.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            v = int(leaf[2:])
            if before is None or v < before:
                best = max(best, v)
    return best


def read_versioned(spark: SparkSession, name: str, schema, root: str | None = None, before: int | None = None) -> DataFrame:
    """The newest committed version (below ``before``), or an empty table of ``schema``."""
    v = latest_version(spark, name, root, before)
    if v == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_location(spark, name, root)}/v={v}")


def write_versioned(df: DataFrame, name: str, root: str | None = None, version: int | None = None) -> DataFrame:
    """Commit ``df`` as the next version of a versioned table and return it as saved.

    A version is complete once Spark's commit marker is written; readers only
    see complete versions, so a failed write leaves the previous one current.
    """
    spark = df.sparkSession
    v = version if version is not None else latest_version(spark, name, root) + 1
    location = f"{table_location(spark, name, root)}/v={v}"
    df.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def read_batches(spark: SparkSession, name: str, schema, root: str | None = None) -> DataFrame:
    """All complete per-batch folders ``<name>/batch=<id>`` of an append table written by batch id."""
    fs, path = _fs(spark, table_location(spark, name, root))
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    done = [
        st.getPath().toString()
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS"))
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def write_batch(df: DataFrame, name: str, batch_id: int, root: str | None = None) -> None:
    """Write one batch's rows to ``<name>/batch=<id>``; writing the same batch again replaces it."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{table_location(spark, name, root)}/batch={batch_id}")


def scoped(root: str, name: str) -> str:
    """A saved-table name private to one input folder, so runs over different inputs never mix."""
    import hashlib
    import os

    absolute = os.path.abspath(root) if "://" not in root else root
    tag = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(absolute.rstrip("/")) or "root"
    return f"{base}-{tag}/{name}"
