"""Intermediate tables that are written to the shared folder and read back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.session import run_dir


#: Spark removes the shuffle files of a query at its end while this is on.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table.

    Cuts the lineage, so a lost executor costs no earlier stage, and gives the
    planner the table's true size: a later join broadcasts it only if it is
    below ``spark.sql.autoBroadcastJoinThreshold``.  The shuffle files behind
    it go as soon as it is written.
    """
    return _written(df, f"{run_dir(df.sparkSession, name)}/table")


class Scratch:
    """Written tables that one job needs only until its result is written.

    As a context manager it makes a new folder and removes it, with the tables
    in it, at the end.  Save what must outlast the block with ``saved``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._tables = spark, run_dir(spark, name), []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self._delete(self._folder)

    def _delete(self, folder: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def saved(self, df: DataFrame) -> DataFrame:
        """``df`` as a written table, see ``saved``."""
        self._tables.append(_written(df, f"{self._folder}/{len(self._tables)}"))
        return self._tables[-1]

    def drop(self, table: DataFrame) -> None:
        """Remove a table of this object once all that is made from it has been written."""
        number = next(i for i, t in enumerate(self._tables) if t is table)
        self._delete(f"{self._folder}/{number}")


def with_row_ids(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df``, written with a unique long per row in ``column``.

    The ids are fixed by the written table, so they tell repeated rows apart
    and stay the same when a task runs again.
    """
    return saved(df.withColumn(column, F.monotonically_increasing_id()), name)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
