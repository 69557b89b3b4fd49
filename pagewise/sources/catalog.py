"""Tables that SQL reads by name.

A table's rows lie in a folder of their own.  Publishing writes a new folder and
then points the name to it, so a reader finds the old rows or the new ones and
never a part of either.  Folders of earlier versions stay for those who still
read them, until you remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagewise.session import run_dir


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def publish(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the table ``name`` (``table`` or ``database.table``) and return it as read by that name.

    A name whose columns change is dropped and made again; only then may a
    reader find no table for a moment.
    """
    spark = df.sparkSession
    location = f"{run_dir(spark, 'table-' + name.replace('.', '-'))}/data"
    df.write.parquet(location)
    rows = spark.read.parquet(location)
    quoted = _quoted(name)
    if spark.catalog.tableExists(quoted) and spark.table(quoted).schema.simpleString() == rows.schema.simpleString():
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{escaped}'")
        spark.catalog.refreshTable(quoted)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
        spark.catalog.createTable(quoted, path=location, source="parquet", schema=rows.schema)
    return spark.table(quoted)
