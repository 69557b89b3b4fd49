"""Distributed global numbering of a sorted DataFrame.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort key, each partition is
numbered locally with ``monotonically_increasing_id`` (partition index in the
upper bits), and per-partition offsets -- one small row per partition, a
bounded table -- are added back with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import cut_lineage

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add a 1-based column ``name`` numbering rows by ``order`` (which must be unique)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = cut_lineage(df.orderBy(*cols).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_part", "_local", "_off")
    )
