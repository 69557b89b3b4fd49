"""Connected components of links between numbers, however long the chains or large the hubs.

Every round redirects links twice: each node hands its larger neighbours to its
smallest one, then its smaller neighbours (itself included) likewise.  Chains
halve and stars stay stars, so a few rounds leave each node linked to the
smallest of its component alone.  Rounds are written tables; nothing but the
yes or no of the last check reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.saved import saved


def _downward(a: str, b: str, links: DataFrame) -> DataFrame:
    """``high, low`` of links between ``a`` and ``b``, each once and without loops."""
    return links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one lower neighbour at most, and none if it has higher ones."""
    end = lambda node, up: F.struct(F.col(node).alias("id"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))
    ends = links.select(F.explode(F.array(end("high", 1), end("low", 0))).alias("end"))
    seen = ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return seen.filter(F.col("up") + F.col("down") > 1).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id, label``: the smallest id that the links ``u, v`` lead to, for each id that has one."""
    now = saved(_downward("u", "v", links), "components")
    while not _settled(now):
        ways = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = ways.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("least"))
        wide = ways.filter("other > node").join(least, "node")
        now = saved(_downward("other", "least", wide), "components")
        least = now.groupBy("high").agg(F.min("low").alias("least"))
        narrow = now.join(least, "high")
        now = saved(_downward("a", "b", narrow.select(F.col("low").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))), "components")
    roots = now.select(F.col("low").alias("id")).distinct()
    return now.toDF("id", "label").unionByName(roots.select("id", F.col("id").alias("label")))
