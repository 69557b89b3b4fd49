"""Cheap estimates with stated error (distinct names, latency percentiles), and frequent names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.replies import parse_reply
from pagewise.functions.text import day_of
from pagewise.operators.entities import full_name
from pagewise.operators.replies import distinct_calls
from pagewise.session import cut_lineage


def distinct_names_daily(replies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an HyperLogLog++ estimate of distinct non-empty names in ok replies."""
    named = (
        distinct_calls(replies.filter(F.col("status") == "ok"))
        .select(day_of(F.col("requested_at")).alias("day"), parse_reply(F.col("reply"))["extract"].alias("e"))
        .filter(F.col("e").isNotNull())
        .select("day", full_name(F.col("e")).alias("name"))
        .filter(F.col("name") != "")
    )
    return named.groupBy("day").agg(F.approx_count_distinct("name", rsd).alias("distinct_names"))


def latency_percentiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per endpoint: exact call count and p50/p95/p99 of latency (rank error about n / accuracy)."""
    lat = distinct_calls(replies).filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("endpoint").agg(F.count(F.lit(1)).alias("calls"), q.alias("q")).select(
        "endpoint",
        "calls",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def frequent_names(pages: DataFrame, share: float = 0.005) -> DataFrame:
    """``full_name, pages`` of the names on at least ``share`` of all pages; counts are exact.

    Tasks count their pages per name before the shuffle, so a name on most pages costs no more than any other.
    """
    counts = cut_lineage(pages.groupBy(full_name(F.col("extract")).alias("full_name")).agg(F.count(F.lit(1)).alias("pages")))
    total = counts.agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    return counts.filter((F.col("full_name") != "") & (F.col("pages") >= share * total))
