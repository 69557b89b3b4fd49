"""Approximate jobs: estimates with a stated error bound, and capped name searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.operators import approx, fuzzy
from pagewise.plans.names import NameWork
from pagewise.sources import tables


def approx_distinct_names_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_names_daily(tables.model_replies(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.latency_percentiles(tables.model_replies(spark, root))


def approx_frequent_names(spark: SparkSession, root: str) -> DataFrame:
    return approx.frequent_names(NameWork(spark, root).pages)


def approx_similar_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Similar pairs from the blocked join; its candidate generation already avoids all-pairs work."""
    return NameWork(spark, root).pairs


def approx_fuzzy_name_map(spark: SparkSession, root: str) -> DataFrame:
    """The merged-name map from one search level: only candidates scoring >= 85 are looked at.

    Matches are the same as the exact map's; an entity without such a
    candidate maps to itself with a null score.
    """
    w = NameWork(spark, root)
    return fuzzy.fuzzy_name_map(w.full, w.near).select("extract", "fuzzy_match", "score")
