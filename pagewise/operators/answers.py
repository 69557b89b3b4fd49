"""Replies and recognised texts that are kept, so that equal work is paid for once.

A store is an append table of batches, named by the digest of what was asked.
What it holds is joined before any backend is called, across pages and runs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.operators.documents import call_model
from pagewise.sources import tables

REPLIES = T.StructType([T.StructField("digest", T.StringType()), T.StructField("reply", T.StringType())])


def keep(df: DataFrame, name: str) -> None:
    """Add the rows of ``df`` to the store ``name``."""
    tables.write_batch(df, name, time.time_ns())


def ask_once(prompts: DataFrame, model, store: str) -> DataFrame:
    """``path, page_number, reply``: the model's reply to each page's prompt.

    Each distinct prompt is sent once, and not at all if ``store`` has its
    reply.  Null prompts have null replies; a null reply is asked for again by
    the next run.
    """
    spark = prompts.sparkSession
    asked = prompts.select("path", "page_number", "prompt", F.sha2("prompt", 256).alias("digest"))
    known = tables.read_batches(spark, store, REPLIES)
    fresh = asked.filter(F.col("digest").isNotNull()).dropDuplicates(["digest"]).join(known, "digest", "left_anti")
    sent = call_model(fresh.select(F.col("digest").alias("path"), F.lit(1).alias("page_number"), "prompt"), model)
    keep(sent.select(F.col("path").alias("digest"), "reply").filter("reply IS NOT NULL"), store)
    # Two runs at once may both have asked.
    replies = tables.read_batches(spark, store, REPLIES).groupBy("digest").agg(F.min("reply").alias("reply"))
    return asked.join(replies, "digest", "left").select("path", "page_number", "reply")
