"""Merging new recognitions and replies into a saved page table, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.sources import tables
from pagewise.sources.buckets import merge_buckets, read_buckets
from pagewise.streaming.jobs import PAGE_STATE, merge_page_state, page_events

APPLIED = T.StructType([T.StructField("batch_id", T.LongType())])


def upsert_pages(name: str, ocr_batch: DataFrame, reply_batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch into the page state ``name``; a batch id already applied is skipped.

    Per page the newest recognition and the latest ok reply win, so the
    result does not depend on batch boundaries.  Returns the current state.
    """
    spark = ocr_batch.sparkSession
    applied = tables.read_batches(spark, name + "_applied", APPLIED)
    if not applied.filter(F.col("batch_id") == batch_id).isEmpty():
        return read_buckets(spark, name, PAGE_STATE)
    events = page_events(ocr_batch, reply_batch)
    merge_buckets(name, PAGE_STATE, "path", events, lambda state: merge_page_state(state, events))
    tables.write_batch(spark.createDataFrame([(batch_id,)], APPLIED), name + "_applied", batch_id)
    return read_buckets(spark, name, PAGE_STATE)
