"""Job of the learned page extractor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import extractor as ex
from pagewise.plans.pages import page_table
from pagewise.session import cut_lineage, shared_dir
from pagewise.sources import tables


def learn_page_extractor(spark: SparkSession, root: str) -> DataFrame:
    """Learn from answered pages whom a page is about, and say so for every page.

    A quarter of the files is held out.  The model and a report of how many
    held-out pages it gets right are saved.
    """
    pages = cut_lineage(page_table(spark, root).select(*ex.PAGE, "content", "extract"))
    named = cut_lineage(ex.candidates(pages))
    truth = cut_lineage(ex.labelled(pages))
    test = ex.held_out(F.col("path"))
    model = ex.train(named, truth.filter(~test))
    if model is not None:
        model.write().overwrite().save(f"{shared_dir(spark)}/models/{tables.scoped(root, 'page_extractor')}")
    told = cut_lineage(ex.predict(pages, named, model))
    tables.save_table(ex.report(told, truth.filter(test)), tables.scoped(root, "page_extractor_report"))
    return told
