"""Whom a page is about by the vote of all its model replies.

An endpoint's answers weigh as much as other answers about the same pages agree
with them.  Agreement is counted per page and name, never by pairs of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.replies import parse_reply_lenient
from pagewise.operators.entities import full_name
from pagewise.operators.extractor import name_words
from pagewise.operators.pages import PAGE_KEY
from pagewise.operators.replies import distinct_calls

TIE = 1e-9


def answers(replies: DataFrame) -> DataFrame:
    """``path, page_number, endpoint, asked, extract, form`` of each successful call that names someone.

    ``form`` is the name without case, accents and order of words.
    """
    ok = distinct_calls(replies).filter(F.col("status") == "ok")
    told = ok.select(*PAGE_KEY, "endpoint", F.struct("requested_at", "call_id").alias("asked"), parse_reply_lenient(F.col("reply"))["extract"].alias("extract"))
    return told.withColumn("form", name_words(full_name(F.col("extract")))).filter("form <> ''")


def endpoint_weights(given: DataFrame) -> DataFrame:
    """``endpoint, weight``: the share of other answers about its pages that agree with an endpoint's; 1 without any."""
    of_form = given.groupBy(*PAGE_KEY, "form", "endpoint").agg(F.count(F.lit(1)).alias("own"))
    same, all_ = Window.partitionBy(*PAGE_KEY, "form"), Window.partitionBy(*PAGE_KEY)
    counted = of_form.withColumn("same", F.sum("own").over(same)).withColumn("all", F.sum("own").over(all_))
    agree, pairs = F.sum(F.col("own") * (F.col("same") - 1)), F.sum(F.col("own") * (F.col("all") - 1))
    return counted.groupBy("endpoint").agg(F.when(pairs > 0, agree / pairs).otherwise(1.0).alias("weight"))


def settle_people(given: DataFrame, weights: DataFrame) -> DataFrame:
    """``path, page_number, firstname, lastname, answers, agreeing``: the name with the greatest weight on each page.

    Of equal sums the one with the latest answer wins; its spelling is that of its latest answer.
    """
    forms = given.join(weights, "endpoint").groupBy(*PAGE_KEY, "form").agg(
        F.sum("weight").alias("sum"), F.count(F.lit(1)).alias("agreeing"), F.max("asked").alias("asked"), F.max_by("extract", "asked").alias("extract")
    )
    page = Window.partitionBy(*PAGE_KEY)
    near = forms.withColumn("answers", F.sum("agreeing").over(page)).withColumn("best", F.max("sum").over(page)).filter(F.col("sum") >= F.col("best") - TIE)
    won = near.groupBy(*PAGE_KEY).agg(F.max_by(F.struct("extract", "answers", "agreeing"), "asked").alias("w"))
    return won.select(*PAGE_KEY, "w.extract.firstname", "w.extract.lastname", "w.answers", "w.agreeing")
