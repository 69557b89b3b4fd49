"""Operators over the model-call log: parsing, quality reports and retries.

The log delivers some calls twice; repeats are identical rows, so dropping
duplicate ``call_id`` values keeps exactly one copy of each call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.functions.replies import parse_json_object, parse_reply, parse_reply_lenient
from pagewise.functions.scoring import weighted_score
from pagewise.functions.text import day_of, has_text, is_blank
from pagewise.operators.entities import full_name
from pagewise.operators.pages import PAGE_KEY


def distinct_calls(replies: DataFrame) -> DataFrame:
    """One row per call_id."""
    return replies.dropDuplicates(["call_id"])


def parse_model_replies(replies: DataFrame, lenient: bool = False) -> DataFrame:
    """``call_id, path, page_number, extract, corrupt`` for each distinct call."""
    parsed = (parse_reply_lenient if lenient else parse_reply)(F.col("reply"))
    return (
        distinct_calls(replies)
        .withColumn("parsed", parsed)
        .select("call_id", *PAGE_KEY, F.col("parsed.extract").alias("extract"), F.col("parsed.corrupt").alias("corrupt"))
    )


def extract_custom_fields(replies: DataFrame, schema: T.StructType) -> DataFrame:
    """``call_id, fields, corrupt``: each distinct reply read against a caller's schema."""
    parsed = parse_json_object(F.col("reply"), schema)
    return distinct_calls(replies).select("call_id", parsed["fields"].alias("fields"), parsed["corrupt"].alias("corrupt"))


def corrupt_replies(replies: DataFrame) -> DataFrame:
    """Successful calls whose reply cannot be read as the name object."""
    return (
        distinct_calls(replies.filter(F.col("status") == "ok"))
        .filter(parse_reply(F.col("reply"))["corrupt"])
        .select("call_id", *PAGE_KEY, "endpoint", "requested_at", "reply")
    )


def latest_reply_per_page(replies: DataFrame) -> DataFrame:
    """One current reply per page that has an ok call, with call and ok-call counts."""
    ok = F.col("status") == "ok"
    latest_ok = F.max(F.when(ok, F.struct("requested_at", "call_id", "endpoint", "reply"))).alias("latest")
    return (
        replies.groupBy(*PAGE_KEY)
        .agg(
            latest_ok,
            # Sets of the few calls about a page; distinct counts would shuffle each reply once per count.
            F.size(F.collect_set("call_id")).cast("long").alias("calls"),
            F.size(F.collect_set(F.when(ok, F.col("call_id")))).cast("long").alias("ok_calls"),
        )
        .filter(F.col("latest").isNotNull())
        .select(
            *PAGE_KEY,
            F.col("latest.call_id").alias("call_id"),
            F.col("latest.endpoint").alias("endpoint"),
            F.col("latest.requested_at").alias("requested_at"),
            F.col("latest.reply").alias("reply"),
            "calls",
            "ok_calls",
        )
    )


def reply_disagreements(replies: DataFrame) -> DataFrame:
    """Pages whose repeated ok calls named different people."""
    parsed = parse_reply(F.col("reply"))["extract"]
    result = F.struct(
        parsed.isNull().alias("empty"),
        parsed["firstname"].alias("firstname"),
        parsed["lastname"].alias("lastname"),
    )
    return (
        distinct_calls(replies.filter(F.col("status") == "ok"))
        .select(*PAGE_KEY, result.alias("result"))
        .groupBy(*PAGE_KEY)
        .agg(F.count(F.lit(1)).alias("ok_calls"), F.count_distinct("result").alias("distinct_extracts"))
        .filter(F.col("distinct_extracts") >= 2)
    )


def named(extract) -> "F.Column":
    """True when an extract has a name part that is not empty after trimming."""
    return extract.isNotNull() & (has_text(extract["firstname"]) | has_text(extract["lastname"]))


def reply_quality_by_endpoint(replies: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: calls, ok calls, corrupt, blank and named replies, mean latency."""
    ok = F.col("status") == "ok"
    parsed = parse_reply(F.col("reply"))
    calls = distinct_calls(replies).select(
        "endpoint",
        day_of(F.col("requested_at")).alias("day"),
        ok.alias("ok"),
        "latency_ms",
        parsed["corrupt"].alias("corrupt"),
        parsed["extract"].alias("extract"),
    )

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return calls.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        count_if(F.col("ok")).alias("ok_calls"),
        count_if(F.col("ok") & F.col("corrupt")).alias("corrupt"),
        count_if(F.col("ok") & F.col("extract").isNull()).alias("blank"),
        count_if(F.col("ok") & named(F.col("extract"))).alias("named"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def pages_missing_replies(pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Pages of the page table with no ok call, with their failed attempts."""
    ok = F.col("status") == "ok"
    per_page = replies.groupBy(*PAGE_KEY).agg(
        F.max(ok.cast("int")).alias("has_ok"),
        F.count_distinct(F.when(~ok, F.col("call_id"))).alias("attempts"),
        F.max(F.when(~ok, F.struct("requested_at", "call_id", "status"))).alias("last"),
    )
    return (
        pages.select(*PAGE_KEY)
        .join(per_page, PAGE_KEY, "left")
        .filter(F.coalesce(F.col("has_ok"), F.lit(0)) == 0)
        .select(
            *PAGE_KEY,
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            F.col("last.status").alias("last_status"),
        )
    )


def pages_without_person(pages_with_replies: DataFrame) -> DataFrame:
    """Pages where no person could be extracted, with the reason, for review."""
    e = F.col("extract")
    unnamed = e.isNull() | (is_blank(e["firstname"]) & is_blank(e["lastname"]))
    reason = (
        F.when(~F.col("has_reply"), "no_reply")
        .when(F.col("corrupt"), "corrupt")
        .when(is_blank(F.col("reply")), "blank")
        .otherwise("no_name")
    )
    return pages_with_replies.filter(unnamed).select(*PAGE_KEY, reason.alias("reason"))


def compare_endpoints(replies: DataFrame, least_score: float = 85.0) -> DataFrame:
    """How often two endpoints name the same or a similar person on the pages that both answered.

    ``endpoint_a, endpoint_b, pages, same, similar, agreement``, from each
    endpoint's latest successful reply per page.  Equal pairs of answers are
    counted before their names are scored.
    """
    latest = F.max(F.struct("requested_at", "call_id", "reply")).alias("latest")
    answers = replies.filter(F.col("status") == "ok").groupBy(*PAGE_KEY, "endpoint").agg(latest)
    answers = answers.select(*PAGE_KEY, "endpoint", parse_reply(F.col("latest.reply"))["extract"].alias("extract"))
    a = answers.withColumnsRenamed({"endpoint": "endpoint_a", "extract": "extract_a"})
    b = answers.withColumnsRenamed({"endpoint": "endpoint_b", "extract": "extract_b"})
    both = a.join(b, PAGE_KEY).filter("endpoint_a < endpoint_b")
    counted = both.groupBy("endpoint_a", "endpoint_b", "extract_a", "extract_b").agg(F.count(F.lit(1)).alias("n"))
    same = F.col("extract_a").eqNullSafe(F.col("extract_b"))
    score = weighted_score(full_name(F.col("extract_a")), full_name(F.col("extract_b")))
    judged = counted.select("endpoint_a", "endpoint_b", "n", same.alias("equal"), score.alias("score"))
    count_if = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    return (
        judged.groupBy("endpoint_a", "endpoint_b")
        .agg(
            F.sum("n").alias("pages"),
            count_if(F.col("equal")).alias("same"),
            count_if(~F.col("equal") & (F.col("score") >= least_score)).alias("similar"),
        )
        .withColumn("agreement", (F.col("same") + F.col("similar")) / F.col("pages"))
    )
