"""Jobs over recognised pages and the model-call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagewise.functions.replies import INSTRUCTION
from pagewise.operators import groups, pages, replies, search, votes
from pagewise.session import cut_lineage
from pagewise.sources import tables

# Field list used by the custom-field parsing job.
CUSTOM_FIELDS = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)


def page_table(spark: SparkSession, root: str) -> DataFrame:
    """The page table of scanned files (not saved)."""
    return pages.build_page_table(tables.ocr_pages(spark, root), tables.model_replies(spark, root))


def build_page_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the page table and save it, replacing the previous one."""
    return tables.save_table(page_table(spark, root), tables.scoped(root, "page_table"))


def current_ocr_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.current_ocr_pages(tables.ocr_pages(spark, root))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return pages.build_prompts(page_table(spark, root))


def dedupe_identical_prompts(spark: SparkSession, root: str) -> DataFrame:
    return pages.dedupe_identical_prompts(pages.build_prompts(page_table(spark, root)))


def page_names(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_names(page_table(spark, root))


def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.parse_model_replies(tables.model_replies(spark, root))


def lenient_parse_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.parse_model_replies(tables.model_replies(spark, root), lenient=True)


def extract_custom_fields(spark: SparkSession, root: str) -> DataFrame:
    return replies.extract_custom_fields(tables.model_replies(spark, root), CUSTOM_FIELDS)


def corrupt_replies(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unreadable successful replies into a saved table and return it."""
    return tables.save_table(replies.corrupt_replies(tables.model_replies(spark, root)), tables.scoped(root, "quarantine_replies"))


def latest_reply_per_page(spark: SparkSession, root: str) -> DataFrame:
    return replies.latest_reply_per_page(tables.model_replies(spark, root))


def reply_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return replies.reply_disagreements(tables.model_replies(spark, root))


def reply_quality_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return replies.reply_quality_by_endpoint(tables.model_replies(spark, root))


def settle_page_person(spark: SparkSession, root: str) -> DataFrame:
    """Whom each page is about by the weighted vote of all its replies; the weights of endpoints are saved."""
    given = cut_lineage(votes.answers(tables.model_replies(spark, root)))
    weights = tables.save_table(votes.endpoint_weights(given), tables.scoped(root, "endpoint_weights"))
    return votes.settle_people(given, weights)


def compare_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return replies.compare_endpoints(tables.model_replies(spark, root))


def ground_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the names that the model gave occur in their pages, to catch invented ones."""
    return search.ground_extracts(page_table(spark, root))


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the full-text index of all pages and save it, replacing the previous one.

    Files hold ranges of terms in order, so a filter on ``term`` skips the
    files and row groups without it; a frequent term spans several files.
    """
    index = search.term_index(current_ocr_pages(spark, root))
    order = ["term", *pages.PAGE_KEY]
    return tables.save_table(index.repartitionByRange(*order).sortWithinPartitions(*order), tables.scoped(root, "search_index"))


def pages_missing_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.pages_missing_replies(page_table(spark, root), tables.model_replies(spark, root))


def pages_without_person(spark: SparkSession, root: str) -> DataFrame:
    full = pages.page_table_with_replies(tables.ocr_pages(spark, root), tables.model_replies(spark, root))
    return replies.pages_without_person(full)


def group_pages_by_person(spark: SparkSession, root: str) -> DataFrame:
    return groups.group_pages_by_person(page_table(spark, root))


def persons_per_file(spark: SparkSession, root: str) -> DataFrame:
    return groups.persons_per_file(page_table(spark, root))


def person_page_ranges(spark: SparkSession, root: str) -> DataFrame:
    return groups.person_page_ranges(page_table(spark, root))


def page_numbering_gaps(spark: SparkSession, root: str) -> DataFrame:
    return groups.page_numbering_gaps(tables.ocr_pages(spark, root))


def file_page_stats(spark: SparkSession, root: str) -> DataFrame:
    return groups.file_page_stats(pages.current_ocr_pages(tables.ocr_pages(spark, root)))


# SQL statements of these results (DuckDB, input tables registered as views under their names),
# used by the tests to check the jobs above.

CURRENT_OCR_PAGES_SQL = """
WITH counts AS (
  SELECT path, page_number, count(DISTINCT ocr_at) AS recognitions FROM ocr_pages GROUP BY path, page_number
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, page_number ORDER BY ocr_at DESC) AS rn FROM ocr_pages
)
SELECT r.path, r.page_number, r.content, r.ocr_engine, r.confidence, r.ocr_at, c.recognitions
FROM ranked r JOIN counts c USING (path, page_number) WHERE r.rn = 1
"""

LATEST_REPLY_PER_PAGE_SQL = """
WITH calls AS (SELECT DISTINCT * FROM model_replies),
counts AS (
  SELECT path, page_number, count(DISTINCT call_id) AS calls,
         count(DISTINCT call_id) FILTER (WHERE status = 'ok') AS ok_calls
  FROM calls GROUP BY path, page_number
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, page_number ORDER BY requested_at DESC, call_id DESC) AS rn
  FROM calls WHERE status = 'ok'
)
SELECT r.path, r.page_number, r.call_id, r.endpoint, r.requested_at, r.reply, c.calls, c.ok_calls
FROM ranked r JOIN counts c USING (path, page_number) WHERE r.rn = 1
"""

PAGE_NUMBERING_GAPS_SQL = """
WITH present AS (SELECT DISTINCT path, page_number FROM ocr_pages),
maxes AS (SELECT path, max(page_number) AS max_page FROM present GROUP BY path),
wanted AS (SELECT path, max_page, unnest(range(1, max_page)) AS page_number FROM maxes)
SELECT w.path, CAST(w.page_number AS INTEGER) AS page_number, w.max_page
FROM wanted w ANTI JOIN present p ON p.path = w.path AND p.page_number = w.page_number
"""

FILE_PAGE_STATS_SQL = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path, page_number ORDER BY ocr_at DESC) AS rn FROM ocr_pages
  ) WHERE rn = 1
)
SELECT path,
       count(*) AS pages,
       CAST(coalesce(sum(length(content)), 0) AS BIGINT) AS chars,
       count(*) FILTER (WHERE content IS NULL OR regexp_full_match(content, '\\s*')) AS blank_pages,
       CAST(coalesce(max((SELECT max(length(x)) FROM unnest(string_split(content, chr(10))) AS t(x))), 0) AS BIGINT) AS longest_line,
       avg(confidence) AS mean_confidence
FROM current GROUP BY path
"""

PAGES_MISSING_REPLIES_SQL = """
WITH pages AS (SELECT DISTINCT path, page_number FROM ocr_pages),
calls AS (SELECT DISTINCT * FROM model_replies),
failed AS (
  SELECT path, page_number, count(DISTINCT call_id) AS attempts,
         arg_max(status, (requested_at, call_id)) AS last_status
  FROM calls WHERE status <> 'ok' GROUP BY path, page_number
)
SELECT p.path, p.page_number, coalesce(f.attempts, 0) AS attempts, f.last_status
FROM pages p LEFT JOIN failed f USING (path, page_number)
WHERE NOT EXISTS (
  SELECT 1 FROM calls c WHERE c.path = p.path AND c.page_number = p.page_number AND c.status = 'ok'
)
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


BUILD_PROMPTS_SQL = f"""
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path, page_number ORDER BY ocr_at DESC) AS rn FROM ocr_pages
  ) WHERE rn = 1
)
SELECT path, page_number, {_sql_text(INSTRUCTION)} || content AS prompt FROM current
"""

DEDUPE_IDENTICAL_PROMPTS_SQL = f"""
WITH prompts AS ({BUILD_PROMPTS_SQL})
SELECT sha256(prompt) AS prompt_sha256, count(*) AS pages,
       arg_min(path, (path, page_number)) AS first_path,
       arg_min(page_number, (path, page_number)) AS first_page_number
FROM prompts WHERE prompt IS NOT NULL GROUP BY prompt
"""
