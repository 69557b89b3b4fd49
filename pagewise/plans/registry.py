"""Jobs over the person registry and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import pages as pg
from pagewise.operators import registry as reg
from pagewise.operators import search
from pagewise.plans.names import NameWork
from pagewise.session import cut_lineage
from pagewise.sources import tables


def current_people(spark: SparkSession, root: str) -> DataFrame:
    return reg.apply_changes(tables.person_registry(spark, root), tables.registry_changes(spark, root))


def registry_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed and merge the result into the saved registry table.

    People touched by the feed or the registry are replaced by their current
    record (or removed when deleted); rows of the saved table about other
    people stay.  Applying the same changes again gives the same table.
    """
    current = cut_lineage(current_people(spark, root))
    touched = (
        tables.person_registry(spark, root).select("person_id").unionByName(tables.registry_changes(spark, root).select("person_id"))
    ).distinct()
    name = tables.scoped(root, "registry")
    saved = tables.read_versioned(spark, name, current.select(*reg.REGISTRY_COLUMNS).schema)
    kept = saved.join(touched, "person_id", "left_anti").select(*reg.REGISTRY_COLUMNS)
    return tables.write_versioned(kept.unionByName(current.select(*reg.REGISTRY_COLUMNS)), name)


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    return reg.registry_history(tables.person_registry(spark, root), tables.registry_changes(spark, root))


def registry_exact_lookup(spark: SparkSession, root: str) -> DataFrame:
    w = NameWork(spark, root)
    return reg.exact_lookup(pg.page_names(w.pages), current_people(spark, root))


def tag_registry_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every known person that a page mentions anywhere, not only its main person."""
    return search.person_mentions(pg.current_ocr_pages(tables.ocr_pages(spark, root)), current_people(spark, root))


# SQL statements of these results (DuckDB, input tables registered as views under their names).

_EVENTS = """
  SELECT person_id, updated_at AS t, 0 AS kind, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS op,
         first_name, last_name, aliases
  FROM person_registry
  UNION ALL
  SELECT DISTINCT person_id, changed_at, 1, change_id, op, first_name, last_name, aliases FROM registry_changes
"""

REGISTRY_APPLY_CHANGES_SQL = f"""
WITH ev AS ({_EVENTS}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY t DESC, kind DESC, change_id DESC NULLS LAST) AS rn FROM ev
  ) WHERE rn = 1
)
SELECT l.person_id,
       l.first_name, r.middle_name, l.last_name, l.aliases, r.birth_date, r.source,
       CASE WHEN l.kind = 1 THEN l.t ELSE r.updated_at END AS updated_at
FROM last l LEFT JOIN person_registry r USING (person_id)
WHERE l.op IS NULL OR l.op <> 'delete'
"""

REGISTRY_HISTORY_SQL = f"""
WITH ev AS ({_EVENTS}),
ordered AS (
  SELECT *,
         lead(t) OVER w AS valid_to,
         sum(CASE WHEN op IS NULL OR op IN ('insert', 'update') THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS version
  FROM ev
  WINDOW w AS (PARTITION BY person_id ORDER BY t, kind, change_id NULLS FIRST)
)
SELECT person_id, CAST(version AS INTEGER) AS version, first_name, last_name, aliases,
       t AS valid_from, valid_to, change_id, valid_to IS NULL AS is_current
FROM ordered WHERE op IS NULL OR op IN ('insert', 'update')
"""
