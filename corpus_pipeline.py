"""From raw documents to packed training sequences, one written table per stage.

``run`` applies ``STAGES`` to the ``documents`` table in order.  Each stage gets
what the one before kept; all but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import near_copies, packing, personal_data, quality_rules, repeated_text
from pagewise.session import run_dir, ship_package
from pagewise.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rules and the usual ranges of their language and source accept."""
    ship_package(spark)
    return quality_rules.keep_good(docs, "text", "lang", "source")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    return near_copies.drop_near_copies(docs, "doc_id", "text", shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    ship_package(spark)
    return _recount(repeated_text.remove_repeated_passages(docs, "doc_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _recount(personal_data.mask_personal_data(docs, "doc_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    ship_package(spark)
    return packing.pack(docs, "doc_id", "text")


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
