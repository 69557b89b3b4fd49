"""The operators of this package applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import near_copies, packing, personal_data, quality_model, quality_rules, repeated_text, sentence_pieces, sharding, vector_copies, vector_search, warc
from pagewise.sources.tables import read_table


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"), "doc_id", "text")
    base = lambda s: F.filter(s, lambda x: x["kind"].isin(*personal_data.BASE))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(base(F.col("spans"))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that an earlier document already has, with their place in the later one."""
    return repeated_text.find_repeated_passages(read_table(spark, root, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.filter(vectors["vec_id"] % 20 == 0), "vec_id", "embedding", k=20)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards of equal row counts."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(rows, 40).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"), "doc_id", "text")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each document and whether the quality rules keep it."""
    counted = quality_rules.count_documents(read_table(spark, root, "documents"), "text", "lang", "source", "doc_id")
    return quality_rules.judge(counted).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to a WARC archive, as its records say when read back."""
    manifest = warc.write_archive(read_table(spark, root, "pages"), "page_id", "url", "html")
    return warc.read_archive(manifest, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score per document; a quarter of the documents is never learned from."""
    docs = read_table(spark, root, "documents")
    held_out = lambda c: F.crc32(c.cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, root, "labels")
    model = quality_model.learn(docs, labels.filter(~held_out(labels["doc_id"])), "doc_id", "text", "quality")
    scored = docs.select("doc_id", F.coalesce(held_out(docs["doc_id"]), F.lit(False)).alias("held_out"), quality_model.quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"), "doc_id", "text", shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    return sentence_pieces.encode_texts(read_table(spark, root, "documents"), "doc_id", "text", sentence_pieces.PieceModel())


def near_vector_copies(spark: SparkSession, root: str) -> DataFrame:
    """How many near copies each embedding has within its label, and the smallest id of its group."""
    return vector_copies.near_copy_groups(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
