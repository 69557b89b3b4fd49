"""Column types shared by the jobs."""

from pyspark.sql import types as T

# The person a page is about: two nullable name parts.
ENTITY = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ]
)

ENTITY_DDL = "struct<firstname:string,lastname:string>"

# Spark's binary-file listing, also the layout of the intake file table.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MODEL_CALL = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("reply", T.StringType()),
    ]
)

OCR_PAGE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("content", T.StringType()),
        T.StructField("ocr_engine", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("ocr_at", T.TimestampType()),
    ]
)

REGISTRY_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
