"""Schemas of the review tables and readers that apply them.

Reading with a declared schema avoids an inference pass over the data and
keeps column types stable from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A raw review record as the sampling job receives it.
BOOK_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The fields of one review object in a JSON Lines file.
REVIEW_JSON_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
    ]
)

# Raw lines of JSON Lines files, one row per line.
JSONL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Cleaned reviews as the vectorizing job reads them.
PREPARED_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_length", T.LongType()),
    ]
)

# A stop-word file held as a table, one row per line.
STOP_WORD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw review records from Parquet or JSON Lines with the declared schema."""
    reader = spark.read.schema(BOOK_REVIEW_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported review format: {fmt}")
