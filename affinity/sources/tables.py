"""Readers for the review tables, each with a declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REVIEW_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

HELDOUT_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "reviews": REVIEWS,
    "review_feed": REVIEW_FEED,
    "heldout_ratings": HELDOUT_RATINGS,
    "score_requests": SCORE_REQUESTS,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Only the columns a plan uses are read and filters reach the Parquet scan,
    because the schema is given up front and nothing is inferred.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_feed")


def read_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heldout_ratings")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed as a streaming source over its file or its folder of part files."""
    return spark.readStream.schema(REVIEW_FEED).parquet(f"{data_dir}/review_feed.parquet*")


def files_state(spark: SparkSession, *paths: str) -> str:
    """A checksum of the files under ``paths``: names, sizes and times of change, not their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.bit_xor("h"), F.count("*")).first()
    return f"{(row[0] or 0) & (1 << 64) - 1:016x}x{row[1]}"


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of the table ``name`` from JSON Lines: one object on each line of a file or a folder of files.

    The job fails on a line that isn't exactly one object with values of the table's types, and on an
    object that lacks one of the table's fields; a field may be null.  Further fields are ignored.
    """
    schema = SCHEMAS[name]
    # Inside a list, text after the object is an error too.
    rows = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(schema), {"mode": "FAILFAST"})
    fields = F.array(*[F.lit(f) for f in schema.fieldNames()])
    missing = F.array_except(fields, F.coalesce(F.json_object_keys("value"), F.array().cast("array<string>")))
    fault = F.when(F.size("rows") != 1, F.lit("not one JSON object")).when(
        F.size("missing") > 0, F.concat(F.lit("missing field "), F.array_join("missing", ", "))
    )
    lines = spark.read.text(path).select("value", rows.alias("rows"), missing.alias("missing"))
    checked = F.when(fault.isNotNull(), F.raise_error(F.concat(fault, F.lit(" in line: "), F.left("value", F.lit(200))))).otherwise(F.get("rows", F.lit(0)))
    return lines.select(checked.alias("row")).select("row.*")


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from text files with one word on each line."""
    return spark.read.text(path).select(F.col("value").alias("word"))
