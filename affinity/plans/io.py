"""Model and prediction files: JSON Lines folders, written with overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_MODEL = T.StructType(
    [T.StructField("b1", T.StringType()), T.StructField("b2", T.StringType()), T.StructField("sim", T.DoubleType())]
)
USER_MODEL = T.StructType(
    [T.StructField("u1", T.StringType()), T.StructField("u2", T.StringType()), T.StructField("sim", T.DoubleType())]
)
CONTENT_MODEL = T.StructType(
    [
        T.StructField("t", T.StringType()),
        T.StructField("bid", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("words", T.ArrayType(T.StringType())),
    ]
)
RATING_PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)
CONTENT_PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("sim", T.DoubleType()),
    ]
)
RECOMMENDATIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("stars", T.DoubleType()),
    ]
)
REQUEST_SCORES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("item_stars", T.DoubleType()),
        T.StructField("user_stars", T.DoubleType()),
        T.StructField("sim", T.DoubleType()),
    ]
)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of compressed JSON Lines part files, replacing what was there."""
    df.write.mode("overwrite").option("compression", "gzip").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_similarity_model(edges: DataFrame, path: str) -> None:
    """Write ``{b1,b2,sim}`` or ``{u1,u2,sim}`` lines, one per undirected edge."""
    write_json(edges, path)


def read_similarity_model(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load item (``kind='item'``) or user edges with each pair ordered ``id1 < id2``.

    An edge stored in either direction, or twice, becomes one edge with the
    largest stored similarity; self-edges and non-positive weights are dropped.
    """
    a, b, schema = ("b1", "b2", ITEM_MODEL) if kind == "item" else ("u1", "u2", USER_MODEL)
    raw = read_json(spark, path, schema)
    return (
        raw.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)) & (F.col("sim") > 0))
        .groupBy(F.least(a, b).alias(a), F.greatest(a, b).alias(b))
        .agg(F.max("sim").alias("sim"))
    )


def write_content_model(business_profiles: DataFrame, user_profiles: DataFrame, path: str) -> None:
    """One tagged folder: ``{t:'b', bid, words}`` and ``{t:'u', uid, words}`` lines."""
    b = business_profiles.select(F.lit("b").alias("t"), F.col("business_id").alias("bid"), "words")
    u = user_profiles.select(F.lit("u").alias("t"), F.col("user_id").alias("uid"), "words")
    write_json(b.unionByName(u, allowMissingColumns=True), path)


def read_content_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Split a tagged content model into (business profiles, user profiles)."""
    raw = read_json(spark, path, CONTENT_MODEL)
    business = raw.filter(F.col("t") == "b").select(F.col("bid").alias("business_id"), "words")
    users = raw.filter(F.col("t") == "u").select(F.col("uid").alias("user_id"), "words")
    return business, users


def write_predictions(predictions: DataFrame, path: str, value: str = "stars") -> None:
    write_json(predictions.select("user_id", "business_id", value), path)


def read_predictions(spark: SparkSession, path: str, value: str = "stars") -> DataFrame:
    schema = RATING_PREDICTIONS if value == "stars" else CONTENT_PREDICTIONS
    return read_json(spark, path, schema)
