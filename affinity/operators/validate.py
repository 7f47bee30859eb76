"""Current versions of reviews, validation, and the quarantine of rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize

REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "text",
    "useful",
    "created_at",
    "ingested_at",
)
RATING_COLUMNS = ("review_id", "user_id", "business_id", "stars", "created_at")


# Most ids of repeated reviews that are sent to every task; with more of them, all reviews are shuffled.
BROADCAST_REPEATED = 1_000_000


def current_versions(reviews: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS, broadcast_limit: int = BROADCAST_REPEATED) -> DataFrame:
    """Per review_id the row with the greatest ``ingested_at``.

    Nearly every review arrives once and stays where it is read.  Only those whose id
    occurs again, found by a count over hashes of the ids, are shuffled: the rows with
    the newest ``ingested_at`` of their review are kept, and redelivered copies among them,
    which are equal in every column, collapse in a hash ``distinct``.
    """
    keep = list(dict.fromkeys(["review_id", "ingested_at", *columns]))
    rows = reviews.select(*keep).filter("review_id is not null and ingested_at is not null")
    code = F.xxhash64("review_id")
    repeated = materialize(reviews.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_code"))
    if repeated.count() > broadcast_limit:
        return _newest(rows).select(*columns)
    repeats = code == F.col("_code")
    once = rows.join(F.broadcast(repeated), repeats, "left_anti")
    return once.unionByName(_newest(rows.join(F.broadcast(repeated), repeats, "left_semi"))).select(*columns)


def _newest(rows: DataFrame) -> DataFrame:
    """The distinct rows with the greatest ``ingested_at`` of their review_id."""
    latest = rows.groupBy("review_id").agg(F.max("ingested_at").alias("ingested_at"))
    return rows.join(latest, ["review_id", "ingested_at"], "left_semi").distinct()


def rejection_reason() -> Column:
    """The first failing check of a review row, or null when it is usable."""
    stars = F.col("stars")
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("business_id").isNull(), F.lit("missing_business"))
        .when(stars.isNull(), F.lit("missing_stars"))
        .when(~stars.between(1.0, 5.0), F.lit("stars_out_of_range"))
    )


def is_valid() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & F.col("stars").isNotNull()
        & F.col("stars").between(1.0, 5.0)
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Current versions that pass validation, all eight columns unchanged."""
    return current_versions(reviews).filter(is_valid())


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Current versions that fail validation, with the first failing reason."""
    current = current_versions(reviews, ("review_id", "user_id", "business_id", "stars", "ingested_at"))
    return (
        current.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("review_id", "user_id", "business_id", "stars", "reason")
    )


def valid_ratings(reviews: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Valid review rows, reduced to the columns a rating job needs."""
    needed = list(dict.fromkeys(["review_id", "user_id", "business_id", "stars", *columns, "ingested_at"]))
    return current_versions(reviews, needed).filter(is_valid()).select(*columns)


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Trim Unicode white space, drop blank entries, keep each word once (case kept)."""
    trimmed = F.regexp_replace(
        F.col("word"), r"^[\p{Z}\x09-\x0d\x1c-\x1f\x85]+|[\p{Z}\x09-\x0d\x1c-\x1f\x85]+$", ""
    )
    return (
        stop_words.select(trimmed.alias("word"))
        .filter(F.col("word").isNotNull() & (F.length("word") > 0))
        .distinct()
    )
