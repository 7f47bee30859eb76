"""Classifying review-feed lines: accepted reviews and rejects with a reason.

Each payload is parsed once into a VARIANT, so the JSON type of every field
(string, number, null, missing) is known exactly and no field is coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_FIELDS = ("review_id", "user_id", "business_id")
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

ACCEPTED_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "text",
    "created_at",
    "received_at",
    "feed_offset",
)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(_field(v, name)), F.lit("MISSING"))


def parse_date(text: Column) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' string read as a UTC instant, or null when invalid."""
    shaped = text.rlike(DATE_SHAPE)
    return F.when(shaped, F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(DATE_FORMAT)))


def classify_feed_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed review columns and ``reason`` (null when accepted).

    Checks, first failure wins: ``malformed`` (not a JSON object),
    ``missing_id`` (an id missing, null or not a string), ``bad_stars`` (stars
    missing, null, not a number or outside [1, 5]) and ``bad_date``.
    """
    v = F.try_parse_json(F.col("payload"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    # The parser ignores text after the object; inside a list or an object such text is an error.
    for before, after in (("[", "]"), ('{"v":', "}")):
        is_object = is_object & F.try_parse_json(F.concat(F.lit(before), "payload", F.lit(after))).isNotNull()
    ids_ok = F.lit(True)
    for name in ID_FIELDS:
        ids_ok = ids_ok & (_json_type(v, name) == F.lit("STRING"))
    stars = F.try_variant_get(v, "$.stars", "double")
    stars_ok = _json_type(v, "stars").rlike(NUMBER_TYPES) & F.coalesce(stars.between(1.0, 5.0), F.lit(False))
    date_text = F.when(_json_type(v, "date") == F.lit("STRING"), F.try_variant_get(v, "$.date", "string"))
    created = parse_date(date_text)
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(~ids_ok, F.lit("missing_id"))
        .when(~stars_ok, F.lit("bad_stars"))
        .when(created.isNull(), F.lit("bad_date"))
    )
    return feed.select(
        "feed_offset",
        "received_at",
        "payload",
        *[F.try_variant_get(v, f"$.{n}", "string").alias(n) for n in ID_FIELDS],
        stars.alias("stars"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        created.alias("created_at"),
        reason.alias("reason"),
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "feed_offset", "received_at", "payload", "reason"
    )


def latest_per_review(accepted: DataFrame) -> DataFrame:
    """Per review_id the accepted line with the greatest feed_offset.

    A max aggregate, so redeliveries count once and a later revision replaces
    an earlier one regardless of the order or batches the lines came in.
    """
    payload = [c for c in ACCEPTED_COLUMNS if c not in ("review_id", "feed_offset")]
    latest = F.max(F.struct(F.col("feed_offset"), *[F.col(c) for c in payload])).alias("_v")
    return accepted.groupBy("review_id").agg(latest).select(
        "review_id", *[F.col(f"_v.{c}").alias(c) for c in ACCEPTED_COLUMNS if c != "review_id"]
    ).select(*ACCEPTED_COLUMNS)


def merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert feed reviews into a clean review table by review_id.

    An update whose ``received_at`` is at or after the base row's
    ``ingested_at`` replaces it (keeping the base ``useful``); an older update
    is ignored; a new review_id is inserted with ``useful = 0``.  Merging the
    same updates again gives the same table.
    """
    u = updates.select(
        "review_id",
        F.col("user_id").alias("_u_user"),
        F.col("business_id").alias("_u_business"),
        F.col("stars").alias("_u_stars"),
        F.col("text").alias("_u_text"),
        F.col("created_at").alias("_u_created"),
        F.col("received_at").alias("_u_received"),
    )
    joined = base.join(u, "review_id", "full_outer")
    take = F.col("_u_received").isNotNull() & (
        F.col("ingested_at").isNull() | (F.col("_u_received") >= F.col("ingested_at"))
    )

    def pick(update_col: str, base_col: str) -> Column:
        return F.when(take, F.col(update_col)).otherwise(F.col(base_col))

    return joined.select(
        "review_id",
        pick("_u_user", "user_id").alias("user_id"),
        pick("_u_business", "business_id").alias("business_id"),
        pick("_u_stars", "stars").alias("stars"),
        pick("_u_text", "text").alias("text"),
        F.coalesce(F.col("useful"), F.lit(0)).cast("long").alias("useful"),
        pick("_u_created", "created_at").alias("created_at"),
        pick("_u_received", "ingested_at").alias("ingested_at"),
    )
