"""Preparing interactions: id dictionaries, support filters, deduplication,
per-entity sets and rating vectors, per-user statistics and centring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.ranking import with_rank


def index_ids(df: DataFrame, col: str, buckets: int = 4096) -> DataFrame:
    """Dense codes 0..n-1 for the distinct values of ``col``.

    Ids are spread over a fixed number of hash buckets; each bucket numbers
    its ids in string order, and a bucket's codes start after the ids of all
    lower buckets.  Only the small table of bucket sizes is combined in one
    place, so the coding is distributed, and it is stable across runs because
    it depends on nothing but the ids.
    """
    ids = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ids = ids.withColumn("_bucket", F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int"))
    local = ids.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1
    )
    sizes = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    return local.join(F.broadcast(offsets), "_bucket").select(
        col, (F.col("_offset") + F.col("_rn")).cast("long").alias("idx")
    )


def filter_min_support(ratings: DataFrame, key: str, min_rows: int = 3) -> DataFrame:
    """Rows whose ``key`` has at least ``min_rows`` rows, repeats counted."""
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keep = counts.filter(F.col("_n") >= min_rows).select(key)
    return ratings.join(keep, key, "left_semi")


def dedupe_last(ratings: DataFrame, order_col: str = "created_at") -> DataFrame:
    """One rating per (user, business): the stars of the greatest ``order_col``,
    ties to the higher stars."""
    latest = F.max(F.struct(F.col(order_col), F.col("stars"))).alias("_v")
    return ratings.groupBy("user_id", "business_id").agg(latest).select(
        "user_id", "business_id", F.col("_v.stars").alias("stars")
    )


def dedupe_mean(ratings: DataFrame) -> DataFrame:
    """One rating per (user, business): the mean of its rows."""
    return ratings.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))


def dedupe_distinct(ratings: DataFrame) -> DataFrame:
    """Distinct (user, business, stars) triples."""
    return ratings.select("user_id", "business_id", "stars").distinct()


def interaction_sets(ratings: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """Per ``key`` the sorted distinct ``member`` values, as array ``name`` with its size."""
    pairs = ratings.select(key, member).distinct()
    return pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(member)).alias(name),
        F.count(F.lit(1)).alias("size"),
    )


def rating_vectors(ratings: DataFrame, key: str, member: str, order_col: str = "created_at") -> DataFrame:
    """Per ``key`` a map from ``member`` to its most recent stars, with its size."""
    last = dedupe_last(ratings, order_col)
    return last.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(member, "stars"))).alias("ratings"),
        F.count(F.lit(1)).alias("n"),
    )


def in_chunks(entries: DataFrame, key: str, member: str, name: str, chunk_rows: int = 1000) -> DataFrame:
    """Per ``key`` its entries by ``member``, cut into lists of ``chunk_rows``: ``(key, chunk, name)``.

    ``entries`` has one row per key and member.  The lists, numbered from 0, hold a
    struct of all columns but the key.  No row grows with the data, and no task has
    to sort all entries of a key.
    """
    ranked = with_rank(entries, key, member)
    first = ranked.groupBy(key).agg(F.min("rank").alias("_first"))
    chunk = F.floor((F.col("rank") - F.col("_first")) / chunk_rows).cast("int")
    columns = [member, *[c for c in entries.columns if c not in (key, member)]]
    return ranked.join(first, key).groupBy(key, chunk.alias("chunk")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user the sum, count and mean of stars over all rows, repeats included."""
    return (
        ratings.groupBy("user_id")
        .agg(F.sum("stars").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def leave_one_out_deviation(stars, total, n):
    """``stars − (total − stars)/(n − 1)``, or ``stars`` when it is the user's only row."""
    return F.when(n > 1, stars - (total - stars) / (n - 1)).otherwise(stars)


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct (user, business, stars) triples with the rater's leave-one-out deviation."""
    stats = user_rating_stats(ratings).select("user_id", "total", "n")
    return (
        dedupe_distinct(ratings)
        .join(stats, "user_id")
        .select(
            "user_id",
            "business_id",
            "stars",
            leave_one_out_deviation(F.col("stars"), F.col("total"), F.col("n")).alias("deviation"),
        )
    )
