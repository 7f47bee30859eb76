"""Similar businesses and user / item neighbourhoods built from review sets."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.interactions import dedupe_last, filter_min_support
from affinity.operators.minhash import (
    lsh_buckets,
    lsh_candidates,
    minhash_signatures,
)
from affinity.operators.pairs import (
    jaccard,
    jaccard_pairs,
    join_in_slices,
    overlap_pairs,
    positive_pearson,
    set_sizes,
)
from affinity.operators.ranking import with_rank
from affinity.session import materialize


def business_entries(ratings: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) of valid ratings."""
    return ratings.select("business_id", "user_id").distinct()


def numbered_entries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(business_id, _size, _id)`` and ``(_id, _size, _user, user_id)``: numbers instead of ids for pair searches.

    Numbers follow the order of the ids.
    """
    entries = materialize(business_entries(ratings))
    names = materialize(with_rank(set_sizes(entries, "business_id"), "business_id").withColumnRenamed("rank", "_id"))
    users = with_rank(entries.select("user_id").distinct(), "user_id").withColumnRenamed("rank", "_user")
    return names, materialize(entries.join(names, "business_id").join(users, "user_id").select("_id", "_size", "_user", "user_id"))


def _named(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``(b1, b2, sim)`` of numbered pairs ``(id1, id2, sim)``."""
    for end in ("1", "2"):
        pairs = pairs.join(names.select(F.col("_id").alias(f"id{end}"), F.col("business_id").alias(f"b{end}")), f"id{end}")
    return pairs.select("b1", "b2", "sim")


def similar_businesses_exact(ratings: DataFrame, threshold: float = 0.05) -> DataFrame:
    """``(b1, b2, sim)``: every business pair with reviewer-set Jaccard ≥ ``threshold``."""
    names, numbered = numbered_entries(ratings)
    return _named(jaccard_pairs(numbered.select("_id", "_user"), "_id", "_user", threshold), names)


def business_signatures(ratings: DataFrame, num_hashes: int = 70, seed: int = 42) -> DataFrame:
    return minhash_signatures(ratings.select("business_id", "user_id"), "business_id", "user_id", num_hashes, seed)


def business_lsh_candidates(
    ratings: DataFrame, num_hashes: int = 70, bands: int = 70, seed: int = 42
) -> DataFrame:
    """``(b1, b2, n_bands)``: business pairs sharing a bucket in some band."""
    buckets = lsh_buckets(business_signatures(ratings, num_hashes, seed), "business_id", num_hashes, bands)
    return lsh_candidates(buckets, "business_id").select(
        F.col("id1").alias("b1"), F.col("id2").alias("b2"), "n_bands"
    )


def similar_businesses_lsh(
    ratings: DataFrame,
    threshold: float = 0.05,
    num_hashes: int = 70,
    bands: int = 70,
    seed: int = 42,
) -> DataFrame:
    """``(b1, b2, sim)``: MinHash/LSH candidates confirmed by exact Jaccard.

    LSH may miss pairs but never adds a wrong one, since every candidate is
    checked against the full reviewer sets.  Businesses and users are numbered
    first, so a candidate is two numbers, and the smaller of its two sets travels to
    the larger one as a list of numbers.
    """
    names, numbered = numbered_entries(ratings)
    buckets = lsh_buckets(minhash_signatures(numbered, "_id", "user_id", num_hashes, seed), "_id", num_hashes, bands)
    cands = lsh_candidates(buckets.join(names.select("_id", "_size"), "_id"), "_id", "_size", threshold)

    sets = materialize(numbered.groupBy("_id").agg(F.collect_list(F.col("_user").cast("int")).alias("_users")))
    first_small = F.col("size1") <= F.col("size2")
    small, large = (F.when(c, F.col("id1")).otherwise(F.col("id2")) for c in (first_small, ~first_small))
    checked = cands.select("id1", "id2", "size1", "size2", small.alias("_small"), large.alias("_large"))
    for end in ("_small", "_large"):
        checked = checked.join(sets.select(F.col("_id").alias(end), F.col("_users").alias(f"{end}_users")), end)
    sim = jaccard(F.size(F.array_intersect("_small_users", "_large_users")), F.col("size1"), F.col("size2"))
    similar = checked.select("id1", "id2", sim.alias("sim")).filter(F.col("sim") >= F.lit(threshold))
    return _named(similar, names)


def recall_by_band_width(expected: DataFrame, signatures: DataFrame, widths: Sequence[int], num_hashes: int = 70) -> DataFrame:
    """``(width, bands, tp, fn, recall)`` of the banded search, for bands of each of the ``widths``.

    Two businesses meet in a bucket if their signatures agree in all places of a
    band.  So the signatures of each expected pair are compared place by place, once
    for all widths, and no bucket is ever filled.
    """
    places = signatures.select("business_id", F.col("signature").cast("array<int>").alias("signature"))
    both = expected.select("b1", "b2")
    for end in ("1", "2"):
        both = both.join(places.select(F.col("business_id").alias(f"b{end}"), F.col("signature").alias(f"s{end}")), f"b{end}")
    agree = both.select(F.zip_with("s1", "s2", lambda x, y: x == y).alias("agree"))

    def met(width: int) -> Column:
        bands = [F.forall(F.slice("agree", start + 1, width), lambda same: same) for start in range(0, num_hashes, width)]
        return functools.reduce(operator.or_, bands)

    counts = agree.agg(F.count("*").alias("n"), *[F.count_if(met(w)).alias(f"w{w}") for w in widths])
    rows = [F.struct(F.lit(w).alias("width"), F.lit(-(-num_hashes // w)).alias("bands"), F.col(f"w{w}").alias("tp")) for w in widths]
    return counts.select("n", F.inline(F.array(*rows))).select(
        "width", "bands", "tp", (F.col("n") - F.col("tp")).alias("fn"), F.try_divide("tp", "n").alias("recall")
    )


def co_rated_business_pairs(ratings: DataFrame, min_common: int = 3) -> DataFrame:
    """``(b1, b2, n, jaccard)`` for business pairs with ≥ ``min_common`` shared reviewers."""
    pairs = overlap_pairs(business_entries(ratings), "business_id", "user_id", min_common)
    return pairs.select(
        F.col("id1").alias("b1"),
        F.col("id2").alias("b2"),
        "n",
        jaccard(F.col("n"), F.col("size1"), F.col("size2")).alias("jaccard"),
    )


def item_cf_train(ratings: DataFrame, min_common: int = 3, order_col: str = "created_at") -> DataFrame:
    """Item-item model ``(b1, b2, sim)``: positive Pearson over ≥ ``min_common`` common raters.

    Businesses with fewer than ``min_common`` rows cannot qualify and are
    dropped first; repeated ratings of a pair resolve to the most recent.
    """
    supported = filter_min_support(ratings, "business_id", min_common)
    last = dedupe_last(supported, order_col)
    pairs = overlap_pairs(last, "business_id", "user_id", min_common, value="stars")
    ok, sim = positive_pearson(pairs)
    return pairs.filter(ok).select(F.col("id1").alias("b1"), F.col("id2").alias("b2"), sim.alias("sim"))


def updated_item_model(model: DataFrame, before: DataFrame, after: DataFrame, min_common: int = 3) -> DataFrame:
    """The item model of the ratings ``after``, from the ``model`` of the ratings ``before``.

    Both have one rating per user and business.  A new, changed or withdrawn rating
    touches the pairs of its business with all others of its user.  Only those pairs get
    a new similarity; all other edges stay as they are.
    """
    pair = ["user_id", "business_id"]
    old = before.select(*pair, F.col("stars").alias("_old"))
    both = materialize(after.select(*pair, "stars").join(old, pair, "full_outer"))
    changed = both.filter(~F.col("stars").eqNullSafe(F.col("_old"))).select(*pair)
    others = both.select("user_id", F.col("business_id").alias("_other"))
    met = join_in_slices(changed, others, "user_id", "business_id", "_other").filter("business_id <> _other")
    touched = materialize(met.select(F.least("business_id", "_other").alias("id1"), F.greatest("business_id", "_other").alias("id2")).distinct())
    ratings = both.filter("stars is not null").select(*pair, "stars")
    pairs = overlap_pairs(ratings, "business_id", "user_id", min_common, value="stars")
    ok, sim = positive_pearson(pairs)
    new = pairs.filter(ok).join(touched, ["id1", "id2"], "left_semi").select(F.col("id1").alias("b1"), F.col("id2").alias("b2"), sim.alias("sim"))
    stale = touched.select(F.col("id1").alias("b1"), F.col("id2").alias("b2"))
    return model.select("b1", "b2", "sim").join(stale, ["b1", "b2"], "left_anti").unionByName(new)


def user_entries(ratings: DataFrame, min_rows: int = 3, order_col: str = "created_at") -> DataFrame:
    """Most recent (user, business, stars) of users with ≥ ``min_rows`` valid rows."""
    return dedupe_last(filter_min_support(ratings, "user_id", min_rows), order_col)


def user_pair_stats(ratings: DataFrame, min_common: int = 3) -> DataFrame:
    """Exact overlap, sizes and rating sums of user pairs sharing ≥ ``min_common`` businesses."""
    entries = user_entries(ratings, min_common)
    return overlap_pairs(entries, "user_id", "business_id", min_common, value="stars")


def co_rated_user_pairs(ratings: DataFrame, min_common: int = 3, min_jaccard: float = 0.01) -> DataFrame:
    pairs = user_pair_stats(ratings, min_common).withColumn(
        "jaccard", jaccard(F.col("n"), F.col("size1"), F.col("size2"))
    )
    return pairs.filter(F.col("jaccard") >= F.lit(min_jaccard)).select(
        F.col("id1").alias("u1"), F.col("id2").alias("u2"), "n", "jaccard"
    )


def user_pearson_pairs(ratings: DataFrame, min_common: int = 3) -> DataFrame:
    pairs = user_pair_stats(ratings, min_common)
    ok, sim = positive_pearson(pairs)
    return pairs.filter(ok).select(
        F.col("id1").alias("u1"), F.col("id2").alias("u2"), "n", sim.alias("sim")
    )


def user_cf_train_exact(ratings: DataFrame, min_common: int = 3, min_jaccard: float = 0.01) -> DataFrame:
    """User-user model ``(u1, u2, sim)`` without candidate pruning."""
    pairs = user_pair_stats(ratings, min_common)
    ok, sim = positive_pearson(pairs)
    keep = ok & (jaccard(F.col("n"), F.col("size1"), F.col("size2")) >= F.lit(min_jaccard))
    return pairs.filter(keep).select(F.col("id1").alias("u1"), F.col("id2").alias("u2"), sim.alias("sim"))


def user_signatures(ratings: DataFrame, min_rows: int = 3, num_hashes: int = 70, seed: int = 42) -> DataFrame:
    kept = filter_min_support(ratings.select("user_id", "business_id"), "user_id", min_rows)
    return minhash_signatures(kept, "user_id", "business_id", num_hashes, seed)


def user_lsh_candidates(
    ratings: DataFrame, min_rows: int = 3, num_hashes: int = 70, bands: int = 70, seed: int = 42
) -> DataFrame:
    """``(u1, u2, n_bands)``: user pairs whose signatures share a band."""
    buckets = lsh_buckets(user_signatures(ratings, min_rows, num_hashes, seed), "user_id", num_hashes, bands)
    return lsh_candidates(buckets, "user_id").select(
        F.col("id1").alias("u1"), F.col("id2").alias("u2"), "n_bands"
    )
