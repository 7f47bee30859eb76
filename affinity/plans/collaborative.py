"""Collaborative-filtering prediction: neighbour selection and weighted scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.numeric import quantized
from affinity.operators.interactions import (
    dedupe_distinct,
    dedupe_mean,
    leave_one_out_deviation,
    user_rating_stats,
)
from affinity.operators.text import sent_to_tasks
from affinity.session import materialize


def distinct_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of a request table.

    Scoring distinct pairs and joining back keeps a repeated request from
    taking several neighbour slots or being scored twice.
    """
    return requests.select("user_id", "business_id").distinct()


def both_directions(edges: DataFrame, a: str, b: str, left: str, right: str, more: Sequence[str] = ()) -> DataFrame:
    """Undirected edges ``(a, b, sim, more...)`` as directed rows ``(left, right, sim, more...)`` both ways."""
    fwd = edges.select(F.col(a).alias(left), F.col(b).alias(right), "sim", *more)
    rev = edges.select(F.col(b).alias(left), F.col(a).alias(right), "sim", *more)
    return fwd.unionByName(rev).filter((F.col(left) != F.col(right)) & (F.col("sim") > 0))


def top_neighbors(df: DataFrame, order, k: int, target: Sequence[str] = ("user_id", "business_id")) -> DataFrame:
    """The first ``k`` rows, in ``order``, of each ``target``, with their ``rank``."""
    w = Window.partitionBy(*target).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def common_neighbors(pairs: DataFrame, of_user: DataFrame, of_business: DataFrame) -> DataFrame:
    """``pairs`` with every ``neighbor`` that both tables hold, one for the user and one for the business.

    ``of_user`` has the columns ``user_id, neighbor, ...``, ``of_business`` has
    ``business_id, neighbor, ...``.  Each pair walks the shorter of its two lists and looks
    for its rows in the other, so many requests of a very active user don't each
    walk all that this user has.  Rows of users and businesses without a pair stay where they are.
    """
    of_user, of_business = (
        materialize(table.join(sent_to_tasks(pairs.select(key).distinct()), key, "left_semi"))
        for table, key in ((of_user, "user_id"), (of_business, "business_id"))
    )
    lengths = of_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("_of_user"))
    sized = pairs.join(lengths, "user_id").join(of_business.groupBy("business_id").agg(F.count(F.lit(1)).alias("_of_business")), "business_id")
    shorter = F.col("_of_user") <= F.col("_of_business")
    by_user = sized.filter(shorter).select(*pairs.columns).join(of_user, "user_id").join(of_business, ["business_id", "neighbor"])
    by_business = sized.filter(~shorter).select(*pairs.columns).join(of_business, "business_id").join(of_user, ["user_id", "neighbor"])
    return by_user.unionByName(by_business)


def item_neighbors(pairs: DataFrame, history: DataFrame, model: DataFrame, k: int = 10) -> DataFrame:
    """For each (user, target business): the ``k`` businesses the user rated that
    are most similar to the target.

    ``history`` has one rating per (user, business) (the mean of repeats);
    ``model`` holds undirected edges ``(b1, b2, sim)``.  Ties in similarity
    (to 1e-9) go to the smaller neighbour id.
    """
    edges = both_directions(model, "b1", "b2", "business_id", "neighbor")
    rated = history.select("user_id", F.col("business_id").alias("neighbor"), "stars")
    cands = common_neighbors(pairs, rated, edges)
    ranked = top_neighbors(cands, [quantized("sim").desc(), F.col("neighbor").asc()], k)
    return ranked.select(
        "user_id", "business_id", "neighbor", "stars", "sim", F.col("rank").cast("int").alias("rank")
    )


def item_cf_scores(pairs: DataFrame, ratings: DataFrame, model: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, business_id, stars)``: similarity-weighted mean of the top-``k`` neighbours.

    No row for a pair without history or neighbours, or with a result ≤ 0.
    """
    history = dedupe_mean(ratings)
    nb = item_neighbors(pairs, history, model, k)
    scores = nb.groupBy("user_id", "business_id").agg(
        F.try_divide(F.sum(F.col("sim") * F.col("stars")), F.sum(F.abs("sim"))).alias("stars")
    )
    return scores.filter(F.col("stars") > 0)


def user_neighbors(pairs: DataFrame, history: DataFrame, model: DataFrame, k: int = 10) -> DataFrame:
    """For each (user, target business): the ``k`` ratings of the target by the
    users most similar to the requester.

    ``history`` holds distinct (user, business, stars) triples, so a neighbour
    who gave two different ratings can take two places.  Ties go to the
    smaller neighbour id, then the smaller stars.
    """
    edges = both_directions(model, "u1", "u2", "user_id", "neighbor")
    ratings_of = history.select(F.col("user_id").alias("neighbor"), "business_id", "stars")
    cands = common_neighbors(pairs, edges, ratings_of)
    ranked = top_neighbors(
        cands, [quantized("sim").desc(), F.col("neighbor").asc(), F.col("stars").asc()], k
    )
    return ranked.select(
        "user_id", "business_id", "neighbor", "stars", "sim", F.col("rank").cast("int").alias("rank")
    )


def user_cf_scores(pairs: DataFrame, ratings: DataFrame, model: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, business_id, stars)``: the user's mean plus the similarity-weighted
    leave-one-out deviations of the top-``k`` neighbour ratings.

    With no neighbours the prediction is the user's mean.  Pairs whose user or
    business has no history get no row, nor does an exact 0; nothing is clamped.
    """
    stats = user_rating_stats(ratings)
    known_business = ratings.select("business_id").distinct()
    scored_pairs = pairs.join(stats.select("user_id"), "user_id", "left_semi").join(
        known_business, "business_id", "left_semi"
    )
    nb = user_neighbors(scored_pairs, dedupe_distinct(ratings), model, k)
    nstats = stats.select(F.col("user_id").alias("neighbor"), F.col("total").alias("_t"), F.col("n").alias("_n"))
    dev = leave_one_out_deviation(F.col("stars"), F.col("_t"), F.col("_n"))
    offsets = (
        nb.join(nstats, "neighbor")
        .groupBy("user_id", "business_id")
        .agg(F.try_divide(F.sum(F.col("sim") * dev), F.sum(F.abs("sim"))).alias("_offset"))
    )
    preds = (
        scored_pairs.join(stats.select("user_id", "mean"), "user_id")
        .join(offsets, ["user_id", "business_id"], "left")
        .select("user_id", "business_id", (F.col("mean") + F.coalesce("_offset", F.lit(0.0))).alias("stars"))
    )
    return preds.filter(F.col("stars") != 0)


def attach_requests(requests: DataFrame, scores: DataFrame, value: str = "stars") -> DataFrame:
    """One output row per request row of a scored pair (repeats repeat)."""
    return requests.join(scores, ["user_id", "business_id"]).select(
        "request_id", "user_id", "business_id", value
    )
