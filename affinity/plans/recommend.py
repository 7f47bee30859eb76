"""Recommendation lists without a request table, and how well they meet what users rated later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.numeric import quantized
from affinity.operators.pairs import PAIRS_PER_TASK, join_in_slices
from affinity.operators.ranking import with_rank
from affinity.operators.text import sent_to_tasks
from affinity.plans.collaborative import both_directions
from affinity.session import materialize


def recommend_items(history: DataFrame, model: DataFrame, per_user: int = 10, k: int = 10) -> DataFrame:
    """``(user_id, business_id, rank, stars)``: the ``per_user`` businesses new to each user with the best predictions.

    ``history`` has one rating per user and business, ``model`` the undirected edges
    ``(b1, b2, sim)``.  Candidates are the neighbours of what a user rated; each is
    predicted from its ``k`` most similar ones.  Equal predictions go to the
    candidate with the larger sum of similarities, then to the smaller id.

    Neighbours travel to the user as one list of numbers for each rating.  Those of the most rated
    business don't: candidates that a user has from other ratings look up their similarity to it, and
    of those that only this business brings, which all have the same prediction, the most
    similar ones are enough.
    """
    edges = both_directions(model, "b1", "b2", "neighbor", "business_id")
    names = materialize(with_rank(edges.select("business_id").distinct(), "business_id").select("business_id", F.col("rank").cast("int").alias("_b")))
    number = names.select(F.col("business_id").alias("neighbor"), F.col("_b").alias("_n"))
    edges = materialize(edges.join(names, "business_id").join(number, "neighbor").select("_n", "_b", "sim"))
    rated = materialize(history.select("user_id", F.col("business_id").alias("neighbor"), "stars").join(number, "neighbor").select("user_id", "_n", "stars"))
    most = rated.groupBy("_n").count().orderBy(F.desc("count"), "_n").first()
    hot = F.lit(most["_n"] if most else 0)

    # What the most rated business is to each of its neighbours, and their places in its own list.
    of_hot = with_rank(edges.filter(F.col("_n") == hot).select("_b", F.col("sim").alias("_hot_sim")), quantized("_hot_sim").desc(), F.col("_b"))
    of_hot = sent_to_tasks(of_hot.withColumnRenamed("rank", "_place"))

    # Each list begins with the business itself, as a sign that the user knows it.
    others = F.when(F.col("_n") != hot, F.struct("_b", "sim"))
    lists = edges.groupBy("_n").agg(F.collect_list(others).alias("_near"))
    lists = materialize(lists.select("_n", F.concat(F.array("_n"), F.col("_near._b")).alias("_ids"), F.concat(F.array(F.lit(0.0)), F.col("_near.sim")).alias("_sims")))
    rows = rated.join(lists.select("_n", F.size("_ids").alias("_size")), "_n").agg(F.sum("_size")).first()[0] or 0
    tasks = max(int(rows // PAIRS_PER_TASK) + 1, int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot_stars = rated.filter(F.col("_n") == hot).select("user_id", F.col("stars").alias("_hot_stars"))
    near = join_in_slices(rated.join(hot_stars, "user_id", "left"), lists, "_n", "user_id", "_n").repartition(tasks, "user_id")
    near = near.select("user_id", "_n", "stars", "_hot_stars", F.inline(F.arrays_zip("_ids", "_sims")).alias("_b", "sim")).join(of_hot, "_b", "left")

    # The most rated business takes its turn among the other neighbours of a candidate.
    sim, hot_sim = quantized("sim"), F.when(F.col("_hot_stars").isNotNull(), quantized("_hot_sim"))
    hot_first = F.coalesce((hot_sim > sim) | ((hot_sim == sim) & (hot < F.col("_n"))), F.lit(False))
    each = Window.partitionBy("user_id", "_b").orderBy(sim.desc(), F.col("_n").asc())
    near = near.withColumns({"_hot_first": hot_first, "_turn": F.row_number().over(each) + hot_first.cast("int")})
    kept = F.when(F.col("_turn") <= k, F.col("sim"))
    scores = near.groupBy("user_id", "_b").agg(
        F.coalesce(F.sum(kept * F.col("stars")), F.lit(0.0)).alias("_total"),
        F.coalesce(F.sum(kept), F.lit(0.0)).alias("_weight"),
        (F.min("sim") == 0).alias("_known"),
        F.first("_hot_stars").alias("_hot_stars"),
        F.when((F.count_if(~F.col("_hot_first")) < k) & F.first("_hot_stars").isNotNull(), F.first("_hot_sim")).alias("_hot_sim"),
        F.when(F.first("_hot_stars").isNotNull(), F.when(F.col("_b") == hot, 0).otherwise(F.first("_place"))).alias("_place"),
    )
    more = F.coalesce("_hot_sim", F.lit(0.0))
    weight = F.col("_weight") + more
    scores = scores.select(
        "user_id", "_b", "_known", "_hot_stars", "_place", weight.alias("_weight"),
        F.try_divide(F.col("_total") + more * F.coalesce("_hot_stars", F.lit(0.0)), weight).alias("stars"),
    )

    # Between two places of the list that a user has already lie those that nothing else brings.
    by_place = Window.partitionBy("user_id").orderBy(F.col("_place").asc_nulls_last())
    end = F.coalesce(F.lead("_place").over(by_place) - 1, F.lit(of_hot.count()))
    last = F.least(end, F.col("_place") + per_user - (F.col("_place") - F.row_number().over(by_place) + 1))
    scores = scores.withColumn("_last", last)
    gap = F.when(F.col("_last") > F.col("_place"), F.sequence(F.col("_place") + 1, "_last"))
    # Place 0 stands for the candidate itself.
    places = F.concat(F.array(F.lit(0).cast("long")), F.coalesce(gap, F.array().cast("array<long>")))
    scores = scores.withColumn("_place", F.explode(places)).filter((F.col("_place") > 0) | ~F.col("_known"))
    scores = scores.join(of_hot.select("_place", F.col("_b").alias("_new"), F.col("_hot_sim").alias("_new_sim")), "_place", "left").select(
        "user_id",
        F.coalesce("_new", "_b").alias("_b"),
        F.when(F.col("_new").isNull(), F.col("stars")).otherwise(F.col("_hot_stars")).alias("stars"),
        F.coalesce("_new_sim", "_weight").alias("_weight"),
    )
    best = Window.partitionBy("user_id").orderBy(quantized("stars").desc(), quantized("_weight").desc(), F.col("_b").asc())
    ranked = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_user)
    return ranked.join(names, "_b").select("user_id", "business_id", "rank", "stars")


def ranks_of_unseen(seen: DataFrame, n_ranks: int, per_user: int = 10) -> DataFrame:
    """``(user_id, rank)``: the ``per_user`` first of the ranks 1 to ``n_ranks`` that a user has not seen.

    ``seen`` has one row per user and rank seen, and one of rank 0 for every user.
    Nothing is joined with the ranking: between two ranks that a user has seen
    lie those that they haven't, and each gap gives at most ``per_user`` of them.
    """
    by_rank = Window.partitionBy("user_id").orderBy("rank")
    gaps = seen.select(
        "user_id",
        "rank",
        # How many ranks up to this one are unseen; the row of rank 0 is the first.
        (F.col("rank") - F.row_number().over(by_rank) + 1).alias("_unseen"),
        F.coalesce(F.lead("rank").over(by_rank) - 1, F.lit(n_ranks)).alias("_end"),
    )
    last = F.least("_end", F.col("rank") + per_user - F.col("_unseen"))
    gaps = gaps.withColumn("_last", last).filter(F.col("_last") > F.col("rank"))
    return gaps.select("user_id", F.explode(F.sequence(F.col("rank") + 1, "_last")).alias("rank"))


def list_quality(method: str, lists: DataFrame, relevant: DataFrame, keys: list[str]) -> DataFrame:
    """One row with the precision and recall of the ``lists`` of users who have a relevant pair.

    ``keys`` name a pair in both tables; ``relevant`` pairs that no list can hold have a null in them.
    """
    counted = lists.select(*keys).join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    hits = counted.join(relevant.select(*keys), keys, "left_semi")
    counts = [
        df.agg(F.count("*").alias(name)).withColumn("_k", F.lit(1)) for df, name in ((relevant, "relevant"), (counted, "recommended"), (hits, "hits"))
    ]
    return counts[0].join(counts[1], "_k").join(counts[2], "_k").select(
        F.lit(method).alias("method"),
        "relevant",
        "recommended",
        "hits",
        F.try_divide("hits", "recommended").alias("precision"),
        F.try_divide("hits", "relevant").alias("recall"),
    )


def compare_recommendations(history: DataFrame, model: DataFrame, heldout: DataFrame, per_user: int = 10) -> DataFrame:
    """Precision and recall of item-based lists and of the most reviewed businesses.

    A held-out pair is relevant if its user has a history without that business.
    """
    pairs = history.select("user_id", "business_id")
    users = heldout.select("user_id").distinct()
    relevant = (
        heldout.select("user_id", "business_id")
        .distinct()
        .join(pairs.select("user_id").distinct(), "user_id", "left_semi")
        .join(pairs, ["user_id", "business_id"], "left_anti")
    )
    judged = history.join(users, "user_id", "left_semi")
    item_lists = recommend_items(judged, model, per_user)

    raters = pairs.groupBy("business_id").agg(F.count("*").alias("_raters"))
    popular = with_rank(raters, F.col("_raters").desc(), F.col("business_id").asc()).select("business_id", F.col("rank"))
    seen = judged.select("user_id", "business_id").join(popular, "business_id").select("user_id", "rank")
    seen = seen.unionByName(judged.select("user_id").distinct().select("user_id", F.lit(0).cast("long").alias("rank")))
    popular_lists = ranks_of_unseen(seen, popular.count(), per_user)
    ranked_relevant = relevant.join(popular, "business_id", "left").select("user_id", "rank")

    return list_quality("item_cf", item_lists, relevant, ["user_id", "business_id"]).unionByName(
        list_quality("most_reviewed", popular_lists, ranked_relevant, ["user_id", "rank"])
    )
