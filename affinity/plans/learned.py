"""A learned rating predictor: global mean plus regularised user and business offsets.

``r̂(u, b) = μ + b_u + b_b``, fitted by alternating least squares on the
offsets (each step is one grouped aggregate and one join), with shrinkage
``λ`` pulling the offsets of rarely seen users and businesses toward zero.
Unknown users or businesses get a zero offset, so every request gets a finite
prediction, clipped to the 1-5 star scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import ensure_checkpoint_dir


def _with_constant(df: DataFrame, one_row: DataFrame) -> DataFrame:
    key = F.lit(1).alias("_k")
    return df.select("*", key).join(F.broadcast(one_row.select("*", key)), "_k").drop("_k")


def fit_bias_model(
    ratings: DataFrame,
    user_shrinkage: float = 5.0,
    business_shrinkage: float = 10.0,
    iterations: int = 3,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(mean, user_offsets, business_offsets)`` as DataFrames.

    ``ratings`` holds one row per rating (user_id, business_id, stars).
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    mean = ratings.agg(F.avg("stars").alias("mu"))
    # Every iteration rereads the ratings twice: cut the lineage once, to the
    # checkpoint folder, instead of recomputing validation each time.
    base = _with_constant(ratings.select("user_id", "business_id", "stars"), mean).checkpoint()
    user_off = base.select("user_id").distinct().withColumn("bu", F.lit(0.0))
    biz_off = None
    for _ in range(iterations):
        resid = base.join(user_off, "user_id", "left").select(
            "business_id", (F.col("stars") - F.col("mu") - F.coalesce("bu", F.lit(0.0))).alias("_r")
        )
        biz_off = resid.groupBy("business_id").agg(
            (F.sum("_r") / (F.count(F.lit(1)) + F.lit(business_shrinkage))).alias("bb")
        )
        resid = base.join(biz_off, "business_id", "left").select(
            "user_id", (F.col("stars") - F.col("mu") - F.coalesce("bb", F.lit(0.0))).alias("_r")
        )
        user_off = resid.groupBy("user_id").agg(
            (F.sum("_r") / (F.count(F.lit(1)) + F.lit(user_shrinkage))).alias("bu")
        )
    return mean, user_off, biz_off


def predict_bias(requests: DataFrame, mean: DataFrame, user_off: DataFrame, biz_off: DataFrame) -> DataFrame:
    """``(request_id, user_id, business_id, stars)`` for every request row."""
    pairs = requests.select("user_id", "business_id").distinct()
    scored = (
        _with_constant(pairs, mean)
        .join(user_off, "user_id", "left")
        .join(biz_off, "business_id", "left")
        .select(
            "user_id",
            "business_id",
            F.least(
                F.greatest(
                    F.col("mu") + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bb", F.lit(0.0)), F.lit(1.0)
                ),
                F.lit(5.0),
            ).alias("stars"),
        )
    )
    return requests.join(scored, ["user_id", "business_id"]).select(
        "request_id", "user_id", "business_id", "stars"
    )
