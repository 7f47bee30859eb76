"""Jobs whose result is judged on held-out truth rather than stated exactly."""

import math

from pyspark.sql import functions as F

from affinity import jobs
from affinity.sources import tables as src


def heldout_rmse(spark, sf, predictions):
    """RMSE over held-out rows (repeats counted) against the prediction of the same pair."""
    per_pair = predictions.select("user_id", "business_id", "stars").distinct()
    assert per_pair.count() == per_pair.select("user_id", "business_id").distinct().count()
    truth = src.read_heldout(spark, sf)
    joined = truth.join(per_pair.withColumnRenamed("stars", "pred"), ["user_id", "business_id"], "left")
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pred").alias("n_pred"),
        F.sqrt(F.avg((F.col("stars") - F.col("pred")) ** 2)).alias("rmse"),
    ).first()
    return row["n"], row["n_pred"], row["rmse"]


def test_learned_predictor_covers_every_request_and_beats_the_mean(spark, sf001):
    requests = src.read_requests(spark, sf001)
    predicted = jobs.rating_predictor_learned(spark, sf001)
    rows = predicted.collect()
    assert len(rows) == requests.count()
    assert len({r["request_id"] for r in rows}) == len(rows)
    assert all(r["stars"] is not None and math.isfinite(r["stars"]) for r in rows)
    n, n_pred, rmse = heldout_rmse(spark, sf001, predicted)
    assert n == n_pred > 0
    baseline = jobs.global_mean_rmse(spark, sf001).first()["rmse"]
    assert rmse <= 0.97 * baseline
