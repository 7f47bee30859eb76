"""Small hand-worked cases for each formula and rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from affinity.operators import interactions as ia
from affinity.plans import collaborative as cf
from affinity.plans import similarity as sim

T0 = dt.datetime(2020, 1, 1)

# Ratings of the worked example: users u1..u6, businesses A..E.
GRID = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 4},
    "u2": {"A": 3, "B": 2, "C": 5, "D": 3},
    "u3": {"A": 4, "B": 5, "C": 2, "D": 5},
    "u4": {"A": 5, "B": 4},
    "u5": {"B": 3, "C": 4, "D": 1},
    "u6": {"E": 2},
}
TRUTH = [("u5", "A", 3.0), ("u4", "D", 5.0), ("u4", "C", 2.0), ("u6", "A", 4.0), ("u9", "A", 3.0), ("u1", "Z", 1.0)]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = []
    i = 0
    for u, items in GRID.items():
        for b, s in items.items():
            rows.append((f"r{i}", u, b, float(s), T0 + dt.timedelta(days=i)))
            i += 1
    return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, created_at timestamp")


@pytest.fixture(scope="module")
def truth(spark):
    return spark.createDataFrame(
        [(u, b, s, T0 + dt.timedelta(hours=i)) for i, (u, b, s) in enumerate(TRUTH)],
        "user_id string, business_id string, stars double, rated_at timestamp",
    )


def as_dict(df, a, b, v):
    return {(r[a], r[b]): r[v] for r in df.collect()}


def test_jaccard_pairs(ratings):
    got = as_dict(sim.similar_businesses_exact(ratings), "b1", "b2", "sim")
    assert got == pytest.approx({("A", "B"): 0.8, ("A", "C"): 0.6, ("A", "D"): 0.6,
                                 ("B", "C"): 0.8, ("B", "D"): 0.8, ("C", "D"): 1.0})


def test_lsh_finds_all_pairs(ratings):
    got = as_dict(sim.similar_businesses_lsh(ratings), "b1", "b2", "sim")
    assert set(got) == {("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D")}


def test_item_model(ratings):
    got = as_dict(sim.item_cf_train(ratings), "b1", "b2", "sim")
    assert got == pytest.approx({("A", "B"): 0.622543, ("A", "D"): 0.5, ("B", "D"): 0.680336}, abs=1e-6)


def test_user_model(ratings):
    got = as_dict(sim.user_cf_train_exact(ratings), "u1", "u2", "sim")
    assert got == pytest.approx({("u1", "u3"): 0.816497, ("u2", "u5"): 0.5}, abs=1e-6)


def test_repeated_ratings_policies(spark):
    rows = [("r1", "u", "b", 5.0, T0), ("r2", "u", "b", 5.0, T0 + dt.timedelta(1)), ("r3", "u", "b", 2.0, T0 + dt.timedelta(2))]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, created_at timestamp")
    assert ia.dedupe_last(df).first()["stars"] == 2.0
    assert ia.dedupe_mean(df).first()["stars"] == 4.0
    assert sorted(r["stars"] for r in ia.dedupe_distinct(df).collect()) == [2.0, 5.0]
    st = ia.user_rating_stats(df).first()
    assert (st["total"], st["n"]) == (12.0, 3)
    assert ia.filter_min_support(df, "user_id", 3).count() == 3


def test_ties_in_last_go_to_higher_stars(spark):
    rows = [("r1", "u", "b", 3.0, T0), ("r2", "u", "b", 4.0, T0)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, created_at timestamp")
    assert ia.dedupe_last(df).first()["stars"] == 4.0


def test_eleven_equal_neighbours_keep_ten_smallest(spark):
    history = spark.createDataFrame([("u", f"n{i:02d}", 3.0) for i in range(11)], "user_id string, business_id string, stars double")
    model = spark.createDataFrame([("t", f"n{i:02d}", 0.5) for i in range(11)], "b1 string, b2 string, sim double")
    pairs = spark.createDataFrame([("u", "t")], "user_id string, business_id string")
    got = sorted(r["neighbor"] for r in cf.item_neighbors(pairs, history, model).collect())
    assert got == [f"n{i:02d}" for i in range(10)]


def test_edge_direction_does_not_matter(spark, ratings, truth):
    model = sim.item_cf_train(ratings)
    flipped = model.select(F.col("b2").alias("b1"), F.col("b1").alias("b2"), "sim")
    pairs = cf.distinct_pairs(truth)
    a = as_dict(cf.item_cf_scores(pairs, ratings, model), "user_id", "business_id", "stars")
    b = as_dict(cf.item_cf_scores(pairs, ratings, flipped), "user_id", "business_id", "stars")
    assert a == b
