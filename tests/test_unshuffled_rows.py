"""Rows that stay where they are read, on made-up tables."""

import pytest

from affinity.operators import validate
from affinity.plans import collaborative as cf

REVIEWS = "review_id string, user_id string, stars double, ingested_at int"


@pytest.fixture
def no_small_tables(spark):
    """Only tables that are sent to all tasks on purpose are broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_only_repeated_reviews_are_shuffled(spark, monkeypatch):
    once = [(f"r{i}", "u", 3.0, 1) for i in range(50)]
    again = [("a", "u", 1.0, 1), ("a", "v", 2.0, 2), ("b", None, 4.0, 5), ("b", None, 4.0, 5)]
    reviews = spark.createDataFrame([*once, *again, (None, "u", 1.0, 1), ("late", "u", 1.0, None)], REVIEWS)
    columns = ("review_id", "user_id", "stars")
    expected = sorted([r[:3] for r in once] + [("a", "v", 2.0), ("b", None, 4.0)])
    assert sorted(map(tuple, validate.current_versions(reviews, columns, broadcast_limit=0).collect())) == expected

    shuffled, newest = [], validate._newest
    monkeypatch.setattr(validate, "_newest", lambda rows: shuffled.append(rows.count()) or newest(rows))
    assert sorted(map(tuple, validate.current_versions(reviews, columns).collect())) == expected
    assert shuffled == [len(again)]


def test_edges_and_ratings_without_a_request_stay_where_they_are(spark, monkeypatch):
    stored, store = [], cf.materialize
    monkeypatch.setattr(cf, "materialize", lambda rows: stored.append(rows.count()) or store(rows))
    pairs = spark.createDataFrame([("u1", "b1"), ("u1", "b2"), ("new", "b1")], "user_id string, business_id string")
    history = spark.createDataFrame([(f"u{i}", f"b{j}", 4.0) for i in range(10) for j in (3, 4)], "user_id string, business_id string, stars double")
    model = spark.createDataFrame([(f"b{i}", f"b{i + 2}", 0.5) for i in range(1, 30)], "b1 string, b2 string, sim double")
    found = cf.item_neighbors(pairs, history, model)
    assert sorted(map(tuple, found.collect())) == [("u1", "b1", "b3", 4.0, 0.5, 1), ("u1", "b2", "b4", 4.0, 0.5, 1)]
    # The two ratings of u1, and the edges of b1 and b2.
    assert stored == [2, 2]
