"""Recommendation lists and stored models on small tables, made up for the tests."""

import random
from collections import defaultdict

import pytest

from affinity import jobs
from affinity.operators.pairs import join_in_slices
from affinity.operators.ranking import with_rank
from affinity.plans import io
from affinity.plans import recommend as rc
from affinity.sources import versioned
from pyspark.sql import functions as F

PAIR = "user_id string, business_id string"


def random_case(seed):
    """Ratings and edges with many ties; one business that nearly all rate, and one user who rates nearly all."""
    draw = random.Random(seed)
    users, businesses = [f"u{i}" for i in range(25)], [f"b{i:02d}" for i in range(30)]
    rated = {(u, b): float(draw.randint(1, 3)) for u in users for b in businesses if draw.random() < 0.15 or b == "b00" or u == "u0"}
    del rated["u0", "b07"], rated["u1", "b00"]
    edges = {(a, b): draw.choice([0.25, 0.5, 1.0]) for a in businesses for b in businesses if a < b and draw.random() < 0.5}
    return rated, edges


def lists_of(rated, edges, k, per_user):
    sims = defaultdict(dict)
    for (a, b), sim in edges.items():
        sims[a][b] = sims[b][a] = sim
    out = {}
    for user in {u for u, _ in rated}:
        found = []
        for b in sims:
            near = sorted((-sims[b][n], n) for n in sims[b] if (user, n) in rated)[:k]
            if near and (user, b) not in rated:
                weight = -sum(s for s, _ in near)
                found.append((-round(sum(-s * rated[user, n] for s, n in near) / weight, 9), -weight, b))
        for rank, (stars, _, b) in enumerate(sorted(found)[:per_user], 1):
            out[user, b] = (rank, pytest.approx(-stars))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_lists_equal_brute_force(spark, seed):
    rated, edges = random_case(seed)
    history = spark.createDataFrame([(*pair, stars) for pair, stars in rated.items()], f"{PAIR}, stars double")
    model = spark.createDataFrame([(*pair, sim) for pair, sim in edges.items()], "b1 string, b2 string, sim double")
    got = {(r.user_id, r.business_id): (r["rank"], r.stars) for r in rc.recommend_items(history, model, per_user=4, k=3).collect()}
    assert got == lists_of(rated, edges, 3, 4)

    # Held-out pairs: seen before, of an unknown user, of an unknown business, and repeated.
    heldout = [*random.Random(seed).choices([(u, b) for u in ("u0", "u1", "u2") for b in ("b00", "b07", "b11", "b12", "new")], k=12), ("u99", "b00")]
    known = {u for u, _ in rated}
    relevant = {p for p in heldout if p[0] in known and p not in rated}
    raters = defaultdict(int)
    for _, b in rated:
        raters[b] += 1
    popular = sorted(raters, key=lambda b: (-raters[b], b))
    judged = {u for u, _ in relevant}
    most = {(u, b) for u in judged for b in [b for b in popular if (u, b) not in rated][:10]}
    item = {p for p in lists_of(rated, edges, 10, 10) if p[0] in judged}
    rows = rc.compare_recommendations(history, model, spark.createDataFrame(heldout, PAIR)).collect()
    for method, entries in (("item_cf", item), ("most_reviewed", most)):
        (row,) = [r for r in rows if r.method == method]
        hits = len(entries & relevant)
        assert tuple(row)[1:] == (len(relevant), len(entries), hits, hits / len(entries), hits / len(relevant))


def test_raters_and_neighbors_of_the_most_rated_business_are_not_paired(spark, monkeypatch):
    # A made-up crowd that rated one business only, which is related to all others.
    businesses = [f"b{i:03d}" for i in range(100)]
    rated = {(f"u{i:03d}", "hot"): float(i % 5 + 1) for i in range(100)} | {("u000", "b001"): 5.0, ("u001", "b099"): 1.0}
    edges = {(b, "hot"): 1 / (2 + i % 50) for i, b in enumerate(businesses)} | {("b000", "b001"): 0.5, ("b002", "b099"): 0.5}
    history = spark.createDataFrame([(*pair, stars) for pair, stars in rated.items()], f"{PAIR}, stars double")
    model = spark.createDataFrame([(*pair, sim) for pair, sim in edges.items()], "b1 string, b2 string, sim double")
    met = []

    def counted(*args):
        rows = join_in_slices(*args)
        met.append(rows.count())
        return rows

    monkeypatch.setattr(rc, "join_in_slices", counted)
    got = {(r.user_id, r.business_id): (r["rank"], r.stars) for r in rc.recommend_items(history, model).collect()}
    assert got == lists_of(rated, edges, 10, 10)
    assert met == [len(rated)]


def test_no_lists_give_null_precision(spark):
    history = spark.createDataFrame([("u", "b", 3.0)], f"{PAIR}, stars double")
    model = spark.createDataFrame([], "b1 string, b2 string, sim double")
    rows = rc.compare_recommendations(history, model, spark.createDataFrame([("u", "b")], PAIR)).collect()
    assert sorted(map(tuple, rows)) == [("item_cf", 0, 0, 0, None, None), ("most_reviewed", 0, 0, 0, None, None)]


def test_join_in_slices_equals_a_plain_join(spark):
    left = spark.createDataFrame([("hot", i) for i in range(40)] + [("l", 1), ("both", 1)], "k string, x int")
    right = spark.createDataFrame([("hot", i) for i in range(25)] + [("r", 1), ("both", 1), ("both", 2)], "k string, y int")
    got = sorted(map(tuple, join_in_slices(left, right, "k", "x", "y", slice_rows=7).collect()))
    assert got == sorted(map(tuple, left.join(right, "k").collect())) and len(got) == 1002


def test_ranks_over_several_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), "id").repartition(5)
    got = {r["rank"]: (r.a, r.id) for r in with_rank(rows, F.col("a").desc(), F.col("id")).collect()}
    assert got == dict(enumerate(sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1])), 1))


def test_a_new_version_leaves_open_tables_alone(spark, tmp_dir):
    root = f"{tmp_dir}/result"
    assert versioned.current_path(spark, root) is None
    versioned.publish(spark.range(3), root, label="one")
    first = versioned.read_current(spark, root, spark.range(1).schema)
    versioned.publish(spark.range(5), root, label="two")
    assert first.count() == 3 and versioned.read_current(spark, root, spark.range(1).schema).count() == 5
    assert versioned.current_path(spark, root, "one") is None and versioned.current_path(spark, root, "two")

    def fail(path):
        raise RuntimeError

    with pytest.raises(RuntimeError):
        versioned.publish_with(spark, root, fail)
    assert versioned.read_current(spark, root, spark.range(1).schema).count() == 5


def test_stored_models_score_with_new_ratings(spark, tmp_dir):
    io.write_similarity_model(spark.createDataFrame([("a", "b", 0.5)], "b1 string, b2 string, sim double"), f"{tmp_dir}/item")
    io.write_similarity_model(spark.createDataFrame([("u", "v", 1.0)], "u1 string, u2 string, sim double"), f"{tmp_dir}/user")
    io.write_content_model(
        spark.createDataFrame([("a", ["soup", "good"])], "business_id string, words array<string>"),
        spark.createDataFrame([("u", ["soup", "soup"])], "user_id string, words array<string>"),
        f"{tmp_dir}/content",
    )
    requests = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "zz"), (4, "new", "a")], f"request_id long, {PAIR}")
    ratings = [("1", "u", "b", 4.0), ("2", "v", "a", 1.0), ("3", "v", "b", 3.0)]

    def scores(rows):
        table = spark.createDataFrame(rows, f"review_id string, {PAIR}, stars double")
        result = jobs.score_requests(requests, table, f"{tmp_dir}/item", f"{tmp_dir}/user", f"{tmp_dir}/content")
        return {r.request_id: tuple(r)[3:] for r in result.collect()}

    sim = pytest.approx(0.5**0.5)
    assert scores(ratings) == {1: (4.0, 2.0, sim), 2: (4.0, 2.0, sim), 3: (None, None, 0.0), 4: (None, None, 0.0)}
    # A rating that arrives later moves the predictions, and makes a user known.
    later = scores([*ratings, ("4", "new", "b", 2.0)])
    assert later == {1: (4.0, 2.0, sim), 2: (4.0, 2.0, sim), 3: (None, None, 0.0), 4: (2.0, 2.0, 0.0)}
