"""Properties checked against brute force on small generated rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from affinity.operators import interactions as ia
from affinity.operators.pairs import overlap_pairs, pairs_within_groups
from affinity.plans import similarity as sim


def random_entries(seed, n_keys=40, n_members=25, hot=("m0",)):
    rng = random.Random(seed)
    rows = set()
    for k in range(n_keys):
        for m in rng.sample(range(n_members), rng.randint(0, 12)):
            rows.add((f"k{k:02d}", f"m{m}", float(rng.randint(1, 5))))
        for h in hot:
            if rng.random() < 0.8:
                rows.add((f"k{k:02d}", h, float(rng.randint(1, 5))))
    dedup = {}
    for k, m, s in rows:
        dedup[(k, m)] = s
    return [(k, m, s) for (k, m), s in dedup.items()]


def brute_overlap(rows, t):
    sets, vals = {}, {}
    for k, m, s in rows:
        sets.setdefault(k, set()).add(m)
        vals[(k, m)] = s
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = sets[a] & sets[b]
        if len(common) >= t:
            xs = [vals[(a, m)] for m in common]
            ys = [vals[(b, m)] for m in common]
            out[(a, b)] = (len(common), sum(xs), sum(ys), sum(x * y for x, y in zip(xs, ys)))
    return out


@pytest.mark.parametrize("seed,t", [(1, 3), (2, 3), (3, 2), (4, 4), (5, 1)])
def test_overlap_pairs_equal_brute_force(spark, seed, t):
    rows = random_entries(seed)
    df = spark.createDataFrame(rows, "key string, member string, v double")
    got = {
        (r["id1"], r["id2"]): (r["n"], r["sx"], r["sy"], r["sxy"])
        for r in overlap_pairs(df, "key", "member", t, value="v").collect()
    }
    assert got == brute_overlap(rows, t)


@pytest.mark.parametrize("seed,t,hot_rows", [(1, 3, 10), (2, 3, 4), (3, 2, 12), (4, 4, 0)])
def test_overlap_pairs_with_popular_members_put_aside(spark, seed, t, hot_rows):
    rows = random_entries(seed, hot=("m0", "h1", "h2", "h3"))
    df = spark.createDataFrame(rows, "key string, member string, v double")
    pairs = overlap_pairs(df, "key", "member", t, value="v", hot_rows=hot_rows).collect()
    assert {(r["id1"], r["id2"]): (r["n"], r["sx"], r["sy"], r["sxy"]) for r in pairs} == brute_overlap(rows, t)
    assert len(pairs) == len(brute_overlap(rows, t))


def test_sliced_groups_emit_each_pair_once(spark):
    rows = [("g", f"i{i:03d}") for i in range(70)] + [("h", f"i{i:03d}") for i in range(5)]
    df = spark.createDataFrame(rows, "grp string, item string")
    pairs = pairs_within_groups(df, ["grp"], "item", slice_rows=8)
    got = sorted((r["grp"], r["item1"], r["item2"]) for r in pairs.collect())
    expected = sorted(
        (g, a, b) for g in ("g", "h") for a, b in itertools.combinations(sorted(i for gg, i in rows if gg == g), 2)
    )
    assert got == expected


def test_lsh_is_subset_of_exact_with_exact_values(spark, sf0001):
    from affinity import jobs

    ratings = jobs._ratings(spark, sf0001)
    exact = {(r["b1"], r["b2"]): r["sim"] for r in sim.similar_businesses_exact(ratings).collect()}
    lsh = {(r["b1"], r["b2"]): r["sim"] for r in sim.similar_businesses_lsh(ratings).collect()}
    assert set(lsh) <= set(exact)
    assert all(abs(lsh[p] - exact[p]) < 1e-12 for p in lsh)
    assert all(0.05 <= v <= 1.0 for v in exact.values())


def test_index_ids_dense_and_stable(spark):
    ids = [f"id{i}" for i in range(300)] + ["ID1", " id1", "id1"]
    df = spark.createDataFrame([(i,) for i in ids], "business_id string")
    a = {r["business_id"]: r["idx"] for r in ia.index_ids(df, "business_id", buckets=7).collect()}
    b = {r["business_id"]: r["idx"] for r in ia.index_ids(df.orderBy(F.rand(3)), "business_id", buckets=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(set(ids))))


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from affinity import jobs

    ratings = jobs._ratings(spark, sf0001)
    one = {(r["b1"], r["b2"]): r["sim"] for r in sim.item_cf_train(ratings.repartition(1)).collect()}
    many = {(r["b1"], r["b2"]): r["sim"] for r in sim.item_cf_train(ratings.repartition(13)).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-12 for k in one)


def test_stop_words_removed_alike_with_and_without_broadcast(spark):
    from affinity.operators.text import remove_stop_words

    tokens = spark.createDataFrame(
        [("b1", "the"), ("b1", "food"), ("b2", "The"), ("b2", "and"), ("b3", "don't"), ("b3", None)],
        "business_id string, token string",
    )
    words = spark.createDataFrame([("the",), ("and",), ("don't",), ("and",)], "word string")
    small = remove_stop_words(tokens, words)
    shuffled = remove_stop_words(tokens, words, broadcast_limit=0)
    expected = {("b1", "food"), ("b2", "The"), ("b3", None)}
    for df in (small, shuffled):
        rows = [tuple(r) for r in df.select("business_id", "token").collect()]
        assert len(rows) == len(expected)
        assert set(rows) == expected
