"""Plans for very popular members and for changed ratings, against brute force on made-up rows."""

import itertools
import random

import pytest

from affinity.operators import pairs
from affinity.operators.interactions import in_chunks
from affinity.operators.pairs import common_members, jaccard_pairs
from affinity.plans import similarity as sim
from affinity.plans.collaborative import common_neighbors


@pytest.mark.parametrize("seed,threshold", [(1, 0.05), (2, 0.2), (3, 0.5)])
def test_similar_sets_with_one_very_active_member(spark, seed, threshold):
    draw = random.Random(seed)
    sets = {f"k{i:02d}": {"everyone"} | set(draw.sample([f"m{j}" for j in range(60)], draw.choice([0, 1, 3, 25, 45]))) for i in range(45)}
    sets["alone"] = {"m1"}
    entries = spark.createDataFrame([(k, m) for k, members in sets.items() for m in members], "key string, member string")
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= threshold:
            expected[a, b] = pytest.approx(similarity)
    for hot_rows in (0, 1000):
        assert {(r.id1, r.id2): r.sim for r in jaccard_pairs(entries, "key", "member", threshold, hot_rows).collect()} == expected
    marked = {(r.key, r.member): r["_common"] for r in common_members(entries, "key", "member", threshold).collect()}
    assert all(marked[k, "everyone"] for k, members in sets.items() if k != "alone" and len(members) * threshold > 1)


def test_popular_members_only_form_pairs_that_need_them(spark, monkeypatch):
    # Four very active users and a made-up crowd: most businesses share only one or two of the active ones.
    draw = random.Random(7)
    sets = {f"k{i:03d}": {f"m{i % 40}"} | {f"active{a}" for a in range(4) if draw.random() < 0.8 - 0.15 * a} for i in range(120)}
    entries = spark.createDataFrame([(k, m) for k, members in sets.items() for m in members], "key string, member string")
    formed = []
    for name in ("pairs_within_groups", "join_in_slices"):
        form = getattr(pairs, name)

        def counted(*args, form=form, **options):
            rows = form(*args, **options)
            formed.append(rows.count())
            return rows

        monkeypatch.setattr(pairs, name, counted)
    found = {(r.id1, r.id2): r.n for r in pairs.overlap_pairs(entries, "key", "member", 3, hot_rows=10).collect()}
    expected = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 3}
    assert found == expected
    # 120 pairs share an ordinary member; an active one adds only pairs of keys that both have two more popular ones.
    active = sorted((f"active{a}" for a in range(4)), key=lambda m: -sum(m in s for s in sets.values()))
    late = [sum(m in s and len(s & set(active[:i])) >= 2 for s in sets.values()) for i, m in enumerate(active)]
    assert sum(formed) <= 120 + sum(n * (n - 1) // 2 for n in late)


def test_no_entries_have_no_pairs(spark):
    assert jaccard_pairs(spark.createDataFrame([], "key string, member string"), "key", "member", 0.05).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_updated_model_equals_full_training(spark, seed):
    draw = random.Random(seed)
    pairs = [(f"u{i}", f"b{j}") for i in range(30) for j in range(8)]
    before = {p: float(draw.randint(1, 5)) for p in pairs if draw.random() < 0.5}
    after = dict(before)
    for p in draw.sample(pairs, 12):
        after[p] = float(draw.randint(1, 5))
    for p in draw.sample(sorted(before), 5):
        after.pop(p)

    def table(ratings):
        rows = [(f"{u}{b}", u, b, s, 0) for (u, b), s in ratings.items()]
        return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, created_at int")

    def edges(model):
        return {(r.b1, r.b2): pytest.approx(r.sim) for r in model.collect()}

    old = sim.item_cf_train(table(before))
    assert edges(sim.updated_item_model(old, table(before), table(after))) == edges(sim.item_cf_train(table(after)))
    # Pairs that no change touches are taken from the old model as they are.
    kept = old.selectExpr("b1", "b2", "sim + 10 as sim")
    assert edges(sim.updated_item_model(kept, table(before), table(before))) == edges(kept)


def test_chunks_hold_all_entries_in_order(spark):
    rows = [("hot", f"m{i:03d}", i) for i in range(103)] + [("cold", "m1", 1)]
    got = {(r.key, r.chunk): [tuple(x) for x in r.entries] for r in in_chunks(spark.createDataFrame(rows, "key string, member string, v int").repartition(4), "key", "member", "entries", 10).collect()}
    expected = {("hot", i): [(m, v) for _, m, v in rows[i * 10 : min(i * 10 + 10, 103)]] for i in range(11)}
    assert got == expected | {("cold", 0): [("m1", 1)]}


def test_requests_walk_the_shorter_list(spark):
    of_user = [("busy", f"n{i}", i) for i in range(500)] + [("calm", "n1", 7), ("calm", "x", 8)]
    of_business = [(f"b{j}", f"n{j}", 0.5) for j in range(400)] + [("hub", f"n{i}", 0.1) for i in range(900)]
    pairs = [("busy", f"b{j}") for j in range(400)] + [("calm", "hub"), ("calm", "b2"), ("busy", "unknown"), ("busy", "hub")]
    found = common_neighbors(
        spark.createDataFrame(pairs, "user_id string, business_id string"),
        spark.createDataFrame(of_user, "user_id string, neighbor string, stars int"),
        spark.createDataFrame(of_business, "business_id string, neighbor string, sim double"),
    )
    got = sorted((r.user_id, r.business_id, r.neighbor, r.stars, r.sim) for r in found.collect())
    expected = [(u, b, n, stars, sim) for u, b in pairs for v, n, stars in of_user if v == u for c, m, sim in of_business if c == b and m == n]
    assert got == sorted(expected)


def test_pairs_are_searched_by_numbers_in_the_order_of_ids(spark):
    ratings = spark.createDataFrame([(b, u) for b in ("é", "Z", "a", "10", "9") for u in ("u2", "u1")], "business_id string, user_id string")
    names, numbered = sim.numbered_entries(ratings)
    assert [r.business_id for r in names.orderBy("_id").collect()] == ["10", "9", "Z", "a", "é"]
    assert numbered.count() == 10 and numbered.select("_user").distinct().count() == 2
    assert {(r.b1, r.b2, r.sim) for r in sim.similar_businesses_exact(ratings).collect()} == {
        (a, b, 1.0) for i, a in enumerate(["10", "9", "Z", "a", "é"]) for b in ["10", "9", "Z", "a", "é"][i + 1 :]
    }
