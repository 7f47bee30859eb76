"""Every job with reference SQL agrees with it on the small table copy that is
full of nulls, repeated rows and repeated keys."""

import os

import pytest

from affinity import jobs
from affinity.plans import sql as reference
from compare import MATCH_KEYS, assert_same, data_folder, duckdb_result


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_folder(), "odd")


@pytest.mark.parametrize("name", reference.available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    expected = duckdb_result(reference.load(name), odd)
    assert_same(got, expected, MATCH_KEYS.get(name))


@pytest.mark.parametrize("job,col", [("index_business_ids", "business_id"), ("index_user_ids", "user_id")])
def test_id_index_is_dense_over_valid_reviews_on_odd_rows(spark, odd, job, col):
    rows = getattr(jobs, job)(spark, odd).collect()
    ids = [r[col] for r in rows]
    assert sorted(r["idx"] for r in rows) == list(range(len(rows)))
    assert len(set(ids)) == len(ids) and None not in ids
    expected = {r[col] for r in jobs.clean_reviews(spark, odd).select(col).distinct().collect()}
    assert set(ids) == expected


def test_learned_predictor_scores_every_request_on_odd_rows(spark, odd):
    rows = jobs.rating_predictor_learned(spark, odd).collect()
    n_requests = spark.read.parquet(os.path.join(odd, "score_requests.parquet")).count()
    assert len(rows) == n_requests == len({r["request_id"] for r in rows})
    assert all(r["stars"] is not None and 1.0 <= r["stars"] <= 5.0 for r in rows)
    per_pair = {}
    for r in rows:
        per_pair.setdefault((r["user_id"], r["business_id"]), set()).add(r["stars"])
    assert all(len(v) == 1 for v in per_pair.values())
