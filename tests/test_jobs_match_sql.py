"""Every job that has reference SQL returns exactly what the SQL states, at sf0.01."""

import pytest

from affinity import jobs
from affinity.plans import sql as reference
from compare import MATCH_KEYS, assert_same, duckdb_result


@pytest.mark.parametrize("name", reference.available())
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    got = job(spark, sf001)
    expected = duckdb_result(reference.load(name), sf001)
    assert_same(got, expected, MATCH_KEYS.get(name))
