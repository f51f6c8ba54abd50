"""Every job that has reference SQL equals it on the sf0.01 tables and on the odd tables."""

import os

import pytest
from compare import compare, duckdb_over

from citylake.plans import jobs
from citylake.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duckdb_over(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_root, connections, scale, name):
    landed = os.path.join(data_root, scale)
    result = getattr(jobs, name)(spark, landed)
    problems = compare(result, connections[scale], REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
