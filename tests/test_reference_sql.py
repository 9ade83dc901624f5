"""Every job with reference SQL returns exactly the SQL's rows (as a multiset)."""

from __future__ import annotations

import pytest

from shopstay import jobs
from shopstay.plans import sql as refsql

from helpers import assert_same_rows

NAMES = refsql.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, mid_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, mid_dir), mid_dir, refsql.reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_dir), odd_dir, refsql.reference_sql(name))
