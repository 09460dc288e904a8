from __future__ import annotations

import tempfile

from larder import jobs
from larder.plans import skus
from oracle import assert_same


def test_inactive_skus_matches_sql(spark, sf001):
    n = assert_same(jobs.inactive_skus(spark, sf001), sf001, skus.INACTIVE_SKUS_SQL)
    assert n > 0


def test_inactive_skus_on_odd_rows(spark, odd):
    assert_same(jobs.inactive_skus(spark, odd), odd, skus.INACTIVE_SKUS_SQL)
