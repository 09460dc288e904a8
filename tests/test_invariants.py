"""Results do not depend on the SQL mode or on how the input is partitioned."""
from __future__ import annotations

import pytest

from larder import jobs
from oracle import normalise

JOBS = [jobs.total_minutes_ie, jobs.catalog_time_labels, jobs.catalog_version_rank, jobs.picklist_cost_es,
        jobs.missing_static_prices, jobs.retired_skus_service, jobs.eligible_latest_dkse]
OTHER = {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "37",
         "spark.sql.adaptive.enabled": "false", "spark.sql.files.maxPartitionBytes": "16k"}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_other_settings(spark, odd, job):
    expected = normalise(map(tuple, job(spark, odd).collect()))
    before = {k: spark.conf.get(k) for k in OTHER}
    try:
        for k, v in OTHER.items():
            spark.conf.set(k, v)
        assert normalise(map(tuple, job(spark, odd).collect())) == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
