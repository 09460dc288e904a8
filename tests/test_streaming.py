from __future__ import annotations

import os
import tempfile

from larder.plans.skus import INACTIVE_SKUS_SCHEMA
from larder.sources.schemas import SKU_DETAILS
from larder.streaming.uploads import inactive_sku_stream


def test_state_is_kept_only_for_inactive_rows(spark):
    uploads = tempfile.mkdtemp(prefix="larder-stream-")
    spark.createDataFrame([("A", "apple", "Active")], SKU_DETAILS).write.parquet(
        os.path.join(uploads, "u1"))
    stream = inactive_sku_stream(spark, os.path.join(uploads, "*"))
    plan = stream._jdf.queryExecution().analyzed().toString().splitlines()
    dedupes = [i for i, line in enumerate(plan) if "Deduplicate" in line or "Distinct" in line]
    filters = [i for i, line in enumerate(plan) if "Filter" in line and "Inactive" in line]
    # One deduplication, above (printed before) the status filter it reads from.
    assert len(dedupes) == 1 and filters and dedupes[0] < filters[0]
