"""Inactive-ingredient sheet.

Lists the uploaded SKUs whose status is exactly ``Inactive`` so that recipes
still using them can be flagged.  The match is exact on purpose: the upload
holds 'inactive', 'INACTIVE' and 'Inactive ' variants that the sheet must not
pick up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INACTIVE_SKUS_SCHEMA = T.StructType([
    T.StructField("iskucodes", T.StringType()),
    T.StructField("iskunames", T.StringType()),
    T.StructField("skustatus", T.StringType()),
])


def inactive_skus(sku_details: DataFrame) -> DataFrame:
    """Distinct (code, name, status) of SKUs with status exactly 'Inactive'."""
    return (sku_details
            .where(F.col("sku_status") == "Inactive")
            .select(F.col("sku_code").alias("iskucodes"),
                    F.col("sku_name").alias("iskunames"),
                    F.col("sku_status").alias("skustatus"))
            .distinct())


# The same report in plain SQL over the ``sku_details`` table.
INACTIVE_SKUS_SQL = """
SELECT DISTINCT sku_code AS iskucodes, sku_name AS iskunames, sku_status AS skustatus
FROM sku_details
WHERE sku_status = 'Inactive'
"""
