"""Reading input tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet`` (a file or a
folder of part files).  Reads always use the explicit schema from
:mod:`larder.sources.schemas`, so only the columns a plan touches are scanned
(Catalyst prunes the rest) and filters on them are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.schemas import DETAIL_KINDS, TABLES


CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{'snap_details' if name in DETAIL_KINDS else name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    ``root`` is a folder, or ``catalog:<schema>`` for tables of that catalog schema.
    A missing table raises Spark's error, never an empty result.
    """
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    schema = TABLES[name]
    kind = DETAIL_KINDS.get(name)
    if root.startswith(CATALOG):
        stored = "snap_details" if kind else name
        df = spark.read.table(f"{root.removeprefix(CATALOG)}.{stored}")
    else:
        columns = T.StructType([*schema, T.StructField("kind", T.StringType())]) if kind else schema
        df = spark.read.schema(columns).parquet(table_path(root, name))
    if kind:
        df = df.where(F.col("kind") == kind)
    return df.select(*(F.col(f.name).cast(f.dataType) for f in schema))


class Tables:
    """Lazy, cached access to the tables under one root folder.

    ``tables.recipes`` reads ``<root>/recipes.parquet`` on first use; the same
    DataFrame object is returned afterwards so that a plan reading a table in
    several branches shares one scan node (Spark reuses the exchange).
    Tables given in ``overrides`` replace or add to the ones on disk.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.root is None:
                raise KeyError(f"table {name!r} not given and no root folder set")
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
