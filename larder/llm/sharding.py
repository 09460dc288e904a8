"""Shards that follow a Hilbert curve through the documents' metadata.

Each metadata column is cut at its quantiles into equal steps; the steps are
the coordinates of a cell, and the cells are visited in the order of a Hilbert
curve, on which neighbours lie close together in every dimension.  Shards are
runs of that order with equal row counts, so each covers a small range of all
the columns and a reader that filters on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.rows import number_rows
from larder.session import materialize

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates from 0 to ``2**bits - 1``.

    Skilling's method: undo the turns of the curve from the coarsest bit down,
    then read the coordinates' bits as one Gray code.
    """
    x = [np.array(column, np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for column in x:
            turned = (column >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ column) & low)
            x[0] ^= np.where(turned, low, swap)
            if column is not x[0]:
                column ^= swap
    for before, column in zip(x, x[1:]):
        column ^= before
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            place = (place << 1) | (((column ^ parity) >> level) & 1)
    return place


def _number_texts(spark: SparkSession, docs: DataFrame, column: str, number: str) -> DataFrame:
    """``docs`` with the place of each text among the sorted distinct values of ``column``; null stays null."""
    values = docs.select(column).where(F.col(column).isNotNull()).distinct()
    # Written, so that the join knows how small the table of values is.
    values = materialize(spark, number_rows(spark, values, [column], number), "values")
    return docs.join(values, column, "left").select(*docs.columns, number)


def curve_place(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The documents' places on the curve of numeric columns.  Nulls form the lowest step of a dimension."""
    numbers = [F.col(column).cast("double") for column in dimensions]
    marks = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*(F.percentile_approx(n, marks, 10_000) for n in numbers)).first()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            steps = [np.where(batch[name].isna(), 0, np.searchsorted(cut or [], batch[name], side="left"))
                     for name, cut in zip(batch, cuts)]
            yield pd.Series(hilbert_index(np.column_stack(steps), bits))

    return F.pandas_udf(place, "long")(F.struct(*(n.alias(f"d{i}") for i, n in enumerate(numbers))))


def assign_shards(spark: SparkSession, docs: DataFrame, dimensions: list[str], shards: int,
                  tie_breakers: list[str]) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Row counts of the shards differ by one at most.  ``tie_breakers`` order the
    documents of a cell, so that a cell with very many documents is sorted by
    several tasks and may span shards.  Rows equal in them all are
    interchangeable.  An empty table gives an empty result; columns named
    ``shard`` or ``slot`` are replaced.
    """
    numbers = []
    for i, column in enumerate(dimensions):
        if docs.schema[column].dataType.typeName() == "string":
            docs, column = _number_texts(spark, docs, column, f"_number{i}"), f"_number{i}"
        numbers.append(column)
    docs = docs.withColumn("_curve", curve_place(docs, numbers)).drop(*(n for n in numbers if n not in dimensions))
    placed = number_rows(spark, docs, ["_curve", *tie_breakers], "_place")
    total = placed.count()
    shard = F.floor((F.col("_place") * shards) / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).drop("_curve", "_place")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=N``, rows in their slots' order.

    A shard is one sorted run on disk; its size follows from the shard count."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
