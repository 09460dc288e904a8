"""Nearest vectors by inner product, with multi-index hashing.

Vectors become binary codes: signs along directions that are rotated, on a sample,
to lie as near as possible to the data.  A code is split into substrings, and each
substring has its own index.  Two codes that differ in at most ``r`` bits differ in
at most ``r / SUBSTRINGS`` bits of one substring at least, so probing the near values
of every substring finds all codes within ``r`` bits.  Those are ranked by their
exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.rows import bounded_sample
from larder.session import materialize

SUBSTRINGS = 16
BITS = 16 * SUBSTRINGS
# Vectors that the directions are learned from.
SAMPLE = 10_000
# Queries that are compared with every vector to find out how far neighbours' codes lie
# apart, and the share of these neighbours that the radius takes in.
MEASURED_QUERIES = 128
WITHIN = 0.985
# A task searches a block of vectors for a group of queries.
BLOCK_VECTORS, GROUP_QUERIES = 20_000, 5_000

FOUND = "query_id {0}, vec_id {0}, score double"


class Codes(NamedTuple):
    """How vectors become codes: centre and length that all are measured by, and directions."""
    centre: np.ndarray
    reach: float
    directions: np.ndarray

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of the vectors to search.  One more coordinate gives all the same length,
        so that the largest inner product has the smallest angle."""
        moved = (vectors - self.centre) / self.reach
        missing = np.sqrt(np.maximum(0, 1 - (moved ** 2).sum(axis=1)))
        return np.packbits(np.column_stack([moved, missing]) @ self.directions > 0, axis=1)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of queries, whose own length does not change what is nearest."""
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.packbits(unit @ self.directions[:-1] > 0, axis=1)


def learn_codes(sample: np.ndarray, reach: float, rounds: int = 25) -> Codes:
    """Rotates the main directions of ``sample`` until their signs lose as little as possible.

    ``reach`` is the largest distance of any vector from the sample's mean."""
    centre = sample.mean(axis=0)
    moved = (sample - centre) / reach
    moved = np.column_stack([moved, np.sqrt(np.maximum(0, 1 - (moved ** 2).sum(axis=1)))])
    main = np.linalg.svd(moved.T @ moved)[0][:, :BITS]
    inner = moved @ main
    random = np.random.default_rng(12)
    found = []
    while sum(d.shape[1] for d in found) < BITS:
        turn = np.linalg.qr(random.standard_normal((main.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(inner.T @ np.where(inner @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(main @ turn)
    return Codes(centre, reach, np.hstack(found)[:, :BITS])


class MultiIndex:
    """Codes of one block, found by the values of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes).view(np.uint64)
        self.tables = []
        for part in np.ascontiguousarray(codes).view(np.uint16).T:
            rows = np.argsort(part, kind="stable")
            values, starts = np.unique(part[rows], return_index=True)
            self.tables.append((values, np.append(starts, len(rows)), rows))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        met = np.zeros(len(self.codes), bool)
        for (values, starts, rows), value in zip(self.tables, code.view(np.uint16)):
            near = np.flatnonzero(np.bitwise_count(values ^ value) <= radius // SUBSTRINGS)
            sizes = starts[near + 1] - starts[near]
            before = np.cumsum(sizes) - sizes
            met[rows[np.arange(sizes.sum()) + np.repeat(starts[near] - before, sizes)]] = True
        met = np.flatnonzero(met)
        return met[np.bitwise_count(self.codes[met] ^ code.view(np.uint64)).sum(axis=1) <= radius]


def _first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` largest scores, ties to the smaller id."""
    if len(scores) > most:
        least = np.partition(scores, -most)[-most]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort([ids[some], -scores[some]])][:most]


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that don't depend on a row's place, so that equal vectors tie."""
    return (vectors * query).sum(axis=1)


def _codes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, BITS // 8)


def _search(spark: SparkSession, index: DataFrame, queries: DataFrame, radius: int, k: int, blocks: int,
            groups: int) -> DataFrame:
    """The ``k`` nearest codes' vectors within ``radius`` for every query, over all blocks."""
    kind = index.schema["vec_id"].dataType.simpleString()

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            lookup, vectors = MultiIndex(_codes(stored["code"])), np.stack(stored["vector"].to_numpy())
            ids = stored["vec_id"].to_numpy()
            for own, vector, code in zip(asked["vec_id"], asked["vector"], _codes(asked["code"])):
                rows = lookup.within(code, radius)
                rows = rows[ids[rows] != own]
                scores = products(vectors[rows], vector)
                best = _first(scores, ids[rows], k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    deal = lambda many, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(many))
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)).cast("array<long>"))
    asked = queries.select("*", deal(groups, 1).alias("group"), every(blocks).alias("block"))
    stored = index.select("*", deal(blocks, 2).alias("block"), every(groups).alias("group"))
    found = (asked.groupBy("group", "block").cogroup(stored.groupBy("group", "block"))
             .applyInPandas(search, FOUND.format(kind)))
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _radius(index: DataFrame, queries: pd.DataFrame, k: int) -> int:
    """Bits that the codes of neighbours differ in, for all but a few of the neighbours of ``queries``."""
    kind = index.schema["vec_id"].dataType.simpleString()
    asked, codes = np.stack(queries["vector"].to_numpy()), _codes(queries["code"]).view(np.uint64)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            ids, stored = batch["vec_id"].to_numpy(), _codes(batch["code"]).view(np.uint64)
            scores = asked @ np.stack(batch["vector"].to_numpy()).T
            for own, code, row in zip(queries["vec_id"], codes, scores):
                best = _first(np.where(ids == own, -np.inf, row), ids, k)
                best = best[ids[best] != own]
                yield pd.DataFrame({"query_id": own, "vec_id": ids[best], "score": row[best],
                                    "bits": np.bitwise_count(stored[best] ^ code).sum(axis=1).astype(int)})

    found = index.mapInPandas(measure, FOUND.format(kind) + ", bits int")
    return int(_best(found, k).agg(F.percentile("bits", F.lit(WITHIN))).first()[0] or 0) + 1


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, of those the codes find.

    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``; ``is_query`` chooses the
    queries among its rows.  Returns ``query_id, rank`` (from 1) ``, vec_id, score``, nearest
    first, ties to the smaller id.  A query is never its own neighbour, and gets all
    others if there are fewer than ``k``; queries for which the codes find fewer are
    compared with every vector.

    Vectors that are null, empty, zero or hold null or non-finite values take no part,
    nor do rows without an id and vectors of another length than most.  Of rows that
    share an id one counts, that of the smallest vector.  An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (vectors.select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
            .where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    rows = materialize(spark, rows, "usable_vectors")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {vectors.schema['vec_id'].dataType.simpleString()}, rank int, "
                                     f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, score double")
    rows, many = rows.where(F.size("vector") == lengths["size"]), lengths["count"]

    sample = np.stack(bounded_sample(rows, many, SAMPLE, "vec_id").select("vector").toPandas()["vector"].to_numpy())
    centre = F.array(*map(F.lit, sample.mean(axis=0).tolist()))
    away = F.aggregate(F.zip_with("vector", centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    codes = learn_codes(sample, float(rows.agg(F.max(F.sqrt(away))).first()[0]) or 1.0)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["vector"].to_numpy())
                yield batch.assign(code=[c.tobytes() for c in codes.stored(values)],
                                   asked_code=[c.tobytes() for c in codes.asked(values)])

    kind = rows.schema["vec_id"].dataType.simpleString()
    coded = materialize(spark, rows.mapInPandas(
        encode, f"vec_id {kind}, vector array<double>, asked boolean, code binary, asked_code binary"), "vector_codes")
    queries = coded.where("asked").select("vec_id", "vector", F.col("asked_code").alias("code"))
    # Of equal vectors only the first can be among the nearest, so a large group of copies stays small.
    copy = Window.partitionBy(*(F.xxhash64(F.lit(seed), "vector") for seed in (1, 2))).orderBy("vec_id")
    index = coded.select("vec_id", "vector", "code", F.row_number().over(copy).alias("copy")).where(F.col("copy") <= k + 1)
    index = materialize(spark, index.drop("copy"), "vector_index")

    asked = queries.count()
    measured = bounded_sample(queries, asked, MEASURED_QUERIES, "vec_id").toPandas()
    radius = _radius(index, measured, k) if len(measured) else 0
    blocks = max(-(-many // BLOCK_VECTORS), spark.sparkContext.defaultParallelism)
    groups = -(-asked // GROUP_QUERIES) or 1
    found = materialize(spark, _search(spark, index, queries, radius, k, blocks, groups), "near_vectors")
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, many - 1)).select("query_id")
    others = queries.join(full, queries["vec_id"] == full["query_id"], "left_anti")
    rest = _search(spark, index, others, BITS, k, blocks, groups)
    return found.join(full, "query_id", "left_semi").unionByName(rest).select("query_id", "rank", "vec_id", "score")
