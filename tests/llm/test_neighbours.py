"""Nearest vectors, against comparing each query with all of them."""
from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import neighbours


def nearest(table, k):
    out = {}
    for own, query in table:
        if own % 5 == 0:
            others = sorted((-float((np.array(v) * np.array(query)).sum()), i) for i, v in table if i != own)
            out[own] = [(i, -score) for score, i in others[:k]]
    return out


def test_codes_within_a_radius_are_all_found():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (3000, neighbours.BITS // 8), dtype=np.uint8)
    codes[:40] = codes[0] ^ np.packbits(rng.random((40, neighbours.BITS)) < 0.1, axis=1)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 15, 16, 40, 110, 125, neighbours.BITS):
        apart = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


@pytest.mark.parametrize("spread,offset", [(0.0, 0.0), (1.0, 3.0)])
def test_most_neighbours_are_found(spark, spread, offset):
    rng = np.random.default_rng(7)
    values = rng.standard_normal((3000, 24)) * np.exp(spread * rng.standard_normal((3000, 1))) + offset
    values[100:900] = values[5]  # a large group of copies
    values[905] = 0.001 * values[906]
    table = [(i, v.tolist()) for i, v in enumerate(values)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    exact = nearest(table, 20)
    got = {}
    for r in neighbours.nearest_vectors(spark, df, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got.keys() == exact.keys()
    hits = 0
    for own, rows in got.items():
        assert [r[0] for r in rows] == list(range(1, 21)) and own not in [r[1] for r in rows]
        assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (-r[1], r[0]))
        assert all(score == pytest.approx((values[own] * values[i]).sum(), rel=1e-12) for _, i, score in rows)
        hits += len({r[1] for r in rows} & {i for i, _ in exact[own]})
    assert hits >= 0.95 * 20 * len(exact)
    # All members of the group have the same first neighbours, but for themselves.
    assert [r[1:] for r in got[500]] == [pytest.approx(x) for x in exact[500]]


def test_few_and_odd_vectors(spark):
    table = [(0, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [-3.0, 0.5]), (7, [0.0, 1e-9])]
    odd = [(10, None), (15, [0.0, 0.0]), (20, [float("nan"), 1.0]), (25, [None, 1.0]), (30, []), (35, [float("inf"), 1.0]),
           (40, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), table[0]]
    df = spark.createDataFrame([(*r, "x") for r in table + odd], "vec_id long, embedding array<double>, score string")
    asked = F.col("vec_id") % 5 == 0
    got = {}
    for r in neighbours.nearest_vectors(spark, df, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == nearest(table, 20)
    for few in (df.limit(0), df.where("vec_id = 0"), df.where("vec_id in (10, 15)"), df.where("vec_id in (6, 7)")):
        assert neighbours.nearest_vectors(spark, few, asked).count() == 0
