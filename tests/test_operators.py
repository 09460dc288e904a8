from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from larder.operators import ranking
from larder.operators.aggregation import TupleList


def _brute_force(rows, distinct):
    """Per group: the sorted tuples, their joined texts and counts, in plain Python."""
    out = {}
    for g, items in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        tuples = [(c, n) for _, c, n in items]
        if distinct:
            tuples = list(set(tuples))
        # Spark sorts structs field by field with NULL first.
        tuples.sort(key=lambda t: tuple((v is not None, v or "") for v in t))
        codes = [c for c, _ in tuples if c is not None]
        names = [n for _, n in tuples if n is not None]
        out[g] = (" | ".join(codes), " | ".join(names), len(set(codes)), len(names))
    return out


def test_tuple_list_matches_brute_force_with_nulls_and_repeats(spark):
    rnd = random.Random(7)
    codes = ["A1", "B2", "C3", None]
    names = ["apple", "bean", "Bean", "", None]
    rows = [(rnd.randrange(12), rnd.choice(codes), rnd.choice(names)) for _ in range(400)]
    rows += [(99, None, None), (98, "A1", None), (98, "A1", None)]
    df = spark.createDataFrame(rows, "g int, code string, name string").repartition(5)
    for distinct in (False, True):
        t = TupleList(["code", "name"], distinct=distinct)
        got = {r.g: (r.codes, r.names, r.n_codes, r.n_names) for r in
               df.groupBy("g").agg(t.text(0, " | ").alias("codes"),
                                   t.text(1, " | ").alias("names"),
                                   t.count(0, distinct=True).alias("n_codes"),
                                   t.count(1).alias("n_names")).collect()}
        assert got == _brute_force(rows, distinct)


def test_tuple_list_counts_are_long(spark):
    df = spark.createDataFrame([(1, "a")], "g int, c string")
    t = TupleList(["c"])
    out = df.groupBy("g").agg(t.count(0).alias("n"), t.count(0, distinct=True).alias("d"))
    assert dict(out.dtypes) == {"g": "int", "n": "bigint", "d": "bigint"}


def _snapshot_rows(spark):
    rows = [("CA", 20230701, 1), ("CA", 20230702, 2), ("CA", 20230702, 3),
            ("DACH", 20230630, 4), ("DACH", None, 5), ("NZ", 20230101, 6),
            (None, 20230102, 7), (None, 20230101, 8)]
    return spark.createDataFrame(rows, "instance string, fk_imported_at int, id int")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_named_instances_are_narrowed_and_broadcast(spark):
    df = _snapshot_rows(spark)
    got = ranking.latest_snapshot(df, instances=("CA", "DACH"))
    assert sorted(r.id for r in got.collect()) == [2, 3, 4]
    assert "BroadcastHashJoin" in _plan(got)


def test_newest_import_of_all_instances_is_left_to_the_planner(spark):
    got = ranking.latest_snapshot(_snapshot_rows(spark))
    assert sorted(r.id for r in got.collect()) == [2, 3, 4, 6, 7]
    assert "broadcast" not in got._jdf.queryExecution().logical().toString().lower()


def test_top_rank_keeps_ties_and_all_null_groups(spark):
    rows = [("f", 3, 1), ("f", 3, 2), ("f", 1, 3), ("g", None, 4), ("g", None, 5),
            ("h", None, 6), ("h", 2, 7)]
    df = spark.createDataFrame(rows, "fam string, v int, id int")
    kept = ranking.keep_top_rank(df, ["fam"], "v")
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4, 5, 7]
    ranked = ranking.dense_rank_desc(df.where(F.col("fam") == "f"), ["fam"], "v")
    assert sorted((r.id, r.o) for r in ranked.collect()) == [(1, 1), (2, 1), (3, 2)]
