"""Links between vectors and between texts, against all pairs compared directly."""
from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import near_copies, rows, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reachable(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_are_numbered_by_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(0, 12)] + [(30, 20), (20, 25), (7, 7), (40, 41), (41, 40)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in rows.components(spark, df).collect()}
    assert got == {**{i: 0 for i in range(13)}, 20: 20, 25: 20, 30: 20, 40: 40, 41: 40}
    assert rows.components(spark, df.limit(0)).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)] + [(1, 1)], "k long, v long")
    got = rows.number_rows(spark, df, ["k", "v"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(51))
    assert [(r.k, r.v) for r in got] == sorted((r.k, r.v) for r in got)


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).standard_normal((300, 8)) * 2
    found = vectors.nearest_lattice_points(points)
    around = found[:, None] + vectors.lattice_neighbours()
    assert (((points - found) ** 2).sum(1) <= ((points[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()
    doubled = 2 * found
    assert (doubled == doubled.round()).all() and (found.sum(1) % 2 == 0).all()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 24))
    near = [v + rng.standard_normal(24) * s for v in base for s in (0.02, 0.1, 0.15, 0.25)]
    values = [v.tolist() for v in [*base, *near, base[0], base[0], 3 * base[1]]]
    table = [(i, v, i % 2 if i < 40 else 0) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, [], 1),
           (905, values[0], None), (906, [float("inf")] * 24, 1), (907, [1.0, 2.0], 0), (None, [1.0, 2.0, 3.0], 0)]
    df = spark.createDataFrame([(*r, "x") for r in table + odd],
                               "vec_id long, embedding array<double>, label int, n_links string")
    got = {r.vec_id: r for r in vectors.link_vectors(spark, df).collect()}
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for (a, u, k), (b, v, m) in combinations(table, 2) if k == m and cosine(u, v) >= 0.98]
    least = reachable([r[0] for r in table], links)
    assert links and len(got) == len(table) + len(odd)
    for i, *_ in table:
        assert (got[i].n_links, got[i].component_id) == (sum(i in pair for pair in links), least[i])
        assert got[i].kept == (least[i] == i)
    assert all(got[r[0]].n_links == 0 and got[r[0]].component_id == r[0] and got[r[0]].kept for r in odd)
    assert vectors.link_vectors(spark, df.limit(0)).count() == 0


def texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(6):
        own = list(rng.choice(words, 60))
        out.append(" ".join(own))
        for changes in (1, 3, 5, 8):
            other = own.copy()
            for k in rng.integers(0, 60, changes):
                other[k] = str(rng.choice(words))
            out.append("\n".join(other))
    return out + ["a", "A", "a b", "A\tB ", "a b a b", "", " \n", None, "é É", out[0], "x y " * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts())] + [(0, texts()[0], "again")],
                                 "doc_id long, text string, kept string")


def test_text_links_match_all_pairs(spark, documents):
    sets = {}
    for i, text in enumerate(texts()):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = reachable(sets, links)
    got = near_copies.link_texts(spark, documents).collect()
    assert links and len(got) == len(sets) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id],
                                                          least[r.doc_id] == r.doc_id)
    stay = near_copies.drop_near_copies(spark, documents)
    assert stay.columns == documents.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted({*least.values()})
    assert near_copies.link_texts(spark, documents.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_000, 7])
def test_large_bands_are_compared_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_copies, "HUBS", 1)
    monkeypatch.setattr(near_copies, "FEW", 2)
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(60)]
    many = []
    # Near copies at different distances: some link only through others, some with none.
    for i in range(90):
        own = base.copy()
        for k in rng.choice(60, i % 9, replace=False):
            own[k] = f"x{rng.integers(4)}"
        many.append(" ".join(own))
    sets = [set(zip(t.split(), t.split()[1:])) for t in many]
    links = [(a, b) for a, b in combinations(range(90), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = reachable(range(90), links)
    got = near_copies.link_texts(spark, spark.createDataFrame(list(enumerate(many)), "doc_id long, text string"))
    assert len({*least.values()}) > 2
    assert {r.doc_id: r.component_id for r in got.collect()} == least


def test_members_of_one_component_meet_few_hubs(spark):
    # Made-up bands: 40 near copies share 20 bands, each of which lacks one of them.
    rows = [(band, node, node) for band in range(20) for node in range(40) if node != band]
    members = spark.createDataFrame(rows, "band long, node long, root long")
    first = near_copies.hub_pairs(members, range(1)).collect()
    assert {n for pair in first for n in pair} == set(range(40)) and len(first) < 2 * 40
    # Once all but one are connected, only that one is compared again.
    linked = members.withColumn("root", F.when(F.col("node") == 39, 39).otherwise(0).cast("long"))
    more = near_copies.hub_pairs(linked, range(1, near_copies.HUBS)).collect()
    assert more and all(39 in tuple(pair) for pair in more)


def test_pipeline_keeps_texts_that_share_only_word_pairs(spark):
    words = [f"w{i}" for i in range(100)]
    # Four changed words leave 91 of 107 pairs, but only 76 of 116 runs of five.
    other = [f"x{i}" if i in (20, 40, 60, 80) else w for i, w in enumerate(words)]
    near = [*words[:-1], "end"]
    df = spark.createDataFrame(list(enumerate(map(" ".join, (words, other, near)))), "doc_id long, text string")
    assert [r.kept for r in near_copies.link_texts(spark, df).orderBy("doc_id").collect()] == [True, False, False]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()) == [0, 1]


def test_similarity_is_estimated_from_sketches():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = np.unique(pool[:2000]), np.unique(pool[500:2500])
    one, two = near_copies.sketches([a, b])
    assert near_copies.estimate_similarity(one[None], two[None], np.array([2000.0]), np.array([2000.0]))[0] == \
        pytest.approx(0.6, abs=0.15)
    # The sketch of a union is the larger register of each pair.
    assert (near_copies.sketches([np.union1d(a, b)])[0] == np.maximum(one, two)).all()
