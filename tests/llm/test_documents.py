"""Operators on whole documents, against direct computations over small rows made for these tests."""
from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import jobs, language, mixing, packing, quality, sharding, tokens, toxicity, urls

ODD = ["", " \n\t", None, "a", "é\u00a0ö  x", "one two " * 40, "# * $", "same line\nsame line\n\nsame line", "x" * 5000,
       " ".join(f"w{i}" for i in range(30)) * 2, "<|endoftext|> it's  don't, Ünder Straße 12½ ",
       "Σας ﬁne\u2028next \x1c z", "word " * 9000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, source string, size string")


def test_quality_counts(spark, odd_docs):
    got = quality.ledger(quality.measure(odd_docs)).collect()
    for r in got:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(r.measured) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines), len(lines) - len(set(lines)), len(covered)), r.doc_id
        assert bool(r.failed & 1) == (len(words) < 20)
    assert quality.measure(odd_docs.limit(0)).count() == 0


def test_policies_are_bits_of_the_ledger(spark):
    names = ["few_words", "symbols"]
    df = spark.createDataFrame([(0,), (1,), (9,), (8,), (8,), (2,)], "failed long")
    assert df.where(quality.passes(names)).count() == 2
    got = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(df, names).collect()}
    assert got == {"few_words": (2, 1), "symbols": (3, 2)}
    assert {r.n_failed for r in quality.ablation(df.limit(0), names).collect()} == {0}


def test_packing_is_gapless_and_whole(spark, odd_docs):
    from tokenizers import Tokenizer
    path = tokens.tokenizer_path(jobs.PACK_MODEL)
    model = Tokenizer.from_file(path)
    got = packing.pack_documents(spark, odd_docs, path).toPandas()
    for doc_id, text in enumerate(ODD):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = got[got.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert b"".join(own.ids) == ids.tobytes(), doc_id
        assert (own.ids_crc32 == [zlib.crc32(piece) for piece in own.ids]).all() and (own.doc_tokens == len(ids)).all()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= packing.SEQUENCE
    assert packing.pack_documents(spark, odd_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("remembered", [40, 5000])
def test_new_words_of_many_texts_are_encoded_together(monkeypatch, remembered):
    import tokenizers
    library, calls = tokenizers.Tokenizer, []

    class Counted:
        def __init__(self, model):
            self.model = model

        from_file = classmethod(lambda cls, path: cls(library.from_file(path)))

        def encode_batch_fast(self, texts, **options):
            calls.append(texts)
            return self.model.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(self.model, name)

    path = tokens.tokenizer_path(jobs.PACK_MODEL)
    letters = np.random.default_rng(0).choice(list("abcdeéß"), (300, 7))
    texts = [f"{''.join(row)} {''.join(row).title()}, the\n{''.join(row[::-1])}!? " for row in letters]
    texts += [text or "" for text in ODD]
    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    ids_of = tokens.word_ids.__wrapped__(path, remembered)
    monkeypatch.setattr(tokens, "ENCODED_TOGETHER", 10_000)
    model = library.from_file(path)
    for part in (texts, texts[::-1], []):
        expected = [np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in part]
        calls.clear()
        assert list(ids_of(part)) == expected
        assert len(calls) < 150


def test_lengths_pack_densely():
    rng = np.random.default_rng(0)
    histogram = Counter(np.minimum(4096, rng.lognormal(6, 1, 50_000).astype(int) + 1).tolist())
    runs = packing.pack_lengths(histogram)
    tokens_in = sum(k * n for k, n in histogram.items())
    ends = runs.groupby("length")["rank"].apply(list)
    sequences = max(r.sequence + (([*ends[r.length], histogram[r.length]][ends[r.length].index(r.rank) + 1]) - r.rank)
                    for r in runs.itertuples())
    assert tokens_in / (4096 * sequences) > 0.97


@pytest.mark.parametrize("hot", [40, 300, 1000])
def test_a_frequent_length_packs_densely(hot):
    rng = np.random.default_rng(0)
    histogram = Counter(np.minimum(4096, rng.lognormal(6, 1, 50_000).astype(int) + 1).tolist())
    histogram[hot] += 25_000
    runs = packing.pack_lengths(histogram)
    after = runs.groupby("length")["rank"].shift(-1).fillna(runs.length.map(histogram)).astype(int)
    used = Counter()
    for run, many in zip(runs.itertuples(), after - runs["rank"]):
        for sequence in range(run.sequence, run.sequence + many):
            used[sequence] += run.length
    tokens_in = sum(k * n for k, n in histogram.items())
    assert sum(used.values()) == tokens_in and max(used.values()) <= packing.SEQUENCE
    assert tokens_in / (packing.SEQUENCE * (max(used) + 1)) > 0.98


def test_token_counts_and_their_cache(spark, odd_docs, tmp_path):
    import sentencepiece
    path = tokens.tokenizer_path(jobs.COUNT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = str(tmp_path / "cache")
    for _ in range(2):
        for r in tokens.count_tokens(spark, odd_docs, path, cache).collect():
            text = ODD[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
            assert r.over_limit == (r.n_tokens > 4096)
    assert spark.read.parquet(cache).count() == len(set(t or "" for t in ODD))
    assert tokens.count_tokens(spark, odd_docs.limit(0), path).count() == 0


def test_mix_meets_its_targets(spark, odd_docs):
    sizes = [(i, f"s{i % 7}" if i % 7 else None, 1 + (i * 37) % 90 if i % 7 != 3 else 1) for i in range(300)]
    df = spark.createDataFrame(sizes + sizes[:2], "doc_id long, source string, n long")
    mix = lambda: mixing.mix(df, F.col("n"), F.lit(1.0), ["doc_id"]).toPandas().sort_values(["doc_id", "taken"])
    got = mix()
    assert got.equals(mix()) or (got.taken.to_numpy() == mix().taken.to_numpy()).all()
    total = got["size"].sum()
    by_source = got.groupby("source", dropna=False)
    target = by_source.target.first()
    assert target.sum() == pytest.approx(1.5 * total)
    assert (target <= 2 * by_source.source_size.first() + 1e-6).all()
    assert (abs(by_source.taken.sum() - target) < 1).all() and (got.taken <= 2 * got["size"]).all()
    # Sources below their cap share by weight.
    order = sorted(x for x in target.index if isinstance(x, str))
    weights = dict(zip(order, [5, 2, 1] * 3))
    free = [s for s in order if target[s] < 2 * by_source.source_size.first()[s] - 1e-6]
    assert len({round(target[s] / weights[s], 6) for s in free}) == 1
    odd = jobs.mix_sources(odd_docs)
    assert odd.count() == odd_docs.count() and mixing.apply_mix(odd).count() > 0
    assert jobs.mix_sources(odd_docs.limit(0)).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    mixed = mixing.mix(df, F.lit(1), F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0), ["doc_id"], budget=0.3)
    taken = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()}
    assert taken[0] > 2.5 * taken[1]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    place = sharding.hilbert_index(cells, 3)
    path = cells[np.argsort(place)]
    assert sorted(place) == list(range(512)) and (abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shards_are_even(spark, odd_docs):
    docs = odd_docs.withColumn("n", F.length("text"))
    got = sharding.assign_shards(spark, docs, ["source", "n"], 4, ["doc_id"]).toPandas()
    counts = got.groupby("shard").slot.agg(["count", "max"])
    assert counts["count"].sum() == len(ODD) + 2 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["max"] == counts["count"] - 1).all()
    assert sharding.assign_shards(spark, docs.limit(0), ["source", "n"], 4, ["doc_id"]).count() == 0


def test_long_common_beginnings_are_told_apart(spark):
    sources = ["common_crawl_2019", "common_crawl_2020", "wikipedia"]
    docs = spark.createDataFrame([(i, sources[i % 3], 1) for i in range(90)], "doc_id long, source string, n long")
    got = sharding.assign_shards(spark, docs, ["source", "n"], 3, ["doc_id"])
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert got.select("shard", "source").distinct().count() == 3


def test_pages_are_judged(spark):
    rules = [urls.HostRule("net", "/", "block"), urls.HostRule("example.net", "/en/", "allow")]
    cases = {"http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net": ("example.net", "", None, "allow"), "x://b.net/de": ("b.net", "/de", "net/", "block"),
             "https://www.bad.com/p/?a#b": ("www.bad.com", "/p/", None, "block"),
             "https://good.com/p": ("good.com", "/p", None, "allow"), "no address": ("", "", None, "allow"),
             None: ("", "", None, "allow"), "http://sub-net/x": ("sub-net", "/x", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, "http://example.net"])],
                                  "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("http://bad.com/p",), (None,), ("http://bad.com/p",)], "url string")
    for blocks in (1, 64):
        got = urls.judge_pages(pages, listed, rules, blocks).collect()
        assert len(got) == len(cases) + 1
        assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert urls.judge_pages(pages, listed.limit(0), rules).where("verdict = 'block'").count() == 1
    assert urls.judge_pages(pages.limit(0), listed, rules).count() == 0


def test_network_learns_languages(spark):
    rng = np.random.default_rng(0)
    parts = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "ung", "ei"]}
    made = [("".join(rng.choice([*parts[k], " "], 60)), k) for k in parts for _ in range(60)]
    df = spark.createDataFrame([*made, (None, "xx"), ("text", None)], "text string, lang string")
    network = language.fit_languages(df)
    tests = [("".join(rng.choice([*parts[k], " "], 40)), k) for k in parts for _ in range(20)]
    odd = [("", "und"), (None, "und"), ("12 \0!", "und")]
    found = spark.createDataFrame(tests + odd, "text string, lang string").select(
        "lang", language.predict_language(F.col("text"), network).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.95
    assert all(r.p.lang_pred == "und" for r in found[-3:]) and all(0 <= r.p.score <= 1 for r in found)
    assert language.fit_languages(df.limit(0)) is None


def test_every_labelled_language_is_learned(spark):
    # Made-up languages of one letter each; the last has only a short text.
    made = [(chr(0x4E00 + 97 * k) * 30, f"l{k:02}") for k in range(70) for _ in range(2)] + [("short", "zz")]
    network = language.fit_languages(spark.createDataFrame(made, "text string, lang string"))
    assert network.languages == sorted({lang for _, lang in made})
    found = network.document_probabilities([text.encode() for text, _ in made]).argmax(axis=1)
    assert np.mean([network.languages[k] == lang for k, (_, lang) in zip(found, made)]) > 0.9


def test_gradients_match_differences():
    network = language.ByteNetwork(["a", "b", "c"], hidden=3)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    windows, target = np.random.default_rng(0).integers(0, 256, (6, 5)), np.array([0, 1, 2, 0, 1])
    _, slopes = network.gradients(windows, target)
    for name, weights in network.weights.items():
        at = np.unravel_index(abs(slopes[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            losses.append(network.gradients(windows, target)[0])
        weights[at] += 1e-4
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2), name


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    draw = lambda: (sorted(rng.choice(20, rng.integers(1, 6), replace=False).tolist()), )
    examples = []
    for i in range(700):
        terms, = draw()
        examples.append(toxicity.Example(i, int(rng.integers(2)), terms, rng.integers(1, 4, len(terms)).tolist()))
    index = toxicity.NearestExamples(examples, rng.uniform(1, 5, 20), (1.0, 1.0))
    dense = np.zeros((700, 20))
    row_of = {int(d): r for r, d in enumerate(index.ids)}
    for e in examples:
        terms, weights = index.vector(e.terms, e.counts)
        dense[row_of[e.doc_id], terms] = weights
    for _ in range(50):
        terms, = draw()
        query = np.zeros(20)
        at, weights = index.vector(terms, [1] * len(terms))
        query[at] = weights
        _, cosines = index.nearest(terms, [1] * len(terms))
        best = np.sort(dense @ query)[::-1][:index.neighbours]
        assert np.allclose(cosines, best[best > 0])


def test_toxic_texts_are_found(spark):
    # Texts and labels made up for this test.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    def text(bad):
        own = list(rng.choice(words, 40))
        for k in rng.integers(0, 40, 4 if bad else 0):
            own[k] = str(rng.choice(["zorkling", "zorks", "quibbet", "quibbish"]))
        return " ".join(own)
    made = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in made] + [(900, None, "x"), (901, "", "x"), (0, made[0][1], "y")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made] + [(None, 1), (5, None), (901, 0), (901, 1)],
                                   "doc_id long, toxic int")
    got = toxicity.score_toxicity(spark, docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id % 3 == 1 and r.doc_id < 300]
    assert np.mean([r.predicted == int(r.doc_id % 5 == 0) for r in held]) > 0.97
    assert toxicity.score_toxicity(spark, docs.limit(0), labels).count() == 0
    assert {r.predicted for r in toxicity.score_toxicity(spark, docs, labels.limit(0)).collect()} == {0}


def test_mix_of_empty_sources_and_low_weights(spark):
    df = spark.createDataFrame([(i, "empty" if i < 5 else None if i < 9 else "full", None if i < 3 else "" if i < 9 else "a b c " * (i % 7))
                                for i in range(400)], "doc_id long, source string, text string")
    got = jobs.mix_sources(df).toPandas()
    assert len(got) == 400 and (got.taken[got.source != "full"] == 0).all()
    assert got.taken.sum() == pytest.approx(1.5 * got["size"].sum(), abs=1)
    assert jobs.mix_sources(df.where("doc_id < 9")).count() == 9
    # The mix takes what a direct draw in the order of the keys takes, also where all weights are low.
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 50).alias("n"))
    key = mixing.sample_key(F.lit(0.01), F.col("doc_id"))
    mixed = mixing.mix(many, F.col("n"), F.lit(0.01), ["doc_id"], budget=0.4).withColumn("key", key).toPandas()
    left = int(0.4 * mixed["size"].sum())
    for size, taken in mixed.sort_values("key")[["size", "taken"]].to_numpy():
        assert taken == min(size, left)
        left -= taken


def test_counts_of_texts_with_the_word_mark(spark):
    import sentencepiece
    path = tokens.tokenizer_path(jobs.COUNT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["a\u2581 b", "\u2581 \u2581 x", "x\u2581\u2581 y \u2581z", "plain words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = tokens.count_tokens(spark, df, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(model.encode(t)) for t in texts]


def test_the_pipeline_goes_on_at_the_stage_that_failed(spark, tmp_path, monkeypatch):
    import corpus_pipeline as pipeline
    spark.range(4).selectExpr("id as doc_id", "'a text' as text").write.parquet(str(tmp_path / "documents.parquet"))
    ran = []

    def stage(name):
        def apply(spark, docs, root):
            ran.append(name)
            if ran == ["one", "two"]:
                raise OSError("made to fail")
            return docs.where(f"doc_id <> {len(name)}")
        return apply

    monkeypatch.setattr(pipeline, "STAGES", [(n, stage(n)) for n in ("one", "two", "last one")])
    with pytest.raises(OSError):
        pipeline.run(spark, str(tmp_path), str(tmp_path / "progress"))
    assert pipeline.run(spark, str(tmp_path), str(tmp_path / "progress")).count() == 3
    assert ran == ["one", "two", "two", "last one"]
