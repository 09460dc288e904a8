"""Toxicity by the nearest labelled examples.

Terms are the first letters of words, which join a word's inflected forms.
Those that set toxic examples apart span the space in which a document's
nearest examples are found by exact TF-IDF cosine.  The search keeps, for each
term, the largest weight in each block of examples; blocks whose bound can't
reach the neighbours found so far are skipped, which never changes a result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.rows import bounded_sample
from larder.session import materialize

WORD = re.compile(r"[^\W\d_]+")
OPENINGS = (4, 5)
BLOCK = 64


class Example(NamedTuple):
    doc_id: int
    toxic: int
    terms: list[int]
    counts: list[int]


class NearestExamples:
    """Exact nearest neighbours by cosine in an inverted index with block maxima."""

    def __init__(self, examples: list[Example], idf: np.ndarray, class_weight: tuple[float, float],
                 neighbours: int = 15, smoothing: float = 0.5):
        self.idf, self.neighbours, self.smoothing = idf, neighbours, smoothing
        weight_of = lambda e: class_weight[e.toxic]
        silent = [e for e in examples if not len(e.terms)]
        voiced = [e for e in examples if len(e.terms)]
        #: How likely a text without any of the terms is toxic.
        self.base = (sum(weight_of(e) for e in silent if e.toxic) + 0.5) / (sum(map(weight_of, silent)) + 10)
        # Examples with the same leading term share blocks, which keeps the bounds tight.
        vectors = [(self.vector(e.terms, e.counts), e) for e in voiced]
        vectors.sort(key=lambda x: (int(x[0][0][x[0][1].argmax()]), x[1].doc_id))
        self.ids = np.array([e.doc_id for _, e in vectors], np.int64)
        self.toxic = np.array([e.toxic for _, e in vectors], float)
        self.weight = np.array([weight_of(e) for _, e in vectors], float)
        postings = defaultdict(list)
        for row, ((terms, weights), _) in enumerate(vectors):
            for term, weight in zip(terms, weights):
                postings[int(term)].append((row, weight))
        self.blocks = -(-len(vectors) // BLOCK)
        self.rows = {t: np.array([r for r, _ in p]) for t, p in postings.items()}
        self.weights = {t: np.array([w for _, w in p]) for t, p in postings.items()}
        self.edges = {t: np.searchsorted(r, np.arange(self.blocks + 1) * BLOCK) for t, r in self.rows.items()}
        self.most = {}
        for term, rows in self.rows.items():
            self.most[term] = np.zeros(self.blocks)
            np.maximum.at(self.most[term], rows // BLOCK, self.weights[term])

    def vector(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF weights of length 1, by ascending term."""
        terms, counts = np.asarray(terms, int), np.asarray(counts, float)
        order = np.argsort(terms)
        weights = (1 + np.log(counts[order])) * self.idf[terms[order]]
        return terms[order], weights / np.linalg.norm(weights)

    def nearest(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples with a cosine above 0; ties by row."""
        query = [(t, w) for t, w in zip(*self.vector(terms, counts)) if t in self.rows]
        bound = np.zeros(self.blocks)
        for term, weight in query:
            bound += weight * self.most[term]
        rows, cosines = np.zeros(0, int), np.zeros(0)
        order = np.argsort(-bound, kind="stable")
        for block in order[:np.count_nonzero(bound)]:
            if len(rows) == self.neighbours and bound[block] < cosines[-1] - 1e-12:
                break
            found = np.zeros(BLOCK)
            for term, weight in query:
                here = slice(*self.edges[term][block:block + 2])
                found[self.rows[term][here] - block * BLOCK] += weight * self.weights[term][here]
            near = np.flatnonzero(found)
            rows = np.concatenate([rows, near + block * BLOCK])
            cosines = np.concatenate([cosines, found[near]])
            best = np.lexsort((rows, -cosines.round(12)))[:self.neighbours]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def score(self, terms, counts) -> tuple[float, list[int]]:
        """Votes weighted by cosine and class, smoothed towards the base rate; and the voters."""
        if not len(terms):
            return self.base, []
        rows, cosines = self.nearest(terms, counts)
        votes = cosines * self.weight[rows] / max(self.weight.max(initial=0), 1e-9)
        total = votes.sum()
        pull = self.smoothing * (total / max(cosines.sum(), 1e-9) if len(rows) else 1)
        share = (votes @ self.toxic[rows] + pull * self.base) / (total + pull)
        return float(share), self.ids[rows].tolist()


def openings(text: str) -> Iterator[tuple[str, str]]:
    """``(term, word before)`` for the openings of a text's words."""
    before = ""
    for word in WORD.findall(text.lower()):
        for size in OPENINGS:
            if len(word) >= size:
                yield word[:size], before
        before = word


def _association(a: np.ndarray, toxic: int, c: np.ndarray, clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term in ``a`` of the toxic and ``c`` of the clean examples."""
    share = (a + c) / (toxic + clean)
    part = lambda n, of, p: n * np.log(np.maximum(n, 1e-9) / (of * p))
    return 2 * (part(a, toxic, share) + part(toxic - a, toxic, 1 - share)
                + part(c, clean, share) + part(clean - c, clean, 1 - share))


def telling_terms(examples: DataFrame, toxic: int, clean: int, most_terms: int = 1000) -> list[str]:
    """Terms that set toxic examples apart, at most ``most_terms``.

    Copies of one toxic text share all their words.  A term therefore counts in
    no more texts than it has different words before it, which a 64-bit mask of
    their hashes estimates.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, masks = (Counter(), Counter()), defaultdict(int)
            for text, label in zip(batch["text"], batch["toxic"]):
                own = set()
                for term, before in openings(text):
                    own.add(term)
                    if label:
                        masks[term] |= 1 << (zlib.crc32(before.encode()) & 63)
                texts[label].update(own)
            terms = list(texts[0].keys() | texts[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [texts[0][t] for t in terms],
                                "toxic": [texts[1][t] for t in terms],
                                "mask": np.array([masks[t] for t in terms], np.uint64).view(np.int64)})

    table = (examples.select("text", "toxic").mapInPandas(count, "term string, clean long, toxic long, mask long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                  F.bit_count(F.bit_or("mask")).alias("contexts"))
             .where((F.col("toxic") >= 3) & (F.col("contexts") >= 3)
                    & (F.col("toxic") * clean > 5 * F.col("clean") * toxic)))
    found = table.toPandas()  # terms frequent in a bounded sample
    free = np.where(found["contexts"] < 40, np.minimum(found["toxic"], found["contexts"]), found["toxic"])
    found["weight"] = _association(free.astype(float), toxic, found["clean"].to_numpy(float), clean)
    found = found[found["weight"] > 15].sort_values(["weight", "term"], ascending=[False, True])
    return found["term"].head(most_terms).tolist()


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   per_class: int = 6000, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``learn_from`` picks the rows that
    may be learned from.  At most ``per_class`` examples of each label are used,
    chosen by a hash of their ids; ids with both labels or none are left out.
    Document frequencies cover all documents.  ``evidence`` lists the ids of the
    examples that voted.

    Null and empty texts, and texts without a telling term, get the base rate of
    such texts; so does every text if there is nothing to learn from.  Columns
    with the names of the results are replaced.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)")
    usable = usable if learn_from is None else usable.where(learn_from)
    usable = usable.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_max"))
    usable = usable.where("toxic = _max").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where("text is not null")
    present = usable.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    totals = {row["toxic"]: row["count"] for row in present.groupBy("toxic").count().collect()}
    chosen = [row for label, count in sorted(totals.items())
              for row in bounded_sample(present.where(F.col("toxic") == label), count, per_class, "doc_id").collect()]
    sampled = Counter(row["toxic"] for row in chosen)
    # At most 2 * per_class pairs of numbers.
    sample = F.broadcast(spark.createDataFrame([tuple(r) for r in chosen], "doc_id long, toxic int"))
    terms = telling_terms(texts.join(sample, "doc_id"), sampled[1], sampled[0]) if sampled[0] and sampled[1] else []
    number = {term: i for i, term in enumerate(terms)}

    def find_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = number.keys()
        sizes = [size for size in OPENINGS if any(len(t) == size for t in known)]
        for batch in batches:
            rows = []
            for text in batch:
                words = WORD.findall(text.lower()) if text else []
                found = Counter()
                for size in sizes:
                    starts = [word[:size] for word in words]
                    if not known.isdisjoint(starts):
                        found.update(number[s] for s in starts if s in known)
                rows.append((list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["terms", "counts"])

    kind = "terms array<int>, counts array<int>"
    read = docs.withColumn("_found", F.pandas_udf(find_terms, kind)(F.col("text")))
    spans = materialize(spark, read.select("doc_id", "_found.terms", "_found.counts"), "terms")
    frequency = dict(spans.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    n_docs = spans.count()
    idf = np.log((1 + n_docs) / (1 + np.array([frequency.get(i, 0) for i in range(len(terms))], float))) + 1
    examples = [Example(*row) for row in spans.join(sample, "doc_id").dropDuplicates(["doc_id"])
                .select("doc_id", "toxic", "terms", "counts").collect()]
    weights = tuple(totals.get(k, 0) / max(1, sampled[k]) for k in (0, 1))
    index = NearestExamples(examples, idf, weights)
    shared = spark.sparkContext.broadcast(index)  # bounded by per_class and most_terms

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.score(t, c) for t, c in zip(batch["terms"], batch["counts"])],
                               columns=["score", "evidence"])

    voted = F.pandas_udf(vote, "score double, evidence array<long>")(F.struct("_found.terms", "_found.counts"))
    return (read.withColumn("_vote", voted)
            .withColumns({"score": F.col("_vote.score"), "evidence": F.col("_vote.evidence"),
                          "predicted": (F.col("_vote.score") >= threshold).cast("int")})
            .drop("_found", "_vote"))
