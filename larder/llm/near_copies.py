"""Near-duplicate texts by SetSketch registers.

A text is the set of its runs of a few words.  Each register of its sketch keeps
the smallest of the runs' exponential random values on a logarithmic scale, so
sketches of parts merge into that of the whole, and two texts agree in a
register about as often as their sets overlap.  Bands of registers bring
similar texts together, a joint likelihood estimate drops most other pairs,
and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.rows import components
from larder.session import materialize

# With 28 bands of 5 registers, two texts at a similarity of 0.8 miss each
# other with a probability below 1 in 50,000.
BANDS, IN_BAND = 28, 5
REGISTERS = BANDS * IN_BAND
BASE, RATE = 1.001, 20.0
# Members of a band that others in it are compared with first.
HUBS = 3
# Bands with at most so many members are compared pair by pair in a join, others in
# blocks inside tasks.  A block holds about so many texts and word runs.
FEW = 12
BLOCK_TEXTS, BLOCK_RUNS = 2_000, 1_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_FACTORS = _RANDOM.integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the step and of its inverse modulo 2**64, kept for the longest text so far."""
    global _powers
    if _powers.shape[1] < size:
        grown = np.empty((2, max(size, 2 * _powers.shape[1])), np.uint64)
        for row, factor in zip(grown, (_STEP, pow(_STEP, -1, 2**64))):
            row[0], row[1:] = 1, factor
            np.multiply.accumulate(row, out=row)
        _powers = grown
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, size: int = 2) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A text with fewer words gives one hash of all of them, one without
    words none.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    size = min(size, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    stops = ends[size - 1:] - 1
    # A run's hash is a difference of running sums, moved to the text's start.
    forward, backward = _power_table(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * forward[:len(joined)], out=sums[1:])
    return np.unique(_mixed((sums[stops] - sums[starts]) * backward[starts] + (stops - starts).astype(np.uint64)))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, ``(sets, REGISTERS)``, of sets that are not empty."""
    if not sets:
        return np.zeros((0, REGISTERS), np.uint16)
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    # Some thousand values at a time stay in the processor's cache.
    sizes = np.array([len(s) for s in sets])
    group = np.cumsum(sizes) // 16_384
    for own in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(group)) + 1):
        values = np.concatenate([sets[i] for i in own])
        starts = np.concatenate([[0], np.cumsum(sizes[own])[:-1]])
        for factor, row in zip(_FACTORS, least):
            row[own[0]:own[-1] + 1] = np.minimum.reduceat(values * factor, starts)
    smallest = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, 65_535).astype(np.uint16).T


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches whose sets' sizes are known.

    The three outcomes of comparing two registers have known probabilities given
    the similarity; it is the one, to a hundredth, that makes the counts likeliest.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.arange(100)[None] / 100
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    likely = above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-9))
    likely[grid > np.minimum(share / (1 - share), (1 - share) / share) + 0.01] = -np.inf
    return likely.argmax(axis=1) / 100


def _text_key(text: Column) -> Column:
    return F.concat(*(F.hex(F.xxhash64(F.lit(seed), text)) for seed in (1, 2)))


def _sketch_rows(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            found = iter(sketches([s for s in sets if len(s)]))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets],
                "registers": [next(found).tobytes() if len(s) else None for s in sets]})

    return sketch


def _band_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors = np.random.default_rng(5).integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        registers = np.frombuffer(b"".join(batch["registers"]), np.uint16).reshape(-1, REGISTERS)
        mixed = _mixed((registers.astype(np.uint64) + np.uint64(1)) * factors)
        keys = mixed.reshape(-1, BANDS, IN_BAND).sum(axis=2, dtype=np.uint64).view(np.int64)
        yield pd.DataFrame({"band": keys.ravel(), "place": np.tile(np.arange(BANDS), len(batch)),
                            "node": np.repeat(batch["node"].to_numpy(), BANDS),
                            "size": np.repeat(batch["n_shingles"].to_numpy(), BANDS)})


def link_texts(spark: SparkSession, docs: DataFrame, percent: int = 80, words: int = 2) -> DataFrame:
    """Components of texts whose sets of runs of ``words`` words overlap by at least ``percent``.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable by links, itself included), ``kept``
    (true where that is its own id), ``component_key`` (the same for all rows of a
    component and for no others, null without words) and ``text_key`` (128-bit
    hash of the text).  Null texts and texts without words link with nothing and are kept.
    Equal sets are compared once, so a group of copies costs one comparison.

    In each band, texts are first compared with one of the band's members, then with
    a few others that they are still apart from; what this leaves apart is then compared
    with each other, in large bands inside tasks (:func:`link_blocks`).  Pairs that are already connected need no
    comparison, and no link between components is lost.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", _text_key(F.col("text")))
    rows = materialize(spark, texts.mapInPandas(
        _sketch_rows(words), f"doc_id {kind}, text_key string, n_shingles long, set_key string, registers binary"), "sketches")
    sets = materialize(spark, rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"),
        F.min("registers").alias("registers"), F.min("n_shingles").alias("n_shingles"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")

    bands = sets.select("node", "n_shingles", "registers").mapInPandas(_band_rows, "band long, place long, node long, size long")
    bands = materialize(spark, bands, "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("band")
    met = materialize(spark, bands.join(shared, "band"), "met")
    sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent

    # One hub of each band connects most of a group; only what that leaves apart meets the others.
    hubs = materialize(spark, hub_pairs(met.withColumn("root", F.col("node")), range(1)), "hub_pairs")
    links = confirm(spark, hubs, sets, texts, percent, words)
    rooted = lambda: met.join(components(spark, links), "node", "left").select(
        "band", "place", "node", "size", F.coalesce("root", "node").alias("root"))
    more = hub_pairs(rooted(), range(1, HUBS)).join(hubs, ["a", "b"], "left_anti")
    more = materialize(spark, more, "hub_pairs")
    hubs = hubs.unionByName(more)
    links = links.unionByName(confirm(spark, more, sets, texts, percent, words))
    apart = rooted()
    # The members of one component are counted first, so that no task reads a whole large band.
    parts = apart.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("runs"))
    mixed = parts.groupBy("band").agg(
        F.count(F.lit(1)).alias("roots"), F.sum("n").alias("members"), F.sum("runs").alias("all_runs"),
        F.max(F.struct("n", "runs", "root")).alias("main")).where("roots > 1").drop("roots")
    apart = materialize(spark, apart.join(mixed, "band"), "apart")
    few = apart.where(F.col("members") <= FEW)
    side = lambda x: few.select("band", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "root")))
    pairs = (side("a").join(side("b"), "band").where((F.col("root_a") < F.col("root_b")) & sizes)
             .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
             .join(hubs, ["a", "b"], "left_anti"))
    links = links.unionByName(confirm(spark, pairs, sets, texts, percent, words))
    links = links.unionByName(link_blocks(spark, apart.where(F.col("members") > FEW), sets, texts, percent, words))

    found = (sets.select("node", "set_key", "least_id").join(components(spark, links), "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    smallest = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = found.join(smallest, "root").select("set_key", "component_id", F.col("root").alias("component_key"))
    # Written apart from the join below, so that a set with very many copies can be split there.
    found = materialize(spark, found, "set_components")
    return (rows.select("doc_id", "n_shingles", "set_key", "text_key").join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    "component_key", "text_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, percent: int = 80, words: int = 2) -> DataFrame:
    """One row of each component of :func:`link_texts`: the one with the smallest id.

    Texts without words all stay.  Of repeated rows one stays; where all ids of a
    component are null, or the smallest belongs to several texts, one of them
    does.  The columns are those of ``docs``.
    """
    linked = link_texts(spark, docs, percent, words).where("kept and component_key is not null")
    chosen = linked.groupBy("component_key").agg(F.min("text_key").alias("_text")).select("_text", "component_key")
    chosen = linked.join(chosen.drop("component_key"), F.col("text_key") == F.col("_text")).select(
        F.col("doc_id").alias("_id"), "_text").distinct()
    keyed = docs.withColumn("_key", _text_key(F.coalesce("text", F.lit(""))))
    first = (keyed.join(chosen, (F.col("_key") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
             .dropDuplicates(["_key"]))
    wordless = keyed.where(F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)))
    return first.unionByName(wordless).drop("_key")


def hub_pairs(members: DataFrame, orders: range) -> DataFrame:
    """Pairs of each band's ``members`` with its hubs, where their components (``root``) differ.

    Hubs are the members that come first in some random ``orders``, the same in all bands.
    """
    first = [F.min(F.struct(F.xxhash64(F.lit(i), "node"), "node", "root")) for i in orders]
    hubs = members.groupBy("band").agg(
        F.min("root").alias("a"), F.max("root").alias("b"),
        F.array(*(F.struct(f["node"].alias("node"), f["root"].alias("root")) for f in first))
        .cast("array<struct<node:bigint,root:bigint>>").alias("hubs"))
    hubs = hubs.where("a < b").select("band", F.array_distinct("hubs").alias("hubs"))
    met = members.join(hubs, "band").select("node", "root", F.explode("hubs").alias("hub")).where("root <> hub.root")
    return met.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def link_blocks(spark: SparkSession, apart: DataFrame, sets: DataFrame, texts: DataFrame, percent: int,
                words: int) -> DataFrame:
    """Links that connect the components (``root``) within each band of ``apart``.

    Most members of a large band belong to its main component and need no comparison
    with each other.  The others are cut into blocks, and so is the main component; a
    task compares one block of the others with one block of either kind.  It sends on
    a link only where that joins two components, so links never outnumber texts.
    """
    blocks = lambda n, runs: F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(runs / BLOCK_RUNS))
    others = blocks(F.col("members") - F.col("main.n"), F.col("all_runs") - F.col("main.runs"))
    dealt = apart.withColumn("others", others).withColumn("mains", blocks(F.col("main.n"), F.col("main.runs")))
    of_main, chance = F.col("root") == F.col("main.root"), F.xxhash64("node")
    dealt = dealt.withColumn("block", F.when(of_main, F.col("others") + F.pmod(chance, "mains"))
                             .otherwise(F.pmod(chance, "others")))
    cells = lambda x, y, left: F.struct(x.alias("x"), y.alias("y"), F.lit(left).alias("left"))
    rows = F.sequence(F.lit(0).cast("long"), F.least("block", "others") - 1)
    rows = F.when(F.least("block", "others") > 0, F.transform(rows, lambda x: cells(x, F.col("block"), False)))
    columns = F.when(~of_main, F.transform(F.sequence("block", F.col("others") + F.col("mains") - 1),
                                           lambda y: cells(F.col("block"), y, True)))
    none = F.array().cast("array<struct<x:bigint,y:bigint,left:boolean>>")
    dealt = dealt.select("band", "place", "node", "root",
                         F.explode(F.concat(F.coalesce(rows, none), F.coalesce(columns, none))).alias("cell"))
    dealt = materialize(spark, dealt.select("band", "place", "node", "root", "cell.*"), "blocks")

    wanted = sets.join(dealt.select("node").distinct(), "node", "left_semi").select("node", "text_key", "registers")
    needed = materialize(spark, texts.select("text_key", "text").join(wanted, "text_key")
                         .select("node", "registers", "text").dropDuplicates(["node"]), "block_texts")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["left", "node"], ascending=[False, True], ignore_index=True)
        registers = np.frombuffer(b"".join(cell["registers"]), np.uint16).reshape(-1, REGISTERS)
        own = [shingles(text, words) for text in cell["text"]]
        size, root, place = np.array([len(s) for s in own]), cell["root"].to_numpy().copy(), cell["place"].iloc[0]
        found = []
        for i in range(int(cell["left"].sum())):
            j = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
            j = j[np.minimum(size[j], size[i]) * 100 >= np.maximum(size[j], size[i]) * percent]
            # Each pair is compared in the first band that it shares.
            upto = registers[j, :(place + 1) * IN_BAND] == registers[i, :(place + 1) * IN_BAND]
            j = j[upto.reshape(len(j), place + 1, IN_BAND).all(axis=2).argmax(axis=1) == place]
            if not len(j):
                continue
            near = estimate_similarity(np.broadcast_to(registers[i], (len(j), REGISTERS)), registers[j],
                                       np.full(len(j), float(size[i])), size[j].astype(float))
            for k in j[np.argsort(-near, kind="stable")][:(near >= least_estimate(percent)).sum()]:
                if root[k] != root[i]:
                    both = len(np.intersect1d(own[i], own[k], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[k] - both):
                        found.append((cell["node"][i], cell["node"][k]))
                        root[root == root[k]] = root[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = dealt.join(needed, "node").groupBy("band", "x", "y").applyInPandas(compare, "a long, b long")
    return materialize(spark, links, "block_links")


def least_estimate(percent: int) -> float:
    """Estimated similarity from which on full sets are compared: five standard errors below the threshold."""
    return percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)


def confirm(spark: SparkSession, pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int,
            words: int) -> DataFrame:
    """The ``pairs`` (nodes ``a`` and ``b``) whose full sets overlap by at least ``percent``."""
    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            near = estimate_similarity(a, b, batch["na"].to_numpy(float), batch["nb"].to_numpy(float))
            yield batch.loc[near >= least_estimate(percent), ["a", "b"]]

    def overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep, last, own = [], None, None
            for a, text_a, text_b in zip(batch["a"], batch["ta"], batch["tb"]):
                if a != last:
                    last, own = a, shingles(text_a, words)
                other = shingles(text_b, words)
                both = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda x: sets.select(F.col("node").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
    fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(fits).mapInPandas(likely, "a long, b long")
    close = materialize(spark, close, "close_pairs")
    nodes = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = sets.join(nodes, "node", "left_semi").select("node", "text_key")
    needed = materialize(spark, texts.select("text_key", "text").join(wanted, "text_key")
                         .select("node", "text").dropDuplicates(["node"]), "compared_texts")
    whole = lambda x: needed.select(F.col("node").alias(x), F.col("text").alias(f"t{x}"))
    confirmed = close.join(whole("b"), "b").join(whole("a"), "a").mapInPandas(overlap, "a long, b long")
    return materialize(spark, confirmed, "confirmed_pairs")
