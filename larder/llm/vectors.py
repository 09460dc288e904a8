"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random to eight dimensions and decodes
the result to the nearest point of the E8 lattice.  A vector is stored under
its own lattice cell and looks for partners there and in the neighbouring
cells closest to it, so two vectors that a cell border separates still meet.
Pairs that meet are then checked by their exact cosine.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.rows import components
from larder.session import materialize

# With these, two vectors of cosine 0.98 miss each other in one table with a
# probability below 0.05, and in all tables below 1 in 100,000.
TABLES = 4
PROBES = 16
SCALE = 0.9


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: the better of the nearest point
    with an even coordinate sum and the same moved by one half."""
    def even(y):
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps from a cell to those around it."""
    steps = []
    for i, j in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = signs
            steps.append(step)
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.vstack([steps, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def _cell_keys(cells: np.ndarray, table: int, salt: np.ndarray) -> np.ndarray:
    """A 64-bit key for each lattice cell of one table and one group of vectors."""
    factors = np.random.default_rng(8).integers(1, 2**63, 9, dtype=np.uint64) | np.uint64(1)
    doubled = (2 * cells).astype(np.int64).astype(np.uint64)
    key = (doubled * factors[:8]).sum(axis=-1, dtype=np.uint64) + np.uint64(table) * factors[8]
    key = (key ^ (key >> np.uint64(29)) ^ salt) * factors[0]
    return (key ^ (key >> np.uint64(32))).view(np.int64)


def cell_rows(batches, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE):
    """``node, cell, stored`` rows for batches of ``node, salt, vector``: one stored
    row per table, and the cells in which the vector looks for partners."""
    steps = lattice_neighbours()
    for batch in batches:
        for size, same in batch.groupby(batch["vector"].map(len)):
            unit = np.stack(same["vector"].to_numpy()).astype(float)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            salt = same["salt"].to_numpy().view(np.uint64)
            node = same["node"].to_numpy()
            planes = np.random.default_rng(size).standard_normal((tables, size, 8)) * scale
            for table in range(tables):
                points = unit @ planes[table]
                home = nearest_lattice_points(points)
                away = ((points - home)[:, None, :] - steps) ** 2
                closest = np.argsort(away.sum(axis=2), axis=1, kind="stable")[:, :probes]
                around = home[:, None, :] + steps[closest]
                own = _cell_keys(home, table, salt)
                near = _cell_keys(around, table, salt[:, None])
                yield pd.DataFrame({"node": node, "cell": own, "stored": True})
                yield pd.DataFrame({"node": np.repeat(node, 1 + probes), "stored": False,
                                    "cell": np.column_stack([own, near]).ravel()})


def link_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly, equal copies included), ``component_id`` (smallest
    id reachable by links) and ``kept`` (true for that smallest one).

    Vectors that are null, empty, zero or hold null or non-finite values, and
    vectors without a label, link with nothing and are kept.  Vectors of
    different lengths don't link.  Equal vectors are compared once and counted
    by their number, so a large group of copies costs one comparison; links
    between different vectors are all found and counted.
    """
    wide = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", wide.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("copy", F.when(usable, F.concat(
        *(F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in (1, 2)))))

    classes = (rows.where("copy is not null").groupBy("copy")
               .agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                    F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"))
               .withColumn("node", F.monotonically_increasing_id()))
    classes = materialize(spark, classes, "vector_classes")

    cells = (classes.select("node", F.xxhash64("label").alias("salt"), "vector")
             .mapInPandas(cell_rows, "node long, cell long, stored boolean"))
    cells = materialize(spark, cells, "vector_cells")
    stored = cells.where("stored").select("cell", F.col("node").alias("a"))
    looking = cells.where("not stored").select("cell", F.col("node").alias("b"))
    met = (stored.join(looking, "cell").where("a <> b")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = classes.select("node", "label", F.transform("vector", lambda x: x / length).alias("unit"))
    cosine = F.aggregate(F.zip_with("u", "v", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = (met.join(unit.select(F.col("node").alias("a"), F.col("label").alias("la"), F.col("unit").alias("u")), "a")
             .join(unit.select(F.col("node").alias("b"), F.col("label").alias("lb"), F.col("unit").alias("v")), "b")
             .where((F.col("la") == F.col("lb")) & (F.size("u") == F.size("v")) & (cosine >= threshold))
             .select("a", "b"))
    links = materialize(spark, links, "vector_links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = (both.join(classes.select(F.col("node").alias("b"), "copies"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("partners")))
    found = (classes.select("node", "copy", "copies", "least_id").join(partners, "node", "left")
             .join(components(spark, links), "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    smallest = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = found.join(smallest, "root").select(
        "copy", "component_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    # Written apart from this join, so that a vector with very many copies can be split in it.
    found = materialize(spark, found, "vector_components")
    return (rows.select("vec_id", "copy").join(found, "copy", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
