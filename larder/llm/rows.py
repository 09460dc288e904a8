"""Row helpers shared by the operators: global positions and connected components.

Both write their intermediate tables under the shared checkpoint folder, so a
lost executor costs a re-read and never a wrong or partial result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.session import materialize

# monotonically_increasing_id keeps the partition number above this bit.
_PARTITION_BITS = 33


def number_rows(spark: SparkSession, df: DataFrame, order: list[str],
                position: str = "position") -> DataFrame:
    """``df`` with each row's place (from 0, gapless) in the order of the columns ``order``.

    The sort is a range partitioning, so no task holds more than its share and
    a frequent value is spread over several tasks as long as ``order`` also
    names columns that tell its rows apart.  Rows equal in all of ``order``
    take neighbouring places in any order.  An empty table stays empty.
    """
    ordered = df.orderBy(*order).withColumn(position, F.monotonically_increasing_id())
    ordered = materialize(spark, ordered, "ordered_rows")
    part = F.shiftrightunsigned(F.col(position), _PARTITION_BITS)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sort partition: small whatever the input, so one task sums
    # it and every task gets a copy.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col(position).bitwiseAND((1 << _PARTITION_BITS) - 1)
    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(position, F.col("_start") + within).drop("_part", "_start"))


def hash_share(identity: str) -> Column:
    """A number from 0 to 1, evenly spread, that only depends on the column ``identity``."""
    return F.shiftrightunsigned(F.xxhash64(identity), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, rows: int, most: int, identity: str) -> DataFrame:
    """At most ``most`` of the ``rows`` rows of ``df``, chosen by a hash of the column ``identity``.

    A cut on the hash leaves little more than ``most`` rows before the final
    limit, so what tasks send on doesn't grow with their number.
    """
    chance = hash_share(identity)
    share = (1.2 * most + 50) / max(rows, 1)
    return df.where(chance < share).orderBy(chance, identity).limit(most)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root``, the smallest node that it can reach, for
    every node with a link to another one.  Works by alternating star steps:
    each node's larger neighbours, then its smaller ones, are re-linked to the
    smallest neighbour, until nothing changes.  Nothing but one checksum per
    step reaches the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(spark, edges.distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _relink(both, larger=True).unionByName(edges.groupBy("a").agg(F.min("b").alias("b")))
        edges = materialize(spark, _relink(edges, larger=False).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).distinct()


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step.  The minimum is grouped first and joined back, so a node
    with very many links is pre-aggregated and its join can be split."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own).where("a <> b")
