"""Mixing sources to target weights.

Each source gets a share of the word budget by its weight.  A source whose
share is larger than itself is taken whole as often as it fits (complete
epochs); what is left is a weighted sample without replacement: documents are
drawn in the order of exponential keys scaled by their quality weight
(Efraimidis and Spirakis) until their sizes fill the rest.  All steps are
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Keys of one source are dealt into ranges, so that running sums never need a whole
# source in one task.  On a logarithmic scale exponential keys are spread alike whatever
# their weight, so no range holds more than 1 / (e * KEY_RANGES) of a source.
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all sizes in their proportion.  A target stops at ``most``
    times its source; the excess goes to the others by weight, until none is
    above.  That water level is found from running sums over the sources in the
    order in which they fill up.
    """
    # One row per source, which these windows hold in one task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(budget))
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # The level if this source and all later ones stay below their caps; the
    # first source for which that holds sets the level for all.
    level = left / open_weight
    reached = F.when(level * F.col("weight") <= F.col("cap"), level)
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = table.withColumn("level", reached)
    table = table.withColumn("level", F.first("level", ignorenulls=True).over(whole))
    target = F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap"))
    return table.select("source", "source_size", target.alias("target"))


def sample_key(weight: Column, *identity: Column, seed: int = 0) -> Column:
    """An exponential key with rate ``weight`` drawn from a hash of ``identity``; small keys come first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(weight, F.lit(1e-6))


def mix(docs: DataFrame, size: Column, weight: Column, identity: Sequence[str], weights: Sequence[float] = (5, 2, 1),
        budget: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (both of the source) and ``taken``.

    ``taken`` is what the mix takes of a document: its size once per complete
    epoch, and once more if the sample draws it.  Of the document at the edge
    of the budget only the part that fits is taken, so a source meets its target
    to less than one, however long its documents are.  ``identity`` names columns
    that tell documents apart; rows equal in them share a key, and if the edge
    falls among them any may be the drawn ones.  Reruns give the same mix.

    Null sizes count 0, null or non-positive weights as the smallest weight.
    Columns of ``docs`` with the names of the results are replaced.
    """
    drawn = sample_key(F.coalesce(weight, F.lit(0.0)), *(F.col(c) for c in identity), seed=seed)
    docs = (docs.withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), "_key": drawn})
            .withColumn("_range", F.floor(F.log(F.greatest(F.col("_key"), F.lit(1e-18))) * KEY_RANGES)))
    ranges = docs.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size")),
                             weights, budget, most)
    # Some ten thousand rows per source at most from here to the join with the documents.
    ranges = (ranges.withColumnRenamed("source", "_source")
              .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
              .withColumn("_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
              .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
              .withColumnRenamed("_range", "_in"))
    docs = docs.drop("source_size", "target", "taken").join(
        ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_in")))
    inside = (Window.partitionBy("source", "_range").orderBy("_key", *identity)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("_before") + F.sum("size").over(inside) - F.col("size")
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("_rest") - start))
    return (docs.withColumn("taken", (F.col("size") * F.col("_epochs") + drawn).cast("long"))
            .drop("_key", "_range", "_source", "_in", "_range_size", "_before", "_epochs", "_rest"))


def apply_mix(mixed: DataFrame) -> DataFrame:
    """The rows of :func:`mix` as often as it takes them, rounded to whole documents.

    Documents of size 0 stay once."""
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times))).drop("_copy")
