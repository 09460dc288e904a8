"""Newest-import and newest-version selection without skewed windows.

A window partitioned by a family or an instance sends every row of that
group to one task, and one family or one import can hold a large share of all
rows.  These operators instead reduce each group to its maximum with a
partially aggregated ``groupBy`` (map-side combine, so a hot group costs one
row per task) and join the maxima back.  The join's small side has at most
one row per group; Spark broadcasts it when it is small and otherwise splits
skewed partitions with adaptive execution.

Semantics are those of ``dense_rank() OVER (PARTITION BY keys ORDER BY v
DESC)``: NULL sorts last, equal values share a rank, and a group whose values
are all NULL keeps every row at rank 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  right_names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k, rk in zip(keys, right_names):
        cond = cond & left[k].eqNullSafe(right[rk])
    return cond


def keep_top_rank(df: DataFrame, keys: Sequence[str], value: str,
                  broadcast_maxima: bool = False) -> DataFrame:
    """Rows whose ``value`` is the greatest non-NULL value of their ``keys`` group.

    ``broadcast_maxima=True`` broadcasts the per-group maxima; callers pass it
    only when the number of groups is known to be small, so the large side is
    never shuffled by a key with only a few values.
    """
    keys = list(keys)
    rk = [f"__k{i}" for i in range(len(keys))]
    maxima = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, rk)]).agg(
        F.max(value).alias("__max"))
    if broadcast_maxima:
        maxima = F.broadcast(maxima)
    joined = df.join(maxima, _null_safe_on(df, maxima, keys, rk), "inner")
    kept = joined.where((F.col(value) == F.col("__max")) | F.col("__max").isNull())
    return kept.select(*[df[c] for c in df.columns])


def latest_snapshot(df: DataFrame, instance: str = "instance",
                    stamp: str = "fk_imported_at",
                    instances: Sequence[str] | None = None) -> DataFrame:
    """The whole newest import of each instance (not the newest row per id).

    With ``instances`` the rows are narrowed to those instances; the maxima then
    have at most that many rows and are broadcast.  Without it Spark plans the
    join from measured sizes and splits an instance that fills a partition.
    """
    if instances is not None:
        return keep_top_rank(df.where(F.col(instance).isin(*instances)), [instance], stamp,
                             broadcast_maxima=True)
    return keep_top_rank(df, [instance], stamp)


def recent_snapshots(df: DataFrame, instances: Sequence[str], most: int = 2, instance: str = "instance",
                     stamp: str = "fk_imported_at") -> tuple[DataFrame, DataFrame]:
    """The rows of each instance's ``most`` newest imports, with ``age`` 0 for the newest.

    Also returns the imports themselves, one row for each instance and age.  They are
    ranked among the distinct stamps and broadcast: at most ``most`` rows an instance.
    """
    df = df.where(F.col(instance).isin(*instances))
    newest_first = Window.partitionBy("__instance").orderBy(F.desc("__stamp"))
    imports = (df.select(F.col(instance).alias("__instance"), F.col(stamp).alias("__stamp")).distinct()
               .where("__stamp is not null").withColumn("age", F.row_number().over(newest_first) - 1)
               .where(F.col("age") < most))
    rows = df.join(F.broadcast(imports), (df[instance] == F.col("__instance")) & (df[stamp] == F.col("__stamp")))
    return rows.drop("__instance", "__stamp"), imports.select(F.col("__instance").alias(instance), "age")


def dense_rank_desc(df: DataFrame, keys: Sequence[str], value: str, name: str = "o") -> DataFrame:
    """Append ``name`` = dense rank of ``value`` (descending, NULL last) within ``keys``.

    The rank is computed on the distinct (keys, value) pairs, which has one
    row per version of a family however many rows share it, and is then
    joined back on the pair.
    """
    keys = list(keys)
    rk = [f"__k{i}" for i in range(len(keys))]
    pairs = df.select(*[F.col(k).alias(r) for k, r in zip(keys, rk)],
                      F.col(value).alias("__v")).distinct()
    w = Window.partitionBy(*rk).orderBy(F.col("__v").desc_nulls_last())
    ranks = pairs.withColumn(name, F.dense_rank().over(w).cast("int"))
    cond = _null_safe_on(df, ranks, keys, rk) & df[value].eqNullSafe(ranks["__v"])
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], ranks[name])
