"""Session settings the reports rely on, and the shared output folder.

The library never creates a session for a caller; :func:`tune` only fills in
settings that are unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Defaults applied when the session has no value of its own.  AQE re-plans
# joins with the real shuffle sizes (a small side becomes a broadcast) and
# splits skewed partitions.  The costing reports group by the code that they
# join on, so the staple ingredient's partition is split only if Spark may add
# a shuffle for it, which forceOptimizeSkewedJoin allows.
# Shuffled rows take about six times their compressed size once a task sorts them, so
# partitions are merged only up to 32 MB; with 128 MB a task held 940 MB and spilled.
# A join with few SKUs, such as the retired ones, drops other picklist lines by a Bloom
# filter in the scan, before they are shuffled; Spark's own limits leave that to scans of 10 GB.
# That filter takes 4 MB, enough for four million recipes; with Spark's 1 MB it would let most lines pass.
# Tables split by market are written with one open file for each market, without sorting.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "32MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1GB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
}


def tune(spark: SparkSession) -> SparkSession:
    """Set the recommended options that the session leaves unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


# Input bytes per initial shuffle partition.  Adaptive execution merges small
# partitions up to the advisory size at run time but never splits a partition
# that is merely too large, so the initial count must be large enough for the
# whole input; Spark's default of 200 would give partitions of hundreds of GB
# on a 100 TB input.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024


# Holds the partition count that size_shuffles set last.
SIZED_HERE = "spark.larder.sizedShufflePartitions"


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 if absent), from file-system metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def size_shuffles(spark: SparkSession, input_bytes: int) -> int | None:
    """Start with one shuffle partition per 128 MB of input, if the session sets no count.

    Returns the count that the input needs, never below the cluster's default
    parallelism, or ``None`` when the caller has set one, which always wins.  A
    count that an earlier job set here is replaced, so each job's input decides.
    Where Spark's own default count or the default parallelism is enough, the default
    stays in place: fewer partitions would only be larger, and adaptive execution merges small ones.
    """
    key = "spark.sql.shuffle.partitions"
    now = spark.conf.get(key, None)
    if now is not None and now != spark.conf.get(SIZED_HERE, None):
        return None
    spark.conf.unset(key)
    spark.conf.unset(SIZED_HERE)
    needed, least = -(-input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION), spark.sparkContext.defaultParallelism
    if needed > max(least, int(spark.conf.get(key))):
        spark.conf.set(key, str(needed))
        spark.conf.set(SIZED_HERE, str(needed))
    return max(needed, least)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder.  With neither, a local
    session gets a folder under its SQL warehouse; on a cluster that could be one
    machine's disk, so the call fails instead.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_larder_checkpoints"
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one written report."""
    return f"{shared_dir(spark)}/larder-output/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df, name: str, partition_by=(),
                written: list[str] | None = None):
    """Write ``df`` as Parquet under the shared folder and return it read back.

    This cuts the lineage of a dataset that several later plans read: it is
    computed once, survives the loss of the executors that computed it, and
    later plans start from a small scan instead of repeating its joins.  With
    ``partition_by``, columns of few values, the folder is split by them, so readers
    that filter on them read only their part.  The new folder is appended to
    ``written`` (before the write starts, so a failed write is listed too).
    """
    path = fresh_output_dir(spark, name)
    if written is not None:
        written.append(path)
    # Each task writes a file for each of its values, without another shuffle of all rows.
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that :func:`materialize` created in this run, and nothing else."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
