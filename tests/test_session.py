from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder import session


def test_path_bytes_reads_file_system_sizes(spark, sf0001, tmp_path):
    path = os.path.join(sf0001, "picklist.parquet")
    expected = (os.path.getsize(path) if os.path.isfile(path) else
                sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)))
    assert session.path_bytes(spark, path) == expected
    assert session.path_bytes(spark, str(tmp_path / "absent.parquet")) == 0


def test_shuffle_partitions_follow_input_size_only_when_unset(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key, None)
    floor = spark.sparkContext.defaultParallelism
    per = session.INPUT_BYTES_PER_SHUFFLE_PARTITION
    try:
        spark.conf.unset(key)
        assert session.size_shuffles(spark, 1024 ** 4) == max(floor, 8192)
        assert spark.conf.get(key) == str(max(floor, 8192))
        spark.conf.unset(key)
        assert session.size_shuffles(spark, 10 * per + 1) == max(floor, 11)
        spark.conf.unset(key)
        assert session.size_shuffles(spark, 0) == floor
        spark.conf.set(key, "8")
        assert session.size_shuffles(spark, 1024 ** 4) is None
        assert spark.conf.get(key) == "8"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_middling_inputs_keep_at_least_the_default_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        default = int(spark.conf.get(key))
        session.size_shuffles(spark, (default - 1) * session.INPUT_BYTES_PER_SHUFFLE_PARTITION)
        assert int(spark.conf.get(key)) == default
    finally:
        spark.conf.set(key, before)


def test_splitting_a_table_moves_no_rows_between_tasks(spark):
    rows = spark.range(0, 400, numPartitions=4).select(
        "id", F.spark_partition_id().alias("task"), F.when(F.col("id") % 2 == 0, "gb").otherwise("fr").alias("market"))
    back = session.materialize(spark, rows, "split", ("market",))
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    assert back.where(file == F.col("task")).count() == 400
    assert back.where("market = 'gb'").count() == 200


def test_extract_run_removes_only_the_tables_it_wrote(spark, sf0001, tmp_path):
    from larder import jobs
    shared = os.path.join(session.shared_dir(spark).replace("file:", ""), "larder-output")
    os.makedirs(shared, exist_ok=True)
    unrelated = session.materialize(spark, spark.range(3), "unrelated")
    before = set(os.listdir(shared))
    out = str(tmp_path / "extract")
    extract = jobs.recipe_pool_extract(spark, sf0001, out=out)
    assert set(os.listdir(shared)) == before
    assert unrelated.count() == 3
    assert extract.count() == jobs.recipe_pool(spark, sf0001).count() > 0
