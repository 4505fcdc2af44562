"""Table writes: a failed replacement leaves the old table, partition
replacement touches only the given partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobpulse.sources.tables import overwrite_partitions, replace_partitions, replace_table


def test_failed_replace_keeps_old_table(spark, workdir):
    path = os.path.join(workdir, "t")
    spark.range(5).write.parquet(path)
    failing = spark.range(10).withColumn("id", F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("boom")))
    with pytest.raises(Exception):
        replace_table(failing, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_replace_swaps_in_new_table(spark, workdir):
    path = os.path.join(workdir, "t")
    spark.range(5).write.parquet(path)
    backup = replace_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    assert backup and spark.read.parquet(backup).count() == 5


def test_partition_replacement(spark, workdir):
    path = os.path.join(workdir, "p")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, d string")
    df.write.partitionBy("d").parquet(path)
    overwrite_partitions(spark.createDataFrame([(9, "b")], "v int, d string"), path, ["d"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "c"), (9, "b")]
    replace_partitions(
        spark.createDataFrame([(7, "c")], "v int, d string"), path, "d", ["a", "c"], os.path.join(workdir, "stage")
    )
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(7, "c"), (9, "b")]
