"""Session settings for running the jobs on a cluster.

The jobs themselves only read the session; these helpers give the settings
they are designed for.  ``shuffle_partitions_for`` sizes the initial shuffle
so each reducer starts with about ``target_bytes`` of data; adaptive
execution then coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * MIB, minimum: int = 8) -> int:
    """Initial shuffle partitions so that each holds about ``target_bytes``."""
    return max(minimum, math.ceil(input_bytes / target_bytes))


def recommended_conf(input_bytes: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of stored events."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(app_name: str, input_bytes: int, **overrides: str) -> SparkSession:
    """A session with ``recommended_conf`` plus ``overrides``.  The master and
    ``spark.checkpoint.dir`` (a folder every executor can reach) come from
    the cluster's own configuration."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_conf(input_bytes), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
