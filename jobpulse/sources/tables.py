"""Table reads and writes.

Tables are Parquet folders (or single Parquet files) addressed by path.  A
deployment points the same functions at its own storage (HDFS, object store);
the relational and Cassandra bindings live in ``jdbc`` and ``event_store``.

Writes that must not leave a half-written table behind go through
``replace_table`` (write a complete copy beside the table, then swap) or
through Spark's dynamic partition overwrite, whose commit protocol stages
files before it replaces a partition.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised intermediate tables.

    Taken from ``spark.checkpoint.dir`` so that every executor and a
    restarted driver see the same files; a machine-local folder would not
    survive a lost executor."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_dir(spark), "jobpulse", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, in whatever store Spark reads it from."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def _contents(spark: SparkSession, path: str) -> list:
    fs, hpath = _hadoop_fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [x for x in found if x.getPath().getName()[0] not in "._"]


def has_flat_files(spark: SparkSession, path: str) -> bool:
    """Whether a table is a file, or has data files beside its partitions."""
    return any(x.isFile() for x in _contents(spark, path))


def has_folders(spark: SparkSession, path: str) -> bool:
    """Whether a table has partition folders."""
    return any(x.isDirectory() for x in _contents(spark, path))


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of a partition brought together, so that a
    partitioned write makes few files; Spark splits large partitions."""
    return df.hint("rebalance", *partition_by)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the table at ``path`` with ``df`` without ever exposing a partial table.

    The new contents are written in full to a sibling folder first.  Only when
    that write has committed is the old table moved aside (kept, renamed with a
    ``.replaced-`` suffix, for the operator to drop) and the new folder moved
    into place.  If the write fails, the old table is untouched.  Returns the
    path the previous version was moved to, or '' when there was none."""
    spark = df.sparkSession
    token = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging = f"{path.rstrip('/')}.staging-{token}"
    writer = (gathered(df, partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)

    fs, target = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    backup = ""
    if fs.exists(target):
        backup = f"{path.rstrip('/')}.replaced-{token}"
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(backup)):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        if backup:
            fs.rename(jvm.org.apache.hadoop.fs.Path(backup), target)
        raise RuntimeError(f"could not move the new table into {path}")
    return backup


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    writer = (gathered(df, partition_by) if partition_by else df).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], gather: bool = True) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` holds rows for.

    Partitions ``df`` does not touch are left as they are, so rerunning the
    same write is harmless.  ``gather=False`` states that the rows of a
    partition already lie in few tasks."""
    (
        (gathered(df, partition_by) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(
    df: DataFrame, path: str, column: str, values: list[str], staging_path: str
) -> None:
    """Make partitions ``values`` of ``column`` at ``path`` hold exactly the
    rows of ``df``: partitions that receive rows are replaced, and those
    that receive none are emptied.

    ``df`` is staged once under ``staging_path``.  Dynamic partition
    overwrite replaces the partitions present in it; the rest are cleared
    with a static-partition ``INSERT OVERWRITE`` of no rows through a
    temporary external table over ``path`` (dropping it leaves the files)."""
    spark = df.sparkSession
    staged = materialize(df, staging_path)
    present = {r[0] for r in staged.select(column).distinct().collect()}
    if present:
        overwrite_partitions(staged, path, [column])
    emptied = sorted(set(values) - present)
    if not emptied or not path_exists(spark, path):
        return
    name = f"jobpulse_partitions_{uuid.uuid4().hex}"
    columns = [f for f in staged.schema.fields if f.name != column]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    part_type = dict((f.name, f.dataType.simpleString()) for f in staged.schema.fields)[column]
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{column}` {part_type}) USING parquet "
        f"PARTITIONED BY (`{column}`) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
        for value in emptied:
            literal = value.replace("'", "''")
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (`{column}` = '{literal}') SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def fold_folders(rows: DataFrame, path: str, outer: str, inner: str) -> None:
    """In a table partitioned by ``outer`` and ``inner``, let ``rows`` take the
    place of everything under their values of ``outer``.

    ``rows`` must be stored elsewhere, and have one value of ``inner``.  Each
    value of ``outer`` is replaced at once, by a static-partition ``INSERT
    OVERWRITE`` through a temporary external table over ``path``."""
    spark, name = rows.sparkSession, f"jobpulse_folded_{uuid.uuid4().hex}"
    values = sorted(row[0] for row in rows.select(outer).distinct().collect())
    columns = [f for f in rows.schema.fields if f.name not in (outer, inner)]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*columns, rows.schema[outer], rows.schema[inner]])
    rows.createOrReplaceTempView(f"{name}_rows")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{outer}`, `{inner}`) LOCATION '{path}'")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        picked = ", ".join(f"`{f.name}`" for f in columns)
        for value in values:
            literal = value.replace("'", "''")
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (`{outer}` = '{literal}', `{inner}`) "
                f"SELECT {picked}, `{inner}` FROM {name}_rows WHERE `{outer}` = '{literal}'"
            )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_rows")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    Cuts the lineage so later steps (and retries after a lost executor) start
    from stored files instead of recomputing the whole plan."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
