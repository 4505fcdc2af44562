"""Relational tables over JDBC (the job and publisher dimensions, the report).

These build standard Spark JDBC reads and writes; the driver jar for the
database must be on the classpath.  Reads can be split into parallel range
partitions on a numeric column, so a large table is not read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table.  With ``partition_column`` and bounds the read is
    split into ``num_partitions`` range queries run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Run ``query`` in the database and read its result (for example the job
    dimension narrowed to ``id AS job_id, company_id``)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to a table (append by default); each task writes its
    partition in batches of ``batch_size`` rows."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
    )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            writer = writer.option(key, value)
    writer.save()
