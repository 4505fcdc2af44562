"""What a batch is about to change, recorded so that a retry can finish it.

Once a batch has replaced rows of the event store, the dates those rows had
are gone.  So a job first records which event dates are touched; a retry adds
them to those it finds."""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobpulse.sources.tables import path_exists

PLAN_SCHEMA = "dates ARRAY<STRING>"


def planned_dates(spark: SparkSession, folder: str) -> set[str]:
    """The dates of all plans recorded under ``folder``."""
    if not path_exists(spark, folder):
        return set()
    return {date for row in spark.read.schema(PLAN_SCHEMA).parquet(folder).collect() for date in row["dates"]}


def record_plan(spark: SparkSession, folder: str, dates: list[str]) -> None:
    plan = spark.createDataFrame([(dates,)], PLAN_SCHEMA)
    plan.coalesce(1).write.mode("append").parquet(folder)
