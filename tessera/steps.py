"""Intermediate tables of jobs with several steps."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_READ_TASKS = "spark.sql.files.minPartitionNum"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession):
    """Within it, the shuffle files of a write go as soon as it is done."""
    return _setting(spark, _CLEANUP, "true")


def few_parts_unsorted(spark: SparkSession):
    """Within it, a task that writes rows of a few parts need not sort them by part first."""
    return _setting(spark, _OPEN_FILES, "8")


def read_in_small_tasks(spark: SparkSession):
    """Within it, tables in files of very different sizes are read in several tasks per core, so that none lags."""
    return _setting(spark, _READ_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a new table in the shared checkpoint folder.

    Later steps need nothing that an executor holds, so the step's shuffle files go at once.
    """
    spark = df.sparkSession
    path = workspace.new_run_dir(spark, "step")
    with shuffles_dropped(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` made and that no later step reads."""
    for table in tables:
        workspace.delete_folder(table.sparkSession, table.stored_at)
