"""Page logs that hold many runs of a paged feed.

Each run fetches its feed from the start. A run is complete if every offset from 0 to its first short
page has a successful attempt. Runs are found by aggregates over the page log, so their number may
grow; only the columns of the newest ones are looked up on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schemas import PAGE_ATTEMPT, PAGE_SIZE
from tessera.sources.pages import record_counts


def run_pages(log: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The kept pages of every complete run of one feed: ``run_id, started, finished, page_offset, body``.

    ``started`` and ``finished`` are the run's first and last ``fetched_at``. The chosen attempt of an
    offset is the latest successful one, as for a single run.
    """
    latest = F.struct("fetched_at", "attempt")
    chosen = log.where("http_status = 200").groupBy("run_id", "page_offset").agg(F.max_by("body", latest).alias("body"))
    chosen = chosen.withColumn("n_records", record_counts("body"))
    ends = chosen.where(F.col("n_records") < page_size).groupBy("run_id").agg(F.min("page_offset").alias("end"))
    kept = F.col("page_offset") <= F.col("end")
    whole = (
        chosen.join(ends, "run_id").where(kept).groupBy("run_id", "end").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == F.expr(f"end div {page_size}") + 1)
    )
    times = log.groupBy("run_id").agg(F.min("fetched_at").alias("started"), F.max("fetched_at").alias("finished"))
    return chosen.join(whole.join(times, "run_id"), "run_id").where(kept).select(
        "run_id", "started", "finished", "page_offset", "body"
    )


def complete_runs(log: DataFrame) -> DataFrame:
    """``run_id, started, finished`` of the complete runs of one feed."""
    return run_pages(log).select("run_id", "started", "finished").distinct()


def newest_run(log: DataFrame, before=None) -> DataFrame:
    """The page attempts of the newest complete run, or none.

    The newest run is the one that started last; equal starts are told apart by ``run_id``. With
    ``before``, only runs count whose pages were all fetched before that time.
    """
    runs = complete_runs(log)
    if before is not None:
        runs = runs.where(F.col("finished") < before)
    newest = runs.orderBy(F.desc("started"), F.desc("run_id")).first()
    own = F.lit(False) if newest is None else F.col("run_id") == newest["run_id"]
    return log.where(own).select(*PAGE_ATTEMPT.names)
