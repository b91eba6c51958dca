"""Jobs over the weekly item runs: the landing they keep up to date, its changes, and a refresh per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.joins import small_side
from tessera.plans import catalog
from tessera.schemas import CLASS_HEADER, ITEM_COLUMNS
from tessera.sources.feed_runs import complete_runs, run_pages
from tessera.sources.item_runs import landed_responses, response_records, sync
from tessera.sources.layers import has_batch, read_layer, write_layer, write_parts
from tessera.sources.pages import parse_pages

CONTENT = tuple(c for c in ITEM_COLUMNS if c not in ("request_id", "codigoPdm", "codigoItem"))


def _responses(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/item_run_responses.parquet")


def _run_times(responses: DataFrame) -> list[int]:
    """The start of each run in microseconds, in order: one value per run."""
    return [r[0] for r in responses.select(F.unix_micros("run_started_at").alias("t")).distinct().orderBy("t").collect()]


def item_run_sync(spark: SparkSession, source: str) -> DataFrame:
    """The item landing after all runs, taken in one by one: each PDM's newest complete response."""
    responses, root = _responses(spark, source), workspace.new_run_dir(spark, "item-runs")
    for run in _run_times(responses):
        sync(spark, root, responses.where(F.col("run_started_at") == F.timestamp_micros(F.lit(run))))
    return read_layer(spark, f"{root}/items")


def _differ(new: Column, old: Column) -> Column:
    """True if two arrays, taken as sets, differ; NULL is a value like any other."""
    return (F.size(F.array_except(new, old)) > 0) | (F.size(F.array_except(old, new)) > 0)


def item_changes(responses: DataFrame) -> DataFrame:
    """Items added, changed or withdrawn by each run: ``run_started_at, codigoPdm, codigoItem, change, changed_columns``.

    A run is compared with the catalogue that all runs before it left. Only responses that replaced
    another are compared, so PDMs without a good response in a run have no changes there. An item's
    content is its set of distinct records, and ``changed_columns`` names the columns whose values differ.
    """
    landed = responses.join(small_side(landed_responses(responses)), "request_id")
    records = response_records(landed, "since", "until").where("codigoItem is not null")
    # a record is new in the run that brought it, and old in the run that replaced its response
    roles = F.array(*[
        F.struct(F.col(run).alias("run_started_at"), F.lit(new).alias("new")) for run, new in (("since", True), ("until", False))
    ])
    sides = records.select(
        "codigoPdm", "codigoItem", F.struct(*CONTENT).alias("content"), F.inline(roles)
    ).where("run_started_at is not null")
    both = sides.groupBy("run_started_at", "codigoPdm", "codigoItem").agg(
        F.collect_set(F.when(F.col("new"), F.col("content"))).alias("new"),
        F.collect_set(F.when(~F.col("new"), F.col("content"))).alias("old"),
    )
    new, old = F.col("new"), F.col("old")
    change = F.when(F.size(old) == 0, "added").when(F.size(new) == 0, "withdrawn").when(_differ(new, old), "changed")
    columns = F.array_compact(F.array(*[F.when(_differ(new[c], old[c]), F.lit(c)) for c in CONTENT]))
    return both.withColumn("change", change).where("change is not null").select(
        "run_started_at", "codigoPdm", "codigoItem", "change",
        F.when(F.col("change") == "changed", columns).alias("changed_columns"),
    )


def catalogue_changes(spark: SparkSession, source: str) -> DataFrame:
    """Run by run, the catalogue items that were added, changed or withdrawn."""
    return item_changes(_responses(spark, source))


def refresh_runs(spark: SparkSession, root: str, responses: DataFrame, class_log: DataFrame) -> DataFrame:
    """Refresh the catalogue at ``root`` once per item run and return the gold aggregates of all runs.

    A refresh takes in the responses of its run and the newest complete class feed fetched before it.
    Without such a feed it has no rows. Runs that the gold table holds are left as they are, so a call
    may bring old runs again, and one that stopped goes on with the run where it stopped. Runs must come
    in order of time, as the landing keeps only the newest items.
    """
    workspace.shared_root(spark)
    silver, gold = f"{root}/silver/items", f"{root}/gold/material_agg"
    feeds = complete_runs(class_log).checkpoint()
    for run in _run_times(responses):
        if has_batch(spark, gold, str(run)):
            continue
        started = F.timestamp_micros(F.lit(run))
        feed = feeds.where(F.col("finished") < started).orderBy(F.desc("started"), F.desc("run_id")).first()
        own = F.lit(False) if feed is None else F.col("run_id") == feed["run_id"]
        classes = catalog.class_silver(parse_pages(run_pages(class_log.where(own)), CLASS_HEADER))
        items = sync(spark, f"{root}/landing", responses.where(F.col("run_started_at") == started))
        write_layer(catalog.item_silver(items, classes), silver, label=str(run))
        counts = catalog.material_agg(read_layer(spark, silver)).select(started.alias("run_started_at"), "*")
        write_parts(counts, gold, F.lit(str(run)), [str(run)], label=str(run))
    return read_layer(spark, gold)


def scheduled_refresh(spark: SparkSession, source: str) -> DataFrame:
    """The gold aggregate of every weekly refresh, each with the items and classes known at its time."""
    log = spark.read.parquet(f"{source}/feed_run_pages.parquet").where("feed = 'class'")
    return refresh_runs(spark, workspace.new_run_dir(spark, "scheduled"), _responses(spark, source), log)
