"""Jobs that follow the catalogue over time: its feeds from run to run, and its items by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.text import clean_label, code_before_colon
from tessera.operators import trend
from tessera.plans.catalog import CLASS_TEXT, CODE, PDM_LABEL
from tessera.schemas import PDM_HEADER
from tessera.sources.feed_runs import run_pages
from tessera.sources.feeds import read_feed
from tessera.sources.layers import read_layer, write_layer
from tessera.sources.pages import header_names, parse_pages


def class_status_trend(spark: SparkSession, source: str) -> DataFrame:
    """Items, active items and suspended items per class at the end of each month."""
    return trend.status_trend(read_feed(spark, source, "item_records"), read_feed(spark, source, "item_fetches"))


def _values(column):
    """The distinct values in code-point order, with a null last if there was one."""
    found = F.array_sort(F.collect_set(column))
    return F.when(F.bool_or(column.isNull()), F.array_append(found, F.lit(None).cast("string"))).otherwise(found)


def pdm_class_changes(spark: SparkSession, source: str) -> DataFrame:
    """PDM codes whose class codes or labels differ between two successive complete runs of the PDM feed.

    A code may be listed several times in a run, so sets are compared. A code that only one of the two
    runs has is no change.
    """
    pages = run_pages(spark.read.parquet(f"{source}/feed_run_pages.parquet").where("feed = 'pdm'"))
    # runs are few, so their order is found apart from their records
    runs = pages.select("run_id", "started").distinct()
    order = Window.partitionBy(F.lit(0)).orderBy("started", "run_id")
    runs = runs.select("run_id", F.lag("run_id").over(order).alias("previous_run_id"))
    listed = parse_pages(pages, PDM_HEADER, ["run_id", "page_offset"]).where(F.col(CODE).isNotNull())
    codes = listed.groupBy("run_id", F.col(CODE).alias("codigoPdm")).agg(
        _values(F.trim(code_before_colon(CLASS_TEXT))).alias("classes"),
        _values(clean_label(PDM_LABEL, strip_quotes=True)).alias("labels"),
    ).checkpoint()
    old = codes.select(
        F.col("run_id").alias("previous_run_id"), "codigoPdm", F.col("classes").alias("old_classes"),
        F.col("labels").alias("old_labels"),
    )
    both = codes.join(runs, "run_id").join(old, ["previous_run_id", "codigoPdm"])
    moved, renamed = (~F.col(f"old_{c}").eqNullSafe(F.col(c)) for c in ("classes", "labels"))
    return both.select(
        "run_id", "previous_run_id", "codigoPdm", moved.alias("class_changed"), renamed.alias("label_changed"),
        "old_classes", F.col("classes").alias("new_classes"), "old_labels", F.col("labels").alias("new_labels"),
    ).where("class_changed or label_changed")


def audit_runs(log: DataFrame) -> DataFrame:
    """What each run of one feed brought, before it is loaded: one row per ``run_id``.

    Attempts are counted for every run. The header, the records and the codes, also against the complete
    run before, are only given for complete runs. A code is compared exactly as it is listed.
    """
    attempts = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if(~F.col("http_status").eqNullSafe(200)).alias("n_failed")
    )
    workspace.shared_root(log.sparkSession)
    pages = run_pages(log).checkpoint()
    # runs are few, so their order is found apart from their records
    order = Window.partitionBy(F.lit(0)).orderBy("started", "run_id")
    runs = pages.where("page_offset = 0").select(
        "run_id", header_names("body").alias("header"), F.lag("run_id").over(order).alias("previous_run_id"),
        F.lead("run_id").over(order).alias("next_run_id"),
    ).checkpoint()
    codes = parse_pages(pages, [CODE], ["run_id", "page_offset"]).groupBy("run_id", CODE).agg(F.count(F.lit(1)).alias("n"))
    # each code counts for its own run, and as known before for the run that follows
    own = codes.select("run_id", CODE, "n", F.lit(0).alias("before"))
    before = codes.join(F.broadcast(runs.select("run_id", "next_run_id")), "run_id").where("next_run_id is not null")
    before = before.select(F.col("next_run_id").alias("run_id"), CODE, F.lit(0).alias("n"), F.lit(1).alias("before"))
    sides = own.unionByName(before).groupBy("run_id", CODE).agg(F.sum("n").alias("n"), F.max("before").alias("before"))
    coded = F.col(CODE).isNotNull()
    counts = sides.groupBy("run_id").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(coded, 0).otherwise(F.col("n"))).alias("n_null_codes"),
        F.count_if(coded & (F.col("n") > 0)).alias("n_codes"),
        F.count_if(coded & (F.col("before") == 0)).alias("n_added"),
        F.count_if(coded & (F.col("n") == 0)).alias("n_removed"),
    )
    found = runs.join(counts, "run_id", "left").withColumn("complete", F.lit(True))
    whole, later = F.col("complete"), F.col("previous_run_id").isNotNull()

    def count(name, known):
        # a run whose only page is empty has no codes to count
        return F.when(known, F.coalesce(name, F.lit(0))).alias(name)

    return attempts.join(found, "run_id", "left").select(
        "run_id", "n_attempts", "n_failed", F.coalesce("complete", F.lit(False)).alias("complete"), "header",
        *[count(c, whole) for c in ("n_records", "n_null_codes", "n_codes")], "previous_run_id",
        *[count(c, later) for c in ("n_added", "n_removed")],
    )


def feed_run_audit(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the audit of every run of the class and the PDM feed."""
    log = spark.read.parquet(f"{source}/feed_run_pages.parquet")
    parts = [audit_runs(log.where(F.col("feed") == feed)).withColumn("feed", F.lit(feed)) for feed in ("class", "pdm")]
    report = f"{workspace.new_run_dir(spark, 'audit')}/feed_runs"
    columns = parts[0].columns
    write_layer(parts[0].unionByName(parts[1]).select("run_id", "feed", *columns[1:-1]), report)
    return read_layer(spark, report)


CLASS_STATUS_TREND_SQL = """
WITH r AS (
  SELECT i.*, f.requested_at, date_trunc('month', timezone('UTC', dataHoraAtualizacao)) AS m
  FROM item_records i LEFT JOIN item_fetches f USING (request_id)
  WHERE codigoItem IS NOT NULL AND dataHoraAtualizacao IS NOT NULL
), months AS (
  SELECT unnest(generate_series((SELECT min(m) FROM r), (SELECT max(m) FROM r), INTERVAL 1 MONTH)) AS month
), states AS (
  SELECT month, r.* FROM months JOIN r ON r.m <= month
  QUALIFY row_number() OVER (
    PARTITION BY month, codigoItem
    ORDER BY dataHoraAtualizacao DESC, requested_at DESC NULLS LAST, request_id DESC, codigoClasse DESC NULLS LAST,
             codigoPdm DESC NULLS LAST, nomePdm DESC NULLS LAST, statusItem DESC NULLS LAST, itemSuspenso DESC NULLS LAST
  ) = 1
)
SELECT CAST(month AS DATE) AS month, codigoClasse, count(*) AS n_items,
       count(*) FILTER (WHERE statusItem) AS n_active, count(*) FILTER (WHERE itemSuspenso) AS n_suspended
FROM states GROUP BY ALL
"""
