"""Jobs of the paged feeds and of the landing stage: landing, scan report, checks, bronze.

Every job takes the session and the folder holding the saved feeds, and returns a DataFrame.
Jobs that write (landing folders, layer tables) write below a fresh folder of the session's
shared working root and return what they wrote, read back.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.quality import check_table, enforce
from tessera.operators.union import with_columns
from tessera.schemas import (
    CLASS_FIELDS,
    CLASS_HEADER,
    ITEM_REQUIRED_COLUMNS,
    PDM_FIELDS,
    PDM_HEADER,
)
from tessera.sources.feeds import read_feed
from tessera.sources.landing import read_csv_as_landed, write_csv_landing
from tessera.sources.layers import read_layer, write_layer
from tessera.sources.pages import kept_feed, page_scan, parse_pages

_FEEDS = {
    "class": ("class_pages", CLASS_HEADER, CLASS_FIELDS),
    "pdm": ("pdm_pages", PDM_HEADER, PDM_FIELDS),
}


def feed_records(spark: SparkSession, source: str, feed: str, encoding: str = "UTF-8") -> DataFrame:
    """Records of the kept pages of a saved feed ('class' or 'pdm'), under the feed's header names.

    Columns: ``page_offset, record_no``, the three required ones (NULL where the feed lacks one)
    and those that the feed has of its own.
    """
    return attempt_records(read_feed(spark, source, _FEEDS[feed][0], encoding), feed)


def attempt_records(attempts: DataFrame, feed: str) -> DataFrame:
    """The same from an attempt log of the feed."""
    header = _FEEDS[feed][1]
    kept = kept_feed(attempts)
    return parse_pages(kept.pages, [*header, *(c for c in kept.columns if c not in header)])


def land_attempts(attempts: DataFrame, landing: str, encoding: str = "UTF-8") -> None:
    """Land the kept pages of an attempt log as CSV, one file per page, with the columns they came with.

    All files have one header, so that a later page with a new column does not shift another's
    fields. A page without records is a file with the header only.
    """
    spark = attempts.sparkSession
    kept = kept_feed(attempts)
    write_csv_landing(parse_pages(kept.pages, kept.columns), landing, kept.columns, encoding=encoding)
    line = io.StringIO()
    csv.writer(line, lineterminator="\n").writerow(kept.columns)
    written = set(workspace.list_names(spark, landing))
    for folder in (f"page_offset={offset}" for offset in kept.offsets):
        if folder not in written:
            workspace.write_text_file(spark, f"{landing}/{folder}/part-00000.csv", line.getvalue(), encoding=encoding)


def land_feed(spark: SparkSession, source: str, feed: str, landing: str, encoding: str = "UTF-8") -> None:
    """Land a saved feed's kept pages as CSV, one file per page."""
    land_attempts(read_feed(spark, source, _FEEDS[feed][0], encoding), landing, encoding)


def read_landed_feed(spark: SparkSession, landing: str, encoding: str = "UTF-8") -> DataFrame:
    """The landed records of a feed with all columns it came with (page_offset dropped)."""
    return read_csv_as_landed(spark, landing, encoding).drop("page_offset")


def read_landed_records(spark: SparkSession, feed: str, landing: str) -> DataFrame:
    """The landed records of a feed with their page and position: ``page_offset, record_no``
    and the required columns.

    Each page is one file, written in record order and read in file order, so a record's
    position is its rank in read order within its page (a window over one page, at most one
    page size of rows).
    """
    _, header, _ = _FEEDS[feed]
    landed = with_columns(read_csv_as_landed(spark, landing), header)
    landed = landed.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("page_offset").orderBy("_pos")
    return landed.select(
        F.col("page_offset").cast("bigint").alias("page_offset"),
        F.row_number().over(w).cast("int").alias("record_no"),
        *header,
    )


def _landing_job(spark: SparkSession, source: str, feed: str) -> DataFrame:
    _, header, fields = _FEEDS[feed]
    landing = f"{workspace.new_run_dir(spark, feed + '_landing')}/landing"
    land_feed(spark, source, feed, landing)
    return read_landed_records(spark, feed, landing).select(
        "page_offset", "record_no", *[F.col(h).alias(f) for h, f in zip(header, fields)]
    )


def class_landing(spark: SparkSession, source: str) -> DataFrame:
    """Land the class feed: one CSV file per kept page; returns the landed records."""
    return _landing_job(spark, source, "class")


def pdm_landing(spark: SparkSession, source: str) -> DataFrame:
    """Land the PDM feed: one CSV file per kept page; returns the landed records."""
    return _landing_job(spark, source, "pdm")


def page_scan_end(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and offset: attempts, success, records of the chosen attempt, and kept."""
    out = None
    for feed, (table, _, _) in _FEEDS.items():
        scan = page_scan(read_feed(spark, source, table)).select(F.lit(feed).alias("feed"), "*")
        out = scan if out is None else out.unionByName(scan)
    return out.select(
        "feed", "page_offset", F.col("attempts").cast("bigint"), "succeeded",
        F.col("n_records").cast("bigint"), "kept",
    )


def _check_landed(spark: SparkSession, source: str, feed: str, dataset: str) -> DataFrame:
    _, header, _ = _FEEDS[feed]
    landing = f"{workspace.new_run_dir(spark, feed + '_check')}/landing"
    land_feed(spark, source, feed, landing)
    landed = read_landed_feed(spark, landing)
    return check_table(landed, dataset, header, not_null=[header[0]])


def class_landing_check(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the landed class records: three columns exist, the code is never NULL."""
    return _check_landed(spark, source, "class", "classes")


def pdm_landing_check(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the landed PDM records: three columns exist, the code is never NULL."""
    return _check_landed(spark, source, "pdm", "pdms")


def item_landing_check(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the landed item records: the nine required columns exist (schema only)."""
    items = read_feed(spark, source, "item_records")
    return check_table(items, "items", ITEM_REQUIRED_COLUMNS)


def landing_quality_report(spark: SparkSession, source: str, enforce_checks: bool = False) -> DataFrame:
    """All 17 landing verdicts of a refresh as one report, written as a layer table.

    In enforce mode, any failed verdict stops the run after the report is written.
    """
    report = (
        class_landing_check(spark, source)
        .unionByName(pdm_landing_check(spark, source))
        .unionByName(item_landing_check(spark, source))
    )
    path = f"{workspace.new_run_dir(spark, 'quality')}/landing_quality_report"
    write_layer(report, path)
    written = read_layer(spark, path)
    if enforce_checks:
        enforce(written)
    return written


def _bronze_job(spark: SparkSession, source: str, feed: str) -> DataFrame:
    _, header, fields = _FEEDS[feed]
    run = workspace.new_run_dir(spark, feed + "_bronze")
    land_feed(spark, source, feed, f"{run}/landing")
    write_layer(read_landed_feed(spark, f"{run}/landing"), f"{run}/bronze")
    bronze = with_columns(read_layer(spark, f"{run}/bronze"), header)
    return bronze.select(*[F.col(h).alias(f) for h, f in zip(header, fields)])


def class_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Copy the landed class CSV records unchanged into the bronze class table."""
    return _bronze_job(spark, source, "class")


def pdm_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Copy the landed PDM CSV records unchanged into the bronze PDM table."""
    return _bronze_job(spark, source, "pdm")


def item_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Copy the landed item records, nesting included, into the bronze item table."""
    run = workspace.new_run_dir(spark, "item_bronze")
    write_layer(read_feed(spark, source, "item_records"), f"{run}/bronze")
    return read_layer(spark, f"{run}/bronze")


# ---- the same questions in plain SQL over the saved tables ------------------------------------

ITEM_BRONZE_SQL = "SELECT * FROM item_records"

ITEM_LANDING_CHECK_SQL = """
WITH required(column_name) AS (
  VALUES ('codigoClasse'), ('codigoItem'), ('codigoPdm'), ('itemExclusivoUasgCentral'),
         ('itemSuspenso'), ('itemSustentavel'), ('nomePdm'), ('statusItem'),
         ('buscaItemCaracteristica')
), present AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'item_records'
)
SELECT 'items' AS dataset, 'column_exists' AS rule, r.column_name,
       p.column_name IS NOT NULL AS passed,
       CAST(CASE WHEN p.column_name IS NULL THEN 1 ELSE 0 END AS BIGINT) AS n_failed
FROM required r LEFT JOIN present p ON p.column_name = r.column_name
"""

# The kept records of a paged feed, in SQL: the latest successful attempt per offset, its body
# split into RFC 4180 records and fields by regular expressions, and the pages up to the first
# short one. Fields: an unquoted empty field is NULL, a quoted one is unquoted and its doubled
# quotes undone.
_CSV_FIELD_RE = r'"(?:[^"]|"")*"|[^,"\n]*'
_CSV_RECORD_RE = f"((?:{_CSV_FIELD_RE})(?:,(?:{_CSV_FIELD_RE}))*)\\n"
_CSV_FIELDS_RE = f",({_CSV_FIELD_RE})"


def feed_records_sql(table: str) -> str:
    """CTE text defining ``{table}_chosen``, ``{table}_lines``, ``{table}_counted`` and
    ``{table}_records`` (page_offset, record_no, f) over the saved attempts ``table``."""
    return f"""
{table}_chosen AS (
  SELECT page_offset, body FROM (
    SELECT page_offset, body, row_number() OVER (
             PARTITION BY page_offset ORDER BY fetched_at DESC, attempt DESC) AS rn
    FROM {table} WHERE http_status = 200) WHERE rn = 1
),
{table}_lines AS (
  SELECT page_offset, unnest(lines) AS line, generate_subscripts(lines, 1) AS i
  FROM (SELECT page_offset, regexp_extract_all(body, '{_CSV_RECORD_RE}', 1) AS lines FROM {table}_chosen)
),
{table}_counted AS (
  SELECT c.page_offset, CAST(greatest(count(l.line) - 1, 0) AS BIGINT) AS n_records
  FROM {table}_chosen c LEFT JOIN {table}_lines l ON l.page_offset = c.page_offset
  GROUP BY c.page_offset
),
{table}_records AS (
  SELECT page_offset, CAST(i - 1 AS INTEGER) AS record_no,
         list_transform(regexp_extract_all(',' || line, '{_CSV_FIELDS_RE}', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                          WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM {table}_lines
  WHERE i > 1
    AND page_offset <= (SELECT min(page_offset) FROM {table}_counted WHERE n_records < 500)
)"""


CLASS_LANDING_SQL = f"""
WITH {feed_records_sql("class_pages")}
SELECT page_offset, record_no, f[1] AS codigo, f[2] AS descricao, f[3] AS grupo FROM class_pages_records
"""

PDM_LANDING_SQL = f"""
WITH {feed_records_sql("pdm_pages")}
SELECT page_offset, record_no, f[1] AS codigo, f[2] AS descricao, f[3] AS classe FROM pdm_pages_records
"""

CLASS_BRONZE_SQL = f"""
WITH {feed_records_sql("class_pages")}
SELECT f[1] AS codigo, f[2] AS descricao, f[3] AS grupo FROM class_pages_records
"""

PDM_BRONZE_SQL = f"""
WITH {feed_records_sql("pdm_pages")}
SELECT f[1] AS codigo, f[2] AS descricao, f[3] AS classe FROM pdm_pages_records
"""


def _scan_sql(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, a.page_offset, a.attempts, a.succeeded, c.n_records,
       coalesce(a.page_offset <= (SELECT min(page_offset) FROM {table}_counted WHERE n_records < 500),
                false) AS kept
FROM (SELECT page_offset, count(*) AS attempts, bool_or(http_status = 200) AS succeeded
      FROM {table} GROUP BY page_offset) a
LEFT JOIN {table}_counted c ON c.page_offset = a.page_offset"""


PAGE_SCAN_END_SQL = f"""
WITH {feed_records_sql("class_pages")}, {feed_records_sql("pdm_pages")}
{_scan_sql("class_pages", "class")}
UNION ALL
{_scan_sql("pdm_pages", "pdm")}
"""


def _check_sql(table: str, dataset: str, header: tuple[str, ...]) -> str:
    names = ", ".join(f"('{h}')" for h in header)
    return f"""
SELECT '{dataset}' AS dataset, 'column_exists' AS rule, h.column_name,
       list_contains(hd.f, h.column_name) AS passed,
       CAST(CASE WHEN list_contains(hd.f, h.column_name) THEN 0 ELSE 1 END AS BIGINT) AS n_failed
FROM (VALUES {names}) h(column_name),
     (SELECT list_transform(regexp_extract_all(',' || line, '{_CSV_FIELDS_RE}', 1), lambda x: x) AS f
      FROM {table}_lines WHERE i = 1 ORDER BY page_offset LIMIT 1) hd
UNION ALL
SELECT '{dataset}', 'not_null', '{header[0]}', count(*) FILTER (WHERE f[1] IS NULL) = 0,
       count(*) FILTER (WHERE f[1] IS NULL)
FROM {table}_records"""


CLASS_LANDING_CHECK_SQL = f"""
WITH {feed_records_sql("class_pages")}
{_check_sql("class_pages", "classes", CLASS_HEADER)}
"""

PDM_LANDING_CHECK_SQL = f"""
WITH {feed_records_sql("pdm_pages")}
{_check_sql("pdm_pages", "pdms", PDM_HEADER)}
"""

LANDING_QUALITY_REPORT_SQL = f"""
WITH {feed_records_sql("class_pages")}, {feed_records_sql("pdm_pages")}
{_check_sql("class_pages", "classes", CLASS_HEADER)}
UNION ALL
{_check_sql("pdm_pages", "pdms", PDM_HEADER)}
UNION ALL
SELECT * FROM ({ITEM_LANDING_CHECK_SQL})
"""
