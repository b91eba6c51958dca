"""The full catalogue refresh: classes, then PDMs, then items, through landing, checks, bronze
and silver; then the gold tables and the four spreadsheet reports.

Layout below ``target``::

    landing/{classes,pdms}/page_offset=*/   one CSV file per kept page
    landing/items/                          Parquet, nesting kept
    landing/item_fetch_status               layer table, one status per fetch key
    checks/{classes,pdms,items}             verdicts per dataset
    checks/landing_quality_report           the 17 verdicts
    bronze/*, silver/*, gold/*              layer tables
    reports/{pdm_list,material_list,material_agg,material_char_detail}/   CSV shards
    _runs/<n>/<step>                        progress markers of run n

Every layer write is all or nothing (see ``tessera.sources.layers``) and landing folders are
replaced as a whole, so a run that stops after any step can be restarted: the restart resumes
the unfinished run at its first unfinished step, and what it writes equals one uninterrupted
run. A finished run is never resumed; running again starts a new run that rewrites the same
contents.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.operators.quality import check_table, enforce
from tessera.plans import catalog
from tessera.plans.curation import FULL_REFRESH_SQL as _FULL_REFRESH_SQL
from tessera.plans.feeds import land_attempts, land_feed, read_landed_feed
from tessera.schemas import CLASS_HEADER, ITEM_REQUIRED_COLUMNS, PDM_HEADER
from tessera.sources.export import export_reports
from tessera.sources.feeds import read_feed
from tessera.sources.fetch import Transport, fetch_keys, fetch_pages
from tessera.sources.items import fetch_status, keyed_records, landed_from_log
from tessera.sources.landing import read_parquet_landing, write_parquet_landing
from tessera.sources.layers import read_layer, write_layer

@dataclass
class LiveSources:
    """Where a refresh fetches its feeds when they are not read from saved logs.

    The attempt logs are saved under ``<target>/raw`` before anything is parsed, so a resumed
    run never requests again what it already has.
    """

    transport: Transport
    class_url: Callable[[int], str]
    pdm_url: Callable[[int], str]
    item_url: Callable[[str], str]
    concurrency: int = 8
    max_attempts: int = 3
    backoff: float = 0.5


STEPS = (
    "class_landing", "class_check", "class_bronze", "class_silver",
    "pdm_landing", "pdm_check", "pdm_bronze", "pdm_silver",
    "item_landing", "item_check", "item_bronze", "item_silver",
    "quality_report", "gold_aggregate", "gold_detail", "reports",
)


class _Run:
    def __init__(self, spark: SparkSession, target: str, resume: bool):
        self.spark = spark
        self.target = target.rstrip("/")
        runs = [int(n) for n in workspace.list_names(spark, f"{self.target}/_runs") if n.isdigit()]
        last = max(runs) if runs else 0
        unfinished = last and not workspace.path_exists(spark, self._marker(last, "_done"))
        self.number = last if (resume and unfinished) else last + 1

    def _marker(self, number: int, step: str) -> str:
        return f"{self.target}/_runs/{number}/{step}"

    def done(self, step: str) -> bool:
        return workspace.path_exists(self.spark, self._marker(self.number, step))

    def mark(self, step: str) -> None:
        workspace.write_text_file(self.spark, self._marker(self.number, step), step, overwrite=True)

    def path(self, *parts: str) -> str:
        return "/".join([self.target, *parts])


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    enforce_checks: bool = False,
    resume: bool = True,
    until: str | None = None,
    live: LiveSources | None = None,
    encoding: str = "UTF-8",
    item_source: str | None = None,
) -> DataFrame:
    """Run (or resume) a full refresh from the saved feeds in ``source`` into ``target``.

    With ``live``, the feeds are fetched instead (``source`` is then unused): pages and item
    responses are requested through the transport, their attempt logs saved under
    ``target/raw``, and the run continues from those logs exactly as from saved ones.

    Returns the gold aggregate of the run. ``until`` stops after the named step (a partial
    run, which a later call resumes). In ``enforce_checks`` mode a failed landing check stops
    the run once the report is written. ``encoding`` is that of the saved page bodies and of the
    landed CSV files of both paged feeds. Columns that a feed has of its own reach its bronze table and,
    for classes and PDMs, the silver one; a run may bring other columns than the one before.
    ``item_source`` is the folder of the saved item feeds when it is not that of the pages.
    """
    run = _Run(spark, target, resume)
    P = run.path

    def step(name: str, fn) -> bool:
        if not run.done(name):
            fn()
            run.mark(name)
        return until is not None and name == until

    def land(feed: str, folder: str):
        if live is None:
            return lambda: land_feed(spark, source, feed, P("landing", folder), encoding)

        def fetch_and_land():
            url = live.class_url if feed == "class" else live.pdm_url
            log = fetch_pages(spark, url, live.transport, max_attempts=live.max_attempts, backoff=live.backoff)
            write_layer(log, P("raw", folder), replace_schema=True)
            land_attempts(read_layer(spark, P("raw", folder)), P("landing", folder), encoding)
        return fetch_and_land

    def check(folder: str, dataset: str, header):
        def go():
            landed = read_landed_feed(spark, P("landing", folder), encoding)
            write_layer(check_table(landed, dataset, header, [header[0]]), P("checks", folder))
        return go

    def bronze(folder: str):
        landed = lambda: read_landed_feed(spark, P("landing", folder), encoding)
        return lambda: write_layer(landed(), P("bronze", folder), replace_schema=True)

    def class_silver():
        silver = catalog.class_silver(read_layer(spark, P("bronze", "classes")))
        write_layer(silver, P("silver", "classes"), replace_schema=True)

    def pdm_silver():
        write_layer(
            catalog.pdm_silver(read_layer(spark, P("bronze", "pdms")), read_layer(spark, P("silver", "classes"))),
            P("silver", "pdms"),
            replace_schema=True,
        )

    def item_landing():
        keys = catalog.fetch_keys(read_layer(spark, P("silver", "pdms")))
        if live is None:
            fetches = read_feed(spark, item_source or source, "item_fetches")
            records = read_feed(spark, item_source or source, "item_records")
        else:
            log = fetch_keys(
                keys, live.item_url, live.transport, live.concurrency, live.max_attempts, live.backoff
            )
            write_layer(log, P("raw", "item_responses"), replace_schema=True)
            fetches, records, _ = landed_from_log(read_layer(spark, P("raw", "item_responses")))
        # two independent writes, run as concurrent jobs
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [
                pool.submit(write_parquet_landing, keyed_records(keys, fetches, records), P("landing", "items")),
                pool.submit(write_layer, fetch_status(keys, fetches, records), P("landing", "item_fetch_status")),
            ]
            for f in done:
                f.result()

    def item_check():
        landed = read_parquet_landing(spark, P("landing", "items"))
        write_layer(check_table(landed, "items", ITEM_REQUIRED_COLUMNS), P("checks", "items"))

    def item_bronze():
        write_layer(read_parquet_landing(spark, P("landing", "items")), P("bronze", "items"), replace_schema=True)

    def item_silver():
        write_layer(
            catalog.item_silver(read_layer(spark, P("bronze", "items")), read_layer(spark, P("silver", "classes"))),
            P("silver", "items"),
            replace_schema=True,
        )

    def quality_report():
        report = (
            read_layer(spark, P("checks", "classes"))
            .unionByName(read_layer(spark, P("checks", "pdms")))
            .unionByName(read_layer(spark, P("checks", "items")))
        )
        write_layer(report, P("checks", "landing_quality_report"))

    def gold_aggregate():
        write_layer(catalog.material_agg(read_layer(spark, P("silver", "items"))), P("gold", "material_agg"))

    def gold_detail():
        detail = catalog.material_char_detail(read_layer(spark, P("silver", "items")))
        write_layer(detail, P("gold", "material_char_detail"), replace_schema=True)

    def reports():
        summary = export_reports(
            spark,
            {
                "pdm_list": read_layer(spark, P("silver", "pdms")),
                "material_list": read_layer(spark, P("silver", "items")),
                "material_agg": read_layer(spark, P("gold", "material_agg")),
                "material_char_detail": read_layer(spark, P("gold", "material_char_detail")),
            },
            P("reports"),
        )
        write_layer(summary, P("reports", "_summary"))

    plan = [
        ("class_landing", land("class", "classes")),
        ("class_check", check("classes", "classes", CLASS_HEADER)),
        ("class_bronze", bronze("classes")),
        ("class_silver", class_silver),
        ("pdm_landing", land("pdm", "pdms")),
        ("pdm_check", check("pdms", "pdms", PDM_HEADER)),
        ("pdm_bronze", bronze("pdms")),
        ("pdm_silver", pdm_silver),
        ("item_landing", item_landing),
        ("item_check", item_check),
        ("item_bronze", item_bronze),
        ("item_silver", item_silver),
        ("quality_report", quality_report),
        ("gold_aggregate", gold_aggregate),
        ("gold_detail", gold_detail),
        ("reports", reports),
    ]
    for name, fn in plan:
        if step(name, fn):
            return read_layer(spark, P("gold", "material_agg")) if run.done("gold_aggregate") else None
        if name == "quality_report" and enforce_checks:
            enforce(read_layer(spark, P("checks", "landing_quality_report")))
    run.mark("_done")
    return read_layer(spark, P("gold", "material_agg"))


def full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run a whole refresh into a fresh folder and return its gold aggregate."""
    return refresh(spark, source, workspace.new_run_dir(spark, "refresh"))


# A whole refresh returns the gold aggregate over the items fetched for the fetch keys.
FULL_REFRESH_SQL = _FULL_REFRESH_SQL
