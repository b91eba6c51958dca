"""Jobs that export reports and round-trip landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.plans import catalog
from tessera.plans.curation import silver_items, silver_pdms
from tessera.plans.feeds import PDM_BRONZE_SQL, feed_records
from tessera.schemas import PDM_FIELDS, PDM_HEADER, SHEET_DATA_ROWS
from tessera.sources.export import export_reports
from tessera.sources.landing import read_csv_landing, write_csv_landing
from tessera.sources.layers import read_layer, write_layer


def report_export(spark: SparkSession, source: str, max_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Export the four spreadsheet reports as CSV shards; one summary row per report.

    The silver tables are written once as layers, and the gold reports derive from them, so
    no report recomputes the curation.
    """
    run = workspace.new_run_dir(spark, "reports")
    write_layer(silver_pdms(spark, source), f"{run}/silver/pdms", replace_schema=True)
    write_layer(silver_items(spark, source), f"{run}/silver/items")
    pdms = read_layer(spark, f"{run}/silver/pdms")
    items = read_layer(spark, f"{run}/silver/items")
    return export_reports(
        spark,
        {
            "pdm_list": pdms,
            "material_list": items,
            "material_agg": catalog.material_agg(items),
            "material_char_detail": catalog.material_char_detail(items),
        },
        f"{run}/reports",
        max_rows,
    )


def csv_landing_round_trip(spark: SparkSession, source: str, encoding: str = "UTF-8") -> DataFrame:
    """Write the landed PDM records as header CSV in ``encoding`` and read them back."""
    path = f"{workspace.new_run_dir(spark, 'csv_round_trip')}/landing"
    write_csv_landing(feed_records(spark, source, "pdm"), path, PDM_HEADER, encoding=encoding)
    back = read_csv_landing(spark, path, PDM_HEADER, encoding=encoding)
    return back.select(*[F.col(h).alias(f) for h, f in zip(PDM_HEADER, PDM_FIELDS)])


# The round trip returns the landed PDM records unchanged.
CSV_LANDING_ROUND_TRIP_SQL = PDM_BRONZE_SQL
