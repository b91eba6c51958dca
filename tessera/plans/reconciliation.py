"""Reconcile the stored layers of the catalogue: rows read, lost, added and written at each step.

Rows are counted in the stored tables. How many a step should lose or add is worked out from its
source alone, so a table that lost a file, or holds rows twice, does not balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.text import code_as_int, code_before_colon
from tessera.plans import catalog
from tessera.plans.feeds import feed_records
from tessera.schemas import CLASS_HEADER, PDM_HEADER
from tessera.sources.feeds import read_feed
from tessera.sources.layers import read_layer, write_layer

# Each step's result, and the table that it is made from.
SOURCES = {
    "class_silver": "class_bronze",
    "pdm_dedupe": "pdm_bronze",
    "pdm_silver": "pdm_dedupe",
    "item_silver": "item_bronze",
    "material_agg": "item_silver",
    "material_char_detail": "item_silver",
}


def _moves(rows: DataFrame, results) -> tuple[int, int]:
    """Rows without a result, and results beyond each row's first; ``n`` says for how many rows a row stands."""
    found = rows.withColumn("_r", results)
    return tuple(x or 0 for x in found.agg(
        F.sum(F.when(F.col("_r") == 0, F.col("n"))), F.sum(F.when(F.col("_r") > 1, F.col("n") * (F.col("_r") - 1)))
    ).first())


def _per_class(rows: DataFrame, classes: DataFrame, row_code, class_code) -> DataFrame:
    """Rows per class code, and how many class rows match it."""
    own = rows.groupBy(row_code.alias("code")).agg(F.count(F.lit(1)).alias("n"))
    listed = classes.groupBy(class_code.alias("code")).agg(F.count(F.lit(1)).alias("matches"))
    return own.join(listed, "code", "left")


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """``step, n_in, n_lost, n_added, n_out, balanced`` of the tables stored below ``root`` under their names."""
    table = {name: read_layer(spark, f"{root}/{name}") for name in {*SOURCES, *SOURCES.values()}}
    count = {name: stored.count() for name, stored in table.items()}
    count["material_agg"] = table["material_agg"].agg(F.sum("qtd_total")).first()[0] or 0
    matches = F.coalesce("matches", F.lit(0))
    classes = table["class_silver"]
    pdms = _per_class(table["pdm_dedupe"], classes, code_before_colon(catalog.CLASS_TEXT), F.col("codigoClasse"))
    items = _per_class(table["item_bronze"], classes, F.col("codigoClasse"), code_as_int("codigoClasse"))
    elements = table["item_silver"].select(F.lit(1).alias("n"), F.coalesce(F.size("buscaItemCaracteristica"), F.lit(0)).alias("size"))
    moves = {
        "class_silver": (0, 0),
        "pdm_dedupe": (count["pdm_bronze"] - table["pdm_bronze"].select(catalog.CODE).distinct().count(), 0),
        "pdm_silver": _moves(pdms, F.greatest(matches, F.lit(1))),
        "item_silver": _moves(items, matches),
        "material_agg": (0, 0),
        "material_char_detail": _moves(elements, F.greatest("size", F.lit(0))),
    }
    rows = []
    for step, source in SOURCES.items():
        lost, added = moves[step]
        rows.append((step, count[source], lost, added, count[step], count[step] == count[source] - lost + added))
    return spark.createDataFrame(rows, "step string, n_in long, n_lost long, n_added long, n_out long, balanced boolean")


def store_layers(spark: SparkSession, source: str, root: str) -> None:
    """Write the tables that ``reconcile`` reads, over all landed records."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        write_layer(df, f"{root}/{name}")
        return read_layer(spark, f"{root}/{name}")

    bronze = stored(feed_records(spark, source, "class").select(*CLASS_HEADER), "class_bronze")
    classes = stored(catalog.class_silver(bronze), "class_silver")
    pdms = stored(feed_records(spark, source, "pdm").select(*PDM_HEADER), "pdm_bronze")
    deduped = stored(catalog.pdm_dedupe(pdms), "pdm_dedupe")
    stored(catalog.pdm_silver(deduped, classes), "pdm_silver")
    items = stored(catalog.item_silver(stored(read_feed(spark, source, "item_records"), "item_bronze"), classes), "item_silver")
    stored(catalog.material_agg(items), "material_agg")
    stored(catalog.material_char_detail(items), "material_char_detail")


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Store every layer, reconcile them and write the report."""
    root = workspace.new_run_dir(spark, "reconciliation")
    store_layers(spark, source, root)
    write_layer(reconcile(spark, root), f"{root}/report")
    return read_layer(spark, f"{root}/report")
