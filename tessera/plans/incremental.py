"""Silver items and the gold aggregate kept up to date, without rebuilding them.

All tables lie below one root and are stored in parts by class code::

    bronze/items       every item record received, also those of unknown classes
    silver/classes     the classes of the last update
    silver/items       the records of known classes, with their labels
    gold/material_agg  the status counts per PDM

An update adds its records, and builds anew only the parts of classes that changed, appeared or
vanished since the last one. All other parts keep their files. Every table remembers the updates it
holds, so one that stopped half-way goes on where it stopped, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_as_int
from tessera.plans import catalog
from tessera.sources.layers import has_batch, layer_exists, read_layer, write_layer, write_parts
from tessera.steps import read_in_small_tasks


def _codes(df: DataFrame, code) -> set[str]:
    """The distinct class codes of a table, as text: as many as there are classes."""
    return {str(r[0]) for r in df.select(code).distinct().collect() if r[0] is not None}


def changed_classes(old: DataFrame, new: DataFrame) -> set[str]:
    """Codes of the classes whose rows differ between two silver class tables."""
    new = new.select(*old.columns)
    return _codes(old.exceptAll(new).unionByName(new.exceptAll(old)), code_as_int("codigoClasse"))


def update(root: str, name: str, records: DataFrame, classes: DataFrame) -> DataFrame:
    """Bring new item records and the newest silver classes into the tables; return the gold aggregate.

    ``name`` tells this update from others, in letters, digits and hyphens; an update that comes again
    under its name is not applied twice. Records are added, repeats included. New labels and groups reach
    the stored items, items of a vanished class leave, and those of a class that appears come in.
    """
    spark = records.sparkSession
    bronze, silver, gold, known = (
        f"{root}/{table}" for table in ("bronze/items", "silver/items", "gold/material_agg", "silver/classes")
    )
    part = F.coalesce(F.col("codigoClasse").cast("string"), F.lit("none"))
    stored = read_layer(spark, known) if layer_exists(spark, known) else classes.limit(0)
    changed = changed_classes(stored, classes)
    if not has_batch(spark, bronze, name):
        write_parts(records, bronze, part, label=name)
    if not has_batch(spark, silver, name):
        added = records.where(~F.col("codigoClasse").isin(*changed)) if changed else records
        rebuilt = catalog.item_silver(read_layer(spark, bronze, parts=changed), classes)
        with read_in_small_tasks(spark):
            write_parts(catalog.item_silver(added, classes), silver, part, changed, name, lying=rebuilt)
    if not has_batch(spark, gold, name):
        touched = changed | _codes(records, "codigoClasse")
        write_parts(catalog.material_agg(read_layer(spark, silver, parts=touched)), gold, part, touched, name)
    if changed or not layer_exists(spark, known):
        write_layer(classes, known, replace_schema=True, label=name)
    return read_layer(spark, gold)
