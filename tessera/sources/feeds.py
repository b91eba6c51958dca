"""Readers of the saved feeds: the page attempt logs, the item request log and item records.

Page and request logs are read under their declared schemas from ``<folder>/<name>.parquet``. Item
records keep the columns and characteristic fields they were saved with, so that checks see what is
missing and layers keep what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import ITEM_FETCH, PAGE_ATTEMPT

_SCHEMAS = {
    "class_pages": PAGE_ATTEMPT,
    "pdm_pages": PAGE_ATTEMPT,
    "item_fetches": ITEM_FETCH,
}


def read_feed(spark: SparkSession, folder: str, name: str, encoding: str = "UTF-8") -> DataFrame:
    """One saved feed table, by name: class_pages, pdm_pages, item_fetches or item_records.

    ``encoding`` is that of the page bodies, saved as the bytes that the feed sent.
    """
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    table = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if _SCHEMAS.get(name) is PAGE_ATTEMPT and encoding.upper() != "UTF-8":
        return table.withColumn("body", F.decode(F.col("body").cast("binary"), encoding))
    return table
