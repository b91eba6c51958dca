"""Raw item responses of successive fetch runs, and the item landing that they keep up to date.

Every run requests each PDM code, and a good response lists all items that the PDM has at that time. So
the newest good response of a PDM replaces its earlier records, and a failed request changes nothing.

Layout of a landing at ``root``::

    root/items       the records, stored in parts by PDM code
    root/responses   per PDM code, the response that its records come from
    root/errors      the responses that were not good, with the reason

The log of responses has ``request_id, run_started_at, codigo_pdm, requested_at, http_status, body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import workspace
from tessera.functions.text import code_as_int
from tessera.operators.joins import small_side
from tessera.schemas import ITEM_COLUMNS, ITEM_RECORD
from tessera.sources.layers import layer_exists, read_layer, write_layer, write_parts

# Parts of a landing. A run rewrites the parts that hold a PDM with a newer response.
PARTS = 64

_AS_TEXT = (T.LongType, T.TimestampType)
_ITEM = T.StructType([
    T.StructField(f.name, T.StringType() if isinstance(f.dataType, _AS_TEXT) else f.dataType)
    for f in ITEM_RECORD.fields if f.name not in ("request_id", "codigoPdm")
])
_NEWEST = "max(struct(requested_at, request_id))"


def listed_items(body: str, item: T.StructType = _ITEM) -> Column:
    """The objects in a response body; NULL unless it is one complete JSON array of nothing but objects."""
    # the member after the body is only read if the body is complete and nothing follows it
    schema = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField("whole", T.BooleanType())])
    read = F.from_json(F.concat(F.lit('{"items":'), F.col(body), F.lit(',"whole":true}')), schema)
    return F.when(read["whole"] & F.forall(read["items"], lambda x: x.isNotNull()), read["items"])


def fault(status: str = "http_status", body: str = "body") -> Column:
    """Why a response is no good, or NULL if it is."""
    listed = listed_items(body, T.StructType([_ITEM["codigoItem"]]))
    return F.when(~F.col(status).eqNullSafe(200), F.concat(F.lit("status "), F.coalesce(F.col(status).cast("string"), F.lit("unknown")))).when(
        listed.isNull(), "not a complete array of objects"
    )


def _utc(text: Column) -> Column:
    zoned = text.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$") & text.contains("T")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def response_records(responses: DataFrame, *more: str) -> DataFrame:
    """One row per object in good responses, repeats kept, with ``more`` columns of the response.

    Fields are found by name: one that is missing is NULL, and unknown ones are ignored. Codes may be
    numbers or digits in quotes.
    """
    rows = responses.select("request_id", F.col("codigo_pdm").alias("codigoPdm"), *more, F.inline(listed_items("body")))
    read = {"codigoItem": code_as_int, "codigoClasse": code_as_int, "dataHoraAtualizacao": lambda c: _utc(F.col(c))}
    return rows.select(*more, *[read.get(c, F.col)(c).alias(c) for c in ITEM_COLUMNS])


def landed_responses(responses: DataFrame) -> DataFrame:
    """``request_id, since, until``: the responses whose records were landed, and by which runs.

    ``since`` is the run that brought the response, ``until`` the run that replaced it, NULL if none has.
    Only keys and times are sorted, one row per PDM and run.
    """
    own = responses.where(fault().isNull()).groupBy("codigo_pdm", "run_started_at").agg(F.expr(_NEWEST).alias("own"))
    runs = Window.partitionBy("codigo_pdm").orderBy("run_started_at")
    taken = own.withColumn("newest", F.max("own").over(runs)).where("own = newest")
    return taken.select(
        "own.request_id", F.col("run_started_at").alias("since"), F.lead("run_started_at").over(runs).alias("until")
    )


def sync(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Bring new responses into the landing at ``root`` and return its records.

    Responses may come run by run, all at once, in any order or again: the landing is the same. Each
    table is written as a whole or not at all, and the list of responses last, so a call that stopped
    half-way is mended by the next.
    """
    workspace.shared_root(spark)
    items, held, errors = (f"{root}/{table}" for table in ("items", "responses", "errors"))
    checked = responses.select(
        "request_id", "run_started_at", "codigo_pdm", "requested_at", "http_status", fault().alias("reason")
    ).checkpoint()

    failed = checked.where("reason is not null")
    if layer_exists(spark, errors):
        failed = failed.join(read_layer(spark, errors).select("request_id"), "request_id", "left_anti")
    if not layer_exists(spark, errors) or not failed.isEmpty():
        write_parts(failed, errors, F.date_format("run_started_at", "yyyy-MM-dd"))

    newer = checked.where("reason is null").groupBy("codigo_pdm").agg(F.expr(_NEWEST).alias("newest"))
    old = read_layer(spark, held) if layer_exists(spark, held) else newer.limit(0)
    newer = newer.join(old.withColumnRenamed("newest", "old"), "codigo_pdm", "left").where("old is null or newest > old")
    newer = newer.select("codigo_pdm", "newest").checkpoint()
    if layer_exists(spark, held) and newer.isEmpty():
        return read_layer(spark, items)

    def part(code: str) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(PARTS)).cast("string")

    replaced = small_side(newer.select(F.col("codigo_pdm").alias("codigoPdm")))
    records = response_records(responses.join(small_side(newer.select("newest.request_id")), "request_id", "left_semi"))
    touched = [r[0] for r in newer.select(part("codigo_pdm")).distinct().collect()]
    if layer_exists(spark, items):
        others = read_layer(spark, items, parts=touched).join(replaced, "codigoPdm", "left_anti")
        records = records.unionByName(others)
    write_parts(records, items, part("codigoPdm"), touched)
    write_layer(old.join(newer, "codigo_pdm", "left_anti").unionByName(newer), held)
    return read_layer(spark, items)
