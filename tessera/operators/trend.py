"""Monthly state of the catalogue, from the changes of its items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.fetch_log import utc_date
from tessera.operators.versions import rank, with_request_time

_COUNTS = ("n_items", "n_active", "n_suspended")


def _counted(state, sign: int):
    """What one item in this state adds to its class."""
    flags = [F.when(state[c], sign).otherwise(0) for c in ("statusItem", "itemSuspenso")]
    return F.struct(state["codigoClasse"].alias("codigoClasse"), *[
        v.cast("bigint").alias(c) for c, v in zip(_COUNTS, [F.lit(sign), *flags], strict=True)
    ])


def status_trend(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """``month, codigoClasse, n_items, n_active, n_suspended`` at the end of every month.

    An item counts from its first record on, by the newest record it has at the end of the month, ranked
    as for the current items. Records without an item code or update time are left out; no class is a
    class of its own. An item only gives rows in months in which it has a record: its new state is added
    and the one before withdrawn, and the sums run on along the calendar.
    """
    columns = ("codigoClasse", "statusItem", "itemSuspenso")
    dated = records.where("codigoItem is not null and dataHoraAtualizacao is not null")
    states = (
        with_request_time(dated, fetches).groupBy("codigoItem", F.trunc(utc_date("dataHoraAtualizacao"), "month").alias("month"))
        .agg(F.max_by(F.struct(*columns), rank(columns)).alias("state"))
    )
    before = F.lag("state").over(Window.partitionBy("codigoItem").orderBy("month"))
    moves = F.when(F.col("before").isNull(), F.array(_counted(F.col("state"), 1))).otherwise(
        F.array(_counted(F.col("state"), 1), _counted(F.col("before"), -1))
    )
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    changes = states.withColumn("before", before).select("month", F.inline(moves)).groupBy("month", "codigoClasse")
    changes = changes.agg(*sums).checkpoint()
    last = changes.agg(F.max("month")).first()[0]
    months = F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))
    calendar = changes.groupBy("codigoClasse").agg(F.min("month").alias("first")).select(
        F.explode(months).alias("month"), "codigoClasse", *[F.lit(0).cast("bigint").alias(c) for c in _COUNTS]
    )
    along = Window.partitionBy("codigoClasse").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.unionByName(calendar).groupBy("month", "codigoClasse").agg(*sums)
        .select("month", "codigoClasse", *[F.sum(c).over(along).alias(c) for c in _COUNTS]).where("n_items > 0")
    )
