"""Item versions across fetch runs: current items, incremental merge, history and late rows.

An item's records are ranked by source update time (``dataHoraAtualizacao``, NULL lowest),
then by the request that delivered them (later ``requested_at``, then greater ``request_id``;
a record whose request is unknown ranks lowest). The current version of an item is its
highest-ranked record, so a record re-sent later with an older update time never replaces a
newer one.

Nearly every item has one record, which is its current version as it stands. So the item codes are
counted first, and only records of items that have several are spread by item code and ranked. Request
times come from the request log, broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.joins import small_side
from tessera.schemas import ITEM_COLUMNS


def with_request_time(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Records with the ``requested_at`` of their request (NULL when the request is unknown)."""
    req = fetches.select("request_id", "requested_at")
    return records.join(small_side(req), "request_id", "left")


# Records that tie on update time and request are told apart by their content, so the choice
# is repeatable; these columns are compared in this order, NULL lowest.
TIEBREAK = (
    "codigoClasse", "codigoPdm", "nomePdm", "statusItem", "itemSuspenso", "itemSustentavel",
    "itemExclusivoUasgCentral", "buscaItemCaracteristica",
)


def rank(columns=ITEM_COLUMNS):
    """Order of an item's records. The characteristics decide last, so they only matter, and are
    only read, where they are among the wanted columns. Columns that a record does not have by itself
    come after them."""
    ties = [c for c in TIEBREAK if c != "buscaItemCaracteristica" or c in columns]
    ties += [c for c in columns if c not in ITEM_COLUMNS]
    return F.struct(
        F.col("dataHoraAtualizacao").alias("t"),
        F.col("requested_at").alias("r"),
        F.col("request_id").alias("i"),
        *[F.col(c) for c in ties],
    )


# Sets of items are marked in this many words of 64 bits, some tens of MB at most.
MARK_WORDS = 1 << 20


def _mark():
    """The word and the bit in it that stand for an item; other items may share them."""
    code = F.xxhash64("codigoItem")
    return F.pmod(code, F.lit(MARK_WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")


def split_by_marks(rows: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts, without a shuffle of them: those whose item surely is not among ``items``,
    and all others. A few items of the second part only share their mark with one of ``items``."""
    workspace.shared_root(rows.sparkSession)
    word, bit = _mark()
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    marks = F.broadcast(items.groupBy(word.alias("_word")).agg(bits.alias("_bits")).checkpoint())
    marked = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return rows.join(marks, marked, "left_anti"), rows.join(marks, marked, "left_semi")


def split_by_count(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with an item code in two parts: those that are surely the only one of their item, and all others."""
    records = records.where(F.col("codigoItem").isNotNull())
    codes = records.select("codigoItem").repartition("codigoItem").groupBy("codigoItem")
    return split_by_marks(records, codes.agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))


def current_items(records: DataFrame, fetches: DataFrame, columns=ITEM_COLUMNS) -> DataFrame:
    """One row per non-NULL item code: the given columns of its highest-ranked record."""
    alone, several = split_by_count(records)
    return alone.select(*columns).unionByName(_pick_current(with_request_time(several, fetches), columns))


def _pick_current(ranked: DataFrame, columns=ITEM_COLUMNS) -> DataFrame:
    # the rank holds every column but the item code, so no column is carried beside it
    held = {"dataHoraAtualizacao": "t", "request_id": "i"}
    return (
        ranked.repartition("codigoItem").groupBy("codigoItem")
        .agg(F.max(rank(columns)).alias("_row"))
        .select(*[F.col(c) if c == "codigoItem" else F.col("_row")[held.get(c, c)].alias(c) for c in columns])
    )


def merge_current(stored: DataFrame, batch: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert a batch of records into a current-items table.

    An incoming record replaces the stored row of its item when it ranks higher, new items
    are inserted, and everything else is kept. Only items present in the batch are re-ranked:
    the untouched stored rows pass through an anti join. Merging the same batch twice gives
    the same table.
    """
    batch = batch.where(F.col("codigoItem").isNotNull()).select(*ITEM_COLUMNS)
    touched = batch.select("codigoItem").distinct()
    untouched = stored.join(touched, "codigoItem", "left_anti").select(*ITEM_COLUMNS)
    candidates = stored.join(touched, "codigoItem", "left_semi").select(*ITEM_COLUMNS).unionByName(batch)
    return untouched.unionByName(_pick_current(with_request_time(candidates, fetches)))


def _content_columns() -> list[str]:
    return [c for c in ITEM_COLUMNS if c != "request_id"]


def item_versions(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every distinct content of each item (all columns but ``request_id``), numbered in order.

    Versions are ordered by update time (NULLs first), then by the earliest request time of
    their records, then by the smallest request id. Columns: the content columns,
    ``first_requested_at``, ``first_request_id``, ``version``, ``valid_from``, ``valid_to``,
    ``is_current``. The window is per item, which holds only that item's few versions.
    """
    from pyspark.sql import Window

    content = _content_columns()
    ranked = with_request_time(records.where(F.col("codigoItem").isNotNull()), fetches)
    # spread by item alone, so that grouping and numbering share one shuffle
    versions = ranked.repartition("codigoItem").groupBy(*content).agg(
        F.min("requested_at").alias("first_requested_at"),
        F.min("request_id").alias("first_request_id"),
    )
    w = Window.partitionBy("codigoItem").orderBy(
        F.col("dataHoraAtualizacao").asc_nulls_first(),
        F.col("first_requested_at").asc_nulls_first(),
        F.col("first_request_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in TIEBREAK],
    )
    return (
        versions.withColumn("version", F.row_number().over(w).cast("int"))
        .withColumn("valid_from", F.col("dataHoraAtualizacao"))
        .withColumn("valid_to", F.lead("dataHoraAtualizacao").over(w))
        .withColumn("is_current", F.lead("version").over(w).isNull())
    )


def item_history(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Type-2 history: ``codigoItem, version, valid_from, valid_to, statusItem, itemSuspenso,
    is_current``. The characteristics only tell versions apart, so their digest stands for them."""
    digest = F.unhex(F.sha2(F.to_json("buscaItemCaracteristica"), 256))
    v = item_versions(records.withColumn("buscaItemCaracteristica", digest), fetches)
    return v.select(
        "codigoItem", "version", "valid_from", "valid_to", "statusItem", "itemSuspenso", "is_current"
    )


def status_changes(history: DataFrame) -> DataFrame:
    """Changes of ``statusItem`` between consecutive versions (NULL is a value of its own)."""
    from pyspark.sql import Window

    w = Window.partitionBy("codigoItem").orderBy("version")
    prev = history.withColumn("from_status", F.lag("statusItem").over(w))
    return prev.where(
        (F.col("version") > 1) & ~F.col("from_status").eqNullSafe(F.col("statusItem"))
    ).select(
        "codigoItem", "version", "from_status", F.col("statusItem").alias("to_status"),
        F.col("valid_from").alias("changed_at"),
    )


def late_records(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Records that arrive after a newer version of the same item was already received.

    Only records of known requests count. A record is late when a record of the same item in
    a strictly earlier request (by request time, then id) has a strictly greater update time;
    records of one request are not compared with each other. The newest time seen before each
    (item, request) is a running maximum over that item's requests, one row per request, so
    the result does not depend on how the records were batched.
    """
    from pyspark.sql import Window

    req = fetches.select("request_id", "requested_at")
    known = records.where(F.col("codigoItem").isNotNull()).join(small_side(req), "request_id", "inner")
    per_request = known.groupBy("codigoItem", "request_id", "requested_at").agg(
        F.max("dataHoraAtualizacao").alias("_newest_in_request")
    )
    w = (
        Window.partitionBy("codigoItem")
        .orderBy("requested_at", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = per_request.select(
        "codigoItem", "request_id", F.max("_newest_in_request").over(w).alias("newest_seen")
    )
    return (
        known.join(seen, ["codigoItem", "request_id"], "inner")
        .where(F.col("dataHoraAtualizacao") < F.col("newest_seen"))
        .select("request_id", "codigoItem", "dataHoraAtualizacao", "newest_seen")
    )
