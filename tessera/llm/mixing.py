"""Interleaving of sources by target weight, as Pfair scheduling does with tasks.

Each source is cut into blocks. In an ideal flow all sources advance at once, each at its exact
share, and when one ends the others share its part. A block is released in the slot in which the
flow begins it and due when the flow ends it; every slot goes to the released block with the
earliest deadline. That meets all deadlines, so at any point each source is less than one block
from its share, whatever the weights. One task writes the sources of all slots as a table and
holds one block of each source at a time; documents are numbered and placed by joins.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import batched
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import stored
from tessera.operators.joins import small_side

# Documents of a source are numbered in parts of about this many.
PART_ROWS = 4_000


def schedule(weights: list, blocks: list[int]) -> Iterator[tuple[int, int]]:
    """The source and the number of its block for every slot; each source has at least one block.

    Times are exact: weights become whole numbers of any size.
    """
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    whole = [int(w * scale) for w in exact]
    # once the flow has passed ends[k], the first k + 1 sources of this order are over
    order = sorted(range(len(whole)), key=lambda i: blocks[i] / whole[i])
    ends = [blocks[i] / whole[i] for i in order]
    over, active = [0], [sum(whole)]
    for i in order:
        over.append(over[-1] + blocks[i])
        active.append(active[-1] - whole[i])

    def times_whole(i: int, done: int) -> int:
        """When the flow has passed ``done`` blocks of a source, in slots times its weight."""
        k = min(bisect_left(ends, done / whole[i]), len(ends) - 1)
        return over[k] * whole[i] + done * active[k]

    done = [0] * len(whole)
    waiting, ready = [(0, i) for i in range(len(whole))], []
    heapify(waiting)
    for slot in range(sum(blocks)):
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            heappush(ready, (-(-times_whole(i, done[i] + 1) // whole[i]), i))
        i = heappop(ready)[1]
        yield i, done[i]
        done[i] += 1
        if done[i] < blocks[i]:
            heappush(waiting, (times_whole(i, done[i]) // whole[i], i))


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the place of each document in a fixed random order of its source.

    Each source is numbered in ``_parts`` parts, and a part starts after the rows of those before it.
    """
    keyed = docs.withColumn("_mix", F.xxhash64("_order")).withColumn("_part", F.pmod("_mix", "_parts"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_source", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_source", "_part").orderBy("_mix", "_order")
    return keyed.withColumn("_at", F.row_number().over(within) - 1).join(
        small_side(offsets), ["_source", "_part"]
    ).withColumn("_row", F.col("_off") + F.col("_at"))


def mix(docs: DataFrame, weights: Mapping, source: str = "source", order: str = "doc_id",
        block_rows: int = 16) -> DataFrame:
    """Add ``slot``, the block's place in the mix, and ``slot_row``, the row's place in its block.

    ``weights`` gives every source of ``docs`` (null counts as one) a positive weight; a source
    without a weight is an error, since its documents would have no place. All documents stay.
    When a source ends, the others share its part in proportion. Nulls in other columns, empty and very
    long texts change nothing; repeated rows have places of their own, and input columns named ``slot`` or
    ``slot_row`` give way to the results. No documents give no rows.
    """
    session, docs = docs.sparkSession, docs.drop("slot", "slot_row")
    sizes = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}  # one row per weighted source
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"sources without a weight: {sorted(map(str, missing))[:10]}")
    if any(weights[s] <= 0 for s in sizes):
        raise ValueError("weights must be positive")
    names = sorted(sizes, key=lambda s: (s is not None, str(s)))
    shares, blocks = [weights[s] for s in names], [-(-sizes[s] // block_rows) for s in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = 0
        for some in batched(schedule(shares, blocks) if any(len(b) for b in batches) else (), 100_000):
            columns = [*zip(*some, strict=True), range(slot, slot + len(some))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["_source", "_block", "slot"])
            slot += len(some)

    slots = stored(session.range(0, 1, 1, 1).mapInArrow(run, "_source long, _block long, slot long"))
    sources = session.createDataFrame(
        [(s, i, 1 + sizes[s] // PART_ROWS) for i, s in enumerate(names)],
        f"_s {docs.schema[source].dataType.simpleString()}, _source long, _parts long",
    )
    # the documents' own columns travel as one, apart from those used here
    rows = docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_name"), F.col(order).alias("_order"))
    rows = rows.join(F.broadcast(sources), F.col("_name").eqNullSafe(F.col("_s")))
    rows = _numbered(rows).withColumn("_block", F.floor(F.col("_row") / block_rows))
    return rows.join(small_side(slots), ["_source", "_block"]).select(
        "_doc.*", "slot", (F.col("_row") % block_rows).cast("int").alias("slot_row")
    )


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict:
    """Weights that grow with a power of the source's documents, so that small sources gain."""
    return {r[0]: r[1] ** power for r in docs.groupBy(source).count().collect()}


def in_order(mixed: DataFrame) -> DataFrame:
    """The mixed rows in their order: each partition holds a range of slots and is sorted."""
    partitions = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(partitions, "slot").sortWithinPartitions("slot", "slot_row")


def mixed_documents(spark, folder: str) -> DataFrame:
    """All documents in the order of a mix that favours small sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return in_order(mix(docs, tempered_weights(docs)))
