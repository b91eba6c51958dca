"""Near-duplicate embeddings by p-stable hashing and exact cosines.

Normalised vectors at a cosine c lie sqrt(2 - 2c) apart. Each of several tables projects them on
random directions, cuts every projection into steps of one width, and takes the steps together as
a bucket. Vectors that share a bucket in any table are compared exactly. The number of directions
follows the number of vectors, so that buckets stay small, and the number of tables follows from
the share of pairs at the threshold that must meet.

Equal vectors are first reduced to one. A bucket with many rows is cut into parts, and each pair
of parts is compared in a task of its own. Tasks return sums and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.runs import whole_runs
from tessera.llm.steps import stored
from tessera.operators.components import connected_components
from tessera.operators.joins import small_side

STEP = 2.0
# Unrelated vectors that may share a bucket on average, and rows that make a bucket large.
CHANCE_ROWS, LARGE_BUCKET = 16, 2000


def meeting_chance(distance: float) -> float:
    """Chance that two vectors at a distance fall into the same step of one projection."""
    x = STEP / max(distance, 1e-9)
    tail = math.erfc(x / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_plan(rows: int, cosine: float, found: float) -> tuple[int, int]:
    """Directions per table and tables for a number of vectors that may meet."""
    directions = max(1, math.ceil(math.log(max(1, rows / CHANCE_ROWS)) / -math.log(meeting_chance(math.sqrt(2)))))
    chance = meeting_chance(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - found) / math.log1p(-chance))


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


@cache
def _projections(width: int, directions: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions, their shifts and a first hash for each table; the same in every task."""
    rng = np.random.default_rng(3)
    lines = np.rint(rng.normal(size=(width, directions * tables)) * 2**16)
    shift = rng.integers(0, int(STEP * 2**36), directions * tables)
    return lines, shift, rng.integers(0, 1 << 63, tables).astype(np.uint64)


def _steps(unit: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """Bucket hash of every row in every table.

    Both factors are whole numbers, so the products are exact and do not depend on how rows are
    batched; a pair can then tell in which tables it meets.
    """
    lines, shift, seeds = _projections(unit.shape[1], directions, tables)
    steps = np.floor((np.rint(unit * 2**20) @ lines + shift) / (STEP * 2**36)).astype(np.int64).view(np.uint64)
    keys = np.tile(seeds, (len(unit), 1))
    for k in range(directions):
        keys = (keys ^ steps[:, k * tables : (k + 1) * tables]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _reduced(close: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a square table of links can reach."""
    label = np.arange(len(close))
    while True:
        new = np.minimum(label, np.where(close, label, len(close)).min(1, initial=len(close)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked(nodes: DataFrame, cosine: float, found: float) -> DataFrame:
    """``src, dst, n``: links that connect close nodes, and how many close vectors each src has.

    ``nodes`` holds ``grp, node, copies, vector`` with distinct usable vectors of equal length in
    each group; the n of all rows of a src sum to the copies of all vectors linked with it.
    """
    largest = nodes.groupBy("grp").count().agg(F.max("count")).first()[0] or 1
    directions, tables = table_plan(largest, cosine, found)

    def hashed(batches):
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                sizes = part.column(3).value_lengths().to_numpy()
                for size in np.unique(sizes):
                    rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                    keys = _steps(_unit(rows.column(3)), directions, tables)
                    keys ^= rows.column(0).to_numpy()[:, None] * np.int64(0x5851F42D4C957F2D)
                    again = rows.take(pa.array(np.repeat(np.arange(len(rows)), tables)))
                    yield pa.record_batch(
                        [pa.array(keys.ravel()), pa.array(np.tile(np.arange(tables, dtype=np.int32), len(rows))), *again.columns[1:]],
                        names=["bucket", "tab", "node", "copies", "vector"],
                    )

    keyed = nodes.select("grp", "node", "copies", "vector").mapInArrow(
        hashed, "bucket long, tab int, node long, copies long, vector array<float>"
    )
    large = keyed.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select(
        "bucket", F.ceil(F.col("count") / LARGE_BUCKET).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = keyed.join(small_side(large), "bucket", "left").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    ).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("key"),
        "tab", "node", "copies", "vector", (F.col("part") == F.col("other")).alias("own"), "part",
    )

    def compared(batches):
        for rows in whole_runs(batches):
            keys = rows.column(0).to_numpy()
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            out = [[], [], []]
            for start, end in zip(first, np.r_[first[1:], len(keys)], strict=True):
                if end - start > 1:
                    for column, values in zip(out, bucket_links(rows.slice(start, end - start)), strict=True):
                        column.append(values)
            if out[0]:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], names=["src", "dst", "n"])

    def bucket_links(rows: pa.Table):
        rows = rows.combine_chunks()
        unit = _unit(rows.column("vector").chunk(0))
        node, copies, part = (rows.column(c).to_numpy() for c in ("node", "copies", "part"))
        close = unit @ unit.T >= cosine
        np.fill_diagonal(close, False)
        if not rows.column("own")[0].as_py():
            close &= part[:, None] != part
        some = np.flatnonzero(close.any(1))
        if not len(some):
            return node[some], node[some], copies[some]
        close = close[np.ix_(some, some)]
        steps = _steps(unit[some], directions, tables)
        table = rows.column("tab")[0].as_py()
        # a pair counts only in the first table where it meets
        counted = close.copy()
        for earlier in range(table):
            counted &= steps[:, earlier, None] != steps[:, earlier]
        return node[some], node[some][_reduced(close)], counted @ copies[some]

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "src long, dst long, n long")


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.93, found: float = 0.998) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each embedding.

    Two rows are linked when their labels are equal and not null and the cosine of their vectors,
    of equal length, is at least ``cosine``; ``found`` is the expected share of pairs right at the
    threshold that meet, and closer ones meet more surely. Vectors that are null, empty, zero or
    hold a null, NaN or infinite value link with nothing. ``kept`` marks one row of each component.
    """
    vector = F.col("embedding").cast("array<float>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & fine & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select("vec_id", "label", vector.alias("vector"))
    rows = rows.withColumn("grp", F.when(usable, F.xxhash64("label", F.size("vector")))).drop("label")
    nodes = stored(rows.where("grp is not null and vec_id is not null").groupBy("grp", "vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")
    ))
    links = stored(linked(nodes, cosine, found))
    groups = connected_components(links.where("src != dst").select("src", "dst"))
    degrees = links.groupBy("src").agg(F.sum("n").alias("n")).withColumnRenamed("src", "node")
    named = stored(nodes.join(degrees, "node", "left").join(groups, "node", "left").select(
        "grp", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    ))
    return rows.join(named, ["grp", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vector_report(spark, folder: str) -> DataFrame:
    """The near copies among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
