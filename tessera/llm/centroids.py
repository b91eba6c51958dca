"""Centroid clustering of integer vectors with scalar lookup tables.

Each component of a vector is a whole number. In every round, a task tabulates the squared difference
between each centroid and each value that occurs in its block of vectors, per dimension; the
distances of all vectors are then sums of table entries. Tasks return sums per centroid and
dimension, so only as many numbers as the centroids hold reach the driver between two rounds, and
all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.steps import release, stored

BLOCK_ROWS = 4096
# Components of this size and more could take a squared distance beyond 64 bits.
LARGEST = 1 << 27


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (a row) to every centroid, from lookup tables."""
    values, places = np.unique(vectors, return_inverse=True)
    places = places.reshape(vectors.shape)
    out = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        table = (values[:, None] - centroids[:, dimension]) ** 2
        out += table[places[:, dimension]]
    return out


def _blocks(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, rows.column(column).flatten().to_numpy().reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of the vectors nearest to it; without vectors it stays."""
    count, width = centroids.shape

    def run(batches):
        for _, block in _blocks(batches, 0, width):
            nearest = distances(block, centroids).argmin(1)
            sizes = np.bincount(nearest, minlength=count)
            some = np.flatnonzero(sizes)
            order = np.argsort(nearest, kind="stable")
            sums = np.add.reduceat(block[order], (np.cumsum(sizes) - sizes)[some])
            yield pa.record_batch(
                [pa.array(np.repeat(some, width)), pa.array(np.tile(np.arange(width), len(some))),
                 pa.array(sums.ravel()), pa.array(np.repeat(sizes[some], width))],
                names=["cluster", "dimension", "total", "members"],
            )

    sums = vectors.select("vector").mapInArrow(run, "cluster long, dimension long, total long, members long")
    sums = sums.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("members"))
    centroids = centroids.copy()
    for cluster, dimension, total, members in sums.collect():
        centroids[cluster, dimension] = int(total) // members
    return centroids


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    new = T._parse_datatype_string("cluster int, distance long").fields
    schema = T.StructType([f for f in vectors.schema if f.name != "vector"] + new)

    def run(batches):
        for rows, block in _blocks(batches, 0, centroids.shape[1]):
            table = distances(block, centroids)
            nearest = table.argmin(1)
            found = [pa.array(nearest.astype(np.int32)), pa.array(table[np.arange(len(table)), nearest])]
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], *found], names=schema.names)

    return vectors.mapInArrow(run, schema)


def clustered(rows: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
              seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of each usable embedding.

    Vectors become whole numbers, the floor of ``scale`` times each component. The first centroids
    are the vectors whose ids hash lowest with the ``seed``; fewer vectors give fewer clusters. Ties
    between centroids go to the smaller number. Rows are left out if their vector is null, has not
    exactly ``width`` components, or holds a null, NaN, infinite or huge value (2^27 or more once
    scaled). Repeated rows count as often as they occur, rows without an id never start a cluster,
    and extra columns are not read. No usable vector gives no rows.
    """
    spark = rows.sparkSession
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    vectors = stored(rows.where((F.size("embedding") == width) & fine).select(scaled.alias("vector"), "vec_id"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(vectors, centroids)
        found = stored(_assigned(vectors, centroids))
    else:
        found = stored(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0))
    release(vectors)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, total, sum(sums.values()), centroids[c].tolist()) for c, total in sums.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def cluster_report(spark, folder: str) -> DataFrame:
    """The cluster of each embedding, with a digest of its centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    found = clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", digest).drop("centroid")
