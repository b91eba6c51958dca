"""A text quality classifier on averaged subword embeddings.

Every word, every pair of neighbouring words and every run of three and five bytes is hashed to a
row of one embedding table. A pair's hash combines both words so that any word followed by itself
gives the same row, which lets the model see stuttering text. A document is the mean of its rows, followed by a softmax over two classes; both are learned by
stochastic gradient descent in numpy. Training reads at most ``max_rows`` labelled documents and
runs as one task on an executor. Scoring folds table and softmax into one weight per row, so that
each feature costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts

BUCKET_BITS = 17
RUNS = (3, 5)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all features of one kind, and where each text's features begin and end."""
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, firsts = texts.spans(data, offsets, texts.NOT_SPACE)
    words = texts.hashes(data, starts, ends)
    yield (words >> shift).astype(np.int32), np.stack([firsts[:-1], firsts[1:]])
    pairs = words[1:] ^ words[:-1]
    begin = np.minimum(firsts[:-1], len(pairs))
    yield (pairs >> shift).astype(np.int32), np.stack([begin, np.maximum(begin, firsts[1:] - 1)])
    wide = data.astype(np.uint64)
    for n in RUNS:
        packed = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            packed = (packed << np.uint64(8)) | wide[k : k + len(packed)]
        ids = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int32)
        begin = np.minimum(offsets[:-1], len(ids))
        yield ids, np.stack([begin, np.maximum(begin, offsets[1:] - n + 1)])


def _sparse(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its distinct features and their shares; each kind of feature weighs the same."""
    kinds = list(features(data, offsets))
    out = []
    for i in range(len(offsets) - 1):
        own = [ids[a:b] for ids, (begin, end) in kinds for a, b in [(begin[i], end[i])]]
        share = np.concatenate([np.full(len(x), 1 / (len(kinds) * max(1, len(x))), np.float32) for x in own])
        rows, at = np.unique(np.concatenate(own), return_inverse=True)
        out.append((rows, np.bincount(at, share, len(rows)).astype(np.float32)))
    return out


def train(rows: list[tuple], labels: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 8.0) -> np.ndarray:
    """Weight of every feature, then the bias: the score before the logistic function."""
    rng = np.random.default_rng(5)
    table = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    size, steps, step = 32, epochs * (1 + len(rows) // 32), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), size):
            picked = order[start : start + size]
            used, at = np.unique(np.concatenate([rows[i][0] for i in picked]), return_inverse=True)
            x = np.zeros((len(picked), len(used)), np.float32)
            x[np.repeat(np.arange(len(picked)), [len(rows[i][0]) for i in picked]), at] = np.concatenate(
                [rows[i][1] for i in picked]
            )
            mean = x @ table[used]
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(picked)), labels[picked]] -= 1
            pace = rate * (1 - step / steps) / len(picked)
            table[used] -= pace * 10 * (x.T @ (p @ out.T))
            out -= pace * (mean.T @ p)
            bias -= pace * 0.1 * p.sum(0)
            step += 1
    return np.append(table @ (out[:, 1] - out[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        text: str = "text", max_rows: int = 6000) -> np.ndarray:
    """Learn from the documents with a label of 0 or 1: all, or a fixed random ``max_rows`` of them.

    Without such a document the model gives every text the score 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    picked = known.groupBy(key).agg(F.max(label).cast("int").alias("_label")).join(docs.select(key), key, "left_semi")
    picked = F.broadcast(picked.orderBy(F.xxhash64(key), key).limit(max_rows))  # at most max_rows small rows
    chosen = docs.select(key, F.col(text).alias("_text")).join(picked, key).select("_text", "_label")

    def run(batches):
        rows, marks = [], []
        for batch in batches:
            for start, end, data, offsets in texts.blocks(batch.column(0)):
                rows += _sparse(data, offsets)
                marks += batch.column(1).slice(start, end - start).to_pylist()
        if rows:
            yield pa.record_batch([pa.array([train(rows, np.array(marks)).tobytes()])], names=["weights"])

    held = chosen.repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(held[0], np.float32) if held else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``: how likely label 1 is, between 0 and 1. An empty text gets the bias alone."""

    def compute(data, offsets):
        kinds = list(features(data, offsets))
        total = np.full(len(offsets) - 1, weights[-1], np.float64)
        for ids, (begin, end) in kinds:
            sums = np.zeros(len(ids) + 1)
            np.cumsum(weights[ids], out=sums[1:], dtype=np.float64)
            total += (sums[end] - sums[begin]) / np.maximum(1, end - begin) / len(kinds)
        return [1 / (1 + np.exp(-total))]

    return texts.with_text_columns(docs, text, "score double", compute, keep_text)


def held_out(key: str = "doc_id", fold: int = 0) -> Column:
    """One document in five, chosen by its id."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == fold


def quality_scores(spark, folder: str) -> DataFrame:
    """Score every document's quality with a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score(docs, fit(docs, labels.where(~held_out())), keep_text=False)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, in their own columns, that score at least ``threshold``."""
    weights = fit(docs, labels)
    rows = docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text")
    return score(rows, weights, keep_text=False).where(F.col("score") >= threshold).select("_doc.*")
