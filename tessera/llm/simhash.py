"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most d bits leave some blocks of bits equal: of d + k blocks,
at least k. Fingerprints are therefore joined on every choice of k blocks, and the Hamming
distance of those that meet is checked, so no close pair is missed at any k. More blocks give
longer keys; their number follows the number of fingerprints, which keeps chance meetings rare.

Equal fingerprints are first reduced to one row. Rows that share a key are compared on the
executor, sorted runs in pieces, and only as many links leave it as are needed to connect them.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.runs import whole_runs
from tessera.llm.steps import stored
from tessera.operators.components import connected_components
from tessera.operators.joins import small_side

BITS = 64
# Rows of one key that are compared with each other in one go; longer runs are searched.
DENSE_RUN = 16


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """Each bit is 1 if it is set in over half the XXH64 hashes of the word shingles.

    Only ASCII letters are made lower case and only ASCII white space separates words. A text of
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(itertools.accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    hashed = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])),
        np.uint64,
    )
    return int(np.packbits(_bit_counts(hashed) * 2 > len(hashed)).view(">u8")[0])


def _bit_counts(hashed: np.ndarray) -> np.ndarray:
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashed), 1 << 16):
        part = hashed[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, words: int = 4, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long, to each document."""

    def compute(data, offsets):
        whole = data.tobytes()
        bits = [fingerprint(whole[a:b], words) for a, b in itertools.pairwise(offsets.tolist())]
        return [np.array(bits, np.uint64).view(np.int64)]

    return texts.with_text_columns(docs, text, "fingerprint long", compute, keep_text)


def _keys(count: int, distance: int) -> list[int]:
    """Bit masks of the join keys: all choices of k blocks out of distance + k."""
    wanted = math.log2(max(2, count))
    k = 1
    while k < 6 and BITS * k / (distance + k) < wanted:
        k += 1
    edges = [BITS * i // (distance + k) for i in range(distance + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, k)]


def _search_run(bits: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect the close rows of one long run: each row is reached once."""
    left, a, b = np.arange(len(bits)), [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= distance
            found = left[near]
            left = left[~near]
            front += found.tolist()
            a += [at] * len(found)
            b += found.tolist()
    return a, b


def _links(keys: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of close pairs among rows sorted by key."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    run_end = np.repeat(first + sizes, sizes)
    short = np.repeat(sizes <= DENSE_RUN, sizes)
    a, b = [], []
    for step in range(1, DENSE_RUN):
        at = np.flatnonzero(short & (np.arange(len(keys)) + step < run_end))
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        a.append(at)
        b.append(at + step)
    for start, size in zip(first[sizes > DENSE_RUN], sizes[sizes > DENSE_RUN]):
        x, y = _search_run(bits[start : start + size], distance)
        a.append(start + np.array(x, np.int64))
        b.append(start + np.array(y, np.int64))
    return np.concatenate(a), np.concatenate(b)


def near_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``src, dst`` links that connect all ``node, fingerprint`` rows within ``distance`` bits.

    Fingerprints must be distinct. Rows linked through others need not be linked directly.
    """
    masks = _keys(prints.count(), distance)
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    key = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)
    ]))

    def run(batches):
        for rows in whole_runs(batches):
            keys, nodes, bits = (rows.column(i).to_numpy() for i in range(3))
            a, b = _links(keys, bits.view(np.uint64), distance)
            yield pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], names=["src", "dst"])

    keyed = prints.select(key.alias("key"), "node", "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Empty and null texts share
    the fingerprint 0 and are linked like any other. Rows without a ``doc_id`` get the id of the
    documents near them, or null if there is none.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), words, keep_text=False))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"))
    groups = connected_components(near_pairs(nodes, distance))
    named = stored(nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    ))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The documents, in their own columns, without near copies of one with a smaller id.

    One row stays of each group; of repeated rows with its id, also one. Rows without an id stay.
    """
    dropped = near_duplicates(docs, words, distance).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = small_side(repeated)
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each)
