"""Benchmark texts found word for word in training documents.

Each block of documents is a shard with a suffix array over its words, cut to the depth of a
window. All suffixes of the benchmark texts are looked up in it by binary search; neighbouring
hits on one diagonal join into the longest verbatim matches, with their places. A suffix that
holds an unknown word within the shortest window can match nothing and stays out of the array.
Documents are never shuffled; only the index of the benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts

# Benchmark text is indexed and broadcast in blocks of about this many bytes.
INDEX_BYTES = 16 << 20

MATCH_SCHEMA = (
    "n_words long, n_hit long, matches array<struct<item_id: string, item_word: long, doc_word: long, n_words: long>>"
)


@dataclass
class TestIndex:
    """The windows of one block of benchmark texts, by length and sorted by content."""

    vocabulary: np.ndarray
    item_ids: list
    keys: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _keys(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Up to ``window`` word numbers from each place, as strings that sort like the sequences."""
    out = np.zeros((len(at), window), ">u4")
    for k in range(window):
        inside = lengths > k
        out[inside, k] = ids[at[inside] + k]
    return out.view(f"S{4 * window}").ravel()


def build_index(items: list[tuple], window: int) -> TestIndex:
    """Index ``(item_id, text)`` rows: every run of ``window`` words, or a shorter text whole."""
    column = pa.array([t or "" for _, t in items], pa.string())
    found = []
    for start, _, data, offsets in texts.blocks(column):
        data = texts.LOWER[data]
        starts, ends, firsts = texts.spans(data, offsets, texts.ALPHANUMERIC)
        found.append((start, texts.hashes(data, starts, ends), firsts))
    hashed = np.concatenate([h for _, h, _ in found] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([np.diff(f) for _, _, f in found] or [np.zeros(0, np.int64)])
    vocabulary = np.unique(hashed)
    ids = np.searchsorted(vocabulary, hashed) + 1
    sizes = np.minimum(counts, window)
    n_windows = np.where(counts > 0, counts - sizes + 1, 0)
    item = np.repeat(np.arange(len(counts)), n_windows)
    place = np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = np.repeat(np.cumsum(counts) - counts, n_windows) + place
    keys, lengths = _keys(ids, at, sizes[item], window), sizes[item]
    order = np.lexsort((place, item, keys))
    keys, lengths = keys[order], lengths[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return TestIndex(
        vocabulary, [None if i is None else str(i) for i, _ in items],
        keys[new], lengths[new], np.r_[new, len(keys)], item[order], place[order],
    )


def _search(index: TestIndex, hashed: np.ndarray, firsts: np.ndarray, window: int):
    """Hits of the index in one shard: word number in the shard, window length, item, item word."""
    none = np.zeros(0, np.int64)
    if not len(index.keys) or not len(hashed):
        return none, none, none, none
    ids = np.searchsorted(index.vocabulary, hashed)
    ids[ids == len(index.vocabulary)] = 0
    ids = np.where(index.vocabulary[ids] == hashed, ids + 1, 0)
    # how many known words of the same text follow from each word on
    stop = np.where(ids == 0, np.arange(len(ids)), len(ids))
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    known = np.minimum(stop, np.repeat(firsts[1:], np.diff(firsts))) - np.arange(len(ids))
    suffixes = np.flatnonzero(known >= index.lengths.min())
    keys = _keys(ids, suffixes, known[suffixes], window)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, index.keys)
    # the end of a shorter window's range: the same words, then the highest numbers
    above = index.keys.view(">u4").reshape(-1, window).copy()
    above[np.arange(window) >= index.lengths[:, None]] = 0xFFFFFFFF
    high = np.searchsorted(keys, above.view(f"S{4 * window}").ravel(), "right")
    w = np.repeat(np.arange(len(low)), high - low)
    at = suffixes[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(w))]
    uses = index.firsts[w + 1] - index.firsts[w]
    entry = np.repeat(index.firsts[w] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
    return np.repeat(at, uses), np.repeat(index.lengths[w], uses), index.items[entry], index.places[entry]


def _longest(doc: np.ndarray, at: np.ndarray, size: np.ndarray, item: np.ndarray, place: np.ndarray):
    """Join hits that continue each other: document, word, words, item and item word of each match."""
    order = np.lexsort((at, at - place, item, doc))
    doc, at, size, item, place = (x[order] for x in (doc, at, size, item, place))
    goes_on = np.zeros(len(doc), bool)
    goes_on[1:] = (
        (doc[1:] == doc[:-1]) & (item[1:] == item[:-1]) & (at[1:] - at[:-1] == 1) & (place[1:] - place[:-1] == 1)
    )
    first = np.flatnonzero(~goes_on)
    last = np.r_[first[1:], len(doc)][: len(first)] - 1
    return doc[first], at[first], at[last] + size[last] - at[first], item[first], place[first]


def find_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13, keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words, n_hit, matches`` to each document.

    Words are runs of ASCII letters and digits (lower-cased) and of non-ASCII characters. A match
    covers at least ``window`` words in a row, or a whole shorter benchmark text. ``n_hit`` counts
    the document's words inside any match; ``matches`` lists the longest matches with their places.
    A null or wordless text on either side matches nothing. Equal benchmark texts match alike, and
    an item without an id matches with a null ``item_id``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    indexes = [
        spark.sparkContext.broadcast(vars(build_index(
            items.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(parts)) == k).collect(), window
        )))
        for k in range(parts)
    ]

    def compute(data, offsets):
        data = texts.LOWER[data]
        starts, ends, firsts = texts.spans(data, offsets, texts.ALPHANUMERIC)
        hashed = texts.hashes(data, starts, ends)
        cover = np.zeros(len(hashed) + 1, np.int64)
        rows = []
        for held in indexes:
            index = TestIndex(**held.value)
            at, size, item, place = _search(index, hashed, firsts, window)
            doc = np.searchsorted(firsts, at, "right") - 1
            doc, at, size, item, place = _longest(doc, at, size, item, place)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
            rows += zip(
                doc.tolist(), [index.item_ids[i] for i in item], place.tolist(), (at - firsts[doc]).tolist(), size.tolist(),
                strict=True,
            )
        matches = [[] for _ in range(len(offsets) - 1)]
        for doc, *match in rows:
            matches[doc].append(dict(zip(("item_id", "item_word", "doc_word", "n_words"), match, strict=True)))
        kind = pa.list_(pa.struct(
            [("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]
        ))
        hit = texts.per_text((np.cumsum(cover[:-1]) > 0).astype(np.int64), firsts)
        return [np.diff(firsts), hit, pa.array(matches, kind)]

    return texts.with_text_columns(docs, text, MATCH_SCHEMA, compute, keep_text)


def is_contaminated(share: int = 20):
    """True when at least one word in ``share`` lies inside a match."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents, in their own columns, without those that a benchmark contaminates."""
    found = find_matches(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text"), benchmark,
                         window=window, keep_text=False)
    return found.where(~is_contaminated()).select("_doc.*")


def contamination_report(spark, folder: str) -> DataFrame:
    """Per document, how much of it repeats benchmark texts, which ones, and the verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep_text=False)
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.withColumn("_items", items).select(
        "doc_id", "n_words", "n_hit", F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "matches",
    )
