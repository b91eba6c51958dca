"""Byte strings that repeat across documents, removed from all but the first document.

A string of ``length`` bytes lies in one suffix bucket, named by the string's anchor: the 16 bytes
in it with the smallest hash. Neighbouring strings mostly share an anchor and travel as one piece.
Buckets whose anchor occurs in one document only hold no repeats and are never sent. In the
others, equal pieces are reduced to one with their first document. Where different pieces are left,
their bytes are fetched and their suffixes sorted, one block of buckets at a time, with a difference
cover against long ties (see ``suffixes``). Equal strings are then neighbours, and the first
document of each is known.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import suffixes, texts
from tessera.llm.runs import whole_runs
from tessera.llm.steps import release, stored

ANCHOR = 16
# Suffixes are sorted in blocks of about this many bytes of text, which fit a processor's cache.
SORT_BYTES = 1 << 18


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: row, first string, number of strings and anchor hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    words = suffixes.eights(data)[: len(data) - 7]
    low = words[: len(data) - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15)
    for part in range(8, ANCHOR, 8):
        low ^= low >> np.uint64(29)
        low = (low ^ words[part : part + len(low)]) * np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0x94D049BB133111EB)
    span, window = 1, length - ANCHOR + 1
    while span < window:
        step = min(span, window - span)
        low = np.minimum(low[step:], low[:-step])
        span += step
    # strings start where a text has enough bytes left
    begin, end = offsets[:-1], offsets[1:] - length + 1
    has = end > begin
    new = np.zeros(len(low) + 1, bool)
    new[1:-1] = low[1:] != low[:-1]
    new[begin[has]] = new[end[has]] = True
    first = np.flatnonzero(new[:-1])
    row = np.searchsorted(offsets, first, "right") - 1
    stop = np.r_[first[1:], len(low)]
    inside = first < end[row]
    row, first, stop = row[inside], first[inside], stop[inside]
    return row, first, stop - first, low[first].view(np.int64)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, anchor`` of all strings; each batch lists an anchor of a document once."""

    def run(batches):
        for batch in batches:
            for start, _, data, offsets in texts.blocks(batch.column(1)):
                row, _, _, anchor = anchored(data, offsets, length)
                yield pa.record_batch([batch.column(0).take(pa.array(start + row)), pa.array(anchor)], names=["doc_id", "anchor"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, anchor long")


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Place and hash of the pieces of documents whose anchors are listed in ``anchors``."""

    def run(batches):
        for batch in batches:
            listed = batch.column(2)
            for start, end, data, offsets in texts.blocks(batch.column(1)):
                row, first, count, anchor = anchored(data, offsets, length)
                wanted = listed.slice(start, end - start)
                keep = np.zeros(len(row), bool)
                border = np.searchsorted(row, np.arange(end - start + 1))
                for i in range(end - start):
                    own = slice(border[i], border[i + 1])
                    keep[own] = np.isin(anchor[own], wanted[i].values.to_numpy())
                row, first, count, anchor = row[keep], first[keep], count[keep], anchor[keep]
                content = texts.hashes(data, first, first + count + length - 1)
                rows = pa.array(start + row)
                yield pa.record_batch(
                    [
                        pa.array(anchor), pa.array(content.view(np.int64)), batch.column(0).take(rows),
                        batch.column(3).take(rows), pa.array(first - offsets[row]), pa.array(count),
                    ],
                    names=["anchor", "content", "doc_id", "same", "at", "strings"],
                )

    return docs.select("doc_id", "text", "anchors", "same").mapInArrow(
        run, "anchor long, content long, doc_id long, same long, at long, strings long"
    )


def _cut_out(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the pieces that ``asked`` lists for each document."""

    def run(batches):
        for batch in batches:
            for text, asked, doc in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                anchor, content, last, at, strings = (asked.values.field(i) for i in range(5))
                pieces = [data[a : a + n + length - 1] for a, n in zip(at.to_pylist(), strings.to_pylist(), strict=True)]
                yield pa.record_batch(
                    [anchor, content, pa.array(pieces, pa.binary()), pa.repeat(doc, len(pieces)), last],
                    names=["anchor", "content", "piece", "first_doc", "last_doc"],
                )

    return docs.mapInArrow(run, "anchor long, content long, piece binary, first_doc long, last_doc long")


def _first_documents(rows: pa.Table, length: int) -> pa.RecordBatch:
    """For each piece, runs of strings with the first document that has them, if another has too."""
    rows = rows.combine_chunks()
    piece = rows.column("piece").chunk(0)
    offsets = np.frombuffer(piece.buffers()[1], np.int32)[piece.offset : piece.offset + len(piece) + 1].astype(np.int64)
    text = np.frombuffer(piece.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    first, last = rows.column("first_doc").to_numpy(), rows.column("last_doc").to_numpy()
    count = np.diff(offsets) - length + 1
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[owner] + nth
    order, heads = suffixes.equal_strings(text, starts, length)
    least = np.minimum.reduceat(first[owner[order]], heads)
    document = np.empty(len(starts), np.int64)
    document[order] = np.repeat(least, np.diff(np.r_[heads, len(order)]))
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (document[1:] != document[:-1])])
    size = np.diff(np.r_[new, len(owner)])
    own = document[new] < last[owner[new]]
    new, size = new[own], size[own]
    ids = pa.array(owner[new])
    return pa.record_batch(
        [*(rows.column(c).chunk(0).take(ids) for c in ("anchor", "content")), pa.array(nth[new]), pa.array(size), pa.array(document[new])],
        names=["anchor", "content", "skip", "strings", "first_doc"],
    )


def _repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of pieces, bucket by bucket."""

    def run(batches):
        waiting, size = [], 0
        for rows in whole_runs(batches):
            for start in _cuts(rows, SORT_BYTES):
                waiting.append(rows.slice(*start))
                size += waiting[-1].column("piece").nbytes
                if size >= SORT_BYTES:
                    yield _first_documents(pa.concat_tables(waiting), length)
                    waiting, size = [], 0
        if waiting:
            yield _first_documents(pa.concat_tables(waiting), length)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, content long, skip long, strings long, first_doc long"
    )


def _cuts(rows: pa.Table, limit: int) -> list[tuple[int, int]]:
    """Slices of about ``limit`` bytes that keep each anchor whole."""
    keys = rows.column(0).to_numpy()
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    step = max(1, int(len(rows) * limit / max(1, rows.column("piece").nbytes)))
    picked = np.unique(heads[np.searchsorted(heads, np.arange(0, len(rows), step), "right") - 1])
    return [(int(a), int(b - a)) for a, b in zip(picked, np.r_[picked[1:], len(rows)], strict=True)]


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, same, spans``: the bytes of strings that also start in a smaller ``doc_id``.

    Each span has a start and an end, and spans may overlap. ``same`` is the hash of the text,
    which tells rows with one id apart. Documents without such strings are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    # anchors are found and spread once; most occur in one document, so counting them first saves nothing
    bucket = Window.partitionBy("anchor")
    anchors = _anchors(docs, length).select("*", F.min("doc_id").over(bucket).alias("a"), F.max("doc_id").over(bucket).alias("b"))
    hits = stored(anchors.where("a < b").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    named = docs.withColumn("same", F.xxhash64("text"))
    pieces = stored(_pieces(named.join(hits, "doc_id"), length))
    release(hits)
    distinct = stored(pieces.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "same", "at", "strings")).alias("first"), F.max("doc_id").alias("last_doc")
    ))
    # where all pieces of a bucket are equal there is nothing to sort
    varied = distinct.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"))
    varied = stored(varied.where("a < b").select("anchor"))
    plain = stored(distinct.where("first.doc_id < last_doc").join(varied, "anchor", "left_anti").select(
        "anchor", "content", F.lit(0).cast("long").alias("skip"), "first.strings", F.col("first.doc_id").alias("first_doc")
    ))
    asked = stored(distinct.join(varied, "anchor", "left_semi").groupBy("first.doc_id", "first.same").agg(
        F.collect_list(F.struct("anchor", "content", "last_doc", "first.at", "first.strings")).alias("asked")
    ))
    release(distinct, varied)
    cut = stored(_cut_out(named.join(asked, ["doc_id", "same"]).select("text", "asked", "doc_id"), length))
    release(asked)
    sorted_out = stored(_repeats(cut, length))
    release(cut)
    repeats = sorted_out.unionByName(plain)
    found = pieces.select("anchor", "content", "doc_id", "same", "at").join(repeats, ["anchor", "content"])
    start = F.col("at") + F.col("skip")
    spans = stored(
        found.where("doc_id > first_doc")
        .select("doc_id", "same", start.alias("start"), (start + F.col("strings") + length - 1).alias("end"))
        .groupBy("doc_id", "same").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    release(pieces, plain, sorted_out)
    return spans


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept`` to each document's ``doc_id``.

    ``kept`` is the text's UTF-8 bytes without every byte inside a string of ``length`` bytes that
    also starts in a document with a smaller id; strings are looked up in the input. A cut may
    fall inside a character. Null and empty texts, texts shorter than ``length`` and rows without
    an id stay whole. Rows with one id are one document and take nothing from each other.
    """
    spans = repeated_spans(docs, length)
    rows = docs.select("doc_id", "text").withColumn("same", F.xxhash64("text")).join(spans, ["doc_id", "same"], "left")

    def run(batches):
        for batch in batches:
            out = [[], [], [], []]
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(change, spans.values.field(0).to_numpy(), 1)
                    np.add.at(change, spans.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                values = len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum()), data[~gone].tobytes()
                for column, value in zip(out, values, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(out, kinds, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_text_report(spark, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what stays."""
    out = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
