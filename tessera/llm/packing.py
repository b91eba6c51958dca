"""Token ids packed into training sequences of one fixed length.

Documents are tokenised and packed on the executors, in groups of bounded size. Whole sequences
are cut off a longer document first; nothing is lost, and its pieces name the document and their
place in it. The rest, longest first, goes where it fits best: into the open sequence with the
least room that is enough, found in a segment tree over the amounts of room. The sequences of a
group then follow the order in which their longest pieces came.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space too long for the split pattern, which fails on runs of about a million characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PACK_SCHEMA = (
    "input_ids array<int>, segment_ends array<int>, position_ids array<int>, doc_ids array<long>, doc_offsets array<long>"
)


@cache
def rank_file_encoder(path: str) -> Callable[[str], list[int]]:
    """An encoder from a rank file, which has a base64 token and its id on each line."""
    import tiktoken

    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # the pattern takes the run as one piece, but leaves its last character to text that follows
            end = run.end() - (run.end() < len(text))
            ids += encoding.encode_ordinary(text[start : run.start()])
            ids += encoding._encode_single_piece(text[run.start() : end])
            start = end
        return ids + encoding.encode_ordinary(text[start:]) if start else encoding.encode_ordinary(text)

    return encode


class RoomTree:
    """Open sequences by the room they have left; finds the least room of at least some size."""

    def __init__(self, length: int) -> None:
        self.size = 1 << length.bit_length()
        self.open = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += change
            at >>= 1

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Room and number of the fullest open sequence with room for ``least``, or None."""
        at = least + self.size
        if not self.open[at]:
            while at > 1 and (at & 1 or not self.open[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.size
        self._add(room, -1)
        return room, self.bins[room].pop()


@dataclass
class Piece:
    doc: int | None
    offset: int
    ids: np.ndarray
    place: int = 0


def pack(docs: list[Piece], length: int) -> list[list[Piece]]:
    """Sequences of pieces, each at most ``length`` ids in all; no id is lost or repeated.

    They are in the order of the places of their first pieces, which are their longest.
    """
    packs, rest = [], []
    for d in docs:
        whole = len(d.ids) // length * length
        packs += [[Piece(d.doc, d.offset + i, d.ids[i : i + length], d.place)] for i in range(0, whole, length)]
        if len(d.ids) > whole:
            rest.append(Piece(d.doc, d.offset + whole, d.ids[whole:], d.place))
    tree = RoomTree(length)
    for piece in sorted(rest, key=lambda p: -len(p.ids)):
        room, number = tree.take(len(piece.ids)) or (length, len(packs))
        if number == len(packs):
            packs.append([])
        packs[number].append(piece)
        if room > len(piece.ids):
            tree.put(room - len(piece.ids), number)
    return sorted(packs, key=lambda pieces: pieces[0].place)


def _rows(packs: list[list[Piece]], length: int, pad: int) -> pa.RecordBatch:
    ids = np.full((len(packs), length), pad, np.int32)
    places = np.zeros((len(packs), length), np.int32)
    count = np.arange(length, dtype=np.int32)
    ends: list[int] = []
    for row, pieces in enumerate(packs):
        at = 0
        for p in pieces:
            ids[row, at : at + len(p.ids)] = p.ids
            places[row, at : at + len(p.ids)] = count[: len(p.ids)]
            at += len(p.ids)
            ends.append(at)
    rows = pa.array(np.arange(len(packs) + 1, dtype=np.int32) * length)
    pieces = pa.array(np.cumsum([0, *map(len, packs)]), pa.int32())
    flat = [p for ps in packs for p in ps]
    return pa.record_batch(
        [
            pa.ListArray.from_arrays(rows, pa.array(ids.ravel())),
            pa.ListArray.from_arrays(pieces, pa.array(ends, pa.int32())),
            pa.ListArray.from_arrays(rows, pa.array(places.ravel())),
            pa.ListArray.from_arrays(pieces, pa.array([p.doc for p in flat], pa.int64())),
            pa.ListArray.from_arrays(pieces, pa.array([p.offset for p in flat], pa.int64())),
        ],
        names=["input_ids", "segment_ends", "position_ids", "doc_ids", "doc_offsets"],
    )


def packed(docs: DataFrame, vocabulary: str | None = None, length: int = 2048, end_id: int = 50256,
           group_ids: int = 4_000_000) -> DataFrame:
    """Sequences of ``length`` token ids made from ``doc_id, text`` rows.

    ``vocabulary`` is the path of a rank file on every machine, by default the byte-level one in the
    folder that TOKENIZER_DIR names there. Each text ends with ``end_id``, which also fills the space
    that stays free. ``segment_ends`` gives where each piece ends, ``position_ids`` starts again at 0
    for each piece, and ``doc_ids`` and ``doc_offsets`` say which ids of which document it holds.

    A null or empty text is one ``end_id``. Very long texts are packed whole, and repeated rows are
    packed as often as they occur; other columns are not read. Documents are packed in groups of about
    ``group_ids`` ids, which bounds memory; each group holds documents that follow each other in ``docs``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_file_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        waiting: list[Piece] = []
        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                waiting.append(Piece(doc, 0, np.array(ids, np.int32), len(waiting)))
                size += len(ids)
                if size >= group_ids:
                    yield from written(waiting)
                    waiting, size = [], 0
        yield from written(waiting)

    def written(waiting: list[Piece]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(pack(waiting, length), 256):
            yield _rows(list(some), length, end_id)

    return docs.select("doc_id", "text").mapInArrow(run, PACK_SCHEMA)


def numbered(packs: DataFrame) -> DataFrame:
    """Add ``sequence``, a number that grows along the rows, with gaps, and outlasts their order."""
    return packs.withColumn("sequence", F.monotonically_increasing_id())


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents as packed token ids."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"))
