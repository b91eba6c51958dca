"""Columns computed from whole texts, in bounded blocks of Arrow data on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are handled in blocks of about this many bytes; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

# Bytes with A-Z made lower case; other bytes, so all of non-ASCII text, stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Word characters: anything but ASCII white space; or ASCII digits and letters and all non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, UTF-8 bytes and row offsets of each block of a string column."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the number of its first word (and the end).

    ``kind`` says for each byte value whether it belongs to a word. No word crosses two texts.
    """
    inside = kind[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[offsets] = after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, whatever its place."""
    return range_hashes(_BYTE_KEYS[data], starts, ends)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of 64-bit values, from differences of one running sum."""
    powers = np.full(len(values) + 1, _BASE, np.uint64)
    inverse = np.full(len(values) + 1, _INVERSE, np.uint64)
    powers[:1] = inverse[:1] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    return (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the given borders; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[firsts[1:]] - sums[firsts[:-1]]


def with_text_columns(
    docs: DataFrame,
    text: str,
    schema: str,
    compute: Callable[[np.ndarray, np.ndarray], list],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the columns of ``schema`` added, which ``compute`` derives from the texts.

    ``compute`` takes the bytes and row offsets of a block and gives one sequence per new column.
    """
    new = T._parse_datatype_string(schema)
    kept = [f for f in docs.schema if f.name not in new.names and (keep_text or f.name != text)]
    read = [f.name for f in docs.schema if f in kept or f.name == text]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(read.index(text))):
                rows = batch.slice(start, end - start)
                columns = [rows.column(read.index(n)) for n in names]
                added = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(data, offsets)]
                yield pa.RecordBatch.from_arrays(columns + added, names=names + new.names)

    return docs.select(*read).mapInArrow(run, T.StructType(kept + new.fields))
