"""The offset-paginated CSV feeds (classes and PDMs).

A paged feed is requested at offsets 0, 500, 1000, ... Each request is one *attempt*; failed
attempts are retried. The log of attempts is a DataFrame with the columns of
``schemas.PAGE_ATTEMPT``: it is what the fetcher saves before anything is parsed, and the
input of everything below.

Per offset, the chosen attempt is the successful (HTTP 200) one with the latest
``fetched_at``, the greater ``attempt`` breaking ties. The feed ends at the first offset whose
chosen body holds fewer than ``page_size`` records; that page is kept and later offsets (stale
pages of older runs) are ignored. An offset before the end without a successful attempt fails
the job.

A feed names its fields in the header line of each page, in any order and with columns of its own;
fields are found by these names. Bodies are RFC 4180 CSV pages. They are parsed on the executors, one page per call of a small
Python helper, by ``mapInPandas``: a quoted line break belongs to the value, a doubled quote is
a quote, and an empty unquoted field is NULL while ``""`` is the empty string.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import PAGE_SIZE


class PageScanError(RuntimeError):
    """A page before the end of a feed never succeeded."""


def _parse_body(body: str) -> list[list[str | None]]:
    return list(csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL))


def count_records(body: str | None) -> int | None:
    """Number of CSV records in a page body, not counting the header line."""
    if body is None:
        return None
    return max(len(_parse_body(body)) - 1, 0)


@F.pandas_udf(T.LongType())
def record_counts(bodies: pd.Series) -> pd.Series:
    return bodies.map(count_records, na_action="ignore").astype("Int64")


def _header(body: str) -> list[str]:
    """The names in a page's header line; a column without a name is called by its place."""
    first = _parse_body(body)[:1]
    return [name or f"_c{i}" for i, name in enumerate(first[0])] if first else []


@F.pandas_udf(T.ArrayType(T.StringType()))
def header_names(bodies: pd.Series) -> pd.Series:
    return bodies.map(_header, na_action="ignore")


def chosen_attempts(attempts: DataFrame) -> DataFrame:
    """One row per offset that has a successful attempt: ``page_offset, attempt, body``.

    An aggregate (``max_by``), not a window, so repeated offsets combine map-side.
    """
    order = F.struct("fetched_at", "attempt")
    return (
        attempts.where(F.col("http_status") == 200)
        .groupBy("page_offset")
        .agg(
            F.max_by("attempt", order).alias("attempt"),
            F.max_by("body", order).alias("body"),
        )
    )


def _counted(attempts: DataFrame) -> DataFrame:
    per_offset = attempts.groupBy("page_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("http_status") == 200).alias("succeeded"),
    )
    counted = chosen_attempts(attempts).select(
        "page_offset", record_counts("body").alias("n_records"), header_names("body").alias("header")
    )
    return per_offset.join(counted, "page_offset", "left")


def _summary(attempts: DataFrame) -> dict[int, tuple[int | None, list[str]]]:
    """Records and header names of the chosen body per offset (None without a successful attempt).

    One small control value: a paged feed has one row per page, so this is bounded by the
    number of pages, and it is collected by a single job.
    """
    rows = _counted(attempts).select("page_offset", "n_records", "header").collect()
    return {r["page_offset"]: (r["n_records"], r["header"] or []) for r in rows}


def _end(summary: dict[int, tuple[int | None, list[str]]], page_size: int) -> int | None:
    short = [off for off, (n, _) in summary.items() if n is not None and n < page_size]
    return min(short) if short else None


def feed_end(attempts: DataFrame, page_size: int = PAGE_SIZE) -> int | None:
    """The smallest offset whose chosen body holds fewer than ``page_size`` records."""
    return _end(_summary(attempts), page_size)


def page_scan(attempts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per offset: attempts made, success, records in the chosen body, and whether it is kept.

    Columns: ``page_offset, attempts, succeeded, n_records, kept``. ``kept`` marks offsets at or
    before the feed's end, the smallest offset whose chosen body is short; with no short page
    nothing is known to be kept.
    """
    end = feed_end(attempts, page_size)
    kept = F.lit(False) if end is None else F.col("page_offset") <= F.lit(end)
    return _counted(attempts).select(
        "page_offset", "attempts", "succeeded", "n_records", kept.alias("kept")
    )


@dataclass
class Feed:
    """The kept pages of a feed (``page_offset, attempt, body``), their offsets and their columns.

    ``columns`` holds the header names of all kept pages, in the order in which they first come.
    """

    pages: DataFrame
    offsets: list[int]
    columns: list[str]


def kept_feed(attempts: DataFrame, page_size: int = PAGE_SIZE) -> Feed:
    """The chosen bodies of the kept offsets.

    Raises ``PageScanError`` when an offset before the end has no successful attempt, or when
    the feed never ends (no short page).
    """
    summary = _summary(attempts)
    end = _end(summary, page_size)
    if end is None:
        raise PageScanError("the feed has no short page, so its end is unknown")
    missing = [off for off in range(0, end + 1, page_size) if off not in summary or summary[off][0] is None]
    if missing:
        raise PageScanError(f"pages before the end offset {end} never succeeded: {missing}")
    kept = sorted(off for off, (n, _) in summary.items() if n is not None and off <= end)
    columns = list(dict.fromkeys(name for off in kept for name in summary[off][1]))
    return Feed(chosen_attempts(attempts).where(F.col("page_offset") <= F.lit(end)), kept, columns)


def kept_pages(attempts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The chosen bodies of the kept offsets: ``page_offset, attempt, body``."""
    return kept_feed(attempts, page_size).pages


def parse_pages(pages: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("page_offset",)) -> DataFrame:
    """Expand page bodies into records: the ``keys`` of the page, ``record_no``, and ``columns``.

    ``record_no`` counts records from 1 within a page. Fields are found by the names in each
    page's own header; a column that a page lacks is NULL there. A record with more or fewer
    fields than its header fails the job, as its fields could not be placed.
    """
    columns, keys = list(columns), list(keys)
    schema = T.StructType(
        [pages.schema[k] for k in keys]
        + [T.StructField("record_no", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n in columns]
    )

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for *key, body in pdf.itertuples(index=False, name=None):
                header = _header(body)
                places = [header.index(c) if c in header else None for c in columns]
                for i, rec in enumerate(_parse_body(body)[1:], start=1):
                    if len(rec) != len(header):
                        raise ValueError(f"page {key}, record {i} has {len(rec)} fields, its header {len(header)}")
                    rows.append((*key, i, *[None if p is None else rec[p] for p in places]))
            yield pd.DataFrame(rows, columns=schema.names)

    return pages.select(*keys, "body").mapInPandas(expand, schema)
