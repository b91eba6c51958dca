"""Lines that repeat earlier ones, in full or but for one word.

Every line gives a hashed key for itself and for each way to leave out one word. Lines that share
a key differ in one word at most: one replaced, added or missing. Another word must be left that
both have, so two different lines of one word never repeat each other. A key passes on only the
earliest line behind it, so that a key with very many lines costs one row each. What the keys
find is checked on the words themselves. Only distinct lines are keyed, and of those only lines
that share almost their first or last half with another, as any pair one word apart does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import release, stored
from tessera.operators.joins import fits_broadcast

_BREAK = np.arange(256) != 10
ENDS = ["short_head", "short_tail", "long_head", "long_tail"]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _reach(words: np.ndarray) -> np.ndarray:
    """The largest power of two that is at most half of all words but one."""
    return 2 ** np.floor(np.log2(np.maximum(1, (words - 1) // 2))).astype(np.int64)


def _ends(words: np.ndarray, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hashes of the first and last words of each line, as many as it and its neighbours compare.

    A line may be a word shorter or longer than the other, so its reach counts with one word less
    and one more, too.
    """
    size = tail - head
    out = []
    for reach in (_reach(size - 1), _reach(size + 1)):
        reach = np.minimum(reach, size)
        out += [texts.range_hashes(words, head, head + reach), ~texts.range_hashes(words, tail - reach, tail)]
    return np.stack(out, 1).view(np.int64)


def _listed(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines of at least ``min_words`` words: place, hash, number of words and hashes of both ends."""

    def run(batches):
        for batch in batches:
            for start, _, data, offsets in texts.blocks(batch.column(1)):
                first, last, lines = texts.spans(data, offsets, _BREAK)
                begin, end, _ = texts.spans(data, offsets, texts.NOT_SPACE)
                if not len(begin):
                    continue
                words = texts.hashes(data, begin, end)
                head, tail = np.searchsorted(begin, first), np.searchsorted(begin, last)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))
                # a line's number counts the line breaks before it
                breaks = np.r_[0, np.cumsum(~_BREAK[data])]
                number = breaks[first] - breaks[offsets[row]]
                keep = tail - head >= min_words
                row, number, head, tail = row[keep], number[keep], head[keep], tail[keep]
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(start + row)), pa.array(number),
                        pa.array(texts.hashes(data, first[keep], last[keep]).view(np.int64)), pa.array(tail - head),
                        *(pa.array(x) for x in _ends(words, head, tail).T),
                    ],
                    names=["doc_id", "line", "h", "words", *ENDS],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, line long, h long, words long, " + ", ".join(f"{c} long" for c in ENDS)
    )


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of each line: itself, and without each word in turn.

    ``kind`` is -1 for the whole line, and -2 and the word's number for the line without it.
    """

    def run(batches):
        for batch in batches:
            rows, keys, kinds = [], [], []
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                begin, end, firsts = texts.spans(data, offsets, texts.NOT_SPACE)
                words = texts.hashes(data, begin, end)
                for a, b in zip(firsts[:-1], firsts[1:], strict=True):
                    own = words[a:b]
                    power = np.cumprod(np.full(len(own) + 1, _ODD))
                    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(own * power[:-1])]
                    moved = np.r_[np.zeros(1, np.uint64), np.cumsum(own[1:] * power[: len(own) - 1])]
                    without = sums[:-1] + moved[-1] - moved
                    if len(own) == 1:  # nothing would be left, so it meets only the same word
                        without = sums[-1:]
                    keys += [sums[-1:], without, without]
                    kinds += [np.array([-1]), np.full(len(own), -2), np.arange(len(own))]
                    rows.append(1 + 2 * len(own))
            if rows:
                at = pa.array(np.repeat(np.arange(len(rows)), rows))
                yield pa.record_batch(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(kinds)), batch.column(1).take(at)],
                    names=["key", "kind", "place"],
                )

    return lines.select("content", "place").mapInArrow(run, "key long, kind long, place long")


def one_word_apart(a: str, b: str) -> bool:
    """True if one word replaced, added or left out turns one line into the other, or none.

    Lines without a common word are never one word apart.
    """
    x, y = sorted((a.split(), b.split()), key=len)
    if not x or len(y) == 1:
        return x == y
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
    return len(y) - len(x) <= 1 and x[same + (len(x) == len(y)) :] == y[same + 1 :]


def near_lines(distinct: DataFrame, docs: DataFrame, near_words: int) -> DataFrame:
    """``h`` of distinct lines that are one word apart from an earlier line."""
    long = distinct.where(F.col("words") >= near_words - 1)
    ends = long.select("h", F.explode(F.array_distinct(F.array(*ENDS))).alias("end"))
    met = ends.groupBy("end").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a < b").select("end")
    asked = long.join(ends.join(met, "end", "left_semi").select("h").distinct(), "h", "left_semi")
    asked = stored(asked.select("h", "first"))
    wanted = asked.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "h")).alias("asked"))
    wanted = F.broadcast(wanted) if fits_broadcast(asked) else wanted
    one = F.explode("asked").alias("one")
    lines = F.split("text", "\n")
    fetched = (
        docs.join(wanted, "doc_id").select("doc_id", lines.alias("lines"), one)
        .select("one.h", F.get("lines", F.col("one.line").cast("int")).alias("content"), F.struct("doc_id", "one.line").alias("first"))
        .groupBy("h").agg(F.min(F.struct("first", "content")).alias("x")).select("h", "x.content", "x.first")
    )
    # places as single numbers in the order of the lines keep the many keys short
    content = stored(fetched.orderBy("first").select("h", "content", F.monotonically_increasing_id().alias("place")))
    keyed = stored(_variants(content))
    least = keyed.groupBy(F.xxhash64("key", "kind").alias("key")).agg(F.min("place").alias("earliest"))
    # a whole line meets lines that lack a word, and those without one word meet at the same word
    met = F.when(F.col("kind") == -1, -2).when(F.col("kind") == -2, -1).otherwise(F.col("kind")).cast("long")
    found = keyed.select(F.xxhash64("key", met).alias("key"), "place").join(least, "key").where("earliest < place")
    found = stored(found.select("place", "earliest").distinct())
    release(asked, keyed)
    pairs = found.join(content, "place")
    earlier = content.select(F.col("place").alias("earliest"), F.col("content").alias("other"))

    def checked(batches):
        for batch in batches:
            close = [one_word_apart(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0).filter(pa.array(close, pa.bool_()))], names=["h"])

    return pairs.join(earlier, "earliest").select("h", "content", "other").mapInArrow(checked, "h long").distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = 1, near_words: int = 1) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` without lines that an earlier line repeats.

    Earlier means a smaller ``doc_id``, then an earlier place in the text. A line goes if an equal
    one comes earlier, or one that differs in one word and shares another. Blank lines stay. To
    spare short lines, ``min_words`` gives the least words of a line that goes for an equal one, and
    ``near_words`` those of a line that goes for one a word apart (of which the shorter may have one
    less). A null text stays null; rows without an id stay as they are, and rows with one id are
    taken as copies of one document.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    listed = stored(_listed(known, max(1, min(min_words, near_words - 1))))
    distinct = stored(listed.groupBy("h").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), *[F.first(c).alias(c) for c in ("words", *ENDS)]
    ))
    near = near_lines(distinct, known, near_words).withColumn("near", F.lit(True))
    verdict = stored(distinct.join(near, "h", "left").select("h", "first", F.coalesce("near", F.lit(False)).alias("near")))
    gone = listed.where(F.col("words") >= min_words).join(verdict, "h").where(
        F.col("near") | (F.struct("doc_id", "line") != F.col("first"))
    )
    gone = stored(gone.select("doc_id", "line").distinct())
    release(listed, distinct, verdict)
    removed = gone.groupBy("doc_id").agg(F.collect_list("line").alias("gone"))
    removed = F.broadcast(removed) if fits_broadcast(gone) else removed

    def run(batches):
        for batch in batches:
            texts_out, sizes, counts = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2), strict=True):
                lines = (text.as_py() or "").split("\n")
                drop = set(gone.as_py() or ())
                kept = [line for i, line in enumerate(lines) if i not in drop]
                texts_out.append("\n".join(kept) if text.is_valid else None)
                sizes.append(len(lines) if text.is_valid else 0)
                counts.append(len(lines) - len(kept))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(texts_out, pa.string())],
                names=["doc_id", "n_lines", "n_removed", "text"],
            )

    return docs.select("doc_id", "text").join(removed, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_lines long, n_removed long, text string"
    )


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document with only the lines that no earlier one repeats."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
