"""A probabilistic suffix tree over the bytes of words, and word frequencies beside it.

A text is read as lower-case words, each followed by a space, and one end mark. Every byte is
predicted from the longest context, up to ``DEPTH`` bytes back, that is in the tree. A context is
there when it is frequent enough and its next-byte distribution diverges from that of the next
shorter one, or when a longer context in the tree ends with it. Distributions are smoothed with
those of the next shorter context, so they sum to one and no text is impossible.

Counts are taken over all training texts and summed in Spark. Only entries with at least a fixed
share of all counts enter the tree, which bounds its size at any size of the corpus. Word counts
are split in the same way: frequent words go to the executors, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import quality, texts
from tessera.llm.steps import stored

# Bytes of context; with the next byte they must fit a positive long.
DEPTH = 5
# Entries and words with less than this share of all counts are not kept on every executor, so
# that there are at most 1 / SHARE of them for each context length.
SHARE = 1e-7
END = 10
END_WORD = np.uint64(1)


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one row of bytes, and where each ends: words, single spaces and end marks."""
    starts, ends, firsts = texts.spans(data, offsets, texts.NOT_SPACE)
    keep = texts.NOT_SPACE[data]
    # each word brings its own bytes and a space; each text an end mark
    size = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=size[1:])
    per_text = size[offsets[1:]] - size[offsets[:-1]] + np.diff(firsts) + 1
    stops = np.cumsum(per_text)
    out = np.full(int(stops[-1]), 32, np.uint8)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    out[np.arange(len(word)) + word + doc[word]] = texts.LOWER[data[keep]]
    out[stops - 1] = END
    return out, stops


def grams(stream: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Each byte of a stream with the ``depth`` bytes before it; end marks stand before the first.

    The end mark of one text opens the next, and what is before it is replaced by end marks too.
    """
    padded = np.concatenate([np.full(depth, END, np.uint8), stream]).astype(np.uint64)
    begun = np.zeros(len(stream), np.int64)
    marks = np.flatnonzero(stream[:-1] == END) + 1
    begun[marks] = marks
    since = np.arange(len(stream)) - np.maximum.accumulate(begun)
    out = padded[depth:].copy()
    for back in range(1, depth + 1):
        before = np.where(since >= back, padded[depth - back : len(padded) - back], np.uint64(END))
        out |= before << np.uint64(8 * back)
    return out


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def count_in_texts(docs: DataFrame, text: str, keys_of, hold: int = 2_000_000) -> DataFrame:
    """``key, n``: how often each number that ``keys_of`` derives from blocks of texts occurs."""

    def rows(parts) -> pa.RecordBatch:
        keys, counts = _counted(parts)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                parts.append(np.unique(keys_of(data, offsets), return_counts=True))
                size += len(parts[-1][0])
                if size > hold:
                    parts = [_counted(parts)]
                    size = len(parts[0][0])
                    if size > hold // 2:
                        yield rows(parts)
                        parts, size = [], 0
        if parts:
            yield rows(parts)

    counted = docs.select(text).mapInArrow(run, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def words_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of all lower-case words, and one end mark for each text."""
    data = texts.LOWER[data]
    starts, ends, _ = texts.spans(data, offsets, texts.NOT_SPACE)
    return np.concatenate([texts.hashes(data, starts, ends), np.full(len(offsets) - 1, END_WORD)])


class Tree:
    """For each context length, sorted entries with their log10 probabilities, and the contexts
    with what a step back to the next shorter one costs."""

    def __init__(self, entries: list[tuple[np.ndarray, np.ndarray]], steps: list[tuple[np.ndarray, np.ndarray]]):
        self.entries, self.steps = entries, steps

    @classmethod
    def learned(cls, levels: list[tuple[np.ndarray, ...]], divergence: float = 10.0) -> Tree:
        """Learn from frequent entries and contexts, given by context length.

        A level has entries (context bytes, then the next) and their counts, then contexts and, over
        all their entries, the sum of counts and the number of different next bytes. The counts of
        entries that are not given, and one more for each different byte, go to the distribution
        of the next shorter context.
        """
        self = cls([], [])
        kept = cls._retained(levels, divergence)
        for k, (keys, n, contexts, total, kinds) in enumerate(levels):
            inside = np.isin(keys >> np.uint64(8), kept[k])
            keys, n = keys[inside], n[inside]
            at = np.searchsorted(contexts, keys >> np.uint64(8))
            left = total - np.bincount(at, n, len(contexts)) + kinds
            # shorter contexts are complete at this point
            shorter = 10 ** self.log10(keys, k - 1)
            self.entries.append((keys, np.log10((n + left[at] * shorter) / (total + kinds)[at])))
            inside = np.isin(contexts, kept[k])
            self.steps.append((contexts[inside], np.log10(left / (total + kinds))[inside]))
        return self

    @staticmethod
    def _retained(levels: list[tuple[np.ndarray, ...]], divergence: float) -> list[np.ndarray]:
        """Contexts that predict otherwise than the next shorter one, and all ends of such."""
        kept = [level[2] for level in levels]
        for k in range(len(levels) - 1, 0, -1):
            (keys, n, contexts, total, _), (below, m, low, low_total, _) = levels[k], levels[k - 1]
            short = keys & np.uint64((1 << 8 * k) - 1)
            at = np.searchsorted(contexts, keys >> np.uint64(8))
            share = m[np.searchsorted(below, short)] / low_total[np.searchsorted(low, short >> np.uint64(8))]
            gain = np.bincount(at, n * np.log(n / total[at] / share), len(contexts))
            chosen = contexts[np.abs(gain) >= divergence]
            if k + 1 < len(levels):
                chosen = np.union1d(chosen, kept[k + 1] & np.uint64((1 << 8 * k) - 1))
            kept[k] = chosen
        return kept

    def log10(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Log10 probability of the last byte of each key after the bytes before it."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        for k in range(depth, -1, -1):
            if k >= len(self.entries) or not len(self.entries[k][0]):
                continue
            own = keys[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            entries, values = self.entries[k]
            at = np.minimum(np.searchsorted(entries, own), len(entries) - 1)
            found = entries[at] == own
            out[left[found]] += values[at[found]]
            left, own = left[~found], own[~found] >> np.uint64(8)
            contexts, costs = self.steps[k]
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            out[left] += np.where(contexts[at] == own, costs[at], 0)
        out[left] -= np.log10(256)
        return out


def grow(docs: DataFrame, text: str = "text") -> Tree:
    """Learn the tree from all given texts."""
    deepest = stored(count_in_texts(docs, text, lambda data, offsets: grams(symbols(data, offsets)[0])))
    total = deepest.agg(F.sum("n")).first()[0] or 0
    least = max(2, total * SHARE)  # at most 1 / SHARE rows of a level reach it
    levels = []
    for k in range(DEPTH, -1, -1):
        contexts = deepest.groupBy(F.shiftright("key", 8).alias("key")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")
        )
        entries, contexts = (x.where(F.col("n") >= least).toArrow().sort_by("key") for x in (deepest, contexts))
        keys, n = entries["key"].to_numpy().astype(np.uint64), entries["n"].to_numpy()
        levels.insert(0, (keys, n, contexts["key"].to_numpy().astype(np.uint64), contexts["n"].to_numpy(), contexts["kinds"].to_numpy()))
        shorter = F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1))
        deepest = deepest.groupBy(shorter.alias("key")).agg(F.sum("n").alias("n"))
    return Tree.learned(levels)


class Memo:
    """Remembers the values of frequent keys, so that only new ones are looked up in the tree."""

    def __init__(self, tree: Tree, bits: int = 20):
        self.tree, self.shift = tree, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, (1 << 64) - 1, np.uint64), np.zeros(1 << bits)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        out = self.values[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        distinct, at = np.unique(keys[new], return_inverse=True)
        values = self.tree.log10(distinct, DEPTH)
        out[new] = values[at]
        slots = (distinct * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        self.keys[slots], self.values[slots] = distinct, values
        return out


def scored(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score``, ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens`` to the texts.

    ``score`` is the tree's log10 probability of the text's words and end. ``base_score`` is that
    of the word frequencies of ``training`` alone, each count raised by a half; ``n_known`` counts
    the words and the end that occur there. An empty text is its end mark. Without training texts
    every byte has the same probability. The text column is not returned.
    """
    spark = docs.sparkSession
    tree = grow(training, text)
    held = spark.sparkContext.broadcast((tree.entries, tree.steps))
    words = stored(count_in_texts(training, text, words_of))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = F.col("n") >= max(2, total * SHARE)
    table = words.where(frequent).toArrow()  # at most 1 / SHARE rows
    keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    common = spark.sparkContext.broadcast((np.append(keys[order], np.uint64(0)), np.append(counts[order], 0)))
    whole = total + 0.5 * (distinct + 1)
    memos: dict = {}

    def compute(data, offsets):
        if "tree" not in memos:
            memos["tree"] = Memo(Tree(*held.value))
        stream, stops = symbols(data, offsets)
        score = texts.per_text(memos["tree"].log10(grams(stream)), np.r_[0, stops])
        data = texts.LOWER[data]
        starts, ends, firsts = texts.spans(data, offsets, texts.NOT_SPACE)
        hashed = texts.hashes(data, starts, ends)
        known, counts = common.value
        at = np.searchsorted(known[:-1], hashed)
        n = np.where(known[at] == hashed, counts[at], 0)
        rare = n == 0
        end = np.searchsorted(known[:-1], END_WORD)
        n_end = counts[end] if known[end] == END_WORD else 0
        base = texts.per_text(np.where(rare, 0, np.log10((n + 0.5) / whole)), firsts)
        others = pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(texts.per_text(rare.astype(np.int64), firsts))], pa.int32()),
            pa.array(hashed[rare].view(np.int64)),
        )
        size = np.diff(firsts)
        return [score, size + 1, base, texts.per_text((~rare).astype(np.int64), firsts), others, np.full(len(size), n_end)]

    new = "score double, n_tokens long, _base double, _known long, _rare array<long>, _end long"
    rows = texts.with_text_columns(docs, text, new, compute, keep_text=False)
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    # the end mark is rare only in a tiny corpus, but then it needs its count too
    rare = rows.select("_row", F.explode(F.when(F.col("_end") == 0, F.array_append("_rare", F.lit(int(END_WORD)))).otherwise(F.col("_rare"))).alias("key"))
    counts = rare.join(words.where(~frequent), "key", "left").groupBy("_row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)).alias("_b"), F.count("n").alias("_k")
    )
    end = F.when(F.col("_end") > 0, F.log10((F.col("_end") + 0.5) / whole)).otherwise(0.0)
    return rows.join(counts, "_row", "left").withColumns({
        "base_score": F.col("_base") + F.coalesce("_b", F.lit(0.0)) + end,
        "n_known": F.col("_known") + F.coalesce("_k", F.lit(0)) + (F.col("_end") > 0).cast("long"),
        "train_tokens": F.lit(total).cast("long"),
    }).drop("_row", "_base", "_known", "_rare", "_end", "_b", "_k")


def text_likelihoods(spark, folder: str) -> DataFrame:
    """Score every document with a tree that has not seen one fifth of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = quality.held_out(fold=1)
    return scored(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
