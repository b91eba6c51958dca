"""Phrases whose words occur together more often than apart, counted with an FM-index per shard.

A shard is a bounded block of texts as one sequence of word ids. Its suffixes and prefixes are sorted
to the depth of the longest phrase, which gives the two Burrows-Wheeler transforms of a bidirectional
index. A phrase is an interval in both; adding a word on either side narrows the two together, and
the size of the interval is the phrase's count. Spark sums the counts of all shards.

Most word pairs are rare. A first pass counts hashed pairs and turns those that are frequent enough
over all shards into a bitmap of fixed size. The second pass extends phrases only where the bitmap
allows it and counts them by their words, so a false hit in the bitmap costs a row but changes
no result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import release, stored

SHARD_BYTES = 4 << 20
# Rows of one Arrow batch on the way back to Spark, which holds each batch outside its heap.
BATCH_ROWS = 1 << 16
# The bitmap of frequent pairs has 2**SLOT_BITS bits.
SLOT_BITS = 28
_WORD = np.ones(256, bool)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORD[_BREAK] = _WORD[[9, 32]] = False


@dataclass
class Intervals:
    """Phrases of one length: their first rows in both indexes, their counts and words."""

    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray
    words: np.ndarray

    def where(self, keep: np.ndarray) -> Intervals:
        return Intervals(self.forward[keep], self.backward[keep], self.count[keep], self.words[keep])


def _transform(ids: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each suffix, in suffix order to ``depth`` words, and where that word leads."""
    bits = int(ids.max()).bit_length()
    each = 63 // bits
    padded = np.r_[ids, np.zeros(depth, np.int64)]
    keys = []
    for start in range(0, depth, each):
        key = np.zeros(len(ids), np.int64)
        for at in range(start, min(start + each, depth)):
            key = (key << bits) | padded[at : at + len(ids)]
        keys.append(key)
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    before = ids[order - 1]
    leads = np.empty(len(ids), np.int64)
    leads[np.argsort(before, kind="stable")] = np.arange(len(ids))
    return before, leads


class PhraseIndex:
    """A bidirectional index of word ids from 1 on; 0 separates pieces and stands at both ends."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.left, self.left_leads = _transform(ids, depth)
        self.right, self.right_leads = _transform(ids[::-1], depth)
        self.sizes = np.bincount(ids)

    def single(self) -> Intervals:
        words = np.flatnonzero(self.sizes[1:]) + 1
        first = np.cumsum(self.sizes) - self.sizes
        return Intervals(first[words], first[words], self.sizes[words], words[:, None])

    def extended(self, phrases: Intervals, right: bool) -> Intervals:
        """Every phrase with each word that occurs beside it, on the right or on the left."""
        near, far = (phrases.backward, phrases.forward) if right else (phrases.forward, phrases.backward)
        beside, leads = (self.right, self.right_leads) if right else (self.left, self.left_leads)
        phrase = np.repeat(np.arange(len(near)), phrases.count)
        begun = np.cumsum(phrases.count) - phrases.count
        row = np.arange(len(phrase)) + np.repeat(near - begun, phrases.count)
        # rows by phrase and word; the first of each pair keeps its place in the interval
        order = np.argsort(phrase * len(self.sizes) + beside[row], kind="stable")
        phrase, row = phrase[order], row[order]
        word = beside[row]
        new = np.flatnonzero(np.r_[True, (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])][: len(word)])
        count = np.diff(np.r_[new, len(word)])
        owner = phrase[new]
        near, far = leads[row[new]], far[owner] + new - begun[owner]
        words, own = phrases.words[owner], word[new][:, None]
        words = np.hstack([words, own] if right else [own, words])
        return Intervals(far if right else near, near if right else far, count, words).where(word[new] > 0)


def _shards(batches, depth: int):
    """Of each shard, the languages and words that ids stand for, and the index of the ids."""
    for batch in batches:
        for start, end, data, offsets in texts.blocks(batch.column(1), SHARD_BYTES):
            data = texts.LOWER[data]
            starts, ends, firsts = texts.spans(data, offsets, _WORD)
            if not len(starts):
                continue
            inside = data[_WORD[data]]
            borders = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
            words = pa.Array.from_buffers(
                pa.string(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(inside)]
            ).dictionary_encode()
            langs = batch.column(0).slice(start, end - start).dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(firsts))
            # one id for each word of a language
            pairs, ids = np.unique(lang * len(words.dictionary) + words.indices.to_numpy(), return_inverse=True)
            lang, word = np.divmod(pairs, len(words.dictionary))
            text = np.repeat(np.arange(end - start), np.diff(firsts))
            piece = np.cumsum(_BREAK[data])[starts] + text
            at = np.arange(len(ids)) + np.cumsum(np.r_[1, piece[1:] != piece[:-1]])
            sequence = np.zeros(at[-1] + 2, np.int64)
            sequence[at] = ids + 1
            yield langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)), PhraseIndex(sequence, depth)


def _word_hashes(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """A hash of each id's language and word, with one in front for id 0."""
    joined = pc.binary_join_element_wise(langs, words, "\n").cast(pa.large_binary())
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    return np.r_[np.uint64(0), texts.hashes(data, ends[:-1], ends[1:])]


def _pair_hashes(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """44 bits for each pair of words: few enough to shuffle well, and enough to tell most apart."""
    mixed = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)).astype(np.int64)


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap in which every pair of neighbouring words with ``least`` occurrences has its bit set."""

    def run(batches):
        for langs, words, index in _shards(batches, 2):
            pairs = index.extended(index.single(), right=True)
            keys = _pair_hashes(_word_hashes(langs, words), *pairs.words.T)
            yield from _sliced(pa.record_batch([pa.array(keys), pa.array(pairs.count)], names=["pair", "count"]))

    slot = F.shiftright("pair", 44 - SLOT_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftright(pair, {44 - SLOT_BITS}) & 63 as int))")
    found = stored(
        docs.select("lang", "text").mapInArrow(run, "pair long, count long")
        .repartition("pair").groupBy("pair").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
        .groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    )
    bitmap = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    rows = found.toArrow()
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    release(found)
    return bitmap


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, count`` of all phrases of up to ``longest`` words with ``least`` occurrences.

    The empty phrase stands for all words of its language and is always there.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def allowed(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        slot = _pair_hashes(hashes, first, second) >> (44 - SLOT_BITS)
        return (bitmap.value[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0

    def run(batches):
        for langs, words, index in _shards(batches, longest):
            hashes = _word_hashes(langs, words)
            phrases = index.single()
            totals = pa.table({"lang": langs, "count": phrases.count}).group_by("lang").aggregate([("count", "sum")])
            yield pa.record_batch(
                [totals["lang"].combine_chunks(), pa.repeat("", len(totals)), totals["count_sum"].combine_chunks()],
                names=["lang", "phrase", "count"],
            )
            yield from _rows(langs, phrases.words, phrases.words[:, 0], words, phrases.count)
            for length in range(2, longest + 1):
                # words are added on either side in turn
                right = length % 2 == 0
                phrases = index.extended(phrases, right)
                side = phrases.words[:, -2:] if right else phrases.words[:, :2]
                phrases = phrases.where(allowed(hashes, *side.T))
                yield from _rows(langs, phrases.words, phrases.words[:, 0], words, phrases.count)

    counts = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, count long")
    # shards have summed their own; summing again before the shuffle would take memory for few equal rows
    counts = counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    out = stored(counts.where((F.col("count") >= least) | (F.col("phrase") == "")))
    bitmap.destroy()
    return out


def _sliced(batch: pa.RecordBatch):
    return (batch.slice(at, BATCH_ROWS) for at in range(0, len(batch), BATCH_ROWS))


def _rows(langs: pa.Array, phrases: np.ndarray, first: np.ndarray, words: pa.Array, counts: np.ndarray):
    own = langs.take(pa.array(first - 1))
    text = pc.binary_join_element_wise(*(words.take(pa.array(w - 1)) for w in phrases.T), " ")
    return _sliced(pa.record_batch([own, text, pa.array(counts)], names=["lang", "phrase", "count"]))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Words are lower-cased in A-Z and separated by spaces and tabs; phrases never cross ``.,;:!?`` or
    a line break. A phrase of 2 to ``longest`` words with ``a`` (at least ``least``) occurrences is
    cut into a first part with ``l`` and a rest with ``r`` occurrences where a million times a*a/(l*r),
    rounded down, is lowest; that is its score, and ties go to the shortest first part. A phrase is
    dropped if a longer one that holds it occurs at least ``covered`` percent as often. ``n`` counts all
    words of the language. Equal scores are ordered by count, then by the bytes of the phrase.

    A null language is ``und``, null and empty texts hold no phrases, repeated rows count each time,
    and extra columns are not read. No phrases give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(docs, longest, least)
    words = F.split("phrase", " ")
    phrases = counts.where("instr(phrase, ' ') > 0").withColumn("words", words)
    size = F.size("words")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k",
        part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    wide = {c: f"cast({c} as decimal(18,0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut")
    )
    # counts fall as phrases grow, so the phrases one word longer decide
    inner = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
    longer = phrases.where(size > 2).select("lang", inner.alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * longer < {covered} * cut.a"
    ).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part first, so that no task orders all phrases of a language
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
