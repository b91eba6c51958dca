"""Phrases against counting in plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def brute_counts(rows, longest):
    counts = Counter()
    for _, text, lang, _ in rows:
        data = (text or "").encode()
        lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in data)
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", tuple(words[i : i + n])] += 1
    return counts


def brute(rows, longest, least, covered, top):
    counts = brute_counts(rows, longest)
    totals = Counter()
    for (lang, words), c in counts.items():
        totals[lang] += c if len(words) == 1 else 0
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = {}
    for (lang, words), a in candidates.items():
        inside = any(
            other[0] == lang and len(other[1]) > len(words) and 100 * b >= covered * a
            and any(other[1][i : i + len(words)] == words for i in range(len(other[1])))
            for other, b in candidates.items()
        )
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, b" ".join(words), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test, with very frequent pairs, repeats and every separator."""
    rng = np.random.default_rng(8)
    words = ["New", "york", "É", "e", "a", "b", "c", "the", "x y", "ﬁ", "中"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    texts = [
        "".join(w + m for w, m in zip(rng.choice(words, n, p=None), rng.choice(marks, n), strict=True))
        for n in rng.integers(0, 60, 150)
    ]
    texts += ["new york city hall " * 40, "a " * 300, "", None, "...", " ", "the", "one two three four five " * 12]
    out = [(i, t, ("en", "de", None)[i % 3], "own") for i, t in enumerate(texts)]
    return [*out, out[0], out[0], out[-1]]


@pytest.mark.parametrize("longest,least,covered,top", [(3, 10, 50, 2000), (2, 3, 50, 20), (5, 8, 80, 2000), (3, 1, 100, 30)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, longest, least, covered, top):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, longest, least, covered, top).collect()
    assert sorted(map(tuple, found)) == brute(rows, longest, least, covered, top)


def test_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, ""), (2, "one", "en", "")], SCHEMA)).count() == 0


def test_intervals_hold_every_phrase_on_both_sides():
    rng = np.random.default_rng(1)
    ids = np.r_[0, rng.integers(0, 6, 500), 0]
    index = phrases.PhraseIndex(ids, 5)
    found = index.single()
    for length, right in enumerate([False, True, True, False], 2):
        found = index.extended(found, right)
        runs = Counter(tuple(ids[i : i + length].tolist()) for i in range(len(ids) - length + 1))
        expected = {k: v for k, v in runs.items() if 0 not in k}
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist(), strict=True)) == expected
