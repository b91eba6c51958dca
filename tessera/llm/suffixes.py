"""Suffixes of a block of bytes in order, with ranks of a difference cover against long ties.

The cover holds five of every sixteen positions, chosen so that for any two positions some shift
below sixteen leads both into it. Suffixes are sorted by their first sixteen bytes; those that
tie are compared by the ranks of cover positions at their common shift. No comparison ever reads
further, however long the repeats are.
"""

from __future__ import annotations

import numpy as np

PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
# SHIFT[i, j]: the least shift that leads positions with remainders i and j into the cover.
SHIFT = np.array([
    [next(s for s in range(PERIOD) if _IN_COVER[(i + s) % PERIOD] and _IN_COVER[(j + s) % PERIOD]) for j in range(PERIOD)]
    for i in range(PERIOD)
])


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the text."""
    out = np.zeros(len(text) + 8, np.uint64)
    out[: len(text)] = text
    for step in (1, 2, 4):
        out[:-step] = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out[: len(text)]


def _ranks(key: np.ndarray) -> np.ndarray:
    """The rank of each value; equal values share a rank."""
    order = np.argsort(key)
    new = np.zeros(len(order), np.int64)
    new[1:] = key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _sixteens(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers in the order of the sixteen bytes from each position, from the ranks of eight bytes."""
    later = np.where(at + 8 < len(ranks), ranks[np.minimum(at + 8, len(ranks) - 1)] + 1, 0)
    return (ranks[at] << 32) | later


def cover_ranks(eight: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes at cover positions by at least ``depth`` bytes, 0 elsewhere.

    ``eight`` ranks all positions by their first eight bytes.
    """
    size = len(eight)
    at = np.flatnonzero(_IN_COVER[np.arange(size) % PERIOD])
    ranks = np.zeros(size, np.int64)
    known = PERIOD
    ranks[at] = _ranks(_sixteens(eight, at)) + 1
    while known < depth:
        later = np.where(at + known < size, ranks[np.minimum(at + known, size - 1)], 0)
        ranks[at] = _ranks((ranks[at] << 32) | later) + 1
        known *= 2
    return ranks


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and where each run of equal strings begins.

    Strings are the ``length`` (at least 16) bytes from each start; all lie inside the text.
    """
    words = eights(text)
    eight = _ranks(words)
    sixteen = _sixteens(eight, starts)
    order = np.argsort(sixteen)
    new = np.r_[False, sixteen[order[1:]] != sixteen[order[:-1]]][: len(order)]
    tie = np.cumsum(new)
    ranks = cover_ranks(eight, length)
    padded = np.r_[ranks, np.zeros(PERIOD, np.int64)]
    active = np.flatnonzero((np.r_[False, tie[1:] == tie[:-1]]) | np.r_[tie[1:] == tie[:-1], False])
    while len(active):
        # each run of ties is split at its middle suffix into smaller, equal and larger ones
        at, run = starts[order[active]], tie[active]
        heads = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        sizes = np.diff(np.r_[heads, len(run)])
        pivot = np.repeat(at[heads + sizes // 2], sizes)
        shift = SHIFT[at % PERIOD, pivot % PERIOD]
        side = np.sign(padded[at + shift] - padded[pivot + shift])
        again = np.lexsort((side, run))
        order[active] = order[active][again]
        side = side[again]
        heads = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (side[1:] != side[:-1])])
        sizes = np.diff(np.r_[heads, len(run)])
        # positions in the whole order serve as names of the new runs
        tie[active] = np.repeat(active[heads], sizes)
        active = active[(side != 0) & (np.repeat(sizes, sizes) > 1)]
    # runs that differ in their first sixteen bytes are told apart already
    same = np.flatnonzero(~new)[1:]
    one, other = starts[order[same]], starts[order[same - 1]]
    for offset in [*range(PERIOD, length - 8, 8), length - 8]:
        new[same] |= words[one + offset] != words[other + offset]
    new[:1] = True
    return order, np.flatnonzero(new)
