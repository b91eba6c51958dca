"""Near-duplicate labels: exact Jaccard links found by prefix filtering, then grouped into
connected components.

Labels become token sets. Two token sets A and B with Jaccard(A, B) >= t must share a token
among the first ``|A| - ceil(t*|A|) + 1`` tokens of A and the first
``|B| - ceil(t*|B|) + 1`` tokens of B, when every set lists its tokens in one global order
(rarest first). Candidates are therefore only pairs of sets that share such a prefix token
within a block (a class); every candidate is then verified exactly. Nothing is missed and no
block is compared pair by pair.

Codes with the same token set in a block are linked through that set, not pairwise: the graph
joins each code to its set nodes and each set node to its similar set nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import small_side


def _prefix_len(size_col, num: int, den: int):
    # |A| - ceil(t*|A|) + 1 with t = num/den, in integers
    return size_col - F.floor((size_col * num + den - 1) / den).cast("int") + 1


def similar_sets(sets: DataFrame, block: str, tokens: str, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of distinct token sets of one block with Jaccard >= num/den.

    ``sets`` holds distinct (block, tokens) rows with non-empty token arrays. Returns
    ``block, a, b`` where a < b are the token arrays joined by spaces.
    """
    s = sets.select(block, F.array_sort(F.array_distinct(tokens)).alias("_t")).distinct()
    freq = (
        s.select(F.explode("_t").alias("_tok"))
        .groupBy("_tok")
        .agg(F.count(F.lit(1)).alias("_df"))
    )
    exploded = s.select(block, "_t", F.explode("_t").alias("_tok"))
    ranked = exploded.join(small_side(freq), "_tok", "inner")
    ordered = ranked.groupBy(block, "_t").agg(
        F.array_sort(F.collect_list(F.struct("_df", "_tok"))).alias("_ord")
    )
    prefixes = ordered.select(
        block, "_t",
        F.explode(
            F.slice(F.col("_ord"), 1, _prefix_len(F.size("_t"), num, den))
        ).alias("_p"),
    ).select(block, "_t", F.col("_p._tok").alias("_tok"))
    left = prefixes.select(block, "_tok", F.col("_t").alias("_a"), F.size("_t").alias("_la"))
    right = prefixes.select(block, "_tok", F.col("_t").alias("_b"), F.size("_t").alias("_lb"))
    # Length filter: Jaccard >= num/den needs den*|small| >= num*|large|, so sets of very
    # different sizes are never paired even when they share a prefix token.
    cand = (
        left.join(
            right,
            [
                left[block] == right[block],
                left["_tok"] == right["_tok"],
                F.col("_la") * den >= F.col("_lb") * num,
                F.col("_lb") * den >= F.col("_la") * num,
            ],
            "inner",
        )
        .where(F.array_join("_a", " ") < F.array_join("_b", " "))
        .select(left[block].alias(block), "_a", "_b")
        .distinct()
    )
    inter = F.size(F.array_intersect("_a", "_b"))
    union = F.size(F.array_union("_a", "_b"))
    return cand.where(inter * den >= union * num).select(
        block, F.array_join("_a", " ").alias("a"), F.array_join("_b", " ").alias("b")
    )
