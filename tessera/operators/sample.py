"""Reproducible per-group review samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def _uniform(seed: int, key: str):
    """A pseudo-random number in [0, 1) per key, fixed by the seed (53 bits of a 64-bit hash)."""
    return (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(_MASK)) / F.lit(float(1 << 53)))


def stratified_sample(
    df: DataFrame, key: str, group: str, rate: float = 0.01, seed: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Draw each row independently with probability ``rate``; a group whose draw is empty
    gets one row chosen uniformly. The same seed gives the same sample.

    The fallback pick is an aggregate (``min_by`` of a second hash) per group, which combines
    map-side, so a hot group costs no more than a small one.
    """
    cols = list(columns or df.columns)
    u = df.select(*cols, _uniform(seed, key).alias("_u"), _uniform(seed + 0x9E3779B9, key).alias("_v"))
    drawn = u.where(F.col("_u") < rate).select(*cols)
    fallback = (
        u.groupBy(group)
        .agg(
            F.count_if(F.col("_u") < rate).alias("_k"),
            F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("_v")).alias("_pick"),
        )
        .where(F.col("_k") == 0)
        .select(*[F.col("_pick")[c].alias(c) for c in cols])
    )
    return drawn.unionByName(fallback)
