"""Estimates with stated error bounds: distinct counts, quantiles and frequent values."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import small_side

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five standard deviations.
HLL_RSD = 0.01
# Groups whose estimate is below this are recounted exactly (estimates of small counts are
# far tighter than this margin), so every count under 100 is exact.
EXACT_BELOW = 110


def approx_distinct(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: ``est_distinct_values`` of non-NULL ``value``.

    A HyperLogLog++ sketch per group (partial sketches merge map-side, so the shuffle carries
    sketches, not values); groups with a small estimate are recounted exactly, restricted to
    their own rows by a semi join against the short list of such groups.
    """
    est = df.groupBy(key).agg(F.approx_count_distinct(value, HLL_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(key)
    exact = (
        df.join(small_side(small), key, "left_semi")
        .groupBy(key)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return est.join(exact, key, "left").select(
        key, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("est_distinct_values")
    )


def group_quantiles(counts: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per ``key``: exact row count and approximate p50, p90, p99 of ``value``.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error below N/10,000.
    """
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        key, "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def frequent_values(df: DataFrame, key: str, value: str, support: float = 0.01) -> DataFrame:
    """Per ``key``: values held by at least ``support`` of its rows, with their counts.

    Counts per (key, value) are combined map-side, so the shuffle carries one row per distinct
    pair and partition; the counts returned are exact, within any error bound.
    """
    # the threshold is compared in integers (count * den >= total * num), so a value at exactly
    # the support is never lost to floating-point rounding
    frac = Fraction(support).limit_denominator(1_000_000)
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(key).agg(F.sum("_n").alias("_total"))
    return (
        per_value.join(per_key, key, "inner")
        .where(F.col("_n") * F.lit(frac.denominator) >= F.col("_total") * F.lit(frac.numerator))
        .select(key, value, F.col("_n").cast("double").alias("est_count"))
    )
