"""Tables whose columns differ from each other or from the expected ones."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all by name: duplicates kept, missing columns NULL, columns in first-seen order."""
    frames = list(batches)
    if not frames:
        raise ValueError("no batch to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def with_columns(df: DataFrame, names: Iterable[str], types: T.StructType | None = None) -> DataFrame:
    """``df`` with a NULL column for each of ``names`` that it lacks (text, unless ``types`` says otherwise)."""
    missing = [n for n in names if n not in df.columns]
    return df.select("*", *[F.lit(None).cast(types[n].dataType if types else "string").alias(n) for n in missing])
