"""Text expressions for codes and labels.

The feeds write composite fields such as ``"6505: DROGAS"``. The code is the text before the
first colon, never trimmed; the label is the text between the first and second colon, and
anything after a second colon is dropped. Labels are cleaned by trimming U+0020 spaces,
optionally removing double quotes, and title-casing (only a space starts a word).

All expressions except the Unicode normalisations are built-in Spark functions and stay
inside whole-stage code generation. Unicode normalisation has no Spark built-in, so
``norm_name``, ``norm_label`` and the first step of ``words`` are Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_before_colon(c) -> Column:
    """Text before the first colon, untrimmed, or the whole text without a colon."""
    return F.substring_index(_col(c), ":", 1)


def label_after_colon(c) -> Column:
    """Text between the first and second colon; NULL without a colon, '' when empty."""
    return F.get(F.split(_col(c), ":"), 1)


def trim_spaces(c) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c) -> Column:
    """Lower-case everything, then upper-case the first letter and each letter after a space."""
    return F.initcap(_col(c))


def clean_label(c, strip_quotes: bool = False) -> Column:
    """trim -> (remove every double quote) -> title case, in that order."""
    out = trim_spaces(c)
    if strip_quotes:
        out = F.regexp_replace(out, '"', "")
    return title_case(out)


def code_as_int(c) -> Column:
    """A code given as text, without surrounding spaces, read as a base-10 integer.

    Text that is not an integer (``'NA'``, ``'12a'``, ``'7.0'``) or overflows gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


_WS = re.compile(r"\s+")


def _norm_name_py(x: str | None) -> str | None:
    if x is None:
        return None
    x = unicodedata.normalize("NFC", x)
    x = _WS.sub(" ", x).strip(" ")
    return x.replace('"', "").upper()


def _norm_label_py(x: str | None) -> str | None:
    if x is None:
        return None
    x = unicodedata.normalize("NFKD", x)
    x = "".join(ch for ch in x if not unicodedata.combining(ch))
    x = _WS.sub(" ", x).strip(" ")
    return x.replace('"', "").upper()


@F.pandas_udf(T.StringType())
def _norm_name_udf(s: pd.Series) -> pd.Series:
    return s.map(_norm_name_py, na_action="ignore")


@F.pandas_udf(T.StringType())
def _norm_label_udf(s: pd.Series) -> pd.Series:
    return s.map(_norm_label_py, na_action="ignore")


def norm_name(c) -> Column:
    """NFC form, white-space runs to one space, trimmed, double quotes removed, upper case."""
    return _norm_name_udf(_col(c))


def norm_label(c) -> Column:
    """Like ``norm_name`` but accent-free: NFKD form with combining marks removed."""
    return _norm_label_udf(_col(c))


@F.pandas_udf(T.StringType())
def _compatible_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFKD", x), na_action="ignore")


def words(c) -> Column:
    """The distinct words of a text: runs of letters and digits, in upper case and without accents."""
    plain = F.upper(F.regexp_replace(_compatible_udf(_col(c)), r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
