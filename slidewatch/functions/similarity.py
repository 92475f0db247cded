"""String similarity and subsequence tests."""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(a: str | None, b: str | None) -> float | None:
    """``ratcliff_obershelp`` of two texts."""
    if a is None or b is None:
        return None
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _ratio_series(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def _ratio_arrays(a: pd.Series, names: pd.Series) -> pd.Series:
    out = []
    for x, arr in zip(a, names):
        if arr is None:
            out.append(None)
        else:
            out.append([ratio(x, y) for y in arr])
    return pd.Series(out)


_ratio_udf = F.pandas_udf(_ratio_series, T.DoubleType())
_ratio_array_udf = F.pandas_udf(_ratio_arrays, T.ArrayType(T.DoubleType()))


def ratcliff_obershelp(a: Column, b: Column) -> Column:
    """Ratcliff/Obershelp ratio 2M/(len(a)+len(b)), in [0, 1]; two empty strings give 1.

    M sums the longest common substring (earliest in a, then in b) and, recursively,
    the matches left and right of it. Not symmetric: 'tide'/'diet' is 0.25, reversed 0.5.
    difflib's automatic junk heuristic is off, so long strings follow the same rule.
    """
    return _ratio_udf(a, b)


def ratcliff_obershelp_each(a: Column, names: Column) -> Column:
    """Array of ratios of ``a`` against each element of the string array ``names``."""
    return _ratio_array_udf(a, names)


def is_subsequence(needle: Column, haystack: Column) -> Column:
    """True when the characters of ``needle`` occur in ``haystack`` in order
    (case-sensitive, not necessarily adjacent). An empty needle matches.

    Folds over the needle's characters with locate(), keeping the 1-based position of
    the last match, or -1 once a character is missing.
    """
    def step(acc: Column, ch: Column) -> Column:
        found = F.call_function("locate", ch, haystack, acc + 1)
        return (
            F.when(acc < 0, F.lit(-1))
            .when(ch == "", acc)
            .when(found == 0, F.lit(-1))
            .otherwise(found)
        )

    return F.aggregate(F.split(needle, ""), F.lit(0), step) >= 0
