"""Null-safe row comparison used to detect changed versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair of columns differs, comparing NULL as a value."""
    if len(left) != len(right):
        raise ValueError("column lists differ in length")
    if not left:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def keys_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """SQL equality on every key column: a NULL in any key never matches."""
    return reduce(lambda a, b: a & b, [l == r for l, r in zip(left, right)])
