"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c) -> Column:
    """True when a double is neither NULL, NaN nor +/- infinity."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """The value when finite, otherwise NULL (so aggregates skip it)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def all_finite(cols) -> Column:
    """True when every column in ``cols`` is finite."""
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def seeded_hash(seed, *parts) -> Column:
    """Lower-case md5 hex of ``seed:part1:part2...``, an order that any engine can repeat."""
    pieces = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *pieces))


def array_all_finite(arr) -> Column:
    """True when every element of a numeric array is finite and not NULL.

    Built from array_min/array_max (NaN sorts above every number) and
    array_compact, which run in generated code, unlike a lambda per element.
    """
    arr = F.col(arr) if isinstance(arr, str) else arr
    no_nulls = F.size(F.array_compact(arr)) == F.size(arr)
    top, low = F.array_max(arr), F.array_min(arr)
    bounded = ~F.isnan(top) & (top < F.lit(float("inf"))) & (low > F.lit(float("-inf")))
    return no_nulls & ((F.size(arr) == 0) | bounded)
