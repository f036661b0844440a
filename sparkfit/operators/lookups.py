"""Joins against a side that is usually small: broadcast only after counting it.

A broadcast copies the whole side to every executor, so it is safe only when
the side's size is known.  ``join_small`` counts the side first (at most
``max_rows + 1`` rows are counted) and falls back to an ordinary shuffle join
when the side is larger than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(df: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df.join(small, on, how)``, broadcasting ``small`` only when its count allows."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return df.join(side, on, how)
