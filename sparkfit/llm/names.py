"""Names for helper columns beside those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_prefix(df: DataFrame, prefix: str) -> str:
    """``prefix`` with as many underscores in front as it takes that no column's name begins with it."""
    while any(c.lower().startswith(prefix) for c in df.columns):
        prefix = f"_{prefix}"
    return prefix
