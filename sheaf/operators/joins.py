"""Lookups: joins of a table to a smaller one by equal keys.

How a lookup is carried out is left to Spark, which copies a side to every executor only if its
size in bytes is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(df: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to the lookup ``dim`` on equal key columns, keeping one copy of each key.

    Matching is exact (case, spaces and Unicode count) and a NULL key matches nothing.
    With ``how='inner'`` unmatched rows drop and a key listed twice in ``dim`` gives two
    rows.
    """
    return df.join(dim, on, how)


def unmatched(df: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` that an inner :func:`lookup` would drop (NULL keys included)."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(dim.select(*keys).distinct(), keys, "left_anti")
