"""Row filters with SQL three-valued logic: a NULL comparison keeps nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where ``predicate`` (a Column or SQL text) is true.

    A row whose predicate is NULL passes neither the predicate nor its negation.
    Parquet scans receive simple comparisons as pushed filters.
    """
    return df.where(predicate)


def where_select(df: DataFrame, predicate: Column | str, cols: list[str]) -> DataFrame:
    """Filter, then keep ``cols``; the filter column need not be among them."""
    return df.where(predicate).select(*cols)
