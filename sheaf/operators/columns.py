"""Projections: select, derive, drop, rename and nest columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the given columns in the given order."""
    return df.select(*cols)


def derive(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Append (or replace) column ``name`` computed by ``expr`` (a Column or SQL text).

    In SQL text a literal such as ``1.1`` is a decimal; write ``1.1D`` for a double.
    """
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def add_constant(df: DataFrame, name: str, column: str, constant: int | float) -> DataFrame:
    """Append ``column + constant``; integer plus integer stays integer (overflow is an error)."""
    return derive(df, name, F.col(column) + F.lit(constant))


def scale(df: DataFrame, name: str, column: str, factor: float) -> DataFrame:
    """Append ``column * factor`` as an unrounded double."""
    return derive(df, name, F.col(column) * F.lit(float(factor)))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; a name that does not exist is ignored."""
    return df.drop(*cols)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column in place; a name that does not exist leaves the table as it is."""
    return df.withColumnRenamed(old, new)


def nest(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Append a struct column of ``cols``, keeping the original columns."""
    return df.withColumn(name, F.struct(*cols))
