"""Project tables: one Parquet file or folder per table inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown at the scan, so later
    ``select``/``where`` calls read only the columns and row groups they need.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
