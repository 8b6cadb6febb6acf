"""Change feeds: latest version per key, point-in-time snapshots and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key``, its row with the greatest ``order`` value, columns unchanged.

    Rows equal in key and order must be identical, so repeats collapse to one. The pick
    is a ``max`` over a struct led by ``order``, aggregated partially before the shuffle,
    so a key with many versions is combined map-side. NULLs in the winning row stay.
    """
    cols = df.columns
    rest = [c for c in cols if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in rest],
                         F.col("_best._o").alias(order)).select(*cols)


def as_of(df: DataFrame, key: str, order: str, at) -> DataFrame:
    """Each key's latest row with ``order`` at or before ``at``; later rows are ignored."""
    return latest_per_key(df.where(F.col(order) <= F.lit(at)), key, order)


def validity_periods(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``versions`` with ``end`` set to the ``start`` of the key's next version, NULL for its last.

    Rows equal in ``key`` and ``start`` are copies, of which one stays.
    """
    following = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    return (versions.withColumn(end, following)
            .where(F.col(end).isNull() | (F.col(end) != F.col(start))))
