"""Saved tables in parts, of which a merge rewrites only those that its batch touches.

A row's part follows from a hash of its key, so all that is saved of a key lies in one part. The
number of parts is fixed when a table is first written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.session import materialize

PARTS = 32


def with_part(rows: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with the number of the part that each belongs to."""
    return rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def read_parts(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """The saved table at ``uri`` with ``part``; empty if nothing has been saved there."""
    schema = StructType([f for f in schema.fields if f.name != "part"]).add("part", "integer")
    try:
        return spark.read.schema(schema).parquet(uri)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_parts(spark: SparkSession, uri: str, batch: DataFrame,
                combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` (with ``part``) into the table at ``uri``.

    ``combine`` gets the saved rows of the touched parts together with the batch and returns what to
    save of them. The result is stored before it replaces the parts, so that no task reads what
    another replaces. Parts are replaced one after another at the end: if the job stops there, some
    hold the batch and some don't, and the same merge run again completes it.
    """
    batch = materialize(batch)
    touched = [row.part for row in batch.select("part").distinct().collect()]
    saved = read_parts(spark, uri, batch.schema).where(F.col("part").isin(touched))
    merged = materialize(combine(saved.unionByName(batch)))
    (merged.hint("rebalance", "part").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(uri))
