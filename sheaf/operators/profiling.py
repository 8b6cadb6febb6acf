"""Table profiling: schema, preview, summary statistics, NULL patterns and duplicates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.functions.csvfields import DECIMAL_NUMBER
from sheaf.session import materialize

# Values that one task may sort to read off an exact rank.
SORTED_AT_ONCE = 1_000_000


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: ``pos`` (1-based), ``name`` and ``dtype`` (Spark's type name).

    Only the schema reaches the driver; for a file source read with inference the
    schema itself came from a pass over the data.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "pos int, name string, dtype string")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in no fixed order; the scan stops once it has them."""
    return df.limit(n)


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, all as strings.

    Text columns are included: min and max in code-point order, mean and stddev over the
    values that are numbers as a whole (digits with optional sign, point and exponent), so a
    name such as "Nan" or "Infinity" is text.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = cols or [c for c, kind in fields.items() if isinstance(kind, (T.NumericType, T.StringType))]
    def numbers(c: str) -> Column:
        if not isinstance(fields[c], T.StringType):
            return F.col(quoted(c))
        return F.when(F.col(quoted(c)).rlike(DECIMAL_NUMBER), F.col(quoted(c)).try_cast("double"))
    quoted = lambda c: "`" + c.replace("`", "``") + "`"
    summary = {"count": lambda c: F.count(quoted(c)), "mean": lambda c: F.avg(numbers(c)),
               "stddev": lambda c: F.stddev(numbers(c)), "min": lambda c: F.min(quoted(c)),
               "max": lambda c: F.max(quoted(c))}
    row = df.agg(*[f(c).cast("string").alias(f"{name}_{i}")
                   for name, f in summary.items() for i, c in enumerate(cols)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("summary"), *[F.col(f"{name}_{i}").alias(c) for i, c in enumerate(cols)])
        for name in summary])).alias("_s")).select("_s.*")


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: ``n_rows``, ``n_null`` and ``n_distinct`` (distinct non-NULL values).

    The table is unpivoted into ``(column_name, value)`` and counted per distinct value,
    so one shuffle serves every column and a frequent value (or NULL) is combined
    map-side instead of landing in one task.
    """
    cols = list(cols or df.columns)
    # As text, two instants can look alike in a zone with summer time.
    text = lambda c: (F.unix_micros(c) if isinstance(df.schema[c].dataType, T.TimestampType)
                      else F.col(c)).cast("string")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text(c).alias("value"))
        for c in cols]))
    per_value = (df.select(cells.alias("cell")).select("cell.*")
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
         .alias("n_null"),
        F.count("value").alias("n_distinct"),
    )


def missing_mask(cols: list[str]):
    """Bit mask with bit ``i`` set when ``cols[i]`` is NULL."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def null_pattern_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per pattern of missing values among ``cols`` (bit ``i`` = ``cols[i]`` NULL)."""
    return (df.select(missing_mask(cols).cast("int").alias("missing_mask"))
              .groupBy("missing_mask").agg(F.count(F.lit(1)).alias("n_rows")))


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each row occurring two or more times (NULL equal to NULL), with ``n_copies``."""
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") >= 2))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (NULL equal to NULL) collapse."""
    return df.distinct()


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in two or more rows, with ``n_rows``; text compared exactly."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
              .where(F.col("n_rows") >= 2))


def value_at_rank(df: DataFrame, col: str, share: float, at_once: int = SORTED_AT_ONCE) -> float | None:
    """The value of ``col`` at rank ``ceil(share * n)`` of its n values in ascending order, exactly.

    As long as more than ``at_once`` values are left, a sketch brackets the rank, the values below the
    bracket are counted, and only those inside are kept. NULLs don't count; without values it is None.
    """
    values = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return None
    rank, error = max(math.ceil(share * n), 1), 1e-3
    while n > at_once:
        around = [min(max(rank / n + side * 2 * error, 0.0), 1.0) for side in (-1, 1)]
        low, high = values.agg(F.percentile_approx("x", around, round(1 / error))).first()[0]
        if low == high:
            break  # one value fills the bracket
        below, inside = values.agg(F.count_if(F.col("x") < low), F.count_if(F.col("x").between(low, high))).first()
        if not below < rank <= below + inside or inside == n:
            raise ArithmeticError(f"rank {rank} isn't between {low} and {high}")
        values, rank, n = materialize(values.where(F.col("x").between(low, high))), rank - below, inside
    return values.agg(F.expr(f"percentile_disc({(rank - 0.5) / n}) WITHIN GROUP (ORDER BY x)")).first()[0]
