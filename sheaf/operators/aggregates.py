"""Grouped and whole-table aggregation.

Every aggregate here is partially computed before the shuffle (map-side combine), so a
hot group key costs one partial row per task rather than one task holding the group.
A NULL key forms its own group; integer sums widen to bigint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sheaf.session import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def group_sum(df: DataFrame, keys: list[str], cols: list[str] | None = None) -> DataFrame:
    """Sum columns per group as ``sum_<col>``; by default every numeric column, keys included.

    An all-NULL group sums to NULL, not 0.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    return df.groupBy(*keys).agg(*[F.sum(c).alias(f"sum_{c}") for c in cols])


def group_sum_imputed(df: DataFrame, keys: list[str], cols: list[str],
                      prefix: str = "Imputed") -> DataFrame:
    """Group sums as if every NULL in ``cols`` were first filled with its column's
    whole-table mean truncated toward zero, as ``sum_<prefix><col>``.

    One pass over the rows: each group keeps its sum, present count and row count; the
    table means come from those group partials (a scalar subquery over the same
    aggregate), and a group's imputed sum is ``sum + mean * missing``, exact in integers.
    A column with no values at all is an error.
    """
    parts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in cols],
        *[F.count(c).alias(f"_n_{c}") for c in cols])
    # One scalar subquery over every partial column, so it matches the main aggregate
    # and reuses its shuffle instead of scanning the rows again.
    means = parts.agg(F.struct(
        F.sum("_rows").alias("_rows"),
        *[(F.sum(f"_sum_{c}") / F.sum(f"_n_{c}")).alias(c) for c in cols])).scalar()
    out = []
    for c in cols:
        mean = F.when(means[c].isNull(), F.raise_error(F.lit(f"column {c} has no values"))) \
                .otherwise(means[c].cast("long"))
        filled = (F.coalesce(F.col(f"_sum_{c}"), F.lit(0))
                  + mean * (F.col("_rows") - F.col(f"_n_{c}")))
        out.append(filled.cast("bigint").alias(f"sum_{prefix}{c}"))
    return parts.select(*keys, *out)


def group_max(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Largest non-NULL value of ``col`` per group as ``max_<col>``."""
    return df.groupBy(*keys).agg(F.max(col).alias(f"max_{col}"))


def aggregate(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Aggregate the whole table from ``{column: function}``, naming results ``<fn>_<col>``.

    The result is always one row; a sum over no rows is NULL.
    """
    return df.agg(*[F.expr(f"{fn}(`{col}`)").alias(f"{fn}_{col}") for col, fn in spec.items()])


def value_summary(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Per group: rows, present values, and total, mean, lowest and highest of ``col``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(col).alias(f"n_{col.lower()}"),
        F.sum(col).alias(f"sum_{col}"),
        F.avg(col).alias(f"avg_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
    )


def rows_at_group_max(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the largest value of ``col`` in their group; ties all stay.

    The maxima are aggregated first (skew-safe), stored once, and joined back on the
    group key and the value (broadcast when small); NULL keys match each other, so the
    NULL group keeps its top rows too.
    """
    renamed = {k: f"_top_{k}" for k in keys}
    best = (df.groupBy(*keys).agg(F.max(col).alias("_top_value"))
              .where(F.col("_top_value").isNotNull())
              .select(*[F.col(k).alias(v) for k, v in renamed.items()], "_top_value"))
    best = materialize(best)
    cond = F.col(col) == F.col("_top_value")
    for k, v in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(v))
    return df.join(best, cond, "inner").select(*df.columns)
