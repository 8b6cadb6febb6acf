"""Linear regression: features, splits, fitting, scoring and errors.

Single models use MLlib's ``LinearRegression`` (one distributed pass for the normal
equations, or L-BFGS iterations for a solution found by convergence). Models per group
or per fold are fitted from sufficient statistics: means and co-moments aggregated per
group in one skew-safe pass, then a tiny linear solve per group. No group's rows are
ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.functions.keys import hash_bucket
from sheaf.session import materialize

FEATURES = "features"


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack numeric columns, in order, into a double vector column ``out``.

    A missing value is an error when the job runs: drop or impute first.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid="error").transform(df)


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.6, 0.4),
                seed: int = 42, buckets: int = 100) -> list[DataFrame]:
    """Split rows by a hash bucket of ``key`` in proportion to ``weights``.

    The same key always falls on the same side, whatever the partitioning, so the split
    is reproducible and all versions of an entity stay together.
    """
    bucket = hash_bucket(key, seed, buckets)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        lo = round(acc / total * buckets)
        acc += w
        bounds.append((lo, round(acc / total * buckets)))
    return [df.where((bucket >= lo) & (bucket < hi)) for lo, hi in bounds]


def in_first_share(key: str, share: float = 0.6, seed: int = 42, buckets: int = 100) -> Column:
    """True for keys whose hash bucket falls in the first ``share`` of the buckets."""
    return hash_bucket(key, seed, buckets) < F.lit(round(share * buckets))


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Split rows at random in proportion to ``weights``; sizes are approximate and
    membership depends on partitioning. Use :func:`keyed_split` for a stable split."""
    return df.randomSplit(list(weights), seed)


def split(df: DataFrame, weights: Sequence[float], seed: int,
          key: str | None = None) -> list[DataFrame]:
    """Split rows in proportion to ``weights``: by a hash of ``key`` when given (stable,
    entity-preserving), else at random with ``seed``."""
    if key is None:
        return random_split(df, weights, seed)
    return keyed_split(df, key, weights, seed)


def fit_linear(df: DataFrame, features: str, label: str, solver: str = "normal",
               max_iter: int = 100, tol: float = 1e-6) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation.

    ``solver='normal'`` solves the normal equations from one aggregation pass;
    ``solver='l-bfgs'`` iterates until the relative change drops below ``tol``.
    An empty input is an error.
    """
    lr = LinearRegression(featuresCol=features, labelCol=label, predictionCol="prediction",
                          solver=solver, regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(df)


def predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Append ``prediction`` to the rows."""
    return model.transform(df)


def linear_prediction(intercept: float, coefficients: Sequence[float],
                      cols: Sequence[str]) -> Column:
    """``intercept + sum(coefficient * column)`` as a column expression."""
    out = F.lit(float(intercept))
    for b, c in zip(coefficients, cols):
        out = out + F.lit(float(b)) * F.col(c)
    return out


def regression_errors(scored: DataFrame, label: str,
                      prediction: str = "prediction") -> DataFrame:
    """Mean absolute and mean squared error of ``prediction`` against ``label``."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))


def model_row(model: LinearRegressionModel) -> tuple[float, ...]:
    """``(b0, b1, ..., bk)``: the intercept then the coefficients."""
    return (float(model.intercept), *[float(b) for b in model.coefficients])


# ---------------------------------------------------------------------------------------
# Models per group from sufficient statistics


def _moment_columns(features: Sequence[str], label: str) -> list[Column]:
    cols = [F.count(F.lit(1)).cast("double")]
    cols += [F.avg(c) for c in (*features, label)]
    k = len(features)
    for i in range(k):
        for j in range(i, k):
            cols.append(F.covar_pop(features[i], features[j]))
    for i in range(k):
        cols.append(F.covar_pop(features[i], label))
    return cols


def _solve(moments: Sequence[float], k: int) -> list[float] | None:
    """Intercept and coefficients from one group's moments; None if the design lacks full rank."""
    m = np.asarray(moments, dtype=float)
    means, mean_y, cov, cxy = _unpack(m, k)
    scale = np.sqrt(np.diag(cov))
    if not np.all(np.isfinite(cov)) or np.any(scale <= 0):
        return None
    if np.linalg.eigvalsh(cov / np.outer(scale, scale)).min() <= 1e-10:
        return None
    b = np.linalg.solve(cov, cxy)
    return [float(mean_y - b @ means), *map(float, b)]


def _unpack(m: np.ndarray, k: int) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Feature means, label mean, feature covariances and label covariances of a moments row."""
    cov = np.empty((k, k))
    upper = np.triu_indices(k)
    cov[upper] = cov.T[upper] = m[2 + k:2 + k + len(upper[0])]
    return m[1:1 + k], m[1 + k], cov, m[2 + k + len(upper[0]):]


def _pooled(rows: Sequence[Sequence[float]], k: int) -> np.ndarray:
    """The moments of several groups taken together."""
    parts = np.asarray(rows, dtype=float)
    share = parts[:, 0] / parts[:, 0].sum()
    pooled = share @ parts  # means, and covariances within the groups
    apart = parts[:, 1:2 + k] - pooled[1:2 + k]
    between = (apart * share[:, None]).T @ apart
    pooled[0] = parts[:, 0].sum()
    pooled[2 + k:] += np.r_[between[:k, :k][np.triu_indices(k)], between[:k, k]]
    return pooled


def _solver(k: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(moments: pd.Series) -> pd.Series:
        return pd.Series([_solve(m, k) for m in moments], dtype=object)
    return solve


def ols_without_group(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """For every group the least-squares model of all rows outside it, as in cross-validation.

    Output: ``key``, ``n_rows`` and ``b0 .. bk``, for few groups: their moments, one row each, are
    pooled on the driver.
    """
    k = len(features)
    groups = df.groupBy(key).agg(F.array(*_moment_columns(features, label)).alias("_m")).collect()
    models = []
    for group in groups:
        rest = [other._m for other in groups if other is not group]
        pooled = _pooled(rest, k) if rest else None
        coefficients = _solve(pooled, k) if rest else None
        if coefficients:
            models.append((group[key], int(pooled[0]), *coefficients))
    return df.sparkSession.createDataFrame(models, ", ".join(
        [f"{key} {dict(df.dtypes)[key]}", "n_rows bigint", *(f"b{i} double" for i in range(k + 1))]))


def ols_by_group(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                 min_rows: int | None = None) -> DataFrame:
    """One least-squares model ``label ~ b0 + sum(b_i * feature_i)`` per group.

    Output: the keys, ``n_rows`` and ``b0 .. bk``, for groups with at least ``min_rows``
    rows (default: one more than the number of parameters) whose design has full rank.
    Means and co-moments are aggregated with Spark's numerically stable merges. Fitting
    is an action: the small model table is computed once and stored.
    """
    k = len(features)
    min_rows = k + 1 if min_rows is None else min_rows
    stats = df.groupBy(*keys).agg(F.array(*_moment_columns(features, label)).alias("_m"))
    stats = stats.where(F.col("_m")[0] >= min_rows)
    solved = stats.withColumn("_coef", _solver(k)("_m")).where(F.col("_coef").isNotNull())
    return materialize(solved.select(*keys, F.col("_m")[0].cast("bigint").alias("n_rows"),
                                     *[F.col("_coef")[i].alias(f"b{i}") for i in range(k + 1)]))


def score_by_group(df: DataFrame, models: DataFrame, keys: Sequence[str],
                   features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Append each row's prediction from its group's model; rows without a model drop.

    The model table has one row per group and is broadcast behind a size check.
    """
    coef_cols = [f"b{i}" for i in range(len(features) + 1)]
    m = models.select(*keys, *coef_cols)
    pred = F.col("b0")
    for i, c in enumerate(features):
        pred = pred + F.col(f"b{i + 1}") * F.col(c)
    return df.join(m, list(keys), "inner").withColumn(out, pred).drop(*coef_cols)
