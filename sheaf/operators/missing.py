"""Missing values: drop, fill and mean-impute."""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame


def drop_missing(df: DataFrame, how: str = "any", min_present: int | None = None,
                 subset: list[str] | None = None) -> DataFrame:
    """Drop rows with missing values among ``subset`` (default: every column).

    ``how='any'`` drops a row missing any value, ``how='all'`` only a row missing all.
    ``min_present`` keeps rows with at least that many present values and overrides
    ``how``. NaN counts as missing.
    """
    return df.dropna(how=how, thresh=min_present, subset=subset)


def fill_missing(df: DataFrame, value, subset: list[str] | None = None) -> DataFrame:
    """Fill NULLs in the columns whose type matches ``value`` (text or number).

    A text value touches only string columns, a number only numeric ones; a fractional
    fill is truncated in an integer column.
    """
    return df.fillna(value, subset=subset)


def impute_mean(df: DataFrame, cols: list[str], prefix: str = "Imputed") -> DataFrame:
    """Append ``<prefix><col>`` copies with gaps filled by each column's mean.

    Means skip NULLs and NaNs and are computed in one aggregation pass. The copies keep
    the input type, so an integer column gets its mean truncated toward zero. A column
    with no values at all is an error.
    """
    imputer = Imputer(inputCols=list(cols), outputCols=[f"{prefix}{c}" for c in cols],
                      strategy="mean")
    return imputer.fit(df).transform(df)
