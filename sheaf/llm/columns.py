"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often ``use`` mentions it.

    Spark copies an expression to every place that mentions it, also into the functions that
    run for each element of an array. A function's argument is computed before it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
