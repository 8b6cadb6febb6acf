"""Filters of fixed size that tell which ids are surely not in a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_filter(ids: DataFrame, bits: int) -> np.ndarray:
    """Marks for the ids (the only column, long): 2**bits bits, set at each id's low bits.

    Spark reduces the ids to distinct bytes of the filter first, so the driver gets the filter,
    whatever the number of ids.
    """
    cell = F.col(ids.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    wanted = (ids.select(F.shiftright(cell, 3).alias("byte"), F.call_function(
                  "shiftleft", F.lit(1), (cell % 8).cast("int")).alias("bit"))
              .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow())
    marks = np.zeros(1 << (bits - 3), np.uint8)
    marks[np.asarray(wanted["byte"])] = np.asarray(wanted["bits"])
    return marks


def marked(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which of the ids may be in the set."""
    cells = ids.astype(np.int64) & (len(marks) * 8 - 1)
    return (marks[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def may_hold(ids: Column, marks: np.ndarray) -> Column:
    """:func:`marked` as a Spark expression, for filters of up to about 2**20 bits."""
    words = " ".join(map(str, marks.view("<i8").tolist()))
    cell = ids.bitwiseAND(F.lit(len(marks) * 8 - 1))
    word = F.get(F.split(F.lit(words), " ").cast("array<bigint>"), F.shiftright(cell, 6).cast("int"))
    return F.call_function("shiftright", word, (cell % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
