"""Word counting over text lines, split at U+0020 spaces only.

Tokens are generated and counted inside the JVM (``split`` + ``explode`` feeding a
partial hash aggregate), so only one partial count per distinct word and task crosses
the shuffle, however large the corpus or its hottest source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.functions.text import (python_common_escapes, python_hex_escapes, python_quote,
                                  space_tokens)
from sheaf.session import materialize


def tokenize(df: DataFrame, col: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """One row per token in ``word``, keeping the ``keep`` columns of its line."""
    return df.select(*keep, F.explode(space_tokens(col)).alias("word"))


def tokenize_with_position(df: DataFrame, col: str = "value",
                           keep: list[str] | tuple = ()) -> DataFrame:
    """One row per token with ``pos``, its 1-based place in the line."""
    return (df.select(*keep, F.posexplode(space_tokens(col)).alias("pos", "word"))
              .withColumn("pos", (F.col("pos") + 1).cast("int")))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` for every distinct token; counts sum to the number of tokens."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """Number of distinct words in a word-count table, as ``n_words``."""
    return counts.agg(F.count(F.lit(1)).alias("n_words"))


def approx_vocabulary_size(df: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, relative standard deviation ``rsd``).

    Each task builds a fixed-size sketch and only sketches are merged, so no word list
    is shuffled; repeated lines cannot change the estimate.
    """
    return tokenize(df, col).agg(
        F.approx_count_distinct("word", rsd=rsd).alias("n_words_approx"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, with ``rank``.

    Each task keeps only its own top ``k`` before the merge.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")


def word_count_by(df: DataFrame, by: list[str], col: str = "value") -> DataFrame:
    """``count`` per ``(*by, word)``."""
    return tokenize(df, col, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_spread(df: DataFrame, group: str, col: str = "value") -> DataFrame:
    """Per word: total ``count`` and ``n_<group>s``, the number of groups it occurs in."""
    per_group = word_count_by(df, [group], col)
    return per_group.groupBy("word").agg(F.sum("count").alias("count"),
                                         F.count(F.lit(1)).alias(f"n_{group}s"))


def text_profile(df: DataFrame, group: str, col: str = "value") -> DataFrame:
    """Per group: ``n_lines``, ``n_empty_lines``, ``n_tokens`` and ``n_words`` (distinct).

    One scan: every line has at least one token, so its first token stands for the line;
    tokens are counted per (group, word) and then per group, both combined map-side.
    """
    tokens = df.select(group, (F.col(col) == "").alias("_empty"),
                       F.posexplode(space_tokens(col)).alias("_pos", "word"))
    first = F.col("_pos") == 0
    per_word = tokens.groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(first, 1).otherwise(0)).alias("_lines"),
        F.sum(F.when(first & F.col("_empty"), 1).otherwise(0)).alias("_empty_lines"))
    return per_word.groupBy(group).agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_empty_lines").cast("bigint").alias("n_empty_lines"),
        F.sum("_n").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"))


def frequent_words(df: DataFrame, support: float, col: str = "value") -> DataFrame:
    """Words making up at least ``support`` of all tokens, with ``count_estimate``.

    Counts are exact (error 0), so every word at or above the support is reported and
    none below it. The token total is a scalar subquery over the same counts, so the
    corpus is scanned and shuffled once.
    """
    counts = word_count(df, col)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(support) * total)
                  .select("word", F.col("count").alias("count_estimate")))


# Scores closer than this share of each other are ties.
_TIE = 1e-9


def keywords(df: DataFrame, group: str, k: int, col: str = "value") -> DataFrame:
    """Per group the ``k`` words with the highest ``score``: their ``count`` in the group times the
    logarithm of how many times more groups there are than hold the word (``n_<group>s``).

    Ties at the last place stay, and words without a positive score never do. Each task keeps its own
    best words of a group before the shuffle, so a group's words are never sorted in one place.
    """
    n_holding = f"n_{group}s"
    counts = materialize(word_count_by(df, [group], col))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias(n_holding))
    n_groups = df.select(F.count_distinct(group)).scalar()
    scored = materialize(
        counts.join(spread, "word").withColumn("score", F.col("count") * F.log(n_groups / F.col(n_holding)))
        .where(F.col("score") > 0).select(group, "word", "count", n_holding, "score"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score")))
    best = scored.select(group, "score").withColumn("_place", place).where(F.col("_place") <= k)
    least = best.groupBy(F.col(group).alias("_group")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(0.0).alias("_least"))
    return (scored.join(least, F.col(group).eqNullSafe(F.col("_group")))
            .where(F.col("score") >= F.col("_least") * (1 - _TIE)).drop("_group", "_least"))


def collocations(df: DataFrame, k: int, col: str = "value") -> DataFrame:
    """The ``k`` pairs of neighbouring words with the highest ``score``: their ``count`` times the
    logarithm of how many times more often they stand together than by chance.

    Neighbours have only spaces between them. Chance follows from how often each word is a pair's
    first or second. Ties at the last place stay, and pairs without a positive score never do.
    """
    words = df.select(F.filter(space_tokens(col), lambda word: word != "").alias("_words"))
    pairs = words.where(F.size("_words") > 1).select(F.explode(F.arrays_zip(
        F.slice("_words", F.lit(1), F.size("_words") - 1).alias("first"),
        F.slice("_words", F.lit(2), F.size("_words") - 1).alias("second"))).alias("_pair"))
    counts = materialize(pairs.groupBy(F.col("_pair.first").alias("first"), F.col("_pair.second").alias("second"))
                         .agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.sum("count").cast("double")).scalar()
    single = lambda place: counts.groupBy(place).agg(F.sum("count").alias(f"_{place}"))
    scored = materialize(
        counts.join(single("first"), "first").join(single("second"), "second")
        .withColumn("score", F.col("count") * F.log(F.col("count") * total / F.col("_first") / F.col("_second")))
        .where(F.col("score") > 0).select("first", "second", "count", "score"))
    # Each task keeps its own k best scores before they meet.
    best = scored.select("score").orderBy(F.desc("score")).limit(k)
    least = best.agg(F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(0.0)).scalar()
    return scored.where(F.col("score") >= least * (1 - _TIE))


# Characters the JVM's Unicode tables hold as unassigned; some are assigned (and
# printable) in the newer Unicode version Python uses.
_JVM_UNASSIGNED = r"\p{Cn}"


@F.pandas_udf(T.StringType())
def _python_pair_lines(words: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series([str((w, int(n))) for w, n in zip(words, counts)])


def count_lines(counts: DataFrame) -> DataFrame:
    """Word counts as text lines ``('word', n)``, the way Python prints the pair.

    The common escapes run in one generated-code projection; only the rare words with
    other non-printable characters take the per-character path in the next one. Words
    holding a character the JVM considers unassigned (rare) are printed by Python itself
    in Arrow batches, since the two Unicode versions disagree on those.
    """
    unassigned = F.col("word").rlike(_JVM_UNASSIGNED)
    quote = python_quote("word")
    common = counts.where(~unassigned).select(
        quote.alias("_q"), python_common_escapes("word", quote).alias("_body"), "count")
    jvm_lines = common.select(F.concat(F.lit("("), F.col("_q"), python_hex_escapes("_body"),
                                       F.col("_q"), F.lit(", "), F.col("count").cast("string"),
                                       F.lit(")")).alias("value"))
    python_lines = counts.where(unassigned).select(
        _python_pair_lines("word", "count").alias("value"))
    return jvm_lines.unionByName(python_lines)
