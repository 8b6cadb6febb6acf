"""Mixing sources to target weights by balanced (cube-method) sampling."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.session import materialize

# Documents balanced together in one task; a flight leaves at most two of them undecided.
BLOCK_ROWS = 4096
# Sources weigh 3, 1, 2, 3, ... in the order of their names.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words between white space (U+0020 and U+0009 to U+000D); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09\x0A\x0B\x0C\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words each source should give: ``(source, source_size, documents, target)``.

    Sources in code-point order (NULL last) take ``weights`` in turn and share ``total``
    times all words. No target passes ``most`` times its source's size; what a full source
    can't take is shared again by weight. The shares have a closed form: ordered by size
    over weight, the sources before some point are full and the rest split what is left; that
    point has the highest level that its source can take.
    The windows run over one row per source.
    """
    by_source = materialize(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(most))
    shares = by_source.withColumn("weight", weight).withColumn("cap", cap)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    shares = (shares.withColumn("level", level)
              .withColumn("level", F.max(F.when(
                  F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                  .over(everything)))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return materialize(shares.select("source", "source_size", "documents",
                                     target.alias("target")))


def _flight(chances: list[float], sizes: list[int], seed: str) -> None:
    """Round ``chances`` in place, keeping their sum and the words they stand for.

    Three undecided documents at a time have one direction along which both totals stay
    fixed. Moving along it, up or down at odds that keep every chance's expectation, until
    a chance reaches 0 or 1 decides a document. At most two stay undecided; given large
    documents first, those are small ones, which can miss a total by little.
    """
    draw, active = random.Random(seed).random, []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[j] for j in active)
        step = (1.0, -1.0, 0.0) if a == b == c else (float(b - c), float(c - a), float(a - b))
        room = [((1 - chances[j]) / s if s > 0 else -chances[j] / s,
                 chances[j] / s if s > 0 else (chances[j] - 1) / s)
                for j, s in zip(active, step) if s]
        up, down = min(r[0] for r in room), min(r[1] for r in room)
        move = up if draw() * (up + down) < down else -down
        for j, s in zip(active, step):
            moved = chances[j] + move * s
            chances[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [j for j in active if 0 < chances[j] < 1]


def _land(chances: list[float], sizes: list[int]) -> None:
    """Decide the last one or two documents so that the words come closest to their chance."""
    left = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    due = sum(chances[i] * sizes[i] for i in left)
    picks = [[k >> j & 1 for j in range(len(left))] for k in range(2 ** len(left))]
    best = min(picks, key=lambda p: abs(due - sum(x * sizes[i] for x, i in zip(p, left))))
    for i, pick in zip(left, best):
        chances[i] = float(pick)


def balanced_sample(rows: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """Decide rows of ``(source, documents, key, size, chance)``: ``chance`` becomes 0 or 1.

    Every source's chosen rows keep the expected number of rows and words. Rows are dealt
    by ``key`` into blocks of about ``block_rows``, so a large source is worked on by many
    tasks; each block decides all but two of its rows and those meet again in blocks, until
    one block per source lands the last two. Equal input gives an equal sample.
    """
    columns = rows.columns

    def decide(last: bool):
        def block(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "key"], ascending=[False, True], kind="stable")
            chances, sizes = group["chance"].tolist(), group["size"].tolist()
            first = group.iloc[0]
            _flight(chances, sizes, f"{seed} {first['source']} {first['block']} {len(group)}")
            if last:
                _land(chances, sizes)
            return group.assign(chance=chances)[columns]
        return block

    most = rows.agg(F.max("documents")).first()[0] or 0
    open_rows, decided = rows, None
    while True:
        blocks = F.ceil(F.col("documents") / block_rows)
        dealt = open_rows.withColumn("block", F.pmod(F.xxhash64("key", "size", F.lit(most)),
                                                     F.greatest(blocks, F.lit(1))))
        last = most <= block_rows
        done = dealt.groupBy("source", "block").applyInPandas(decide(last), rows.schema)
        if last:
            return done if decided is None else decided.unionByName(done)
        done = materialize(done)
        whole = done.where("chance in (0, 1)")
        decided = whole if decided is None else decided.unionByName(whole)
        most = 2 * math.ceil(most / block_rows)
        open_rows = done.where("chance not in (0, 1)").withColumn(
            "documents", 2 * F.ceil(F.col("documents") / block_rows))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5,
                most: float = 2.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many words the mix takes from each document, so that sources meet their targets.

    A source is repeated as often as its target divided by its size: whole repeats take
    every document, and the fraction left is a balanced sample of its documents. Returns
    ``(doc_id, source, size, source_size, target, taken)``, one row per input row; repeated
    rows count separately, a NULL or empty text has size 0 and takes 0, a NULL source is a
    source of its own. Other columns of ``documents`` are ignored.
    """
    sizes = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, total, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .select(targets["source"], "documents", F.col("doc_id").alias("key"), "size",
                    (rate - F.floor(rate)).alias("chance")))
    sampled = balanced_sample(rows, block_rows).drop("documents")
    sampled = sampled.withColumnRenamed("source", "from")
    taken = F.col("size") * (F.floor(rate) + F.col("chance"))
    return (sampled.join(targets, sampled["from"].eqNullSafe(targets["source"]))
            .select(F.col("key").alias("doc_id"), "source", "size", "source_size", "target",
                    taken.cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
