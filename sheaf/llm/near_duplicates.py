"""Near duplicates: the exact join of documents by the Jaccard similarity of their shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.bitfilter import bit_filter, marked
from sheaf.llm.shingles import chunks, mixed, shingle_sets
from sheaf.session import materialize

WIDTH = 5
# Least similarity of linked documents, in hundredths.
PERCENT = 75
# Cells of the shingle counts, and bits of the filter for wanted sets; both fixed, whatever the input.
CELL_BITS, FILTER_BITS = 21, 26
_SLICES = 64


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _each_set(documents: DataFrame, width: int, schema: str, columns: list[str],
              rows: Callable[[], Callable[[pa.RecordBatch, list[np.ndarray]], Iterator[tuple]]]
              ) -> DataFrame:
    """Run ``rows()`` once a task and its result on every slice of documents with their sets.

    It yields tuples of arrays, one for each of ``columns``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = rows()
        for batch in batches:
            for part in chunks(batch, "text"):
                for arrays in step(part, shingle_sets(part["text"], width)):
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], columns)

    return documents.mapInArrow(work, schema)


def document_sets(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_shingles, set_id)``; equal sets have equal ids, documents without words NULL."""
    def rows():
        def step(part, sets):
            yield (part["doc_id"], np.array([len(s) for s in sets], np.int64),
                   pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()))
        return step

    kind = dict(documents.dtypes)["doc_id"]
    return _each_set(documents.select("doc_id", "text"), width,
                     f"doc_id {kind}, n_shingles long, set_id long", ["doc_id", "n_shingles", "set_id"], rows)


def shingle_levels(documents: DataFrame, width: int = WIDTH) -> np.ndarray:
    """How common shingles are: for each cell of a hashed count over all documents, 0 up to 1.2
    times the mean count, then four more for each doubling.

    Every task counts into the same fixed number of cells, so what is shuffled and returned
    doesn't depend on the number of distinct shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            for part in chunks(batch, "text"):
                found = np.concatenate(shingle_sets(part["text"], width)) >> np.uint64(64 - CELL_BITS)
                np.add.at(cells, found.astype(np.int64), 1)
        if cells.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_SLICES)), pa.array([c.tobytes() for c in np.split(cells, _SLICES)])],
                ["slice", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
                sums[key] = sums.get(key, np.int64(0)) + np.frombuffer(cells.as_buffer(), np.int32)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([c.tobytes() for c in sums.values()])], ["slice", "cells"])

    schema = "slice long, cells binary"
    found = (documents.select("text").mapInArrow(count, schema)
             .repartition("slice").mapInArrow(add, schema).collect())
    if not found:
        return np.zeros(1 << CELL_BITS, np.uint8)
    cells = np.concatenate([np.frombuffer(r["cells"], np.int64) for r in sorted(found)])
    return np.ceil(4 * np.log2(np.maximum(cells / (1.2 * cells.mean()), 1))).astype(np.uint8)


def index_lists(documents: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``(token, set_id, n, folded)``: the shingles by which a set can be found.

    Sets that link share one of their first n - ceil(0.75 n) + 1 shingles in any common order. The
    order is rare shingles first, so common passages hardly ever make a list. Lists go by 32 bits
    of a shingle's hash; ``folded`` is how many of a set's first shingles fell together by that. A
    task lists equal sets once.
    """
    def rows():
        seen = set()

        def step(part, sets):
            tokens, ids, sizes, folded = [], [], [], []
            for s in sets:
                if not len(s) or (key := _set_id(s)) in seen:
                    continue
                seen.add(key)
                level = levels[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                if level.any():
                    s = s[np.argsort(level, kind="stable")]
                first = len(s) - (len(s) * percent + 99) // 100 + 1
                own = np.unique(s[:first].astype(np.uint32).view(np.int32))
                tokens.append(own)
                ids.append(np.full(len(own), key))
                sizes.append(np.full(len(own), len(s), np.int32))
                folded.append(np.full(len(own), first - len(own), np.int32))
            if tokens:
                yield tuple(map(np.concatenate, (tokens, ids, sizes, folded)))
        return step

    return _each_set(documents.select("text"), width, "token int, set_id long, n int, folded int",
                     ["token", "set_id", "n", "folded"], rows)


def shared_lists(lists: DataFrame) -> DataFrame:
    """The rows of ``lists`` whose token belongs to two sets or more, each once.

    Lists pass by sorted, and only the last row is held: their length doesn't matter.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = [], False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch])
            token, set_id = (rows[c].to_numpy() for c in ("token", "set_id"))
            new = np.r_[True, (token[1:] != token[:-1]) | (set_id[1:] != set_id[:-1])]
            rows, token = rows.filter(pa.array(new)), token[new]
            same = token[1:] == token[:-1]
            keep = np.r_[shared, same] | np.r_[same, False]
            yield from rows.slice(0, len(keep) - 1).filter(pa.array(keep[:-1])).to_batches()
            held, shared = rows.slice(len(keep) - 1).combine_chunks().to_batches(), keep[-1]
        if shared:
            yield from held

    return (lists.repartition("token").sortWithinPartitions("token", "set_id")
            .mapInArrow(work, lists.schema))


def positioned(lists: DataFrame) -> DataFrame:
    """``(token, set_id, n, left, shared)``: shared lists with each set's position in them.

    A set's lists are ordered anew, the shortest first. ``left`` is how many of them follow from
    this one on, itself included: the most that a pair meeting here for the first time can have in
    common. ``shared`` is the part of a set's shingles that have a list; it is largest for the
    text from which a group of near copies was made.
    """
    lengths = lists.groupBy("token").agg(F.count(F.lit(1)).alias("length"))
    own = Window.partitionBy("set_id")
    return (lists.join(lengths, "token")
            .withColumn("left", F.row_number().over(own.orderBy(F.desc("length"), F.desc("token"))))
            .withColumn("shared", F.count(F.lit(1)).over(own) / F.col("n"))
            .select("token", "set_id", "n", (F.col("left") + F.col("folded")).alias("left"), "shared"))


def _needed(n: Column, other: Column, percent: int) -> Column:
    """Least overlap of linked sets of sizes ``n`` and ``other``."""
    return F.ceil((n + other) * percent / (100.0 + percent) - 1e-9)


def _lists_needed(n: Column, other: Column, percent: int) -> Column:
    """In how many lists linked sets of these sizes meet at least.

    All but the last ceil(0.75 n) - 1 shingles of a set have lists, so at most that many of the
    overlap are missing, counted for the larger set.
    """
    return _needed(n, other, percent) - F.ceil(F.greatest(n, other) * percent / 100.0 - 1e-9) + 1


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether a pair that first meets in this list can link, by its sizes and positions."""
    n, left, other, other_left = (F.col(c) for c in (f"{a}n", f"{a}left", f"{b}n", f"{b}left"))
    return ((F.least(n, other) >= _needed(n, other, percent))
            & (F.least(left, other_left) >= _lists_needed(n, other, percent)))


def skip_hopeless(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` of lists without those whose position rules out every size in their list.

    The number of lists needed rises with the other set's size up to the own one and falls beyond,
    so the least and the largest size in reach decide; one list is allowed for rounding.
    """
    sizes = rows.groupBy("token").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    n = F.col("n")
    low = F.greatest("low", F.ceil(n * percent / 100.0 - 1e-9))
    high = F.least("high", F.floor(n * 100.0 / percent + 1e-9))
    fewest = F.least(_lists_needed(n, low, percent), _lists_needed(n, high, percent)) - 1
    return rows.join(sizes, "token").where((low <= high) & (F.col("left") >= fewest)).drop("low", "high")


def wanted_sets(documents: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``(set_id, shingles)`` of at least the sets in ``pairs (a, b)``, stored.

    Sets are computed again from the texts, but only for ids that pass a bit filter of fixed size
    made of the wanted ones; a false pass costs a row, not a wrong result.
    """
    marks = bit_filter(pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))), FILTER_BITS)

    def rows():
        seen = set()

        def step(part, sets):
            ids, found = [], []
            for s in sets:
                if len(s) and (key := _set_id(s)) not in seen and marked(np.int64(key), marks):
                    seen.add(key)
                    ids.append(key)
                    found.append(s.tobytes())
            if ids:
                yield np.array(ids), pa.array(found, pa.binary())
        return step

    sets = _each_set(documents.select("text"), width, "set_id long, shingles binary",
                     ["set_id", "shingles"], rows)
    return materialize(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles")))


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` of set ids whose sets are similar enough, stored."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch["x"], batch["y"])):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = int((large[at] == small).sum())
                linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return materialize(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                       .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links (a, b)``: the least id that links lead to.

    Each round ties all neighbours of an id to the least of them, first the larger ones and then
    the smaller (the "large star, small star" method), until every id hangs on its component's
    least id. No id's neighbours are ever gathered in one place.
    """
    edges, before = materialize(links.select("a", "b").where("a != b")), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b")).where("a != b").distinct())
        down = materialize(large)
        least = down.groupBy("a").agg(F.min("b").alias("hub"))
        edges = materialize(down.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("hub").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("hub").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def similar_sets(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(id, component)`` of the set ids that link to others.

    The join runs in two steps. First every set is compared with one pivot only, the set that
    heads most of its lists by having the fewest shingles of its own; in a group of near copies
    that settles nearly all members, whose answers then follow from the pivot's: two sets tied to
    one pivot need no comparison. What is left are pairs that meet in a list but belong to
    different components. Positions in the lists skip most of them: a pair is a candidate only if
    both sets have enough lists left where they meet, and if the first step hasn't compared them.
    Candidates are compared in rounds, each set with its likeliest partner first and with eight
    times as many a round later; whoever has joined one component meanwhile needs no comparison
    any more.
    """
    levels = shingle_levels(documents, width)
    lists = materialize(positioned(materialize(shared_lists(index_lists(documents, levels, width, percent)))))
    pivots = (lists.groupBy("token").agg(F.max(F.struct("shared", "set_id", "n", "left")).alias("head"))
              .select("token", F.col("head.set_id").alias("pivot"), F.col("head.n").alias("pivot_n"),
                      F.col("head.left").alias("pivot_left")))
    best = (lists.join(pivots, "token").where((F.col("set_id") != F.col("pivot")) & _may_link("", "pivot_", percent))
            .groupBy("set_id", "pivot").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("set_id").agg(F.max(F.struct("times", "pivot")).alias("best"))
            .select(F.col("set_id").alias("a"), F.col("best.pivot").alias("b")))
    best = materialize(best)
    known = components(linked_pairs(best, wanted_sets(documents, best, width), percent))

    parted = materialize(skip_hopeless(lists, percent).join(known.toDF("set_id", "part"), "set_id", "left")
                         .withColumn("part", F.coalesce("part", "set_id")))
    # In each list only sets outside the main component have anything left to find.
    mains = (parted.groupBy("token").agg(F.max(F.struct("shared", "part")).alias("head"),
                                         F.min("part").alias("one"), F.max("part").alias("other"))
             .where("one != other").select("token", F.col("head.part").alias("main")))
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("n", "left", "part")]
    opened = parted.join(mains, "token")
    outside = opened.where("part != main").select("token", "main", F.col("set_id").alias("a"), *side("a"))
    members = opened.select("token", F.col("set_id").alias("b"), *side("b"))
    met = (outside.join(members, "token")
           .where((F.col("a_part") != F.col("b_part"))
                  & ((F.col("b_part") == F.col("main")) | (F.col("a") < F.col("b")))
                  & _may_link("a_", "b_", percent))
           .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
           .agg(F.count(F.lit(1)).alias("times")))
    compared = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    met = materialize(met.join(compared, ["a", "b"], "left_anti"))
    sets, partners = wanted_sets(documents, met, width), 1
    likeliest = Window.partitionBy("a").orderBy(F.desc("times"), "b")
    while not met.isEmpty():
        ranked = materialize(met.withColumn("rank", F.row_number().over(likeliest)))
        found = linked_pairs(ranked.where(F.col("rank") <= partners).select("a", "b"), sets, percent)
        known = components(known.toDF("a", "b").unionByName(found))
        apart = F.coalesce("a_part", "a") != F.coalesce("b_part", "b")
        met = materialize(ranked.where(F.col("rank") > partners).drop("rank")
                          .join(known.toDF("a", "a_part"), "a", "left")
                          .join(known.toDF("b", "b_part"), "b", "left")
                          .where(apart).select("a", "b", "times"))
        partners *= 8
    return known


def near_duplicate_components(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT
                              ) -> DataFrame:
    """Groups of near duplicates: ``(doc_id, n_shingles, component_id)`` for every row.

    Two documents link when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more; ``component_id`` is the least doc_id that links
    lead to. A document with fewer words has its whole word sequence as one shingle; without
    words (or with a NULL text) it has none, links with nothing and is its own component. Rows
    with equal sets are one set, so repeated rows and copies cost nothing more. Sets are told
    apart by 64-bit hashes.
    """
    sets = materialize(document_sets(documents, width))
    known = similar_sets(documents, width, percent)
    heads = (sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("head"))
             .join(known.withColumnRenamed("id", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    heads = materialize(heads)
    groups = heads.groupBy("component").agg(F.min("head").alias("component_id"))
    named = heads.join(groups, "component").select("set_id", "component_id")
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of every group of near duplicates, that of the least doc_id.

    Rows with one doc_id are one document. Rows without a doc_id can't be named and all stay.
    """
    groups = near_duplicate_components(documents, width, percent)
    heads = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (documents.where("doc_id is not null").join(heads, "doc_id", "left_semi")
            .dropDuplicates(["doc_id"]).select(*documents.columns)
            .unionByName(documents.where("doc_id is null")))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates in the whole ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{tables}/documents.parquet"))
