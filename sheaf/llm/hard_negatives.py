"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The rows searched are stored as Parquet in the order of a Hilbert curve and in blocks of
neighbours. A zone map keeps the least and greatest value of every dimension for each stretch of
a block. From it, interval arithmetic bounds the scores an anchor can have in a block, and only
blocks whose bounds meet a window of scores that the anchor searches are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sheaf.session import materialize

# Positives of an anchor and negatives for each; a negative's score lies between these
# percentages of the positive's.
POSITIVES, NEGATIVES, LEAST, MOST = 5, 10, 30, 90
# Vectors are scored as whole numbers: each component times this, rounded down.
SCALE = 256

# Rows of a block, of one entry of the zone map, and of a group of anchors.
BLOCK, ZONE, GROUP = 2048, 256, 1024
# Entries of the zone map and blocks that one task takes at a time.
ZONES_AT_ONCE, BLOCKS_AT_ONCE = 8192, 48
# Bits of a dimension on the curve.
_BITS = 3
# Beyond any score.
_FAR = 2**44


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Places of ``points`` on the Hilbert curve, as bytes that sort like the numbers.

    ``points`` holds one row per point, whole numbers from 0 to ``2**bits - 1``. The axes are
    turned into the curve's place bit by bit, highest first (Skilling 2004), for all points at once.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        low = high - 1
        for i, axis in enumerate(axes):
            flip = (axis & high) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(flip, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & high, high - 1, 0)
    place = [((axis ^ turn) >> b) & 1 for b in range(bits - 1, -1, -1) for axis in axes]
    return [row.tobytes() for row in np.packbits(np.array(place, np.uint8).T, axis=1)]


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _taking_part(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``(id, label, v, anchor)`` of the rows with a label and a whole vector, one row per id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                           "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("id", "label", whole.alias("v"), "anchor"))


def _in_blocks(rows: DataFrame, size: int, reach: int) -> DataFrame:
    """``rows`` stored in the order of the curve, label by label, numbered in blocks.

    Of rows that share an id, the one with the least label, then vector, counts.
    """
    rows = (rows.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
            .select("id", "row.*"))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = (_matrix(batch["v"], size).astype(np.int64) + reach) * 2**_BITS // (2 * reach + 1)
                yield batch.append_column("place", pa.array(hilbert_keys(grid, _BITS), pa.binary()))

    order = ["label", "place", "id"]
    # Within a sorted partition the numbers run on, so equal quotients are neighbours on the curve.
    number = F.monotonically_increasing_id()
    in_partition = F.shiftright(number, 33) * 2**33 + F.floor(
        number.bitwiseAND(2**33 - 1) / BLOCK)
    return materialize(rows.select("id", "label", filled.cast("array<int>").alias("v"), "anchor")
                       .mapInArrow(placed, "id long, label long, v array<int>, anchor boolean, place binary")
                       .repartitionByRange(*order).sortWithinPartitions(*order)
                       .select(in_partition.alias("block"), "id", "label", "v", "anchor"))


def _zone_map(blocks: DataFrame, size: int) -> DataFrame:
    """Per stretch of a block: its rows and labels, and the bounds of every dimension."""
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block, label, v = batch["block"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["v"], size)
            new = np.r_[True, block[1:] != block[:-1]]
            new[::ZONE] = True
            start = np.flatnonzero(new)
            least, most = np.minimum.reduceat(v, start), np.maximum.reduceat(v, start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[start]), pa.array(np.diff(np.r_[start, len(v)])),
                 pa.array(np.minimum.reduceat(label, start)), pa.array(np.maximum.reduceat(label, start)),
                 pa.array(list(least)), pa.array(list(most))],
                ["block", "n", "first_label", "last_label", "least", "most"])

    return materialize(blocks.mapInArrow(bounds, "block long, n long, first_label long, last_label long, "
                                                 "least array<int>, most array<int>"))


def _search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, counts: Row, size: int,
            own_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in every window of scores of every anchor.

    ``anchors (part, id, label, v, windows)`` are searched among the rows of their own label, but
    not among those with their id, or among those of other labels. A window is ``(key, low, high)``,
    both scores included. Returns ``(anchor_id, key, score, id, rank)``: higher scores first, ties by
    the smaller id.
    """
    def chosen_blocks(group: pa.Table, zone: pa.Table) -> pa.Table:
        """Blocks that may hold a row for one of the anchors."""
        chosen = np.zeros(zone.num_rows, bool)
        if group.num_rows and zone.num_rows:
            v, label = _matrix(group["v"], size).astype(float), group["label"].to_numpy()[:, None]
            least, most = (_matrix(zone[c], size).astype(float).T for c in ("least", "most"))
            above, below = np.maximum(v, 0), np.minimum(v, 0)
            lowest, highest = above @ least + below @ most, above @ most + below @ least
            first, last = zone["first_label"].to_numpy(), zone["last_label"].to_numpy()
            alone, within = (first == label) & (last == label), (first <= label) & (label <= last)
            some, only = (within, alone) if own_label else (~alone, ~within)
            full = only & (zone["n"].to_numpy() >= k + own_label)  # one row may be the anchor itself
            windows = group["windows"].to_pylist()
            for i in range(max(map(len, windows))):
                low, high = (np.array([w[i][c] if i < len(w) else none for w in windows], float)[:, None]
                             for c, none in (("low", np.inf), ("high", -np.inf)))
                # A stretch that lies in the window with k rows or more rules out what is below it.
                sure = np.where(full & (lowest >= low) & (highest <= high), lowest, -np.inf)
                low = np.maximum(low, sure.max(axis=1, keepdims=True))
                chosen |= (some & (highest >= low) & (lowest <= high)).any(axis=0)
        found = np.unique(zone["block"].to_numpy()[chosen])
        return pa.table({"part": np.repeat(group["part"].to_numpy()[:1], len(found)), "block": found})

    def best(group: pa.Table, rows: pa.Table) -> pa.Table:
        """Each anchor's best rows among ``rows``, window by window."""
        out = []
        if group.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            v, others = _matrix(group["v"], size).astype(float), _matrix(rows["v"], size).astype(float).T
            last, bits = len(ids) - 1, len(ids).bit_length()
            for start in range(0, len(v), 64):
                # One number orders rows by score, then by the smaller id.
                keys = ((v[start:start + 64] @ others).astype(np.int64) << bits) + np.arange(last, -1, -1)
                for key, anchor in zip(keys, group.slice(start, 64).select(["id", "label", "windows"]).to_pylist()):
                    mine = labels == anchor["label"]
                    key = np.sort(key[mine & (ids != anchor["id"]) if own_label else ~mine])
                    for window in anchor["windows"]:
                        low = np.searchsorted(key, window["low"] << bits)
                        high = np.searchsorted(key, (window["high"] + 1) << bits)
                        for one in key[max(low, high - k):high].tolist():
                            out.append((anchor["id"], window["key"], one >> bits,
                                        int(ids[last - (one & ((1 << bits) - 1))])))
        columns = zip(*out) if out else [[]] * 4
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("anchor_id", "key", "score", "id"), columns)})

    # Every group of anchors meets the whole zone map, then the blocks chosen from it. Both are dealt
    # into shares, so that a task holds one group and one share, whatever the number of rows.
    dealt = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int").alias("share")
    copies = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    n = 1 + counts.zones // ZONES_AT_ONCE
    chosen = (anchors.select("*", copies(n, "share")).groupBy("part", "share")
              .cogroup(zones.select("*", dealt(n), copies(counts.parts, "part")).groupBy("part", "share"))
              .applyInArrow(chosen_blocks, "part int, block long"))
    n = 1 + counts.blocks // BLOCKS_AT_ONCE
    found = (anchors.select("*", copies(n, "share")).groupBy("part", "share")
             .cogroup(chosen.join(blocks, "block").select("part", dealt(n), "id", "label", "v")
                      .groupBy("part", "share"))
             .applyInArrow(best, "anchor_id long, key long, score long, id long"))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
                        scale: int = SCALE) -> DataFrame:
    """Hard negatives for the rows of ``vectors (vec_id, label, embedding)`` that ``is_anchor`` picks.

    A row's score is its inner product with the anchor, in whole numbers: each component counts as
    ``floor(scale * x)``. An anchor's positives are its best ``positives`` other rows of the same
    label. For each of them come the best ``negatives`` rows of other labels that score between
    ``least`` and ``most`` per cent of the positive, all if there are fewer. Returns ``(anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score)``; the smaller id wins a tie.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no
    part. Of rows that share an id one counts, the least by label and vector. Shorter vectors are
    filled up with zeros. Other columns aren't read. Components so large that scores reach 2**44 are
    an error. The search is exact: a block is passed over only if its bounds rule it out.
    """
    rows = _taking_part(vectors, is_anchor, scale)
    extent = rows.agg(F.max(F.size("v")).alias("size"), F.max(F.greatest(
        F.array_max("v"), -F.array_min("v"))).alias("reach")).first()
    size, reach = max(extent.size or 1, 1), extent.reach or 0
    if size * (reach + 1) ** 2 >= 2**44:
        raise ValueError(f"components up to {reach / scale:g} are too large for exact scores")
    blocks = _in_blocks(rows, size, reach)
    zones = _zone_map(blocks, size)
    n_anchors = blocks.where("anchor").count()
    # Neighbours on the curve share a group, so that they need the same blocks.
    anchors = materialize(blocks.where("anchor").repartitionByRange(1 + n_anchors // GROUP, "block", "id")
                          .select(F.spark_partition_id().alias("part"), "id", "label", "v"))
    counts = zones.agg(F.count("*").alias("zones"), F.count_distinct("block").alias("blocks")).crossJoin(
        anchors.agg(F.coalesce(F.max("part") + 1, F.lit(1)).alias("parts"))).first()
    window = lambda key, low, high: F.struct(key.alias("key"), low.alias("low"), high.alias("high"))
    anywhere = F.array(window(*(F.lit(x).cast("long") for x in (0, -_FAR, _FAR))))
    near = materialize(_search(anchors.withColumn("windows", anywhere), blocks, zones, counts, size,
                               True, positives))
    share = lambda percent: F.col("score") * percent / 100
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(
        F.col("id"), F.ceil(share(least)), F.floor(share(most)))).alias("windows"))
    found = _search(anchors.join(windows, "id").select("part", "id", "label", "v", "windows"), blocks,
                    zones, counts, size, False, negatives)
    found = found.select("anchor_id", F.col("key").alias("positive_id"), "rank",
                         F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
