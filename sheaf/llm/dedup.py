"""Repeated passages: remove every byte of a long string that already stands earlier."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.bitfilter import bit_filter, marked, may_hold
from sheaf.llm.shingles import byte_hashes, chunks, text_bytes
from sheaf.llm.suffixsort import sorted_classes
from sheaf.session import materialize

LENGTH = 100
# Bytes of the parts by whose hashes strings are grouped.
PART = 32
# Windows of one segment, and segments sorted together, at most.
SEGMENT, BLOCK = 256, 20_000
FILTER_BITS, SMALL_BITS = 26, 20


def _slid(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _least_parts(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes its least part hash; and which parts are ever least."""
    width = length - PART + 1
    least = _slid(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return least, _slid(np.r_[edge, least, edge], width, np.maximum) == hashes


def _each_text(texts: DataFrame, schema: str, names: list[str], step) -> DataFrame:
    """Run ``step(row, hashes, data)`` on every text of LENGTH bytes or more; it returns columns."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = text_bytes(part["text"])
                hashes = byte_hashes(data, PART)
                found = [step(i, hashes[a:b - PART + 1], data[a:b]) for i, (a, b) in enumerate(
                    zip(bounds[:-1].tolist(), bounds[1:].tolist())) if b - a >= LENGTH]
                if found := [f for f in found if len(f[0])]:
                    rows = np.concatenate([np.full(len(f[0]), f[-1]) for f in found])
                    own = [part[c].take(pa.array(rows)) for c in names if c in ("key", "content")]
                    made = [pa.array(list(chain(*c)) if isinstance(c[0], list) else np.concatenate(c))
                            for c in zip(*(f[:-1] for f in found))]
                    yield pa.RecordBatch.from_arrays(own + made, names)

    return texts.mapInArrow(work, schema)


def part_counts(texts: DataFrame) -> DataFrame:
    """``(part)``: hashes that are least in some string and stand at two or more places."""
    def step(row, hashes, data):
        return hashes[_least_parts(hashes, LENGTH)[1]].view(np.int64), row

    return (_each_text(texts.select("text"), "part long", ["part"], step)
            .groupBy("part").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("part"))


def segments(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """The stretches of text whose strings share a least part that is found elsewhere too.

    Equal strings have equal least parts, so strings need comparing only within one part's
    segments. ``(key, content, part, at, twice, segment)``; ``twice`` tells that the part stands in
    the segment more than once, so the segment may repeat itself.
    """
    def step(row, hashes, data):
        least, chosen = _least_parts(hashes, LENGTH)
        new = np.r_[True, least[1:] != least[:-1]]
        heads = np.flatnonzero(new)
        new[heads[0]:] |= (np.arange(len(least)) - heads[np.cumsum(new) - 1]) % SEGMENT == 0
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(least)] + LENGTH - 1
        keep = marked(least[starts].view(np.int64), marks)
        starts, ends = starts[keep], ends[keep]
        places = np.flatnonzero(chosen)
        again = np.r_[0, np.cumsum(hashes[places][1:] == hashes[places][:-1]), 0]
        again[-1] = again[-2]
        low, high = np.searchsorted(places, starts), np.searchsorted(places, ends - PART + 1) - 1
        twice = again[np.maximum(high, low)] > again[low]
        text = data.tobytes()
        return (least[starts].view(np.int64), starts, twice,
                [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], row)

    return _each_text(texts, "key long, content long, part long, at long, twice boolean, segment binary",
                      ["key", "content", "part", "at", "twice", "segment"], step)


def _repeats(part: np.ndarray, at: np.ndarray, twice: np.ndarray, texts: list[bytes], old: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of the repeated strings of segments in order of precedence.

    Segments equal to an earlier one of their part repeat as a whole. Of the others, all strings
    are suffix-sorted; of equal ones, the first in order stays. The first ``old`` rows only count
    as earlier ones. Also returns the rows that are not wholly repeated.
    """
    seen, first = {}, np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        first[i] = seen.setdefault((part[i], text), i) == i
    whole = np.flatnonzero(~first)
    sizes = np.array([len(t) for t in texts], np.int64) - LENGTH + 1
    distinct = np.flatnonzero(first)
    _, group, count = np.unique(part[distinct], return_inverse=True, return_counts=True)
    rows = distinct[(count[group] > 1) | twice[distinct]]
    found_rows, found_starts, found_ends = [whole], [at[whole]], [at[whole] + sizes[whole] + LENGTH - 1]
    if len(rows):
        data = np.frombuffer(b"".join(texts[i] for i in rows), np.uint8)
        begins = np.r_[0, np.cumsum(sizes[rows] + LENGTH - 1)[:-1]]
        owner = np.repeat(np.arange(len(rows)), sizes[rows])
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
        order, classes = sorted_classes(data, begins[owner] + offset, LENGTH)
        heads = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])
        earliest = np.minimum.reduceat(order, heads)
        again = np.ones(len(order), bool)
        again[earliest] = False
        where = np.flatnonzero(again)
        breaks = np.r_[True, (np.diff(where) != 1) | (np.diff(owner[where]) != 0)] if len(where) else where
        begin = np.flatnonzero(breaks)
        end = np.r_[begin[1:], len(where)] - 1 if len(where) else begin
        row = rows[owner[where[begin]]] if len(where) else begin
        found_rows.append(row)
        found_starts.append(at[row] + offset[where[begin]] if len(where) else begin)
        found_ends.append(at[row] + offset[where[end]] + LENGTH if len(where) else begin)
    found = [np.concatenate(c).astype(np.int64) for c in (found_rows, found_starts, found_ends)]
    fresh = found[0] >= old
    return (*(c[fresh] for c in found), distinct)


def repeated_spans(parts: DataFrame) -> DataFrame:
    """``(content, start, end)`` of the repeated strings, from :func:`segments`.

    Segments come sorted by part and precedence and are worked on in blocks; a part that doesn't
    end in its block hands its different segments on to the next.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, old = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows - old < BLOCK:
                continue
            part = np.asarray(held["part"])
            yield from sort(held, old)
            held, old = carried(held, part)
        if held is not None and held.num_rows > old:
            yield from sort(held, old)

    def columns(table: pa.Table):
        return (np.asarray(table["part"]), np.asarray(table["at"]), np.asarray(table["twice"]),
                table["segment"].to_pylist())

    def sort(table: pa.Table, old: int) -> Iterator[pa.RecordBatch]:
        rows, starts, ends, _ = _repeats(*columns(table), old)
        if len(rows):
            yield pa.RecordBatch.from_arrays(
                [table["content"].combine_chunks().take(pa.array(rows)), pa.array(starts), pa.array(ends)],
                ["content", "start", "end"])

    def carried(table: pa.Table, part: np.ndarray) -> tuple[pa.Table, int]:
        last = table.slice(int(np.searchsorted(part, part[-1])))
        seen = {}
        for i, text in enumerate(last["segment"].to_pylist()):
            seen.setdefault(text, i)
        return last.take(pa.array(list(seen.values()))), len(seen)

    return (parts.repartition("part").sortWithinPartitions("part", "key", "content", "at")
            .mapInArrow(work, "content long, start long, end long"))


def _cut(texts: DataFrame) -> DataFrame:
    """Remove each text's ``spans`` and digest the rest."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                data, kept, at, removed, runs = text.as_buffer().to_pybytes(), hashlib.sha256(), 0, 0, 0
                reach = -1
                for span in sorted((s["start"], s["end"]) for s in spans):
                    if span[0] > reach:
                        runs += 1
                        kept.update(data[max(at, 0):span[0]])
                        removed += span[1] - span[0]
                        reach = at = span[1]
                    elif span[1] > reach:
                        removed += span[1] - reach
                        reach = at = span[1]
                kept.update(data[at:])
                rows.append((removed, runs, kept.hexdigest()))
            removed, runs, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(digests, pa.string())], ["content", "n_removed", "n_spans", "kept_sha256"])

    return texts.select("content", "text", "spans").mapInArrow(
        work, "content long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every row of ``documents (doc_id, text)`` without repeated passages.

    A byte goes if any string of LENGTH bytes over it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one. Strings are judged on the input and never cross
    documents. Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``, with ``n_spans`` the
    unbroken runs removed.

    Copies of a text are settled by comparing hashes of whole texts; each different text is then
    searched once. A NULL text is empty; a NULL doc_id comes first; repeated rows are one document
    and all get its result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("key"),
                            F.xxhash64(text).alias("content"), text.alias("text"))
    copied = materialize(rows.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    may_repeat = may_hold(F.col("content"), bit_filter(copied.select("content"), SMALL_BITS))
    once = materialize(rows.where(may_repeat).groupBy("content")
                       .agg(F.min("key").alias("key"), F.first("text").alias("text")))
    texts = rows.where(~may_repeat).select("key", "content", "text").unionByName(once)

    marks = bit_filter(part_counts(texts), FILTER_BITS)
    spans = materialize(repeated_spans(segments(texts, marks)).groupBy("content").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")))
    has_spans = may_hold(F.col("content"), bit_filter(spans.select("content"), SMALL_BITS))
    none = F.lit(0).cast("long")
    whole = texts.where(~has_spans).select(
        "key", "content", none.alias("n_removed"), none.alias("n_spans"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
    cut = _cut(texts.where(has_spans).join(spans, "content", "left")
               .withColumn("spans", F.coalesce("spans", F.array().cast(
                   "array<struct<start:bigint,end:bigint>>"))))
    keys = texts.where(has_spans).select("key", "content")
    results = materialize(whole.unionByName(cut.join(keys, "content")))
    size = F.octet_length("text").cast("long")
    # A later copy of a text that is long enough goes as a whole.
    gone = (F.col("key") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    return (rows.select("doc_id", "key", "content", size.alias("n_bytes"))
            .join(results.withColumnRenamed("key", "first"), "content")
            .select("doc_id", "n_bytes",
                    F.when(gone, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(gone, 1).otherwise(F.col("n_spans")).alias("n_spans"),
                    F.when(gone, hashlib.sha256().hexdigest()).otherwise(
                        F.col("kept_sha256")).alias("kept_sha256")))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
