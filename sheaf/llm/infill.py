"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentage of documents left as they are, and of the others that put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

# The rolling hash covers 16 bytes; its top 9 bits are zero once in 512 places.
_WINDOW, _FACTOR, _TOP = 16, 0x9E3779B97F4A7C15, np.uint64(55)
# Bytes that are hashed at a time, and bytes of text that a task remembers.
_PART, _MEMORY = 1 << 20, 64 << 20
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def chunks(data: bytes) -> Iterator[bytes]:
    """Cut ``data`` where a rolling hash of the last bytes says so.

    Whether a place is a cut depends on the 16 bytes before it alone, so a passage that many
    documents share gives the same chunks in all of them, wherever it stands.
    """
    start = 0
    for part in range(0, len(data), _PART):
        before = min(part, _WINDOW)
        rolling = np.frombuffer(data, np.uint8, min(len(data) - part, _PART) + before,
                                part - before).astype(np.uint64)
        reach = 1
        while reach < _WINDOW:
            rolling[reach:] += rolling[:-reach] * np.uint64(pow(_FACTOR, reach, 1 << 64))
            reach *= 2
        cut = (rolling >> _TOP) == 0
        cut[1:] &= ~cut[:-1]  # a run of one byte isn't cut at every place
        cut[:before or _WINDOW - 1] = False
        for end in (np.flatnonzero(cut) + part - before + 1).tolist():
            yield data[start:end]
            start = end
    if start < len(data):
        yield data[start:]


class UnitCounter:
    """Counts the units of texts and finds where a unit starts.

    Units are ``characters`` (code points) or ``words`` (runs without white space). A chunk's
    summary is how many units start in it, and whether its first and last byte lie inside a word,
    so that a word across two chunks counts once. Summaries are remembered under the chunk's own
    bytes, which are compared in full, so a shared chunk is counted once and never mistaken.
    """

    def __init__(self, unit: str = "characters", memory: int = _MEMORY):
        if unit not in ("characters", "words"):
            raise ValueError(f"unknown unit {unit!r}")
        self.words, self.memory, self.used, self.known = unit == "words", memory, 0, {}

    def _starts(self, chunk: bytes) -> np.ndarray:
        data = np.frombuffer(chunk, np.uint8)
        if not self.words:
            return (data & 0xC0) != 0x80
        inside = ~_SPACES[data]
        inside[1:] &= _SPACES[data[:-1]]
        return inside

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = (int(np.count_nonzero(self._starts(chunk))),
                     self.words and not _SPACES[chunk[0]], self.words and not _SPACES[chunk[-1]])
            if self.used + len(chunk) > self.memory:
                self.known, self.used = {}, 0
            self.known[chunk] = found
            self.used += len(chunk)
        return found

    def read(self, data: bytes) -> "Units":
        return Units(self, data)


class Units:
    """One text: its number of units ``n`` and the byte at which any of them starts."""

    def __init__(self, counter: UnitCounter, data: bytes):
        self.counter, self.size = counter, len(data)
        self.chunks, self.before, self.n, inside = [], [], 0, False
        at = 0
        for chunk in chunks(data):
            count, opens, closes = counter.summary(chunk)
            joined = inside and opens
            self.chunks.append((at, chunk, joined))
            self.before.append(self.n)
            self.n += count - joined
            inside, at = closes, at + len(chunk)

    def start(self, unit: int) -> int:
        """Where unit number ``unit`` starts; the first takes in what stands before it."""
        if unit == 0:
            return 0
        if unit >= self.n:
            return self.size
        i = bisect_right(self.before, unit) - 1
        at, chunk, joined = self.chunks[i]
        return at + int(np.flatnonzero(self.counter._starts(chunk))[unit - self.before[i] + joined])


def fill_in_middle(documents: DataFrame, seed: int = 1, unit: str = "characters",
                   plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One training text per row of ``documents (doc_id, text)``.

    A text of n units is cut at two places between 0 and n, drawn from a hash of ``seed`` and the
    document's id, so a rerun cuts alike. ``form`` says how ``output`` is built: ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text itself) for
    ``plain`` per cent of documents, for empty texts and for those that hold one of the marks.
    Returns ``(doc_id, n, form, n_prefix, n_middle, output)`` with the lengths in units, NULL if
    plain.

    Every row gives a row, repeated ones too. A NULL text counts as empty; a NULL id is hashed as an
    empty one. Other columns aren't read. A text must fit in a task's memory.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_hash", 8 * i + 1, 8), 16, 10).cast("long").alias(f"_h{i}") for i in range(4)]
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("_text"),
                             digest.alias("_hash")).select("doc_id", "_text", *draws))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnitCounter(unit)
        for batch in batches:
            out = []
            draws = zip(*(batch[f"_h{i}"].to_pylist() for i in range(4)))
            for text, (h0, h1, h2, h3) in zip(batch["_text"], draws):
                data = text.as_py()
                units = counter.read(data)
                if not data or h2 % 100 >= 100 - plain or any(m in data for m in marks):
                    out.append((units.n, "plain", None, None, data))
                    continue
                first, second = sorted((h0 % (units.n + 1), h1 % (units.n + 1)))
                a, b = units.start(first), units.start(second)
                head, mid, tail = data[:a], data[a:b], data[b:]
                if h3 % 100 < suffix_first:
                    form, output = "spm", b"".join((marks[1], tail, marks[0], head, marks[2], mid))
                else:
                    form, output = "psm", b"".join((marks[0], head, marks[1], tail, marks[2], mid))
                out.append((units.n, form, first, second - first, output))
            columns = zip(*out) if out else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n", "form", "n_prefix", "n_middle", "output"])

    schema = (f"doc_id {dict(documents.dtypes)['doc_id']}, n long, form string, n_prefix long, "
              "n_middle long, output binary")
    return rows.mapInArrow(cut, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together again from an example."""
    after = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    psm, spm = F.split(after, f"{SUFFIX}|{MIDDLE}", 3), F.split(after, f"{PREFIX}|{MIDDLE}", 3)
    return (F.when(form == "psm", F.concat(F.get(psm, 0), F.get(psm, 2), F.get(psm, 1)))
            .when(form == "spm", F.concat(F.get(spm, 1), F.get(spm, 2), F.get(spm, 0)))
            .otherwise(output))


def document_infills(spark: SparkSession, tables: str) -> DataFrame:
    """How each of ``documents`` is cut by characters, with digests of the example and of the text
    read back from it."""
    examples = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", F.col("n_prefix").alias("prefix_chars"),
        F.col("n_middle").alias("middle_chars"), sha256(F.col("output")).alias("output_sha256"),
        sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
