"""Quality rules: counts of each text, and its likeness to trusted texts by hashed n-grams."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.columns import once
from sheaf.session import materialize

SPACE = r"[\x20\x09\x0A\x0B\x0C\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Single words and pairs of neighbours are hashed to buckets. Their number grows with the root of
# the corpus' bytes, as vocabularies do, so the table of all buckets stays small enough for every
# executor: 6 MB for 30 GB of text, 320 MB for 100 TB.
BUCKETS_PER_ROOT_BYTE = 8
LEAST_BUCKETS = 1 << 16
# Each bucket counts as if it held this many grams more, shared between trusted and other texts like
# the whole corpus: rare grams say little.
SMOOTHING = 16
# Buckets are stored in rows of so many.
ROW = 1 << 12
# Least mean log-likelihood ratio a gram of a document that is kept, in standard deviations of the
# ratios: they spread more the larger the corpus.
THRESHOLD = -0.17


def words_of(text: Column) -> Column:
    """The words of ``text`` in order."""
    # Only the first and the last part can be empty.
    return once(F.split(text, SPACE + "+"), lambda parts: F.when(
        (F.get(parts, F.lit(0)) == "") | (F.element_at(parts, -1) == ""),
        F.filter(parts, lambda w: w != "")).otherwise(parts))


def word_hashes(words: Column) -> Column:
    """A hash of every word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def pair_hashes(singles: Column) -> Column:
    """A hash of every word with the next one, from :func:`word_hashes`; the last stands alone."""
    return F.transform(singles, lambda h, i: F.xxhash64(h, F.get(singles, i + 1)))


def bucket_of(gram: Column, buckets: int) -> Column:
    """The bucket of a hash, from 0."""
    return gram.bitwiseAND(F.lit((1 << 63) - 1)) % buckets


def repeated_words(pairs: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    A window is two neighbouring pairs. If any two windows have one hash, hashes are sorted with
    their places in the low bits, so equal ones become neighbours; their pairs are then compared,
    as the hash has fewer bits the longer the text. Places of repeated windows count up to three
    words each, less the overlap with the next.
    """
    bits = F.ceil(F.log2(F.size(pairs) + F.lit(1))).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    hashed = F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - 2, F.lit(0))),
                         lambda h, i: F.xxhash64(h, F.get(pairs, i + 1)))

    def places(windows: Column, low: Column) -> Column:
        keyed = once(F.lit((1 << 63) - 1).bitwiseXOR(low), lambda high: F.transform(
            windows, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))
        pair = lambda x, step: F.get(pairs, x.bitwiseAND(low).cast("int") + step)
        same = lambda x, y: ((x.bitwiseXOR(y) <= low) & (pair(x, 0) == pair(y, 0))
                             & (pair(x, 1) == pair(y, 1)))
        alike = once(F.sort_array(keyed), lambda s: F.filter(s, lambda x, i: F.least(
            x.bitwiseXOR(F.get(s, i + 1)), x.bitwiseXOR(F.get(s, i - 1))) <= low))
        repeated = once(alike, lambda s: F.filter(
            s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.get(at, i + 1) - p, F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return once(hashed, lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            once(mask, lambda low: once(places(windows, low), covered))))


def gram_ratios(documents: DataFrame, trusted: DataFrame) -> tuple[DataFrame, int, float]:
    """For each bucket, the log of its share in trusted texts over its share in all texts.

    Returns a table ``(row, logs)`` with ROW buckets a row, the number of buckets, and the ratios'
    standard deviation from 0 over all grams. The raw counts cover every document, the target
    counts all with an id in ``trusted (doc_id)``. Without trusted texts every ratio is 0.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-max(LEAST_BUCKETS, int(BUCKETS_PER_ROOT_BYTE * math.sqrt(size))) // ROW) * ROW
    # One row for 64 neighbouring ids. It is stored, so Spark knows its size and broadcasts it
    # only below its own bound.
    doc_id = F.col("doc_id").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(F.lit(63)).cast("int"))
    ids = materialize(trusted.groupBy(F.shiftright(doc_id, 6).alias("block")).agg(F.bit_or(bit).alias("ids")))
    marked = (documents.select(F.shiftright(doc_id, 6).alias("block"), bit.alias("bit"), "text")
              .join(ids, "block", "left")
              .select("text", F.coalesce((F.col("ids").bitwiseAND(F.col("bit")) != 0).cast("int"), F.lit(0)).alias("t")))
    exploded = F.explode(once(word_hashes(words_of(F.col("text"))),
                              lambda singles: F.concat(singles, pair_hashes(singles))))
    found = (marked.select("t", exploded.alias("gram"))
             .select(bucket_of(F.col("gram"), buckets).alias("bucket"), F.lit(1).alias("n"), "t"))
    # Buckets without grams are listed too, so that a bucket's number tells its place.
    empty = documents.sparkSession.range(buckets).select(
        F.col("id").alias("bucket"), F.lit(0).alias("n"), F.lit(0).alias("t"))
    counts = materialize(found.union(empty).groupBy("bucket")
                         .agg(F.sum("n").alias("n"), F.sum("t").alias("t")))
    n, t = counts.agg(F.sum("n"), F.sum("t")).first()
    share = t / n if t else 1.0
    log = (F.log((F.col("t") + SMOOTHING * share) / ((F.col("n") + SMOOTHING) * share))
           if t else F.lit(0.0))
    ratios = counts.select("bucket", "n", log.alias("log"))
    square = ratios.agg(F.sum(F.col("n") * F.col("log") * F.col("log"))).first()[0]
    table = (ratios.groupBy(F.floor(F.col("bucket") / ROW).alias("row"))
             .agg(F.sort_array(F.collect_list(F.struct("bucket", F.col("log").cast("float").alias("log"))))
                  .alias("logs")).withColumn("logs", F.col("logs.log")))
    return table, buckets, math.sqrt(square / n) if n else 0.0


def judge_quality(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD
                  ) -> DataFrame:
    """Counts and a verdict for every row of ``documents (doc_id, text)``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``; ``base_failed`` if a text has under 50
    words or over half of them in repeated windows; ``ratio``, the mean log-likelihood ratio of
    its grams between the trusted and all documents; ``kept`` if it passed both, the ratio with
    at least ``threshold`` standard deviations. A NULL or empty text has no words and fails.
    Repeated rows are judged each; other columns are ignored.
    """
    table, buckets, spread = gram_ratios(documents, trusted)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        once(word_hashes(words), lambda singles: once(pair_hashes(singles), lambda pairs: F.struct(
            repeated_words(pairs).alias("n_repeat_words"),
            F.concat(singles, pairs).alias("grams")))).alias("pairs"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    bucket = bucket_of(F.col("gram"), buckets)
    return (documents.select(
                "doc_id", once(words_of(text), read).alias("counts"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
                .cast("long").alias("n_dup_lines"), F.monotonically_increasing_id().alias("place"))
            .select("place", "doc_id", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines",
                    "counts.pairs.n_repeat_words", F.explode_outer("counts.pairs.grams").alias("gram"))
            .select("place", *counts, F.floor(bucket / ROW).alias("row"), (bucket % ROW).cast("int").alias("at"))
            .join(F.broadcast(table), "row", "left")
            # A document's grams are in one partition, so they are added up before the shuffle.
            .groupBy("place", *counts).agg(F.avg(F.get("logs", F.col("at"))).alias("log"))
            .withColumn("ratio", F.coalesce("log", F.lit(0.0)))
            .select(*counts, failed.alias("base_failed"),
                    (~failed & (F.col("ratio") >= threshold * spread)).alias("kept"), "ratio"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table; documents labelled good are the trusted ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"), labels.where("quality = 1"))
