"""Word-count jobs over the text corpus (``corpus_lines``) and over text files.

Tokens are the pieces of a line split at every U+0020 space: empty pieces count, and
case, tabs, no-break spaces and punctuation stay inside tokens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.operators import text
from sheaf.session import fresh_path, materialize
from sheaf.sources.files import guard_output, read_lines, write_text
from sheaf.sources.parts import PARTS, merge_parts, read_parts, with_part
from sheaf.sources.tables import read_table

# Share of all tokens a word must reach to count as frequent.
FREQUENT_SUPPORT = 0.001
# Number of words in the top-words report.
TOP_K = 100

# DuckDB: one row per token of every corpus line.
_TOKENS_SQL = "SELECT line_id, source, unnest(string_split(value, ' ')) AS word FROM corpus_lines"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every corpus line (``word``)."""
    return text.tokenize(corpus(spark, tables_dir), "value")


TOKENIZE_SQL = f"SELECT word FROM ({_TOKENS_SQL})"


def tokens_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line and 1-based position in the line."""
    return text.tokenize_with_position(corpus(spark, tables_dir), "value", keep=["line_id"])


TOKENIZE_LINES_SQL = """
SELECT line_id, i::INT AS pos, string_split(value, ' ')[i] AS word
FROM corpus_lines, range(1, len(string_split(value, ' ')) + 1) t(i)
"""


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over every corpus line, re-deliveries included."""
    return text.word_count(corpus(spark, tables_dir), "value")


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"


def corpus_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct tokens in the corpus, exactly."""
    return text.vocabulary_size(text.word_count(corpus(spark, tables_dir), "value"))


VOCABULARY_SIZE_SQL = f"SELECT count(DISTINCT word) AS n_words FROM ({_TOKENS_SQL})"


def corpus_vocabulary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens, within a few percent, from merged sketches."""
    return text.approx_vocabulary_size(corpus(spark, tables_dir), "value", rsd=0.01)


def frequent_corpus_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with their counts."""
    return text.frequent_words(corpus(spark, tables_dir), FREQUENT_SUPPORT, "value")


FREQUENT_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word)
SELECT word, n AS count_estimate FROM c WHERE n >= {FREQUENT_SUPPORT} * (SELECT sum(n) FROM c)
"""


def top_corpus_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens with rank and count; ties by word."""
    return text.top_words(text.word_count(corpus(spark, tables_dir), "value"), TOP_K)


TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word COLLATE "binary" ASC))::INT AS rank, word, count
FROM (SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word)
ORDER BY count DESC, word COLLATE "binary" ASC LIMIT {TOP_K}
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per source file."""
    return text.word_count_by(corpus(spark, tables_dir), ["source"], "value")


WORD_COUNT_BY_SOURCE_SQL = (f"SELECT source, word, count(*) AS count FROM ({_TOKENS_SQL}) "
                            "GROUP BY source, word")


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: lines, empty lines, tokens and distinct tokens."""
    return text.text_profile(corpus(spark, tables_dir), "source", "value")


SOURCE_TEXT_PROFILE_SQL = f"""
WITH l AS (SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_empty_lines,
                  sum(len(string_split(value, ' ')))::BIGINT AS n_tokens
           FROM corpus_lines GROUP BY source),
     w AS (SELECT source, count(DISTINCT word) AS n_words FROM ({_TOKENS_SQL}) GROUP BY source)
SELECT l.source, n_lines, n_empty_lines, n_tokens, n_words FROM l JOIN w USING (source)
"""


def word_source_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: total count and the number of source files it occurs in."""
    return text.word_spread(corpus(spark, tables_dir), "source", "value")


WORD_SOURCE_FREQUENCY_SQL = (f"SELECT word, count(*) AS count, count(DISTINCT source) AS n_sources "
                             f"FROM ({_TOKENS_SQL}) GROUP BY word")


def word_count_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts with re-delivered lines (same source, line_no and value) counted once."""
    lines = corpus(spark, tables_dir).dropDuplicates(["source", "line_no", "value"])
    return text.word_count(lines, "value")


WORD_COUNT_DISTINCT_LINES_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(value, ' ')) AS word
  FROM (SELECT DISTINCT source, line_no, value FROM corpus_lines))
GROUP BY word
"""


# Arrival time that separates the first batch of merged word counts from the second.
MERGE_CUT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
_SAVED_COUNTS = StructType().add("word", "string").add("count", "long").add("until", "timestamp")


def merge_word_counts(spark: SparkSession, lines: DataFrame, table_uri: str) -> None:
    """Add the word counts of newly arrived ``lines (value, ingested_at)`` to the saved table.

    Every part of the table records, in a row without a word, up to which arrival time its counts
    reach. The record is written together with the counts, and only later lines are added. Lines that
    have been applied therefore change nothing, also after a merge that stopped half-way.
    """
    last = lines.agg(F.max("ingested_at")).first()[0]
    if last is None:
        return
    saved = read_parts(spark, table_uri, _SAVED_COUNTS)
    reached = saved.where(F.col("word").isNull()).select("part", "until")
    tokens = with_part(text.tokenize(lines, "value", keep=["ingested_at"]), "word")
    fresh = (tokens.join(F.broadcast(reached), "part", "left")  # one row per part
             .where(F.col("until").isNull() | (F.col("ingested_at") > F.col("until")))
             .groupBy("part", "word").agg(F.count(F.lit(1)).alias("count")))
    records = spark.range(PARTS).select(
        F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("count"),
        F.lit(last).alias("until"), F.col("id").cast("int").alias("part"))
    batch = records.unionByName(fresh.withColumn("until", F.lit(None).cast("timestamp")))
    merge_parts(spark, table_uri, batch, lambda rows: rows.groupBy("part", "word").agg(
        F.sum("count").alias("count"), F.max("until").alias("until")))


def merged_word_counts(spark: SparkSession, tables_dir: str, table_uri: str | None = None
                       ) -> DataFrame:
    """Word counts of the lines that arrived before 1 July 2026, saved, then those of later lines
    merged in; returns the saved table, one row per word.

    Run again with the same ``table_uri`` it adds the lines that arrived since and nothing else.
    """
    table_uri = table_uri or fresh_path(spark, "word-counts")
    lines, arrived = corpus(spark, tables_dir), F.col("ingested_at")
    for batch in (lines.where(arrived < MERGE_CUT), lines.where(arrived >= MERGE_CUT)):
        merge_word_counts(spark, batch, table_uri)
    return read_parts(spark, table_uri, _SAVED_COUNTS).where("word is not null").select("word", "count")


# Words reported per source, and neighbouring pairs reported for the whole corpus.
KEYWORDS = 10
COLLOCATIONS = 100


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best characterise each source: frequent there, rare in other sources."""
    return text.keywords(corpus(spark, tables_dir), "source", KEYWORDS, "value")


SOURCE_KEYWORDS_SQL = f"""
WITH c AS (SELECT source, word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY source, word),
s AS (SELECT source, word, count, count(*) OVER (PARTITION BY word) AS n_sources,
             count * ln((SELECT count(DISTINCT source) FROM corpus_lines) / n_sources) AS score FROM c),
r AS (SELECT *, nth_value(score, {KEYWORDS}) OVER (
          PARTITION BY source ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS least
      FROM s WHERE score > 0)
SELECT source, word, count, n_sources, score FROM r WHERE least IS NULL OR score >= least * (1 - 1e-9)
"""


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 pairs of neighbouring words that stand together most notably more often than their own
    frequencies suggest."""
    return text.collocations(corpus(spark, tables_dir), COLLOCATIONS, "value")


WORD_COLLOCATIONS_SQL = f"""
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM corpus_lines),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM w, range(1, len(w)) t(i)),
c AS (SELECT first, second, count(*) AS count FROM p GROUP BY first, second),
s AS (SELECT *, count * ln(count::DOUBLE * sum(count) OVER ()
                           / (sum(count) OVER (PARTITION BY first) * sum(count) OVER (PARTITION BY second))) AS score
      FROM c)
SELECT first, second, count, score FROM s
WHERE score > 0 AND score >= coalesce((SELECT score FROM s WHERE score > 0 ORDER BY score DESC
                                       LIMIT 1 OFFSET {COLLOCATIONS - 1}), 0) * (1 - 1e-9)
"""


def saved_count_lines(spark: SparkSession, tables_dir: str, out_uri: str | None = None
                      ) -> DataFrame:
    """Corpus word counts saved as ``('word', n)`` text lines in a new folder; returns
    the saved lines."""
    out_uri = out_uri or fresh_path(spark, "count-lines")
    write_counts(text.word_count(corpus(spark, tables_dir), "value"), out_uri)
    return read_lines(spark, out_uri)


# DuckDB: the count lines, escaping the characters the corpus holds.
COUNT_LINES_SQL = r"""
WITH c AS (SELECT word, count(*) AS n FROM
           (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines) GROUP BY word),
q AS (SELECT *, CASE WHEN contains(word, '''') AND NOT contains(word, '"') THEN '"' ELSE '''' END AS qc
      FROM c),
e AS (SELECT *, replace(word, '\', '\\') AS b FROM q),
f AS (SELECT *, CASE WHEN qc = '''' THEN replace(b, '''', '\''') ELSE b END AS b2 FROM e)
SELECT '(' || qc || replace(replace(replace(replace(b2, chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
                            chr(160), '\xa0') || qc || ', ' || n::VARCHAR || ')' AS value
FROM f
"""


# --- text files -------------------------------------------------------------------------

class WordCountResult:
    """Counts of a text-file word count, plus the vocabulary size it reported."""

    def __init__(self, counts: DataFrame, vocabulary_size: int, out_uri: str):
        self.counts = counts
        self.vocabulary_size = vocabulary_size
        self.out_uri = out_uri


def write_counts(counts: DataFrame, uri: str, inputs: tuple[str, ...] = ()) -> None:
    """Save ``(word, count)`` rows as ``('word', n)`` text lines into a new folder.

    The counts are stored first, so the formatting's two branches read one aggregation
    instead of each recounting the input.
    """
    guard_output(uri, inputs)
    write_text(text.count_lines(materialize(counts)), uri, inputs=inputs)


def count_words_in_files(spark: SparkSession, in_uri: str, out_uri: str) -> WordCountResult:
    """Count every token across text files, save ``('word', n)`` lines, report the size.

    The counts are stored once aggregated, so saving them and counting the vocabulary
    reuse one aggregation and nothing stays cached. The output folder must not exist yet.
    """
    guard_output(out_uri, (in_uri,))
    counts = materialize(text.word_count(read_lines(spark, in_uri), "value"))
    write_text(text.count_lines(counts), out_uri, inputs=(in_uri,))
    return WordCountResult(counts, counts.count(), out_uri)
