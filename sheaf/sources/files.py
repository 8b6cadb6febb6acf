"""File sources and sinks: CSV, text lines, JSON Lines.

Every reader and writer takes a URI, so the same call reads a local folder, ``hdfs://``
or an object store that Hadoop's file-system layer resolves. Nothing here touches file
contents on the driver: listing, reading and writing all run as Spark jobs.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.session import materialize


def read_csv(spark: SparkSession, uri: str, schema: StructType | str | None = None,
             **options) -> DataFrame:
    """Read CSV files with a header line.

    Without ``schema`` the column types are inferred from a full pass over every file
    (``samplingRatio=1``), so a rare bad value anywhere widens its column's type. With a
    ``schema`` no inference pass runs. Empty fields, quoted or not, read as NULL; a quote
    inside a quoted field is written twice, and a backslash is text.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", "true").option("samplingRatio", "1.0")
    else:
        reader = reader.schema(schema)
    return reader.csv(uri)


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read text files as one row per line in a ``value`` column.

    Lines end at LF, CRLF or CR and keep everything else, including tabs and spaces.
    """
    return spark.read.text(uri)


def read_numbered_lines(spark: SparkSession, uri: str, root: str | None = None,
                        glob: str | None = None) -> DataFrame:
    """Read every text file below ``uri`` as ``(path, line_no, line)``.

    ``line_no`` is the 1-based line number within the file. Large files are still read
    in parallel splits: each split numbers its own lines in scan order, and a small
    per-file running total of split sizes turns those into file line numbers. ``path``
    is the file's path relative to ``root`` when given, else its full URI.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Where files are split depends on the cores at hand, so the lines are read once and kept with
    # their split; a second scan might split the files elsewhere.
    lines = materialize(reader.text(uri).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    ))
    splits = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(materialize(splits), ["_file", "_block"])
    path = F.col("_file")
    if root is not None:
        # The file path is a percent-encoded URI where '+' is literal, so '+' is
        # protected before decoding; the root is then cut off the decoded path.
        numbered = numbered.withColumn(
            "_decoded", F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B"))))
        marker = _path_part(root).rstrip("/") + "/"
        path = (F.when(F.locate(marker, F.col("_decoded")) > 0,
                       F.expr(f"substr(_decoded, locate('{_sql_str(marker)}', _decoded) "
                              f"+ {len(marker)})"))
                 .otherwise(F.col("_file")))
    return numbered.select(
        path.alias("path"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


# Timestamps in JSON keep microseconds and the UTC offset, so they read back exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json(spark: SparkSession, uri: str, schema: StructType | str,
              recursive: bool = False) -> DataFrame:
    """Read JSON Lines written by :func:`write_json` with a fixed schema.

    A fixed schema keeps field order and types; inference would sort fields by name and
    widen integers to bigint. With ``recursive`` every ``*.json`` file below ``uri`` is
    read, in any sub-folder.
    """
    reader = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    return reader.json(uri)


def write_json(df: DataFrame, uri: str, overwrite: bool = False,
               inputs: Iterable[str] = ()) -> None:
    """Write ``df`` as JSON Lines into the folder ``uri``.

    The write fails if the folder exists, unless ``overwrite`` is set, which replaces it.
    NULL fields are left out of each object and a struct of NULLs is written as ``{}``.
    ``inputs`` are the locations the rows come from; an output folder that holds one of
    them is refused, because overwrite clears the folder before the rows are read.
    """
    guard_output(uri, inputs)
    (df.write.mode("overwrite" if overwrite else "errorifexists")
       .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(uri))


def write_text(df: DataFrame, uri: str, overwrite: bool = False,
               inputs: Iterable[str] = ()) -> None:
    """Write a one-column string DataFrame as text lines into the folder ``uri``."""
    guard_output(uri, inputs)
    df.write.mode("overwrite" if overwrite else "errorifexists").text(uri)


def guard_output(out_uri: str, inputs: Iterable[str]) -> None:
    """Refuse an output folder that is, or contains, one of the input locations."""
    out = _normalise(out_uri)
    for source in inputs:
        src = _normalise(source)
        if src == out or src.startswith(out.rstrip("/") + "/"):
            raise ValueError(f"output folder {out_uri!r} contains input {source!r}")


def _normalise(uri: str) -> str:
    parsed = urlparse(uri)
    scheme = parsed.scheme if len(parsed.scheme) > 1 else "file"
    path = posixpath.normpath(parsed.path if len(parsed.scheme) > 1 else uri)
    if scheme == "file" and not path.startswith("/"):
        path = os.path.abspath(path)
    return f"{scheme}://{parsed.netloc}{path}"


def _path_part(uri: str) -> str:
    parsed = urlparse(uri)
    return parsed.path if len(parsed.scheme) > 1 else os.path.abspath(uri)


def _sql_str(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
