"""Web archives (WARC): written from a table of pages, read as a Spark data source.

``spark.read.format("warc")`` works once :func:`register` has run in the session.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheaf.session import fresh_path, local_path, materialize

TEXT_HEADERS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
HEADER_COLUMNS = ", ".join(f"{column} string" for column in TEXT_HEADERS) + ", payload_bytes long"
SCHEMA = f"{HEADER_COLUMNS}, payload binary"
# Shorter payloads are stored each time, as a reference would save little.
REVISIT_BYTES = 1000
# Bytes of archives that one task reads (files are never split), and bytes of payload in a batch.
TASK_BYTES, BATCH_BYTES = 128 << 20, 8 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


# --- writing ----------------------------------------------------------------------------

def _base32(digest: Column) -> Column:
    """A SHA-1 in hexadecimal as the Base32 that archives use."""
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES,
                written_at: dt.datetime | None = None) -> None:
    """Write ``pages (page_id, url, html)`` as WARC 1.1 files into the new folder ``path``.

    Every row becomes one record. Of rows with equal payloads of at least ``revisit_bytes`` bytes,
    that with the largest ``page_id`` is stored whole as a ``response``; the others are ``revisit``
    records that refer to it. A NULL html is an empty payload, a NULL url is left out, a NULL id
    leaves the number in the record's name empty and is never referred to. Rows that repeat an id
    repeat its record. Other columns aren't read.

    The archives are text files whose records end in two line breaks, so Spark's own writer stores
    them on any file system it knows.
    """
    stored = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    stored = stored.select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    # Copies are found by digest, combined before the shuffle. They are stored, so that Spark knows
    # their size: if few payloads repeat, they are sent to the pages, which then aren't shuffled;
    # otherwise adaptive execution splits the partitions that a hot payload fills.
    first = materialize(
        stored.where(F.col("bytes") >= revisit_bytes).groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null").drop("copies"))
    linked = stored.join(first, ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("original") != F.coalesce("page_id", F.col("original") - 1), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    at = (written_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    headers = F.concat_ws(  # leaves out NULLs
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {at:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("digest"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("original")))),
        F.when(revisit, f"WARC-Profile: {_PROFILE}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (
            F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")))
    record = F.concat(headers, F.lit(_END), http, F.when(revisit, "").otherwise(F.col("html")))
    linked.select(record.alias("value")).write.option("lineSep", _END).text(path)


# --- reading ----------------------------------------------------------------------------

def _head(file: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and the bytes they take."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").strip()
        if not text:
            break
        name, _, value = text.partition(":")
        fields[name.lower()] = value.strip()
    return fields, size


def _digest(value: str | None) -> str | None:
    """A SHA-1 in lower-case hexadecimal; digests of other kinds as they stand."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1":
        return value
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def read_records(file: BinaryIO, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """The records of one archive whose headers pass ``wanted``; other payloads are passed over."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head, _ = _head(file)
        left = payload = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            http, size = _head(file)
            left -= size
            payload = int(http.get("content-length", left))
        record = {"record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"),
                  "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
                  "payload_digest": _digest(head.get("warc-payload-digest")), "payload_bytes": payload,
                  "payload": None}
        chosen = wanted(record)
        if chosen and with_payload and record["record_type"] != "revisit":
            record["payload"] = file.read(left)
        elif file.seekable():
            file.seek(left, io.SEEK_CUR)
        else:
            while left > 0 and (part := file.read(min(left, 1 << 20))):
                left -= len(part)
        if chosen:
            yield record


class Archives(InputPartition):
    """Files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads whole archives in parallel, headers first.

    ``patterns`` are applied to the headers; a payload is read only for records that pass and only
    if the schema asks for it.
    """

    def __init__(self, path: str, schema: StructType, patterns: dict[str, str]):
        self.path, self.schema, self.patterns = path, schema, patterns

    def _open(self) -> tuple[fs.FileSystem, str]:
        local = local_path(self.path)
        if local is not None:
            return fs.LocalFileSystem(), local
        return fs.FileSystem.from_uri(self.path.replace("s3a://", "s3://", 1))

    def partitions(self) -> list[Archives]:
        system, path = self._open()
        found = system.get_file_info(path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        tasks, room = [], 0
        for file in sorted((f for f in files if f.is_file and f.base_name[0] not in "._"),
                           key=lambda f: f.path):
            if not tasks or file.size > room:
                tasks.append([])
                room = TASK_BYTES
            tasks[-1].append(file.path)
            room -= file.size
        return [Archives(paths) for paths in tasks]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = self._open()
        wanted = lambda record: all(record[column] is not None and fnmatchcase(record[column], pattern)
                                    for column, pattern in self.patterns.items())
        columns, arrow = self.schema.names, to_arrow_schema(self.schema)
        rows, held = [], 0
        batch = lambda: pa.RecordBatch.from_pydict({c: [r[c] for r in rows] for c in columns}, arrow)
        for path in partition.paths if partition else []:
            zipped = path.endswith(".gz")
            with (system.open_input_stream(path) if zipped else system.open_input_file(path)) as raw:
                for record in read_records(io.BufferedReader(raw, 1 << 18), wanted, "payload" in columns):
                    rows.append(record)
                    held += 200 + len(record["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    """The data source ``warc``: ``load(path)`` with any of the columns of ``SCHEMA``.

    A text column's name as an option keeps the records whose header matches a shell pattern:
    ``option("record_type", "response").option("target_uri", "https://*.example/*")``. These choose
    records before payloads are read; ``where`` on the loaded table chooses among rows already read.
    The predicates are options because Spark 4.1 keeps the filters that one query pushed to a Python
    source and applies them to later queries of the same DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        patterns = {column: self.options[column] for column in TEXT_HEADERS if column in self.options}
        return WarcReader(self.options["path"], schema, patterns)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known to the session."""
    spark.dataSource.register(WarcSource)


def page_archive(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Archive the whole ``pages`` table, then read back what each record holds.

    Length and digest of a ``response`` are those of the payload read, those of a ``revisit`` are
    stated in its headers.
    """
    path = path or fresh_path(spark, "pages-warc")
    write_pages(spark.read.parquet(f"{tables}/pages.parquet"), path)
    register(spark)
    page = lambda name: F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    def records(kind: str, schema: str, size: Column, digest: Column) -> DataFrame:
        return (spark.read.format("warc").schema(schema).option("record_type", kind).load(path)
                .select(page("record_id").alias("page_id"), size.cast("long").alias("payload_bytes"),
                        digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")))

    responses = records("response", SCHEMA, F.octet_length("payload"), F.sha1("payload"))
    revisits = records("revisit", HEADER_COLUMNS, F.col("payload_bytes"), F.col("payload_digest"))
    return responses.unionByName(revisits)
