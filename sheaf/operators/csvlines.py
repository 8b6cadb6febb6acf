"""Landed CSV lines: validation against a declared schema, and type inference.

Both work on ``(path, line_no, line)`` rows, one per physical line, so every line is
judged on its own and keeps its file and line number for the quarantine report.
Line 1 of each file is its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.functions import csvfields as cf

# Status of a line after line 1.
VALID, QUARANTINED, EMPTY = "valid", "quarantined", "empty"


def classify_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Judge each line after the header against ``schema``.

    Adds ``status`` (valid, quarantined or empty) and one typed column per schema
    field (NULL unless valid). A line is valid when its quotes are well formed, it has
    exactly as many fields as the schema, and every integer field is empty or an
    optional minus and digits within the 32-bit range. Empty and quoted-empty fields are
    NULL; text is kept exactly. An empty line is skipped; a line of spaces, a repeated
    header or anything else that fails is quarantined. The field array is built once per
    line in its own projection and then only referenced.
    """
    body = lines.where(F.col("line_no") > 1).select(
        "path", "line_no", "line",
        cf.field_values(F.col("line")).alias("_values"),
        cf.well_formed(F.col("line")).alias("_well_formed"))
    values = F.col("_values")
    checks = F.col("_well_formed") & (F.size(values) == len(schema.fields))
    typed = []
    for i, field in enumerate(schema.fields):
        value = values[i]
        if isinstance(field.dataType, T.IntegerType):
            checks = checks & cf.int_or_null_valid(value)
            typed.append((field.name, value.try_cast("int")))
        elif isinstance(field.dataType, T.StringType):
            typed.append((field.name, value))
        else:
            raise ValueError(f"unsupported declared type {field.dataType} for {field.name}")
    status = (F.when(F.col("line") == "", F.lit(EMPTY))
               .when(checks, F.lit(VALID))
               .otherwise(F.lit(QUARANTINED)))
    judged = body.withColumn("status", status)
    return judged.select(
        "path", "line_no", "line", "status",
        *[F.when(F.col("status") == VALID, expr).alias(name) for name, expr in typed])


def schema_of_files(lines: DataFrame) -> DataFrame:
    """Column types that reading all files together with header and inference gives.

    For each header column: ``pos`` (1-based), ``name`` and ``dtype``, the first of int, bigint,
    ``decimal(p,0)``, double, date, timestamp and boolean that fits every value, else string. Blank
    lines and lines equal to a header don't count, fields beyond the header are ignored, and a column
    without values is string. Only one row per column and task is shuffled.
    """
    headers = lines.where(F.col("line_no") == 1)
    names = (headers.select(F.posexplode(cf.field_values(F.col("line"))).alias("pos", "name"))
             .groupBy("pos").agg(F.min("name").alias("name")))
    values = (lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
              .join(headers.select("line").distinct(), "line", "left_anti")
              .select(F.posexplode(cf.field_values(F.col("line"))).alias("pos", "v"))
              .where(F.col("v").isNotNull()))
    fits = values.groupBy("pos").agg(
        F.max(F.length(F.regexp_replace("v", "^[-+]", ""))).alias("digits"),
        *[F.bool_and(cf.fits_type(F.col("v"), name)).alias(name) for name in cf.INFERRED_TYPES])
    dtype = F.coalesce(*[
        F.when(F.col(name), F.format_string("decimal(%d,0)", "digits") if name == "decimal" else F.lit(name))
        for name in cf.INFERRED_TYPES], F.lit("string"))
    return names.join(fits, "pos", "left").select(
        (F.col("pos") + 1).cast("int").alias("pos"), "name", dtype.alias("dtype"))


def types_by_file(lines: DataFrame) -> DataFrame:
    """Per file and header column, the type that fits the file's own values.

    For each header column: ``pos`` (1-based), ``name`` from the header and ``dtype``:
    ``int`` if every non-empty value is an optional minus and digits within 32 bits,
    else ``bigint`` if they fit 64 bits, else ``double`` if all are decimal or scientific
    numbers (spaces around allowed), else ``string``; a column without values is string.
    Values are judged per cell and only the widest level per column is shuffled.
    """
    keys = ["path", "pos"]
    header = (lines.where(F.col("line_no") == 1)
                   .select("path", F.posexplode(cf.field_values(F.col("line"))).alias("p", "name"))
                   .select("path", (F.col("p") + 1).cast("int").alias("pos"), "name"))
    cells = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
                  .select("path", F.posexplode(cf.field_values(F.col("line"))).alias("p", "v"))
                  .where(F.col("v").isNotNull())
                  .select("path", (F.col("p") + 1).cast("int").alias("pos"),
                          cf.type_level(F.col("v")).alias("level")))
    levels = cells.groupBy(*keys).agg(F.max("level").alias("level"))
    return (header.join(levels, keys, "left")
                  .select(*keys, "name", cf.level_name(F.col("level")).alias("dtype")))
