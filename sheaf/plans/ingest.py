"""Jobs over landed staff CSV files: schema reports and validated loading.

The files arrive as ``Name,Age,Experience,Salary,Dept`` with a header line, double-quote
quoting and dirty rows. The table ``staff_csv_lines`` holds the same files line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.operators import csvlines
from sheaf.plans.lookup import RECORD_SCHEMA, enrich
from sheaf.session import fresh_path
from sheaf.sources.files import read_csv, read_json, read_numbered_lines, write_json
from sheaf.sources.tables import read_table

# The declared schema of a staff CSV file.
STAFF_CSV_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Experience", T.IntegerType()),
    T.StructField("Salary", T.IntegerType()),
    T.StructField("Dept", T.StringType()),
])
STAFF_FIELDS = [f.name for f in STAFF_CSV_SCHEMA.fields]


def schema_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and header column: the type inference gives for that file alone."""
    lines = read_table(spark, tables_dir, "staff_csv_lines")
    return csvlines.types_by_file(lines)


# DuckDB: each line's field values (quotes removed, empty as NULL), with positions.
_CELLS_SQL = r"""
SELECT path, line_no, i::INT AS pos,
       nullif(CASE WHEN f[i] LIKE '"%"' AND len(f[i]) >= 2
                   THEN replace(f[i][2:-2], '""', '"') ELSE f[i] END, '') AS v
FROM (SELECT path, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
      FROM staff_csv_lines WHERE line <> '' OR line_no = 1),
     range(1, len(f) + 1) t(i)
"""
_LEVEL_SQL = r"""
CASE WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 0
     WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 1
     WHEN regexp_full_match(v, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN 2
     ELSE 3 END
"""
CSV_SCHEMA_BY_FILE_SQL = f"""
WITH c AS ({_CELLS_SQL}),
h AS (SELECT path, pos, v AS name FROM c WHERE line_no = 1),
l AS (SELECT path, pos, max({_LEVEL_SQL}) AS level FROM c WHERE line_no > 1 AND v IS NOT NULL
      GROUP BY path, pos)
SELECT h.path, h.pos, h.name,
       coalesce(['int', 'bigint', 'double', 'string'][l.level + 1], 'string') AS dtype
FROM h LEFT JOIN l USING (path, pos)
"""
SCHEMA_REPORT_SQL = rf"""
WITH c AS ({_CELLS_SQL}),
h AS (SELECT pos, min(v) AS name FROM c WHERE line_no = 1 GROUP BY pos),
b AS (SELECT c.pos, c.v FROM c JOIN staff_csv_lines l USING (path, line_no)
      WHERE line_no > 1 AND v IS NOT NULL AND trim(line) <> ''
        AND line NOT IN (SELECT line FROM staff_csv_lines WHERE line_no = 1)),
t AS (SELECT pos, bool_and(regexp_full_match(v, '[-+]?[0-9]+')) AS whole, max(len(ltrim(v, '+-'))) AS digits,
             bool_and(TRY_CAST(v AS INTEGER) IS NOT NULL) AS i, bool_and(TRY_CAST(v AS BIGINT) IS NOT NULL) AS l,
             bool_and(regexp_full_match(v, '\s*[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?[dDfF]?|NaN|Inf|Infinity)\s*')) AS d,
             bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL) AS day,
             bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:.*') AND TRY_CAST(v AS TIMESTAMPTZ) IS NOT NULL) AS ts,
             bool_and(lower(v) IN ('true', 'false')) AS b
      FROM b GROUP BY pos)
SELECT pos, name, CASE WHEN whole AND i THEN 'int' WHEN whole AND l THEN 'bigint'
                       WHEN whole AND digits <= 38 THEN 'decimal(' || digits || ',0)' WHEN d THEN 'double'
                       WHEN day THEN 'date' WHEN ts THEN 'timestamp' WHEN b THEN 'boolean' ELSE 'string' END AS dtype
FROM h LEFT JOIN t USING (pos)
"""


def schema_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types that inference gives over all landed files together, from the line table."""
    lines = read_table(spark, tables_dir, "staff_csv_lines")
    return csvlines.schema_of_files(lines)


def infer_schema_report(spark: SparkSession, landing_uri: str) -> DataFrame:
    """The columns of every CSV file below ``landing_uri`` together, with the type that reading them
    with inference gives each."""
    lines = read_numbered_lines(spark, landing_uri, root=landing_uri, glob="*.csv")
    return csvlines.schema_of_files(lines)


class IngestResult:
    """Outputs of :func:`ingest_staff_csv`: valid rows, quarantined lines, per-file counts."""

    def __init__(self, valid: DataFrame, quarantine: DataFrame, report: DataFrame, out_uri: str):
        self.valid = valid
        self.quarantine = quarantine
        self.report = report
        self.out_uri = out_uri


def load_staff_lines(spark: SparkSession, lines: DataFrame, out_uri: str,
                     overwrite: bool = False) -> IngestResult:
    """Validate ``(path, line_no, line)`` rows against the declared staff schema.

    Every raw line is judged once and stored once, partitioned by status, in
    ``<out_uri>/lines``. From that table the job writes ``<out_uri>/valid`` (path,
    line_no and the typed staff values), ``<out_uri>/quarantine`` (path, line number and
    raw text of every rejected line) and ``<out_uri>/report`` (valid, quarantined and
    empty lines per file), and returns the three tables.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    classified = csvlines.classify_lines(lines, STAFF_CSV_SCHEMA)
    classified.write.mode(mode).partitionBy("status").parquet(f"{out_uri}/lines")
    stored = spark.read.parquet(f"{out_uri}/lines")
    outputs = {
        "valid": stored.where(F.col("status") == csvlines.VALID)
                       .select("path", "line_no", *STAFF_FIELDS),
        "quarantine": stored.where(F.col("status") == csvlines.QUARANTINED)
                            .select("path", "line_no", "line"),
        "report": stored.groupBy("path").agg(
            *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(f"n_{s}")
              for s in (csvlines.VALID, csvlines.QUARANTINED, csvlines.EMPTY)]),
    }
    for name, df in outputs.items():
        df.write.mode(mode).parquet(f"{out_uri}/{name}")
    return IngestResult(*[spark.read.parquet(f"{out_uri}/{name}") for name in outputs], out_uri)


def ingest_staff_csv(spark: SparkSession, landing_uri: str, out_uri: str,
                     overwrite: bool = False) -> IngestResult:
    """Load every staff CSV file below ``landing_uri`` with the declared schema.

    Paths in the output are relative to ``landing_uri``; line numbers are 1-based.
    """
    lines = read_numbered_lines(spark, landing_uri, root=landing_uri, glob="*.csv")
    return load_staff_lines(spark, lines, out_uri, overwrite)


def staff_csv_to_json(spark: SparkSession, landing_uri: str, dept: DataFrame, out_uri: str,
                      overwrite: bool = False) -> DataFrame:
    """Validated staff CSV lines through the department lookup to nested JSON records.

    Records carry ``path`` and ``line_no`` before the usual record fields. The ingest
    tables (valid, quarantined and per-file counts) go to ``<out_uri>/ingest`` and the
    JSON Lines to ``<out_uri>/json``, which is read back with a fixed schema.
    """
    loaded = ingest_staff_csv(spark, landing_uri, f"{out_uri}/ingest", overwrite)
    json_uri = f"{out_uri}/json"
    write_json(enrich(loaded.valid, dept, keep=["path", "line_no"]), json_uri,
               overwrite=overwrite, inputs=[landing_uri])
    return read_json(spark, json_uri, KEYED_RECORD_SCHEMA)


# Nested record with its source file and line.
KEYED_RECORD_SCHEMA = "path string, line_no int, " + RECORD_SCHEMA


def validated_lines(spark: SparkSession, tables_dir: str, out_uri: str | None = None
                    ) -> IngestResult:
    """Validate the line table itself (no files) against the declared staff schema."""
    lines = read_table(spark, tables_dir, "staff_csv_lines").select("path", "line_no", "line")
    return load_staff_lines(spark, lines, out_uri or fresh_path(spark, "staff-lines"))


# DuckDB: valid data lines with their typed values.
VALID_STAFF_LINES_SQL = r"""
WITH r AS (SELECT path, line_no, line,
                  list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                                 lambda x: nullif(CASE WHEN x LIKE '"%"' AND len(x) >= 2
                                                  THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
           FROM staff_csv_lines WHERE line_no > 1 AND line <> '')
SELECT path, line_no, f[1] AS Name, f[2]::INT AS Age, f[3]::INT AS Experience, f[4]::INT AS Salary,
       f[5] AS Dept
FROM r
WHERE regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
  AND len(f) = 5
  AND (f[2] IS NULL OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
  AND (f[3] IS NULL OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
  AND (f[4] IS NULL OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
"""
STAFF_LINE_RECORDS_SQL = f"""
SELECT v.path, v.line_no, v.Name, v.Age, v.Dept, d.Manager,
       {{'Salary': v.Salary, 'RevSalary': v.Salary * 1.1::DOUBLE}} AS Financials
FROM ({VALID_STAFF_LINES_SQL}) v JOIN departments d ON v.Dept = d.Dept
"""
# DuckDB: lines after the header that are neither empty nor valid.
QUARANTINED_LINES_SQL = f"""
SELECT l.path, l.line_no, l.line FROM staff_csv_lines l
ANTI JOIN ({VALID_STAFF_LINES_SQL}) v ON l.path = v.path AND l.line_no = v.line_no
WHERE l.line_no > 1 AND l.line <> ''
"""
# DuckDB: per file, valid, quarantined and empty lines after the header.
LINE_COUNTS_SQL = f"""
WITH v AS (SELECT path, line_no FROM ({VALID_STAFF_LINES_SQL}))
SELECT l.path,
       count(v.line_no) AS n_valid,
       count(*) FILTER (WHERE v.line_no IS NULL AND l.line <> '') AS n_quarantined,
       count(*) FILTER (WHERE l.line = '') AS n_empty
FROM staff_csv_lines l LEFT JOIN v ON l.path = v.path AND l.line_no = v.line_no
WHERE l.line_no > 1 GROUP BY l.path
"""
