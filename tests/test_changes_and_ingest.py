"""Change-feed merges, landed-CSV validation and schema inference."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sheaf.operators import csvlines
from sheaf.operators.versions import latest_per_key
from sheaf.plans import changes, ingest, words
from sheaf.sources.files import read_csv, read_numbered_lines
from tests.conftest import assert_same, duck


def test_current_and_as_of_match_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same(changes.current_staff(spark, tables), duck(tables), changes.CURRENT_STAFF_SQL)
        assert_same(changes.staff_as_of(spark, tables), duck(tables), changes.STAFF_AS_OF_SQL)


def test_current_headcount_matches_sql(spark, odd_dir):
    assert_same(changes.current_headcount(spark, odd_dir), duck(odd_dir),
                changes.CURRENT_HEADCOUNT_SQL)


def test_upserts_match_sql(spark, odd_dir):
    assert_same(changes.upsert_change_batches(spark, odd_dir), duck(odd_dir),
                changes.CURRENT_STAFF_SQL)


def _ts(h):
    return dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc)


STAFF_CHANGES = "emp_id long, Salary int, batch_ts timestamp"


def _write_table(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_upserts_take_in_late_growth_in_any_zone(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    at = lambda day, hour: dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = [(1, 10, at(1, 3)), (2, 20, at(4, 1))]
        _write_table(spark.createDataFrame(rows, STAFF_CHANGES), folder, "employees")
        run = lambda: {(r.emp_id, r.Salary) for r in changes.upsert_change_batches(
            spark, folder, f"{folder}/current").collect()}
        assert run() == run() == {(1, 10), (2, 20)}
        rows += [(2, 25, at(9, 1)), (3, 30, at(8, 1))]
        _write_table(spark.createDataFrame(rows, STAFF_CHANGES), folder, "employees")
        assert run() == {(1, 10), (2, 25), (3, 30)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merged_word_counts_take_in_late_lines_once(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    schema = "line_id long, source string, line_no long, value string, ingested_at timestamp"
    rows = [(1, "a", 1, "x y", _ts(1))]
    for more in ([], [(2, "a", 2, "x z", _ts(2))]):
        rows += more
        _write_table(spark.createDataFrame(rows, schema), folder, "corpus_lines")
        counts = dict(words.merged_word_counts(spark, folder, f"{folder}/counts").collect())
    assert counts == {"x": 2, "y": 1, "z": 1}


def test_latest_keeps_nulls_of_winner(spark):
    df = spark.createDataFrame([(1, "x", _ts(1)), (1, None, _ts(2))],
                               "emp_id long, Name string, batch_ts timestamp")
    assert [(r.emp_id, r.Name) for r in latest_per_key(df, "emp_id", "batch_ts").collect()] == [(1, None)]


# Made-up landed lines covering every validation rule.
LINES = [
    (1, "Name,Age,Experience,Salary,Dept"),
    (2, "Ann,30,5,40000,HR"),
    (3, ""),
    (4, '"Lee, Jo","",2,-5,IT'),
    (5, '"Bo ""Jr""",,,,'),
    (6, "Cy, 42,1,1,HR"),
    (7, "Di,+5,1,1,HR"),
    (8, "Ed,2147483648,1,1,HR"),
    (9, "Fa,1,1,1,HR,x"),
    (10, "Gu,1,1"),
    (11, "Name,Age,Experience,Salary,Dept"),
    (12, "   "),
    (13, '"Ha,1,1,1,HR'),
    (14, "Ib,1,1,4.5,HR"),
    (15, " Jo ,007,0,2147483647, HR "),
    (16, ",60,20,101800,Ops"),
    (17, ",,,,"),
]


def test_line_validation_rules(spark):
    lines = spark.createDataFrame([("f.csv", n, line) for n, line in LINES],
                                  "path string, line_no int, line string")
    rows = csvlines.classify_lines(lines, ingest.STAFF_CSV_SCHEMA).collect()
    status = {r.line_no: r.status for r in rows}
    assert [n for n, s in sorted(status.items()) if s == "valid"] == [2, 4, 5, 15, 16, 17]
    assert status[3] == "empty"
    valid = {r.line_no: (r.Name, r.Age, r.Experience, r.Salary, r.Dept) for r in rows
             if r.status == "valid"}
    assert valid[4] == ("Lee, Jo", None, 2, -5, "IT")
    assert valid[5] == ('Bo "Jr"', None, None, None, None)
    assert valid[15] == (" Jo ", 7, 0, 2147483647, " HR ")
    assert valid[16] == (None, 60, 20, 101800, "Ops")
    assert valid[17] == (None, None, None, None, None)


def test_validated_table_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        loaded = ingest.validated_lines(spark, tables)
        assert_same(loaded.valid, duck(tables), ingest.VALID_STAFF_LINES_SQL)
        report = loaded.report.agg(*[F.sum(c) for c in ("n_valid", "n_quarantined", "n_empty")])
        lines = spark.read.parquet(f"{tables}/staff_csv_lines.parquet")
        assert sum(report.first()) == lines.where("line_no > 1").count()


def test_inferred_types_match_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same(ingest.schema_by_file(spark, tables), duck(tables), ingest.CSV_SCHEMA_BY_FILE_SQL)
        assert_same(ingest.schema_from_lines(spark, tables), duck(tables), ingest.SCHEMA_REPORT_SQL)


# Made-up columns: their values in one file, then in another, and the type of both together.
COLUMNS = [
    (["1", "-3"], ["007", "+5"], "int"), (["2147483648", "5"], ["", "1"], "bigint"),
    (["12345678901234567890", "1"], ["-3", '""'], "decimal(20,0)"), (["4.5", " 42"], ["1e3", "7"], "double"),
    (["1d", "2.5f"], ["NaN", "Infinity"], "double"), (["9" * 39, "1"], ["2", "3"], "double"),
    (["2026-02-28", ""], ["2024-02-29", "2026-01-01"], "date"),
    (["2026-02-28T10:00:00", ""], ["2026-01-01T00:00:00.5Z", ""], "timestamp"),
    (["true", "FALSE"], ["", "False"], "boolean"), (["", '""'], ["", ""], "string"),
    (["1", "x"], ["2", "3"], "string"), (["1", "2"], ["2026-01-01", "3"], "string"), (["true", "1"], ["2", "3"], "string"),
]


def test_schema_report_agrees_with_spark_inference(spark):
    root = tempfile.mkdtemp(prefix="infer-")
    header = ",".join(f"C{i}" for i in range(len(COLUMNS)))
    for file in (0, 1):
        rows = [",".join(column[file][row] for column in COLUMNS) for row in (0, 1)]
        with open(f"{root}/{file}.csv", "w") as out:
            # A blank line, a repeated header, a short row and one with a field too many.
            out.write("\n".join([header, rows[0], "", "  ", header, "5", rows[1] + ",extra"]) + "\n")
    found = [(r.name, r.dtype) for r in ingest.infer_schema_report(spark, root).orderBy("pos").collect()]
    assert found == [(f"C{i}", dtype) for i, (_, _, dtype) in enumerate(COLUMNS)]
    # Spark drops repeated headers only while it infers the types.
    assert found == [*read_csv(spark, root).dtypes]


def test_ingest_files_end_to_end(spark):
    import os

    import pytest
    from pyspark.errors import AnalysisException

    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/day1")
    # Made-up landed files: one clean, one with a bad row, a blank line and a repeated header.
    with open(f"{root}/day1/a.csv", "w") as fh:
        fh.write("Name,Age,Experience,Salary,Dept\nAnn,30,5,100,HR\n,40,1,,IT\n")
    with open(f"{root}/b.csv", "w") as fh:
        fh.write("Name,Age,Experience,Salary,Dept\nBo,n/a,1,1,HR\n\nName,Age,Experience,Salary,Dept\n"
                 '"Cy, Jr",22,0,5,HR\n')
    out = tempfile.mkdtemp(prefix="ingest-") + "/out"
    result = ingest.ingest_staff_csv(spark, root, out)
    valid = sorted((r.path, r.line_no, r.Name, r.Age, r.Salary) for r in result.valid.collect())
    assert valid == [("b.csv", 5, "Cy, Jr", 22, 5), ("day1/a.csv", 2, "Ann", 30, 100),
                     ("day1/a.csv", 3, None, 40, None)]
    bad = sorted((r.path, r.line_no, r.line) for r in result.quarantine.collect())
    assert bad == [("b.csv", 2, "Bo,n/a,1,1,HR"), ("b.csv", 4, "Name,Age,Experience,Salary,Dept")]
    report = {r.path: (r.n_valid, r.n_quarantined, r.n_empty) for r in result.report.collect()}
    assert report == {"day1/a.csv": (2, 0, 0), "b.csv": (1, 2, 1)}
    with pytest.raises(AnalysisException):
        ingest.ingest_staff_csv(spark, root, out)


def test_no_line_is_lost_when_parallelism_changes(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(f"{folder}/a.csv", "w") as out:
        out.write("".join(f"row {i}\n" for i in range(20_000)))
    key, size = "spark.sql.leafNodeDefaultParallelism", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
        spark.conf.set(key, "4")
        lines = read_numbered_lines(spark, folder)
        spark.conf.set(key, "7")
        found = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset(key)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(found) == [(i + 1, f"row {i}") for i in range(20_000)]
