"""Tokens, count lines, file sources and sinks, on rows the tests build."""

from __future__ import annotations

import ast
import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sheaf.functions import csvfields
from sheaf.operators import text
from sheaf.plans import words
from sheaf.sources import files


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_empty_tokens_are_counted(spark):
    counts = dict(text.word_count(_lines(spark, ["a  b ", "", "A a,"])).collect())
    assert counts == {"": 3, "a": 1, "b": 1, "A": 1, "a,": 1}
    vocab = text.vocabulary_size(text.word_count(_lines(spark, ["a  b ", "", "A a,"])))
    assert vocab.first().n_words == 5


def test_only_u0020_separates_tokens(spark):
    got = sorted(r.word for r in text.tokenize(_lines(spark, ["x\ty z w"])).collect())
    assert got == ["w", "x\ty z"]


def test_positions_count_spaces_plus_one(spark):
    rows = text.tokenize_with_position(
        spark.createDataFrame([(1, " a  b"), (2, "")], "line_id long, value string"),
        keep=["line_id"]).collect()
    assert sorted((r.line_id, r.pos, r.word) for r in rows) == [
        (1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "")]


# Made-up words covering every quoting and escaping rule of Python's repr.
ODD_WORDS = ["it's", "a\\b", "plain", "", 'say "hi"', "both'\"", "tab\there", "nbsp\u00a0x",
             "ctl\x01x", "del\x7f", "zero\u200bwidth", "emoji\U0001F600", "line\u2028sep",
             "\U000E0001tag", "\u00e9", "\\'", "\u00ad", "cr\rlf\n", "new\u0870letter",
             "unassigned\U0003fffe"]


def test_count_lines_match_python_repr(spark):
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(ODD_WORDS)],
                                   "word string, count long")
    got = sorted(r.value for r in text.count_lines(counts).collect())
    want = sorted(str((w, i + 1)) for i, w in enumerate(ODD_WORDS))
    assert got == want


def test_word_count_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="wc-")
    values = ["the cat  sat", "", " it's a\\b ", "the\tend", "the"]
    _lines(spark, values).coalesce(2).write.text(f"{root}/in")
    result = words.count_words_in_files(spark, f"{root}/in", f"{root}/out")
    written = spark.read.text(f"{root}/out").collect()
    parsed = Counter()
    for row in written:
        word, n = ast.literal_eval(row.value)
        parsed[word] += n
    want = Counter(tok for v in values for tok in v.split(" "))
    assert parsed == want
    assert result.vocabulary_size == len(want)
    assert dict(result.counts.collect()) == dict(want)
    with pytest.raises(AnalysisException):
        words.count_words_in_files(spark, f"{root}/in", f"{root}/out")


def test_json_sink_omits_nulls_and_guards_target(spark):
    root = tempfile.mkdtemp(prefix="json-")
    df = spark.createDataFrame([("a", 1, None), (None, None, None)],
                               "Name string, Salary int, RevSalary double")
    df = df.withColumn("Financials", F.struct("Salary", "RevSalary")).select("Name", "Financials")
    files.write_json(df, f"{root}/out")
    raw = sorted(r.value for r in spark.read.text(f"{root}/out").collect())
    assert raw == ['{"Financials":{}}', '{"Name":"a","Financials":{"Salary":1}}']
    with pytest.raises(AnalysisException):
        files.write_json(df, f"{root}/out")
    files.write_json(df.where("Name IS NOT NULL"), f"{root}/out", overwrite=True)
    back = files.read_json(spark, f"{root}/out",
                           "Name string, Financials struct<Salary:int,RevSalary:double>")
    assert [(r.Name, r.Financials.Salary) for r in back.collect()] == [("a", 1)]
    with pytest.raises(ValueError):
        files.write_json(df, root, overwrite=True, inputs=[f"{root}/out"])


def test_csv_reader_nulls_short_rows_and_blank_lines(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write('Name,Age,Dept\nx,1,HR\n\n"",2,IT\ny,3\n')
    rows = files.read_csv(spark, root).collect()
    assert [(r.Name, r.Age, r.Dept) for r in rows] == [("x", 1, "HR"), (None, 2, "IT"), ("y", 3, None)]


def test_numbered_lines_survive_file_splits(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    os.makedirs(os.path.join(root, "d", "e"))
    big = [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)]
    big[10] = ""
    with open(os.path.join(root, "d", "e", "big.csv"), "w") as fh:
        fh.write("\n".join(big))
    with open(os.path.join(root, "d", "small.csv"), "w") as fh:
        fh.write("h\nv1\n\nv3")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = files.read_numbered_lines(spark, root, root=root, glob="*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_path = {}
    for r in got:
        by_path.setdefault(r.path, {})[r.line_no] = r.line
    assert by_path["d/e/big.csv"] == {i + 1: v for i, v in enumerate(big)}
    assert by_path["d/small.csv"] == {1: "h", 2: "v1", 3: "", 4: "v3"}


def test_numbered_lines_paths_with_odd_characters(spark):
    root = tempfile.mkdtemp(prefix="odd path+%-")
    os.makedirs(os.path.join(root, "a b+c"))
    with open(os.path.join(root, "a b+c", "f 1+%2.csv"), "w") as fh:
        fh.write("h\nv")
    got = sorted((r.path, r.line_no, r.line)
                 for r in files.read_numbered_lines(spark, root, root=root).collect())
    assert got == [("a b+c/f 1+%2.csv", 1, "h"), ("a b+c/f 1+%2.csv", 2, "v")]


def test_output_guard_normalises_paths():
    files.guard_output("/data/out", ["/data/in/a.csv"])
    files.guard_output("hdfs://nn/data/out", ["/data/out/a.csv"])
    for out, src in [("/data/out/", "/data/out/x/a.csv"), ("/data/./out", "/data/out"),
                     ("file:/data/out", "/data/out/a.csv"),
                     ("hdfs://nn/data/out", "hdfs://nn/data/out/part")]:
        with pytest.raises(ValueError):
            files.guard_output(out, [src])


def test_quoted_fields_survive_every_csv_path(spark):
    # A made-up name with everything that CSV quoting must carry.
    name = 'Lee "Jo"\\, x\u2028y'
    folder = tempfile.mkdtemp(prefix="csv-")
    quoted = name.replace('"', '""')
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as out:
        out.write(f'Name,Age\n"{quoted}",30\n')
    row = files.read_csv(spark, folder).first()
    assert (row.Name, row.Age) == (name, 30)
    line = spark.createDataFrame([(f'"{quoted}",30',)], "line string")
    assert line.select(csvfields.field_values(F.col("line"))).first()[0] == [name, "30"]


def test_profiles_take_text_for_text_and_instants_for_instants(spark):
    from sheaf.operators import profiling
    people = spark.createDataFrame([("Nan", 1), ("12", 2), ("8", None)], "Name string, n int")
    mean = {r.summary: r for r in profiling.describe(people).collect()}["mean"]
    assert (float(mean.Name), float(mean.n)) == (10.0, 1.5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        # 25 October 2026: both instants read 02:30 on the clock.
        at = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (1792888200), (1792891800) v(s)")
        assert profiling.null_profile(at).first().n_distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
