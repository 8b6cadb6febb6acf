"""The command-line pipelines, run in-process on files the test writes."""

from __future__ import annotations

import ast
import os
import tempfile

from sheaf.cli import main


def test_word_count_and_csv_to_json_commands(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    os.makedirs(f"{root}/text")
    with open(f"{root}/text/a.txt", "w") as fh:
        fh.write("to be or not to be\n\nbe\n")
    assert main(["word-count", f"{root}/text", f"{root}/counts"], spark) == 0
    assert "Number of elements: 5" in capsys.readouterr().out
    pairs = dict(ast.literal_eval(r.value) for r in spark.read.text(f"{root}/counts").collect())
    assert pairs == {"to": 2, "be": 3, "or": 1, "not": 1, "": 1}

    with open(f"{root}/staff.csv", "w") as fh:
        fh.write("emp_id,Name,Age,Experience,Salary,Dept\n1,Ann,30,5,30000,HR\n2,Bo,40,9,,IT\n"
                 "3,Cy,50,20,50000,HR\n4,Di,35,10,41000,IT\n5,Ed,45,15,61000,HR\n")
    with open(f"{root}/dept.csv", "w") as fh:
        fh.write("Dept,Manager,Location\nHR,Mo,X\n")
    assert main(["csv-to-json", f"{root}/staff.csv", f"{root}/dept.csv", f"{root}/json"], spark) == 0
    assert "wrote 3 records" in capsys.readouterr().out



def test_regress_command_recovers_an_exact_plane(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-reg-")
    rows = [(i, 20 + i % 23, (i * 7) % 11) for i in range(1, 41)]
    with open(f"{root}/staff.csv", "w") as fh:
        fh.write("emp_id,Age,Experience,Salary\n")
        fh.writelines(f"{i},{a},{x},{1000 + 200 * a + 300 * x}\n" for i, a, x in rows)
    assert main(["regress", f"{root}/staff.csv", "--predictions", f"{root}/pred"], spark) == 0
    out = dict(kv.split("=") for kv in capsys.readouterr().out.split())
    assert abs(float(out["b0"]) - 1000) < 1e-4 and abs(float(out["b1"]) - 200) < 1e-6
    assert abs(float(out["b2"]) - 300) < 1e-6 and float(out["mae"]) < 1e-6
    assert int(out["n_train"]) + int(out["n_test"]) == 40
    assert spark.read.parquet(f"{root}/pred").count() == int(out["n_test"])
