"""Column, filter, missing-value, lookup and aggregate rules on rows the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheaf.operators import aggregates, columns, filters, joins, missing

STAFF = "Name string, Age int, Experience int, Salary int, Dept string"


def test_integer_overflow_is_an_error(spark):
    df = spark.createDataFrame([(2147483647,)], "x int")
    with pytest.raises(Exception):
        columns.add_constant(df, "y", "x", 2).collect()


def test_scale_gives_unrounded_double(spark):
    df = spark.createDataFrame([(30000,), (25000,), (45000,), (None,)], "Salary int")
    got = [r.RevSalary for r in columns.scale(df, "RevSalary", "Salary", 1.1).collect()]
    assert got == [30000 * 1.1, 25000 * 1.1, 45000 * 1.1, None]
    assert dict(columns.scale(df, "RevSalary", "Salary", 1.1).dtypes)["RevSalary"] == "double"


def test_unknown_columns_are_ignored(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert columns.drop_columns(df, "zz").columns == ["a", "b"]
    assert columns.rename_column(df, "zz", "q").columns == ["a", "b"]


def test_salary_limit_and_null_logic(spark):
    df = spark.createDataFrame([("a", 40, 1, 35000, "X"), ("b", 20, 1, 35001, "X"),
                                ("c", 20, 1, None, "X")], STAFF)
    kept = {r.Name for r in filters.where(df, "Salary<=35000").collect()}
    negated = {r.Name for r in filters.where(df, ~(F.col("Salary") <= 35000)).collect()}
    assert kept == {"a"} and negated == {"b"}


def test_drop_counts_present_values_and_nan(spark):
    df = spark.createDataFrame([(None, None, None), ("x", None, None), ("x", 1, float("nan"))],
                               "a string, b int, c double")
    assert missing.drop_missing(df, "all").count() == 2
    assert missing.drop_missing(df, "any", min_present=2).count() == 1
    assert missing.drop_missing(df, "any").count() == 0


def test_fill_touches_matching_types_only(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b int, c double")
    assert tuple(missing.fill_missing(df, "Missing").first()) == ("Missing", None, None)
    assert tuple(missing.fill_missing(df, -1).first()) == (None, -1, -1.0)
    assert missing.fill_missing(df, 2.7).first().b == 2


def test_lookup_drops_unmatched_and_repeats_keys(spark):
    staff = spark.createDataFrame([("a", "HR"), ("b", "Ops"), ("c", None), ("d", "IT")],
                                  "Name string, Dept string")
    dept = spark.createDataFrame([("HR", "m1"), ("IT", "m2"), ("IT", "m3"), ("ops", "m4")],
                                 "Dept string, Manager string")
    got = sorted(tuple(r) for r in joins.lookup(staff, dept, "Dept").select("Name", "Manager").collect())
    assert got == [("a", "m1"), ("d", "m2"), ("d", "m3")]
    missed = sorted((r.Name for r in joins.unmatched(staff, dept, "Dept").collect()))
    assert missed == ["b", "c"]


def test_sums_widen_and_empty_table_gives_null(spark):
    df = spark.createDataFrame([("X", 2147483647), ("X", 1), (None, None)], "Dept string, v int")
    got = {r.Dept: r.sum_v for r in aggregates.group_sum(df, ["Dept"], ["v"]).collect()}
    assert got == {"X": 2147483648, None: None}
    empty = spark.createDataFrame([], "Salary int")
    assert [tuple(r) for r in aggregates.aggregate(empty, {"Salary": "sum"}).collect()] == [(None,)]


def test_top_rows_keep_ties_and_null_group(spark):
    df = spark.createDataFrame([("X", 5), ("X", 5), ("X", 1), (None, 3), (None, None), ("Y", None)],
                               "Dept string, Salary int")
    got = sorted((tuple(r) for r in aggregates.rows_at_group_max(df, ["Dept"], "Salary").collect()),
                 key=repr)
    assert got == sorted([("X", 5), ("X", 5), (None, 3)], key=repr)
