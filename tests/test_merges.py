"""Saved tables that batches are merged into: current staff, staff history, word counts."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest

from sheaf.plans import changes, words
from sheaf.session import fresh_path, local_path
from sheaf.sources.parts import merge_parts, read_parts, with_part
from tests.conftest import assert_same, duck

STAFF = "emp_id long, Name string, Age int, Experience int, Salary int, Dept string, batch_ts timestamp"


def _at(day, hour=0):
    return dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)


def _version(emp_id, day, salary):
    return (emp_id, "Ann", 40, 10, salary, None, _at(day))


def _saved(spark, uri):
    return read_parts(spark, uri, spark.read.parquet(uri).schema).drop("part")


def test_two_feeds_of_one_month_both_stay(spark):
    uri = fresh_path(spark, "current")
    feeds = [[_version(1, 1, 10), _version(3, 5, 30)], [_version(2, 9, 20), _version(3, 2, 99)]]
    for feed in feeds + feeds:
        changes.merge_current_staff(spark, spark.createDataFrame(feed, STAFF), uri)
        kept = {(r.emp_id, r.Salary) for r in _saved(spark, uri).collect()}
    assert kept == {(1, 10), (2, 20), (3, 30)}


def test_history_is_the_same_for_any_order_of_batches(spark):
    versions = [_version(1, 1, 10), _version(1, 3, 10), _version(1, 5, 30), _version(2, 2, None), _version(1, 3, 10)]
    expected = {(1, _at(1), _at(3), 10), (1, _at(3), _at(5), 10), (1, _at(5), None, 30), (2, _at(2), None, None)}
    for order in itertools.islice(itertools.permutations(range(5)), 0, 120, 29):
        uri = fresh_path(spark, "history")
        for batch in (order[:2], order[2:], order[:2]):
            rows = spark.createDataFrame([versions[i] for i in batch], STAFF)
            changes.merge_staff_history(spark, rows, uri)
        found = [(r.emp_id, r.valid_from.astimezone(dt.timezone.utc), r.valid_to and r.valid_to.astimezone(dt.timezone.utc),
                  r.Salary) for r in _saved(spark, uri).collect()]
        assert len(found) == 4 and set(found) == expected


def test_history_matches_sql(spark, odd_dir):
    assert_same(changes.staff_history(spark, odd_dir), duck(odd_dir), changes.STAFF_HISTORY_SQL)


def _files(uri):
    return {os.path.join(folder, name) for folder, _, names in os.walk(local_path(uri)) for name in names
            if name.endswith(".parquet")}


def test_only_touched_parts_are_rewritten(spark):
    uri = fresh_path(spark, "current")
    changes.merge_current_staff(spark, spark.createDataFrame([_version(i, 1, i) for i in range(200)], STAFF), uri)
    before = _files(uri)
    changes.merge_current_staff(spark, spark.createDataFrame([_version(7, 2, -7)], STAFF), uri)
    assert len(before) > 20 and len(before - _files(uri)) == 1
    assert {r.emp_id: r.Salary for r in _saved(spark, uri).collect()} == {i: -7 if i == 7 else i for i in range(200)}


def _lines(spark, *rows):
    return spark.createDataFrame([(value, _at(day)) for value, day in rows], "value string, ingested_at timestamp")


def _counts(spark, uri):
    return {r.word: r["count"] for r in _saved(spark, uri).where("word is not null").collect()}


def test_word_counts_add_up_and_repeats_change_nothing(spark):
    uri = fresh_path(spark, "counts")
    first, second = _lines(spark, ("x y", 1)), _lines(spark, ("x z", 9), ("x", 9))
    words.merge_word_counts(spark, first, uri)
    assert _counts(spark, uri) == {"x": 1, "y": 1}
    for batch in (second, second, first, _lines(spark)):
        words.merge_word_counts(spark, batch, uri)
        assert _counts(spark, uri) == {"x": 3, "y": 1, "z": 1}


def test_word_counts_survive_a_merge_that_stopped_half_way(spark):
    """Half of the parts are set back to what they held before the second batch."""
    uri = fresh_path(spark, "counts")
    draw = random.Random(1)
    first, second = (_lines(spark, *((" ".join(draw.choices("abcdefghijklmnop", k=50)), day),)) for day in (1, 2))
    words.merge_word_counts(spark, first, uri)
    old = spark.createDataFrame(spark.read.parquet(uri).where("part % 2 = 0").collect(), spark.read.parquet(uri).schema)
    words.merge_word_counts(spark, second, uri)
    whole = _counts(spark, uri)
    old.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(uri)
    assert _counts(spark, uri) != whole
    words.merge_word_counts(spark, second, uri)
    assert _counts(spark, uri) == whole and sum(whole.values()) == 100


def test_parts_need_no_saved_table_and_keep_null_keys(spark):
    uri = fresh_path(spark, "parts")
    rows = with_part(spark.createDataFrame([(None, 1), ("a", 2)], "k string, n int"), "k")
    assert read_parts(spark, uri, rows.schema).count() == 0
    for _ in range(2):
        merge_parts(spark, uri, rows, lambda all_rows: all_rows.distinct())
    assert {(r.k, r.n) for r in _saved(spark, uri).collect()} == {(None, 1), ("a", 2)}


@pytest.mark.parametrize("plan, sql", [(changes.staff_changes, changes.STAFF_CHANGES_SQL),
                                       (changes.monthly_payroll, changes.MONTHLY_PAYROLL_SQL)])
def test_feed_reports_match_sql(spark, small_dir, odd_dir, plan, sql):
    for tables in (small_dir, odd_dir):
        assert_same(plan(spark, tables), duck(tables), sql)
