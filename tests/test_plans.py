"""Physical plans: lookups broadcast, filters and projections reach the Parquet scan,
aggregations combine before the shuffle, and word counting never enters Python."""

from __future__ import annotations

import contextlib
import io

from sheaf.plans import lookup, staff, words


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookup_is_broadcast(spark, small_dir):
    plan = _plan(lookup.staff_with_department(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filter_reaches_scan(spark, small_dir):
    plan = _plan(staff.names_ages_at_most(spark, small_dir))
    assert "LessThanOrEqual(Salary,35000)" in plan
    assert "ReadSchema: struct<Name:string,Age:int,Salary:int>" in plan


def test_projection_prunes_scan(spark, small_dir):
    plan = _plan(staff.select_name_experience(spark, small_dir))
    assert "ReadSchema: struct<Name:string,Experience:int>" in plan


def test_word_count_stays_in_jvm_and_combines_early(spark, small_dir):
    plan = _plan(words.corpus_word_count(spark, small_dir))
    assert "Python" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_group_sum_combines_before_shuffle(spark, small_dir):
    plan = _plan(staff.dept_sums(spark, small_dir))
    assert "partial_sum" in plan and "Exchange" in plan
    assert "ReadSchema: struct<Age:int,Experience:int,Salary:int,Dept:string>" in plan
