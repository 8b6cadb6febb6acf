"""Staff-table jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sheaf.plans import staff
from tests.conftest import assert_same, duck

CASES = [
    (staff.select_name_experience, staff.SELECT_COLUMNS_SQL),
    (staff.experience_in_two_years, staff.DERIVE_ADD_SQL),
    (staff.revised_salary, staff.DERIVE_SCALE_SQL),
    (staff.drop_experience, staff.DROP_COLUMN_SQL),
    (staff.rename_experience, staff.RENAME_COLUMN_SQL),
    (staff.nest_financials, staff.NEST_STRUCT_SQL),
    (staff.salary_at_most_sql, staff.FILTER_SQL_SQL),
    (staff.names_ages_at_most, staff.FILTER_PROJECT_SQL),
    (staff.low_salary_over_thirty, staff.FILTER_AND_SQL),
    (staff.salary_not_at_most, staff.FILTER_NOT_SQL),
    (staff.drop_incomplete, staff.DROPNA_ANY_SQL),
    (staff.drop_empty, staff.DROPNA_ALL_SQL),
    (staff.keep_two_present, staff.DROPNA_THRESH_SQL),
    (staff.drop_missing_experience, staff.DROPNA_SUBSET_SQL),
    (staff.fill_text, staff.FILLNA_STRING_SQL),
    (staff.fill_numbers, staff.FILLNA_NUMERIC_SQL),
    (staff.impute_staff_means, staff.IMPUTE_MEAN_SQL),
    (staff.dept_sums, staff.GROUP_SUM_SQL),
    (staff.dept_max_salary, staff.GROUP_MAX_SQL),
    (staff.total_salary, staff.GLOBAL_SUM_SQL),
    (staff.dept_salary_summary, staff.DEPT_SALARY_SUMMARY_SQL),
    (staff.dept_sums_imputed, staff.DEPT_SUM_IMPUTED_SQL),
    (staff.dept_top_earners, staff.DEPT_TOP_EARNERS_SQL),
    (staff.staff_null_profile, staff.STAFF_NULL_PROFILE_SQL),
    (staff.null_patterns, staff.NULL_PATTERN_COUNTS_SQL),
    (staff.duplicate_deliveries, staff.DUPLICATE_EMPLOYEE_ROWS_SQL),
    (staff.dedupe_staff, staff.EMPLOYEE_DEDUPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same(job(spark, tables), duck(tables), sql)


def test_preview_shows_rows_of_the_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/employees.parquet")
    shown = staff.preview_staff(spark, odd_dir)
    assert shown.columns == table.columns and shown.count() == 20
    assert shown.exceptAll(table).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_describe_matches_sql_numerically(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    got = {r[0]: tuple(r)[1:] for r in staff.describe_staff(spark, tables).collect()}
    want = {r[0]: r[1:] for r in duck(tables).execute(staff.DESCRIBE_SQL).fetchall()}
    assert got.keys() == want.keys() == {"count", "mean", "stddev", "min", "max"}
    for stat in ("count", "min", "max"):
        assert got[stat] == want[stat], stat
    for stat in ("mean", "stddev"):
        for g, w in zip(got[stat], want[stat]):
            assert (g is None) == (w is None)
            if g is not None:
                assert float(g) == pytest.approx(float(w), rel=1e-9)


def test_imputed_group_sums_on_built_rows(spark):
    from sheaf.operators.aggregates import group_sum_imputed
    df = spark.createDataFrame([("a", 1, None), ("a", None, None), ("b", -4, None), (None, 2, None)],
                               "g string, x int, y int")
    got = {r.g: r.sum_Imputedx for r in group_sum_imputed(df, ["g"], ["x"]).collect()}
    assert got == {"a": 1 + 0, "b": -4, None: 2}  # mean -1/3 truncates to 0
    with pytest.raises(Exception):
        group_sum_imputed(df, ["g"], ["y"]).collect()
