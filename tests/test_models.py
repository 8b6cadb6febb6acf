"""Regression: exact recovery, errors on bad input, keyed splits, and the grouped jobs
against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheaf.operators import missing, regression
from sheaf.plans import models
from tests.conftest import assert_same, duck

# y = 5 + 2*x1 - 3*x2 on points that are not collinear.
POINTS = [(float(a), float(b), float(5 + 2 * a - 3 * b)) for a, b in
          [(1, 2), (2, 1), (3, 5), (4, 4), (5, 9), (7, 3), (8, 8)]]


def test_exact_plane_is_recovered(spark):
    df = spark.createDataFrame(POINTS, "x1 double, x2 double, y double")
    model = regression.fit_linear(regression.assemble_features(df, ["x1", "x2"]), "features", "y")
    assert regression.model_row(model) == pytest.approx((5.0, 2.0, -3.0), abs=1e-6)
    grouped = regression.ols_by_group(df.withColumn("g", F.lit("a")), ["g"], ["x1", "x2"], "y")
    row = grouped.first()
    assert (row.b0, row.b1, row.b2) == pytest.approx((5.0, 2.0, -3.0), abs=1e-6)
    scored = regression.predict(model, regression.assemble_features(df, ["x1", "x2"]))
    err = regression.regression_errors(scored, "y").first()
    assert err.mae == pytest.approx(0, abs=1e-6) and err.mse == pytest.approx(0, abs=1e-6)


def test_collinear_group_is_left_out(spark):
    rows = [("a", float(i), float(2 * i), float(i)) for i in range(5)] + \
           [("b", x1, x2, y) for x1, x2, y in POINTS]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    assert [r.g for r in regression.ols_by_group(df, ["g"], ["x1", "x2"], "y").collect()] == ["b"]


def test_models_without_a_group_equal_fits_of_the_rest(spark):
    rows = [(i % 3, x1, x2, y + i % 2) for i, (x1, x2, y) in enumerate(POINTS + [(9.0, 1.0, 2.0), (3.0, 8.0, 1.0)])]
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, y double")
    found = {r.g: r for r in regression.ols_without_group(df, "g", ["x1", "x2"], "y").collect()}
    for g in range(3):
        rest = regression.assemble_features(df.where(F.col("g") != g), ["x1", "x2"])
        expected = regression.model_row(regression.fit_linear(rest, "features", "y"))
        assert found[g].n_rows == 6 and tuple(found[g])[2:] == pytest.approx(expected, abs=1e-6)
    assert regression.ols_without_group(df.where("g = 0"), "g", ["x1", "x2"], "y").count() == 0


def test_missing_feature_is_an_error(spark):
    df = spark.createDataFrame([(1.0, None, 2.0)], "x1 double, x2 double, y double")
    with pytest.raises(Exception):
        regression.assemble_features(df, ["x1", "x2"]).collect()


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "emp_id")
    a, _ = regression.keyed_split(df, "emp_id", (0.6, 0.4), 42)
    b, _ = regression.keyed_split(df.repartition(7), "emp_id", (0.6, 0.4), 42)
    ids_a = {r.emp_id for r in a.collect()}
    assert ids_a == {r.emp_id for r in b.collect()}
    assert 1000 < len(ids_a) < 1400


def test_imputation_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -1), (2, -2), (2, -2), (None, None)], "a int, b int")
    out = missing.impute_mean(df, ["a", "b"]).where("a IS NULL").first()
    assert (out.Imputeda, out.Imputedb) == (1, -1)
    with pytest.raises(Exception):
        missing.impute_mean(spark.createDataFrame([(None,)], "a int"), ["a"]).collect()


CASES = [
    (models.salary_fit_iterative, models.LINREG_FIT_ITERATIVE_SQL),
    (models.salary_regression_imputed, models.SALARY_REGRESSION_IMPUTED_SQL),
    (models.salary_models_by_dept, models.SALARY_REGRESSION_BY_DEPT_SQL),
    (models.salary_cross_validation, models.SALARY_REGRESSION_CV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_grouped_models_match_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql, 6)


def test_keyed_split_matches_md5_rule(spark, small_dir):
    import hashlib
    got = {r.emp_id: r.is_train for r in models.split_membership(spark, small_dir).collect()}
    assert got
    for emp_id, is_train in got.items():
        bucket = int(hashlib.md5(f"42:{emp_id}".encode()).hexdigest()[:8], 16) % 100
        assert is_train == (bucket < 60)
