"""Salary regression jobs: ``Salary ~ b0 + b1 * Age + b2 * Experience``.

The train/test split is keyed: a row trains when the hash bucket of its ``emp_id``
(first 8 hex digits of ``md5('42:' || emp_id)`` modulo 100) is below 60, so every
version of an employee falls on the same side on every run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.keys import hash_bucket
from sheaf.operators import missing, regression
from sheaf.operators.profiling import value_at_rank
from sheaf.session import fresh_path, materialize
from sheaf.sources.files import read_csv
from sheaf.sources.tables import read_table

# Model inputs: the features in order, then the label.
FEATURE_COLS = ["Age", "Experience"]
LABEL = "Salary"
# Keyed split: seed of the hash and share of buckets that train.
SPLIT_SEED = 42
TRAIN_SHARE = 0.6
# Number of cross-validation folds.
FOLDS = 5


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with Age, Experience and Salary all present (repeats kept)."""
    return (read_table(spark, tables_dir, "employees")
            .dropna(subset=[*FEATURE_COLS, LABEL]))


def with_split(df: DataFrame) -> DataFrame:
    """Rows with ``is_train`` from the keyed hash split."""
    return df.withColumn("is_train", regression.in_first_share("emp_id", TRAIN_SHARE, SPLIT_SEED))


def fit_and_score(spark: SparkSession, train: DataFrame, test: DataFrame,
                  predictions_uri: str | None, features: list[str] | None = None,
                  label: str = LABEL) -> DataFrame:
    """Fit on ``train``, score ``test``, optionally save test predictions; one metrics row
    (b0, b1, ..., n_train, n_test, mae, mse)."""
    features = list(features or FEATURE_COLS)
    assemble = regression.assemble_features
    n_train = train.count()
    if n_train <= len(features):
        raise ValueError(f"{n_train} training rows cannot fit {len(features) + 1} parameters")
    model = regression.fit_linear(assemble(train, features), regression.FEATURES, label)
    keep = [c for c in ("emp_id",) if c in test.columns]
    scored = regression.predict(model, assemble(test, features)).select(
        *keep, label, "prediction")
    if predictions_uri is not None:
        scored.write.mode("errorifexists").parquet(predictions_uri)
        scored = spark.read.parquet(predictions_uri)
    err = F.col(label) - F.col("prediction")
    stats = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                       F.avg(err * err).alias("mse")).first()
    if stats.n_test == 0:
        raise ValueError("the test set is empty")
    b = regression.model_row(model)
    coef = ", ".join(f"b{i} double" for i in range(len(b)))
    return spark.createDataFrame([(*b, n_train, stats.n_test, stats.mae, stats.mse)],
                                 f"{coef}, n_train bigint, n_test bigint, mae double, mse double")


def salary_regression(spark: SparkSession, tables_dir: str,
                      predictions_uri: str | None = None) -> DataFrame:
    """Least squares on the keyed 60% of complete rows; coefficients and hold-out errors.

    Test predictions (emp_id, Salary, prediction) are written to ``predictions_uri``
    (a fresh folder by default) and the errors are computed from the written rows.
    """
    rows = with_split(complete_rows(spark, tables_dir))
    return fit_and_score(spark, rows.where("is_train"), rows.where("NOT is_train"),
                         predictions_uri or fresh_path(spark, "salary-predictions"))


def regress(spark: SparkSession, uri: str, features: list[str] | None = None,
            label: str = LABEL, weights: tuple[float, float] = (0.6, 0.4), seed: int = SPLIT_SEED,
            key: str | None = "emp_id", predictions_uri: str | None = None) -> DataFrame:
    """CSV file(s) to a fitted model and its hold-out errors, in one call.

    Reads ``uri`` with a header and inferred types, drops rows missing a feature or the
    label, splits by ``key`` (or at random with ``seed`` when ``key`` is None), fits
    least squares, saves the test predictions and returns one metrics row.
    """
    features = list(features or FEATURE_COLS)
    # Stored, so that the text is parsed once after the types are known.
    rows = materialize(read_csv(spark, uri).dropna(subset=[*features, label])
                       .select(*dict.fromkeys([*([key] if key else []), *features, label])))
    train, test = regression.split(rows, weights, seed, key)
    return fit_and_score(spark, train, test,
                         predictions_uri or fresh_path(spark, "predictions"), features, label)


def salary_regression_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed-split regression with missing Age and Experience filled by truncated
    whole-table means (rows without Salary left out)."""
    staff = read_table(spark, tables_dir, "employees")
    imputed = missing.impute_mean(staff, FEATURE_COLS, prefix="_filled_")
    for c in FEATURE_COLS:
        imputed = imputed.withColumn(c, F.col(f"_filled_{c}")).drop(f"_filled_{c}")
    rows = with_split(imputed.where(F.col(LABEL).isNotNull()))
    return fit_and_score(spark, rows.where("is_train"), rows.where("NOT is_train"), None)


def salary_fit_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares over all complete rows, solved by L-BFGS iterations to convergence."""
    rows = regression.assemble_features(complete_rows(spark, tables_dir), FEATURE_COLS)
    model = regression.fit_linear(rows, regression.FEATURES, LABEL, solver="l-bfgs",
                                  max_iter=1000, tol=1e-15)
    b = regression.model_row(model)
    n = model.summary.numInstances
    return spark.createDataFrame([(b[0], b[1], b[2], n)],
                                 "b0 double, b1 double, b2 double, n_rows bigint")


def salary_models_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares model per Dept (3+ rows, full-rank design) with in-sample MSE."""
    rows = complete_rows(spark, tables_dir).where(F.col("Dept").isNotNull())
    models = regression.ols_by_group(rows, ["Dept"], FEATURE_COLS, LABEL, min_rows=3)
    scored = regression.score_by_group(rows, models, ["Dept"], FEATURE_COLS)
    err = F.col(LABEL) - F.col("prediction")
    mse = scored.groupBy("Dept").agg(F.avg(err * err).alias("mse"))
    return models.join(mse, "Dept").select("Dept", "n_rows", "b0", "b1", "b2", "mse")


def salary_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated errors, folds fixed by a hash of ``emp_id``.

    Means and co-moments are aggregated per fold in one pass; those of the other four folds together
    give each fold's model, so no row is copied. Each fold's rows are then scored by its model.
    """
    rows = complete_rows(spark, tables_dir).withColumn(
        "fold", hash_bucket("emp_id", SPLIT_SEED, FOLDS).cast("int"))
    models = regression.ols_without_group(rows, "fold", FEATURE_COLS, LABEL)
    scored = regression.score_by_group(rows, models, ["fold"], FEATURE_COLS)
    err = F.col(LABEL) - F.col("prediction")
    errors = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                        F.avg(F.abs(err)).alias("mae"),
                                        F.avg(err * err).alias("mse"))
    return errors.join(models.select("fold", F.col("n_rows").alias("n_train")), "fold").select(
        "fold", "n_train", "n_test", "mae", "mse")


def salary_scores(spark: SparkSession, tables_dir: str, out_uri: str | None = None
                  ) -> DataFrame:
    """Every complete row scored by the model fitted on the keyed training split,
    written as a Parquet table and read back."""
    rows = with_split(complete_rows(spark, tables_dir))
    train = regression.assemble_features(rows.where("is_train"), FEATURE_COLS)
    model = regression.fit_linear(train, regression.FEATURES, LABEL)
    b = regression.model_row(model)
    scored = rows.select("emp_id", "batch_ts", LABEL, "is_train",
                         regression.linear_prediction(b[0], b[1:], FEATURE_COLS)
                         .alias("prediction"))
    out_uri = out_uri or fresh_path(spark, "salary-scores")
    scored.write.mode("errorifexists").parquet(out_uri)
    return spark.read.parquet(out_uri)


def save_salary_model(spark: SparkSession, tables_dir: str, model_uri: str) -> None:
    """Fit the salary model on the keyed training split and save it in the new folder ``model_uri``."""
    train = with_split(complete_rows(spark, tables_dir)).where("is_train")
    regression.fit_linear(regression.assemble_features(train, FEATURE_COLS), regression.FEATURES,
                          LABEL).save(model_uri)


def estimate_missing_salaries(spark: SparkSession, tables_dir: str, model_uri: str) -> DataFrame:
    """Estimates of the saved model for staff rows without a Salary; nothing is fitted here.

    Rows that lack Age or Experience get no estimate and are left out.
    """
    rows = (read_table(spark, tables_dir, "employees").where(F.col(LABEL).isNull())
            .dropna(subset=FEATURE_COLS))
    model = LinearRegressionModel.load(model_uri)
    return regression.predict(model, regression.assemble_features(rows, FEATURE_COLS)).select(
        "emp_id", "batch_ts", *FEATURE_COLS, "prediction")


def missing_salary_estimates(spark: SparkSession, tables_dir: str, model_uri: str | None = None
                             ) -> DataFrame:
    """Fit and save the salary model, then estimate missing salaries with the saved one."""
    model_uri = model_uri or fresh_path(spark, "salary-model")
    save_salary_model(spark, tables_dir, model_uri)
    return estimate_missing_salaries(spark, tables_dir, model_uri)


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose Salary lies far from what the model expects for their Age and Experience.

    Far is more than one and a half times the distance between the deviations' quartiles below the
    first or above the third.
    """
    rows = complete_rows(spark, tables_dir)
    b = regression.model_row(regression.fit_linear(
        regression.assemble_features(rows, FEATURE_COLS), regression.FEATURES, LABEL))
    scored = (rows.withColumn("prediction", regression.linear_prediction(b[0], b[1:], FEATURE_COLS))
              .withColumn("deviation", F.col(LABEL) - F.col("prediction")))
    first, third = (value_at_rank(scored, "deviation", share) for share in (0.25, 0.75))
    reach = 1.5 * (third - first)
    return scored.where((F.col("deviation") < first - reach) | (F.col("deviation") > third + reach)).select(
        "emp_id", "batch_ts", *FEATURE_COLS, LABEL, "prediction", "deviation")


# --- steps of the regression, one job each ---------------------------------------------

def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows as (emp_id, batch_ts, features vector, Salary)."""
    rows = regression.assemble_features(complete_rows(spark, tables_dir), FEATURE_COLS)
    return rows.select("emp_id", "batch_ts", regression.FEATURES, LABEL)


def features_unpacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled vectors read back as (emp_id, f0, f1)."""
    vec = vector_to_array(regression.FEATURES)
    return assembled_features(spark, tables_dir).select("emp_id", vec[0].alias("f0"),
                                                        vec[1].alias("f1"))


ASSEMBLE_FEATURES_SQL = """
SELECT emp_id, Age::DOUBLE AS f0, Experience::DOUBLE AS f1 FROM employees
WHERE Age IS NOT NULL AND Experience IS NOT NULL AND Salary IS NOT NULL
"""


def split_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with their side of the keyed split."""
    return with_split(complete_rows(spark, tables_dir)).select("emp_id", "batch_ts", "is_train")


# DuckDB: complete rows with the keyed split.
SAMPLES_SQL = """
SELECT emp_id, batch_ts, Age AS x1, Experience AS x2, Salary AS y,
       ('0x' || substr(md5('42:' || emp_id::VARCHAR), 1, 8))::BIGINT % 100 < 60 AS is_train
FROM employees WHERE Age IS NOT NULL AND Experience IS NOT NULL AND Salary IS NOT NULL
"""
# DuckDB: the closed-form least-squares fit on the training rows.
OLS_SQL = f"""
SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
       (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2,
       my - b1 * m1 - b2 * m2 AS b0
FROM (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS s11, var_pop(x2) AS s22,
             covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
      FROM ({SAMPLES_SQL}) WHERE is_train)
"""
TRAIN_TEST_SPLIT_SQL = f"SELECT emp_id, batch_ts, is_train FROM ({SAMPLES_SQL})"
MISSING_SALARY_ESTIMATES_SQL = f"""
SELECT emp_id, batch_ts, Age, Experience, b0 + b1 * Age + b2 * Experience AS prediction
FROM employees, ({OLS_SQL}) WHERE Salary IS NULL AND Age IS NOT NULL AND Experience IS NOT NULL
"""
LINREG_FIT_SQL = f"SELECT b0, b1, b2 FROM ({OLS_SQL})"
SCORED_SQL = (f"SELECT s.emp_id, s.batch_ts, s.y AS Salary, b0 + b1 * x1 + b2 * x2 AS prediction "
              f"FROM ({SAMPLES_SQL}) s, ({OLS_SQL}) o WHERE NOT is_train")
LINREG_METRICS_SQL = (f"SELECT avg(abs(Salary - prediction)) AS mae, "
                      f"avg(pow(Salary - prediction, 2)) AS mse FROM ({SCORED_SQL})")
SALARY_REGRESSION_SQL = f"""
SELECT b0, b1, b2, (SELECT count(*) FROM ({SAMPLES_SQL}) WHERE is_train) AS n_train,
       count(*) AS n_test, avg(abs(Salary - prediction)) AS mae, avg(pow(Salary - prediction, 2)) AS mse
FROM ({SCORED_SQL}) s, ({OLS_SQL}) o GROUP BY b0, b1, b2
"""
SALARY_SCORING_ALL_SQL = f"""
SELECT s.emp_id, s.batch_ts, s.y AS Salary, s.is_train, b0 + b1 * x1 + b2 * x2 AS prediction
FROM ({SAMPLES_SQL}) s, ({OLS_SQL}) o
"""


def fitted_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients (b0, b1, b2) fitted on the keyed training split."""
    rows = with_split(complete_rows(spark, tables_dir)).where("is_train")
    model = regression.fit_linear(regression.assemble_features(rows, FEATURE_COLS),
                                  regression.FEATURES, LABEL)
    b = regression.model_row(model)
    return spark.createDataFrame([b], "b0 double, b1 double, b2 double")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with the training-split model's ``prediction``."""
    rows = with_split(complete_rows(spark, tables_dir))
    model = regression.fit_linear(
        regression.assemble_features(rows.where("is_train"), FEATURE_COLS),
        regression.FEATURES, LABEL)
    test = regression.assemble_features(rows.where("NOT is_train"), FEATURE_COLS)
    return regression.predict(model, test).select("emp_id", "batch_ts", LABEL, "prediction")


def holdout_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute and mean squared error on the held-out rows."""
    return regression.regression_errors(holdout_predictions(spark, tables_dir), LABEL)


def _samples_sql(x1: str = "Age", x2: str = "Experience", source: str = "employees",
                 where: str = "Age IS NOT NULL AND Experience IS NOT NULL AND Salary IS NOT NULL"
                 ) -> str:
    return (f"SELECT emp_id, {x1} AS x1, {x2} AS x2, Salary AS y, "
            f"('0x' || substr(md5('42:' || emp_id::VARCHAR), 1, 8))::BIGINT % 100 < 60 AS is_train "
            f"FROM {source} WHERE {where}")


def _moments_sql(rows: str, keys: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return (f"SELECT {sel}count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, "
            f"var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12, "
            f"covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y FROM ({rows}) {group}")


def _coef_sql(moments: str) -> str:
    return (f"SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1, "
            f"(s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, "
            f"my - b1 * m1 - b2 * m2 AS b0 FROM ({moments})")


def _keyed_regression_sql(samples: str) -> str:
    coef = _coef_sql(_moments_sql(f"SELECT * FROM ({samples}) WHERE is_train"))
    return (f"SELECT b0, b1, b2, n AS n_train, count(*) AS n_test, "
            f"avg(abs(y - (b0 + b1 * x1 + b2 * x2))) AS mae, "
            f"avg(pow(y - (b0 + b1 * x1 + b2 * x2), 2)) AS mse "
            f"FROM ({samples}) s, ({coef}) c WHERE NOT is_train GROUP BY b0, b1, b2, n")


SALARY_REGRESSION_IMPUTED_SQL = _keyed_regression_sql(_samples_sql(
    "coalesce(Age, m.a)", "coalesce(Experience, m.x)",
    "employees, (SELECT trunc(avg(Age))::INT AS a, trunc(avg(Experience))::INT AS x "
    "FROM employees) m", "Salary IS NOT NULL"))

LINREG_FIT_ITERATIVE_SQL = (f"SELECT b0, b1, b2, n AS n_rows "
                            f"FROM ({_coef_sql(_moments_sql(_samples_sql()))})")

SALARY_OUTLIERS_SQL = f"""
WITH d AS (SELECT e.emp_id, e.batch_ts, Age, Experience, Salary, b0 + b1 * Age + b2 * Experience AS prediction,
                  Salary - prediction AS deviation
           FROM employees e, ({LINREG_FIT_ITERATIVE_SQL})
           WHERE Age IS NOT NULL AND Experience IS NOT NULL AND Salary IS NOT NULL),
q AS (SELECT quantile_disc(deviation, 0.25) AS q1, quantile_disc(deviation, 0.75) AS q3 FROM d)
SELECT d.* FROM d, q WHERE deviation < q1 - 1.5 * (q3 - q1) OR deviation > q3 + 1.5 * (q3 - q1)
"""

_DEPT_ROWS_SQL = ("SELECT Dept, Age AS x1, Experience AS x2, Salary AS y FROM employees "
                  "WHERE Age IS NOT NULL AND Experience IS NOT NULL AND Salary IS NOT NULL "
                  "AND Dept IS NOT NULL")
SALARY_REGRESSION_BY_DEPT_SQL = f"""
WITH r AS ({_DEPT_ROWS_SQL}),
c AS ({_coef_sql(_moments_sql("SELECT * FROM r", "Dept"))}
      WHERE n >= 3 AND s11 > 0 AND s22 > 0 AND 1 - abs(s12) / sqrt(s11 * s22) > 1e-10)
SELECT c.Dept, c.n AS n_rows, b0, b1, b2, avg(pow(y - (b0 + b1 * x1 + b2 * x2), 2)) AS mse
FROM r JOIN c USING (Dept) GROUP BY c.Dept, c.n, b0, b1, b2
"""

_FOLD_ROWS_SQL = ("SELECT Age AS x1, Experience AS x2, Salary AS y, "
                  "(('0x' || substr(md5('42:' || emp_id::VARCHAR), 1, 8))::BIGINT % 5)::INT AS fold "
                  "FROM employees WHERE Age IS NOT NULL AND Experience IS NOT NULL "
                  "AND Salary IS NOT NULL")
SALARY_REGRESSION_CV_SQL = f"""
WITH r AS ({_FOLD_ROWS_SQL}),
t AS (SELECT k.range::INT AS model_fold, r.* FROM r, range(0, 5) k WHERE r.fold <> k.range),
c AS ({_coef_sql(_moments_sql("SELECT * FROM t", "model_fold"))})
SELECT r.fold, c.n AS n_train, count(*) AS n_test, avg(abs(y - (b0 + b1 * x1 + b2 * x2))) AS mae,
       avg(pow(y - (b0 + b1 * x1 + b2 * x2), 2)) AS mse
FROM r JOIN c ON r.fold = c.model_fold GROUP BY r.fold, c.n
"""
