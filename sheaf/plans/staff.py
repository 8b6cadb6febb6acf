"""Jobs over the staff change feed (``employees``): inspection, projection, filters,
missing values, aggregation and profiling.

Each job is a function of ``(spark, tables_dir)`` returning a lazy DataFrame. The
``*_SQL`` constants state the same results as DuckDB SQL over the tables registered as
views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import aggregates as agg
from sheaf.operators import columns, filters, missing, profiling
from sheaf.sources.tables import read_table

# The five staff values of a record, in table order.
STAFF_VALUES = ["Name", "Age", "Experience", "Salary", "Dept"]
# Numeric staff values.
STAFF_NUMBERS = ["Age", "Experience", "Salary"]
# Salary threshold of the low-salary filters.
SALARY_LIMIT = 35000
# Schema of the staff table.
STAFF_SCHEMA = ("emp_id bigint, Name string, Age int, Experience int, Salary int, "
                "Dept string, batch_ts timestamp")


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


# --- inspection -------------------------------------------------------------------------

def preview_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 staff rows, in no fixed order."""
    return profiling.preview(employees(spark, tables_dir), 20)


def describe_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every staff column except ``batch_ts``."""
    return profiling.describe(employees(spark, tables_dir),
                              ["emp_id", "Name", "Age", "Experience", "Salary", "Dept"])


DESCRIBE_SQL = """
WITH e AS (SELECT * FROM employees),
s AS (
  SELECT 'count' AS summary, count(emp_id)::VARCHAR AS emp_id, count(Name)::VARCHAR AS Name,
         count(Age)::VARCHAR AS Age, count(Experience)::VARCHAR AS Experience,
         count(Salary)::VARCHAR AS Salary, count(Dept)::VARCHAR AS Dept FROM e
  UNION ALL
  SELECT 'mean', avg(emp_id)::VARCHAR, avg(TRY_CAST(trim(Name) AS DOUBLE))::VARCHAR, avg(Age)::VARCHAR,
         avg(Experience)::VARCHAR, avg(Salary)::VARCHAR, avg(TRY_CAST(trim(Dept) AS DOUBLE))::VARCHAR FROM e
  UNION ALL
  SELECT 'stddev', stddev_samp(emp_id)::VARCHAR, stddev_samp(TRY_CAST(trim(Name) AS DOUBLE))::VARCHAR,
         stddev_samp(Age)::VARCHAR, stddev_samp(Experience)::VARCHAR, stddev_samp(Salary)::VARCHAR,
         stddev_samp(TRY_CAST(trim(Dept) AS DOUBLE))::VARCHAR FROM e
  UNION ALL
  SELECT 'min', min(emp_id)::VARCHAR, min(Name COLLATE "binary"), min(Age)::VARCHAR,
         min(Experience)::VARCHAR, min(Salary)::VARCHAR, min(Dept COLLATE "binary") FROM e
  UNION ALL
  SELECT 'max', max(emp_id)::VARCHAR, max(Name COLLATE "binary"), max(Age)::VARCHAR,
         max(Experience)::VARCHAR, max(Salary)::VARCHAR, max(Dept COLLATE "binary") FROM e)
SELECT * FROM s
"""


# --- projections ------------------------------------------------------------------------

def select_name_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the ``Name`` and ``Experience`` columns."""
    return columns.select_columns(employees(spark, tables_dir), "Name", "Experience")


SELECT_COLUMNS_SQL = "SELECT Name, Experience FROM employees"


def experience_in_two_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ``Experience After 2 Years`` = ``Experience + 2`` appended."""
    return columns.add_constant(employees(spark, tables_dir), "Experience After 2 Years",
                                "Experience", 2)


DERIVE_ADD_SQL = 'SELECT *, Experience + 2 AS "Experience After 2 Years" FROM employees'


def revised_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ``RevSalary`` = ``Salary * 1.1`` (unrounded double) appended."""
    return columns.scale(employees(spark, tables_dir), "RevSalary", "Salary", 1.1)


DERIVE_SCALE_SQL = "SELECT *, Salary * 1.1::DOUBLE AS RevSalary FROM employees"


def drop_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row without the ``Experience`` column."""
    return columns.drop_columns(employees(spark, tables_dir), "Experience")


DROP_COLUMN_SQL = "SELECT emp_id, Name, Age, Salary, Dept, batch_ts FROM employees"


def rename_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with ``Experience`` renamed ``Exp`` in place."""
    return columns.rename_column(employees(spark, tables_dir), "Experience", "Exp")


RENAME_COLUMN_SQL = ("SELECT emp_id, Name, Age, Experience AS Exp, Salary, Dept, batch_ts "
                     "FROM employees")


def nest_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, Age and Dept with ``Financials`` = struct(Salary, RevSalary)."""
    df = columns.scale(employees(spark, tables_dir), "RevSalary", "Salary", 1.1)
    return columns.nest(df, "Financials", ["Salary", "RevSalary"]).select(
        "Name", "Age", "Dept", "Financials")


NEST_STRUCT_SQL = """
SELECT Name, Age, Dept, {'Salary': Salary, 'RevSalary': Salary * 1.1::DOUBLE} AS Financials FROM employees
"""


# --- filters ----------------------------------------------------------------------------

def salary_at_most_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with ``Salary <= 35000``, the predicate given as SQL text."""
    return filters.where(employees(spark, tables_dir), f"Salary<={SALARY_LIMIT}")


FILTER_SQL_SQL = f"SELECT * FROM employees WHERE Salary <= {SALARY_LIMIT}"


def names_ages_at_most(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and Age of rows with ``Salary <= 35000``."""
    return filters.where_select(employees(spark, tables_dir), f"Salary<={SALARY_LIMIT}",
                                ["Name", "Age"])


FILTER_PROJECT_SQL = f"SELECT Name, Age FROM employees WHERE Salary <= {SALARY_LIMIT}"


def low_salary_over_thirty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with ``Salary <= 35000`` and ``Age > 30``."""
    return filters.where(employees(spark, tables_dir),
                         (F.col("Salary") <= SALARY_LIMIT) & (F.col("Age") > 30))


FILTER_AND_SQL = f"SELECT * FROM employees WHERE Salary <= {SALARY_LIMIT} AND Age > 30"


def salary_not_at_most(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where ``NOT (Salary <= 35000)`` is true; NULL salaries pass neither way."""
    return filters.where(employees(spark, tables_dir), ~(F.col("Salary") <= SALARY_LIMIT))


FILTER_NOT_SQL = f"SELECT * FROM employees WHERE NOT (Salary <= {SALARY_LIMIT})"


# --- missing values ---------------------------------------------------------------------

def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all five staff values present."""
    return missing.drop_missing(employees(spark, tables_dir), "any", subset=STAFF_VALUES)


DROPNA_ANY_SQL = ("SELECT * FROM employees WHERE Name IS NOT NULL AND Age IS NOT NULL AND "
                  "Experience IS NOT NULL AND Salary IS NOT NULL AND Dept IS NOT NULL")


def drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with at least one of the five staff values present."""
    return missing.drop_missing(employees(spark, tables_dir), "all", subset=STAFF_VALUES)


DROPNA_ALL_SQL = ("SELECT * FROM employees WHERE Name IS NOT NULL OR Age IS NOT NULL OR "
                  "Experience IS NOT NULL OR Salary IS NOT NULL OR Dept IS NOT NULL")


def keep_two_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with at least two of the five staff values present."""
    return missing.drop_missing(employees(spark, tables_dir), "any", min_present=2,
                                subset=STAFF_VALUES)


DROPNA_THRESH_SQL = ("SELECT * FROM employees WHERE (Name IS NOT NULL)::INT + (Age IS NOT NULL)::INT"
                     " + (Experience IS NOT NULL)::INT + (Salary IS NOT NULL)::INT"
                     " + (Dept IS NOT NULL)::INT >= 2")


def drop_missing_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with ``Experience`` present."""
    return missing.drop_missing(employees(spark, tables_dir), subset=["Experience"])


DROPNA_SUBSET_SQL = "SELECT * FROM employees WHERE Experience IS NOT NULL"


def fill_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL text values (Name, Dept) replaced by ``Missing``."""
    return missing.fill_missing(employees(spark, tables_dir), "Missing")


FILLNA_STRING_SQL = ("SELECT emp_id, coalesce(Name, 'Missing') AS Name, Age, Experience, Salary, "
                     "coalesce(Dept, 'Missing') AS Dept, batch_ts FROM employees")


def fill_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL numeric values replaced by -1, types kept."""
    return missing.fill_missing(employees(spark, tables_dir), -1)


FILLNA_NUMERIC_SQL = ("SELECT emp_id, Name, coalesce(Age, -1) AS Age, coalesce(Experience, -1) "
                      "AS Experience, coalesce(Salary, -1) AS Salary, Dept, batch_ts FROM employees")


def impute_staff_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ImputedAge/Experience/Salary`` copies with gaps filled by the truncated mean."""
    return missing.impute_mean(employees(spark, tables_dir), STAFF_NUMBERS)


IMPUTE_MEAN_SQL = """
SELECT *, coalesce(Age, trunc((SELECT avg(Age) FROM employees))::INT) AS ImputedAge,
          coalesce(Experience, trunc((SELECT avg(Experience) FROM employees))::INT) AS ImputedExperience,
          coalesce(Salary, trunc((SELECT avg(Salary) FROM employees))::INT) AS ImputedSalary
FROM employees
"""


# --- aggregation ------------------------------------------------------------------------

def dept_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept (NULL its own group): sums of Age, Experience and Salary as bigint."""
    return agg.group_sum(employees(spark, tables_dir), ["Dept"], STAFF_NUMBERS)


GROUP_SUM_SQL = ("SELECT Dept, sum(Age)::BIGINT AS sum_Age, sum(Experience)::BIGINT AS sum_Experience, "
                 "sum(Salary)::BIGINT AS sum_Salary FROM employees GROUP BY Dept")


def dept_max_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept: the highest salary."""
    return agg.group_max(employees(spark, tables_dir), ["Dept"], "Salary")


GROUP_MAX_SQL = "SELECT Dept, max(Salary) AS max_Salary FROM employees GROUP BY Dept"


def total_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the sum of all salaries (NULL when there are none)."""
    return agg.aggregate(employees(spark, tables_dir), {"Salary": "sum"})


GLOBAL_SUM_SQL = "SELECT sum(Salary)::BIGINT AS sum_Salary FROM employees"


def dept_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept: rows, salaries present, total, mean, lowest and highest salary."""
    return agg.value_summary(employees(spark, tables_dir), ["Dept"], "Salary")


DEPT_SALARY_SUMMARY_SQL = """
SELECT Dept, count(*) AS n_rows, count(Salary) AS n_salary, sum(Salary)::BIGINT AS sum_Salary,
       avg(Salary) AS avg_Salary, min(Salary) AS min_Salary, max(Salary) AS max_Salary
FROM employees GROUP BY Dept
"""


def dept_sums_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept: sums of Age, Experience and Salary after filling gaps with whole-table
    means truncated toward zero."""
    return agg.group_sum_imputed(employees(spark, tables_dir), ["Dept"], STAFF_NUMBERS)


DEPT_SUM_IMPUTED_SQL = """
WITH m AS (SELECT trunc(avg(Age))::INT AS a, trunc(avg(Experience))::INT AS x,
                  trunc(avg(Salary))::INT AS s FROM employees)
SELECT Dept, sum(coalesce(Age, m.a))::BIGINT AS sum_ImputedAge,
       sum(coalesce(Experience, m.x))::BIGINT AS sum_ImputedExperience,
       sum(coalesce(Salary, m.s))::BIGINT AS sum_ImputedSalary
FROM employees, m GROUP BY Dept
"""


def dept_top_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows holding their Dept's highest salary (NULL Dept its own group); ties stay."""
    return agg.rows_at_group_max(employees(spark, tables_dir), ["Dept"], "Salary")


DEPT_TOP_EARNERS_SQL = """
SELECT e.* FROM employees e
JOIN (SELECT Dept, max(Salary) AS m FROM employees GROUP BY Dept) t
  ON e.Dept IS NOT DISTINCT FROM t.Dept AND e.Salary = t.m
"""


def salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept: ``n`` salaries and approximate quartiles ``p25``, ``p50``, ``p75``.

    Each quartile is a salary from the group whose rank is within 1/10000 of ``n`` of the
    exact rank; the quantile sketches merge across tasks, so a hot Dept is no problem.
    """
    df = employees(spark, tables_dir).where(F.col("Salary").isNotNull())
    q = F.percentile_approx("Salary", [0.25, 0.5, 0.75], 10000)
    return (df.groupBy("Dept").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
              .select("Dept", "n", *[F.col("_q")[i].alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75"])]))


def distinct_names_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Dept: estimated number of distinct non-NULL names (HyperLogLog++, 1% rsd)."""
    return (employees(spark, tables_dir).groupBy("Dept")
            .agg(F.approx_count_distinct("Name", rsd=0.01).alias("n_names_approx")))


# --- profiling --------------------------------------------------------------------------

def staff_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, NULLs and distinct present values."""
    return profiling.null_profile(employees(spark, tables_dir))


STAFF_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM employees"
    for c in ["emp_id", "Name", "Age", "Experience", "Salary", "Dept", "batch_ts"])


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pattern of missing staff values (1 Name, 2 Age, 4 Experience, 8 Salary,
    16 Dept)."""
    return profiling.null_pattern_counts(employees(spark, tables_dir), STAFF_VALUES)


NULL_PATTERN_COUNTS_SQL = """
SELECT ((Name IS NULL)::INT + 2 * (Age IS NULL)::INT + 4 * (Experience IS NULL)::INT
        + 8 * (Salary IS NULL)::INT + 16 * (Dept IS NULL)::INT)::INT AS missing_mask,
       count(*) AS n_rows
FROM employees GROUP BY 1
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, with ``n_copies``."""
    return profiling.duplicate_rows(employees(spark, tables_dir))


DUPLICATE_EMPLOYEE_ROWS_SQL = """
SELECT emp_id, Name, Age, Experience, Salary, Dept, batch_ts, count(*) AS n_copies
FROM employees GROUP BY ALL HAVING count(*) >= 2
"""


def dedupe_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once; versions with different ``batch_ts`` all stay."""
    return profiling.distinct_rows(employees(spark, tables_dir))


EMPLOYEE_DEDUPE_SQL = "SELECT DISTINCT * FROM employees"
