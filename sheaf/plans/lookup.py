"""Jobs joining staff rows to the department lookup (``departments``).

The lookup is exact: case, spaces and Unicode count, a NULL Dept matches nothing, and
a department listed twice matches twice. The lookup side is broadcast behind a row-count
check, so a hot department never concentrates in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import columns, joins, profiling
from sheaf.sources.tables import read_table

# The nested output record: staff fields, the manager and a Financials struct.
RECORD_SCHEMA = ("Name string, Age int, Dept string, Manager string, "
                 "Financials struct<Salary:int,RevSalary:double>")
# Raise applied to salaries in the exported records.
RAISE_FACTOR = 1.1
# Salaries above this count as high earners in the export.
SALARY_LIMIT_EXPORT = 35000


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def enrich(staff: DataFrame, dept: DataFrame, keep: list[str] | tuple = (),
           key: str = "Dept", factor: float = RAISE_FACTOR) -> DataFrame:
    """Staff rows as nested records: Name, Age, the ``key`` column, Manager and
    Financials{Salary, RevSalary = Salary * factor}, after any ``keep`` columns.

    Matching on ``key`` is exact; Experience, Location and other columns do not reach
    the output, and unmatched rows drop.
    """
    df = columns.scale(staff, "RevSalary", "Salary", factor)
    df = columns.nest(df, "Financials", ["Salary", "RevSalary"])
    df = joins.lookup(df, dept.select(key, "Manager"), key)
    return df.select(*keep, "Name", "Age", key, "Manager", "Financials")


def enriched_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff row's raised salary and manager, as nested records."""
    return enrich(read_table(spark, tables_dir, "employees"), departments(spark, tables_dir))


ENRICHED_FLAT_SQL = """
SELECT e.Name, e.Age, e.Dept, d.Manager, e.Salary, e.Salary * 1.1::DOUBLE AS RevSalary
FROM employees e JOIN departments d ON e.Dept = d.Dept
"""


def staff_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and Dept of each staff row with the department's Manager and Location."""
    staff = read_table(spark, tables_dir, "employees").select("Name", "Dept")
    return joins.lookup(staff, departments(spark, tables_dir), "Dept").select(
        "Name", "Dept", "Manager", "Location")


LOOKUP_JOIN_SQL = ("SELECT e.Name, e.Dept, d.Manager, d.Location FROM employees e "
                   "JOIN departments d ON e.Dept = d.Dept")


def unmatched_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dept values (NULL as one row) of staff rows the lookup would drop, with counts."""
    staff = read_table(spark, tables_dir, "employees").select("Dept")
    missed = joins.unmatched(staff, departments(spark, tables_dir), "Dept")
    return missed.groupBy("Dept").agg(F.count(F.lit(1)).alias("n_rows"))


UNMATCHED_DEPT_ROWS_SQL = """
SELECT Dept, count(*) AS n_rows FROM employees e
WHERE Dept IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.Dept = e.Dept)
GROUP BY Dept
"""


def repeated_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department names listed more than once in the lookup, with ``n_rows``."""
    return profiling.duplicate_keys(departments(spark, tables_dir), "Dept")


DUPLICATE_LOOKUP_KEYS_SQL = ("SELECT Dept, count(*) AS n_rows FROM departments GROUP BY Dept "
                             "HAVING count(*) >= 2")


def location_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Location of matched rows: rows, salary total and raised-salary total."""
    staff = read_table(spark, tables_dir, "employees").select("Dept", "Salary")
    matched = joins.lookup(staff, departments(spark, tables_dir).select("Dept", "Location"),
                           "Dept")
    return matched.groupBy("Location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("Salary").alias("sum_Salary"),
        F.sum(F.col("Salary") * F.lit(RAISE_FACTOR)).alias("sum_RevSalary"))


LOCATION_PAYROLL_SQL = """
SELECT d.Location, count(*) AS n_rows, sum(e.Salary)::BIGINT AS sum_Salary,
       sum(e.Salary * 1.1::DOUBLE) AS sum_RevSalary
FROM employees e JOIN departments d ON e.Dept = d.Dept GROUP BY d.Location
"""


def manager_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Manager of matched rows: rows and distinct employees."""
    staff = read_table(spark, tables_dir, "employees").select("emp_id", "Dept")
    matched = joins.lookup(staff, departments(spark, tables_dir).select("Dept", "Manager"),
                           "Dept")
    return matched.groupBy("Manager").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.countDistinct("emp_id").alias("n_employees"))


MANAGER_HEADCOUNT_SQL = """
SELECT d.Manager, count(*) AS n_rows, count(DISTINCT e.emp_id) AS n_employees
FROM employees e JOIN departments d ON e.Dept = d.Dept GROUP BY d.Manager
"""
