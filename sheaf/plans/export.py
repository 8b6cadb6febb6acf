"""Jobs that turn staff records into nested JSON Lines files.

A JSON export writes one object per line, leaves NULL fields out and writes a struct
of NULLs as ``{}``. The written folder is read back with a fixed schema, so what a job
returns is exactly what landed in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans.lookup import RAISE_FACTOR, RECORD_SCHEMA, SALARY_LIMIT_EXPORT, enrich
from sheaf.plans.staff import STAFF_SCHEMA
from sheaf.session import fresh_path
from sheaf.sources.files import read_csv, read_json, write_json
from sheaf.sources.tables import read_table


def enrich_csv_to_json(spark: SparkSession, staff_uri: str, dept_uri: str, out_uri: str,
                       overwrite: bool = False, key: str = "Dept",
                       factor: float = RAISE_FACTOR) -> DataFrame:
    """Read staff and department CSV (header, inferred types), enrich and write JSON.

    Records are matched on ``key`` and carry ``RevSalary = Salary * factor``. The output
    folder must not exist unless ``overwrite`` is set, and may not hold either input.
    Returns the written records read back with :data:`RECORD_SCHEMA` (for the default
    key).
    """
    staff = read_csv(spark, staff_uri)
    dept = read_csv(spark, dept_uri)
    write_json(enrich(staff, dept, key=key, factor=factor), out_uri, overwrite=overwrite,
               inputs=[staff_uri, dept_uri])
    schema = RECORD_SCHEMA if key == "Dept" else RECORD_SCHEMA.replace("Dept string", f"`{key}` string")
    return read_json(spark, out_uri, schema)


def high_earners_to_json(spark: SparkSession, tables_dir: str, out_uri: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Staff earning above 35000 as enriched JSON records, read back from the files."""
    out_uri = out_uri or fresh_path(spark, "high-earners-json")
    staff = read_table(spark, tables_dir, "employees").where(
        F.col("Salary") > SALARY_LIMIT_EXPORT)
    dept = read_table(spark, tables_dir, "departments")
    write_json(enrich(staff, dept), out_uri, overwrite=overwrite,
               inputs=[f"{tables_dir}/employees.parquet", f"{tables_dir}/departments.parquet"])
    return read_json(spark, out_uri, RECORD_SCHEMA)


def flatten_records(records: DataFrame) -> DataFrame:
    """Records with the Financials struct spread into Salary and RevSalary columns."""
    return records.select("Name", "Age", "Dept", "Manager",
                          F.col("Financials.Salary").alias("Salary"),
                          F.col("Financials.RevSalary").alias("RevSalary"))


HIGH_EARNER_RECORDS_SQL = """
SELECT e.Name, e.Age, e.Dept, d.Manager,
       {'Salary': e.Salary, 'RevSalary': e.Salary * 1.1::DOUBLE} AS Financials
FROM employees e JOIN departments d ON e.Dept = d.Dept WHERE e.Salary > 35000
"""

HIGH_EARNERS_FLAT_SQL = """
SELECT e.Name, e.Age, e.Dept, d.Manager, e.Salary, e.Salary * 1.1::DOUBLE AS RevSalary
FROM employees e JOIN departments d ON e.Dept = d.Dept WHERE e.Salary > 35000
"""


def staff_to_json(spark: SparkSession, tables_dir: str, out_uri: str | None = None) -> DataFrame:
    """Write every staff row as JSON Lines into a new folder (failing if it exists) and
    return the rows read back with the staff schema."""
    out_uri = out_uri or fresh_path(spark, "staff-json")
    write_json(read_table(spark, tables_dir, "employees"), out_uri)
    return read_json(spark, out_uri, STAFF_SCHEMA)


def staff_json_replaced(spark: SparkSession, tables_dir: str, out_uri: str | None = None
                        ) -> DataFrame:
    """Write every staff row as JSON, then replace that output with the rows earning
    above 35000 (overwrite); return what the folder holds afterwards."""
    out_uri = out_uri or fresh_path(spark, "staff-json")
    staff = read_table(spark, tables_dir, "employees")
    write_json(staff, out_uri)
    write_json(staff.where(F.col("Salary") > SALARY_LIMIT_EXPORT), out_uri, overwrite=True)
    return read_json(spark, out_uri, STAFF_SCHEMA)


def staff_json_readback(spark: SparkSession, tables_dir: str, out_uri: str | None = None
                        ) -> DataFrame:
    """Write staff rows as JSON, then read back every ``*.json`` file below the folder
    with the fixed staff schema."""
    out_uri = out_uri or fresh_path(spark, "staff-json")
    write_json(read_table(spark, tables_dir, "employees"), out_uri)
    return read_json(spark, out_uri, STAFF_SCHEMA, recursive=True)


STAFF_ROWS_SQL = "SELECT * FROM employees"
HIGH_EARNER_ROWS_SQL = "SELECT * FROM employees WHERE Salary > 35000"
