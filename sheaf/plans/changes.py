"""Jobs over the staff change feed as versions: current state, point-in-time snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.operators.versions import as_of, latest_per_key, validity_periods
from sheaf.session import fresh_path
from sheaf.sources.parts import merge_parts, read_parts, with_part
from sheaf.sources.tables import read_table

# Point in time for the staff snapshot.
SNAPSHOT_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def current_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's latest version (greatest ``batch_ts``), in one aggregation."""
    return latest_per_key(read_table(spark, tables_dir, "employees"), "emp_id", "batch_ts")


CURRENT_STAFF_SQL = """
SELECT DISTINCT e.* FROM employees e
JOIN (SELECT emp_id, max(batch_ts) AS t FROM employees GROUP BY emp_id) m
  ON e.emp_id = m.emp_id AND e.batch_ts = m.t
"""


def staff_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's record as it stood at 2026-07-01 00:00 UTC."""
    return as_of(read_table(spark, tables_dir, "employees"), "emp_id", "batch_ts", SNAPSHOT_AT)


STAFF_AS_OF_SQL = """
SELECT DISTINCT e.* FROM employees e
JOIN (SELECT emp_id, max(batch_ts) AS t FROM employees
      WHERE batch_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY emp_id) m
  ON e.emp_id = m.emp_id AND e.batch_ts = m.t
"""


# Where the feed is cut into the batches that the merging jobs apply one by one.
BATCH_CUTS = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (5, 9)]


def change_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """The feed's rows by extraction time, cut at :data:`BATCH_CUTS`."""
    for start, end in zip([None, *BATCH_CUTS], [*BATCH_CUTS, None]):
        batch = feed if start is None else feed.where(F.col("batch_ts") >= start)
        yield batch if end is None else batch.where(F.col("batch_ts") < end)


def merge_current_staff(spark: SparkSession, batch: DataFrame, table_uri: str) -> None:
    """Merge change rows into the saved table of each employee's latest version.

    The version with the greatest ``batch_ts`` wins, whichever batch brings it, so late batches,
    repeated ones and any order give the same table. Only parts with an employee of the batch are
    rewritten.
    """
    latest = lambda rows: latest_per_key(rows, "emp_id", "batch_ts")
    merge_parts(spark, table_uri, with_part(latest(batch), "emp_id"), latest)


def upsert_change_batches(spark: SparkSession, tables_dir: str, table_uri: str | None = None
                          ) -> DataFrame:
    """Merge the staff feed, batch by batch, into the current table at ``table_uri``; return it.

    What the table already holds stays: a later run adds to it.
    """
    feed = read_table(spark, tables_dir, "employees")
    table_uri = table_uri or fresh_path(spark, "current-staff")
    for batch in change_batches(feed):
        merge_current_staff(spark, batch, table_uri)
    return read_parts(spark, table_uri, feed.schema).drop("part")


def merge_staff_history(spark: SparkSession, batch: DataFrame, table_uri: str) -> None:
    """Merge change rows into the saved history of every employee's versions.

    A version holds from its ``batch_ts`` to that of the employee's next one. A late version takes
    its place between its neighbours, whose periods end or begin there from then on; a repeated one
    changes nothing. Only parts with an employee of the batch are rewritten.
    """
    versions = with_part(batch.withColumnRenamed("batch_ts", "valid_from"), "emp_id")
    merge_parts(spark, table_uri, versions.withColumn("valid_to", F.lit(None).cast("timestamp")),
                lambda rows: validity_periods(rows, "emp_id", "valid_from", "valid_to"))


def staff_history(spark: SparkSession, tables_dir: str, table_uri: str | None = None) -> DataFrame:
    """From when until when each version of every employee's record held, merged batch by batch.

    The latest batch is applied first, so the others correct periods that are already saved.
    """
    feed = read_table(spark, tables_dir, "employees")
    table_uri = table_uri or fresh_path(spark, "staff-history")
    for batch in reversed([*change_batches(feed)]):
        merge_staff_history(spark, batch, table_uri)
    schema = StructType([*feed.drop("batch_ts").schema.fields]).add("valid_from", "timestamp").add(
        "valid_to", "timestamp")
    return read_parts(spark, table_uri, schema).drop("part")


STAFF_HISTORY_SQL = """
SELECT * EXCLUDE (batch_ts), batch_ts AS valid_from,
       lead(batch_ts) OVER (PARTITION BY emp_id ORDER BY batch_ts) AS valid_to
FROM (SELECT DISTINCT * FROM employees)
"""


def current_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per Dept in the current staff table (each employee's latest version;
    NULL Dept its own group), with their current salary total."""
    current = current_staff(spark, tables_dir)
    return current.groupBy("Dept").agg(F.count(F.lit(1)).alias("n_employees"),
                                       F.sum("Salary").alias("sum_Salary"))


CURRENT_HEADCOUNT_SQL = f"""
SELECT Dept, count(*) AS n_employees, sum(Salary)::BIGINT AS sum_Salary
FROM ({CURRENT_STAFF_SQL}) GROUP BY Dept
"""


def monthly_payroll(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Headcount and salary total per department at the end of each month of ``year``.

    An employee counts with the latest version delivered before the month's end. Every version that
    is a month's last adds to its department from that month on and is taken out when the next one
    comes in, so the totals are running sums of few rows and no employee is copied to every month.
    """
    feed = read_table(spark, tables_dir, "employees")
    day = F.floor(F.unix_micros("batch_ts") / 86_400_000_000).cast("int")  # in UTC in any session
    date = F.date_add(F.lit("1970-01-01").cast("date"), day)
    month = F.greatest((F.year(date) - year) * 12 + F.month(date), F.lit(1))
    last = (feed.select("emp_id", month.alias("month"), F.struct("batch_ts", "Dept", "Salary").alias("row"))
            .where(F.col("month") <= 12).groupBy("emp_id", "month").agg(F.max("row").alias("row")))
    until = F.lead("month").over(Window.partitionBy("emp_id").orderBy("month"))
    held = last.select("row.Dept", "row.Salary", F.array(
        F.struct("month", F.lit(1).alias("sign")), F.struct(until.alias("month"), F.lit(-1).alias("sign"))
    ).alias("moves"))
    moves = (held.select("Dept", "Salary", F.inline("moves")).where(F.col("month").isNotNull())
             .groupBy("Dept", "month").agg(
                 F.sum("sign").alias("n"), F.sum(F.when(F.col("Salary").isNotNull(), F.col("sign"))).alias("n_paid"),
                 F.sum(F.col("sign") * F.col("Salary").cast("long")).alias("pay")))
    # A row of nothing per department and month, so that quiet months carry the sums on.
    quiet = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("n", "n_paid", "pay")))
    months = moves.select("Dept").distinct().select(
        "Dept", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), quiet.alias("none")).select(
        "Dept", "month", "none.*")
    so_far = Window.partitionBy("Dept").orderBy("month")
    totals = moves.unionByName(months).groupBy("Dept", "month").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_paid", "pay"))).select(
        "Dept", "month", *(F.sum(c).over(so_far).alias(c) for c in ("n", "n_paid", "pay")))
    return totals.where(F.col("n") > 0).select(
        F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month"), "Dept",
        F.col("n").alias("n_employees"), F.when(F.col("n_paid") > 0, F.col("pay")).alias("sum_Salary"))


MONTHLY_PAYROLL_SQL = """
WITH m AS (SELECT make_date(2026, i::INT, 1) AS month,
                  (make_date(2026, i::INT, 1) + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS ends
           FROM range(1, 13) t(i)),
v AS (SELECT m.month, e.*, row_number() OVER (PARTITION BY m.month, emp_id ORDER BY batch_ts DESC) AS r
      FROM m JOIN employees e ON e.batch_ts < m.ends)
SELECT month, Dept, count(*) AS n_employees, sum(Salary)::BIGINT AS sum_Salary
FROM v WHERE r = 1 GROUP BY month, Dept
"""


# The dates that the report of changes compares.
COMPARED_AT = (dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), SNAPSHOT_AT)
STAFF_VALUES = ["Name", "Age", "Experience", "Salary", "Dept"]


def staff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees added or changed between 1 April and 1 July 2026, with their values before and after.

    Both records come from one aggregation. An employee whose values changed and changed back isn't
    listed.
    """
    feed = read_table(spark, tables_dir, "employees")
    row = F.struct("batch_ts", F.struct(*STAFF_VALUES).alias("row"))
    records = feed.groupBy("emp_id").agg(*(
        F.max(F.when(F.col("batch_ts") <= at, row)).alias(name)
        for name, at in zip(("old", "new"), COMPARED_AT))).where(F.col("new").isNotNull())
    differing = F.filter(F.array(*(
        F.when(~F.col(f"old.row.{c}").eqNullSafe(F.col(f"new.row.{c}")), c) for c in STAFF_VALUES)),
        lambda c: c.isNotNull())
    added = F.col("old").isNull()
    return records.select(
        "emp_id", F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, differing).alias("fields"), F.col("old.row").alias("before"),
        F.col("new.row").alias("after")).where((F.col("change") == "added") | (F.size("fields") > 0))


STAFF_CHANGES_SQL = """
WITH o AS (SELECT emp_id, {'Name': Name, 'Age': Age, 'Experience': Experience, 'Salary': Salary, 'Dept': Dept} AS v
           FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY batch_ts DESC) AS r FROM employees
                 WHERE batch_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE r = 1),
n AS (SELECT emp_id, {'Name': Name, 'Age': Age, 'Experience': Experience, 'Salary': Salary, 'Dept': Dept} AS v
      FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY batch_ts DESC) AS r FROM employees
            WHERE batch_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00') WHERE r = 1),
b AS (SELECT n.emp_id, o.emp_id IS NULL AS added, o.v AS before, n.v AS after FROM n LEFT JOIN o USING (emp_id))
SELECT emp_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN NOT added THEN list_filter([
           CASE WHEN before.Name IS DISTINCT FROM after.Name THEN 'Name' END,
           CASE WHEN before.Age IS DISTINCT FROM after.Age THEN 'Age' END,
           CASE WHEN before.Experience IS DISTINCT FROM after.Experience THEN 'Experience' END,
           CASE WHEN before.Salary IS DISTINCT FROM after.Salary THEN 'Salary' END,
           CASE WHEN before.Dept IS DISTINCT FROM after.Dept THEN 'Dept' END], lambda c: c IS NOT NULL) END AS fields,
       before, after
FROM b WHERE added OR before IS DISTINCT FROM after
"""
