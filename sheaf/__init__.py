"""sheaf: batch and streaming staff-records and text analytics as Spark DataFrame jobs.

The package is organised the way a Spark job is read:

* ``sheaf.sources``   - reading and writing files and tables (CSV, text, JSON, Parquet,
  versioned snapshot tables).
* ``sheaf.functions`` - column expressions (tokens, hash buckets, CSV field rules,
  Python-literal formatting) that stay inside Spark's JVM code generation.
* ``sheaf.operators`` - ``DataFrame -> DataFrame`` building blocks (projection, filters,
  missing values, lookups, aggregation, profiling, word counts, regression, change feeds).
* ``sheaf.plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
* ``sheaf.streaming`` - the Structured Streaming jobs.
"""

__version__ = "0.1.0"
