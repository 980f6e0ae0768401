"""Predefined reports. Each takes a SparkSession and the input directory and returns a DataFrame.

Reports that run a job use a scratch workspace that lasts as long as the Spark application; use
`morrowatt.plans` or the CLI to persist job outputs. The `*_sql` modules contain equivalent DuckDB
SQL queries, which the tests use as a reference.
"""

from datetime import date

# Default run date for the day-ahead reports.
DEFAULT_AS_OF = date(2025, 11, 25)
