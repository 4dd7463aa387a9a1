"""Predefined reports and job runs. Each takes a SparkSession and a source location and returns a DataFrame.

Queries that write data create a new store in the cluster's shared directory and return the data read back from it.
Each module has a companion `_sql` module with the reference SQL that the tests compare against.
"""

from datetime import date

# Default as-of date for the reports. No report depends on the system clock.
REPORT_DATE = date(2026, 8, 22)
