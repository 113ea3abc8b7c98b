"""Every report and job, exposed as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` holds the input tables and is never modified. Jobs run in full against a scratch
store, so these functions also serve as dry runs that show what a job would do.

Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB
query. It is an independent reference implementation, and the tests compare the two.
"""
