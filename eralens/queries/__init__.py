"""Predefined queries over the stored tables.

Each query takes a Spark session and the directory containing the tables, and returns a DataFrame.
Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the
job's output; that directory lasts until the application exits.

Where a result can be expressed in plain SQL, a ``..._SQL`` constant next to the function holds
the DuckDB equivalent. The tests use it as an independent reference implementation.
"""
