"""Named analyses.

Each analysis is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns
its result lazily.  Where SQL can state the same result, a DuckDB query sits
beside the function as a ``*_SQL`` constant over views named after the tables;
the test suite compares the two.  ``tickmeter.plans.jobs`` wraps the analyses
as batch jobs over raw files with an output location.
"""
