"""tickmeter: Spark-native analytics for metered trip records and daily price series.

The package is organised by layer:

* ``functions``  – column expressions (parsing, calendar parts, bins);
* ``sources``    – readers for the CSV layouts, Parquet tables and file listings;
* ``operators``  – DataFrame -> DataFrame transformations (cleaning, windows, statistics);
* ``ml``         – Spark ML fits and their reports as DataFrames;
* ``plans``      – named analyses over a data folder, plus batch-job entry points;
* ``streaming``  – Structured Streaming ingest and incremental results.
"""

__version__ = "0.1.0"
