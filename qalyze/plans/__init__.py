"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``), reads only what it needs and returns the result DataFrame.
Reference SQL (DuckDB dialect, over views named after the tables) sits next to the jobs that
have a fixed answer; the tests compare both."""
