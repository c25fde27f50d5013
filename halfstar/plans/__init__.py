"""Predefined batch jobs over a directory of the service's tables.

Each job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules contain the DuckDB reference queries that the tests compare against.
"""
