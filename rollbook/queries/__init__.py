"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the input directory, and returns a DataFrame. Queries that write
take an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds DuckDB reference implementations of most queries, used by the tests.
"""
