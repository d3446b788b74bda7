"""Batch jobs: each takes a SparkSession and an input root, and returns a DataFrame.

Jobs that publish files also take ``output_root``. If it is omitted, they write to a temporary
directory that exists for the lifetime of the Spark application.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
