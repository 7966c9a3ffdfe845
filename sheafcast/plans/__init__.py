"""Batch jobs that read tables from a data directory, apply operators and return the result.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB SQL reference queries for the
corresponding job module, which the tests use to compute expected results.
"""
