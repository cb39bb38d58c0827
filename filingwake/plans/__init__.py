"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB SQL queries, which the
tests use as reference implementations.
"""
