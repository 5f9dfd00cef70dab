"""Spark jobs, with one package per subject area.

A job is a function of `(spark, input_dir)` that returns its result as a DataFrame. Jobs that write
output also take an `output_dir`, which defaults to a new folder in `spark.checkpoint.dir`. Each
package's `sql` module has equivalent DuckDB queries that the tests use as a reference.
"""
