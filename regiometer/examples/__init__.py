"""Usage examples that apply each operator in isolation to a full source table.

Start here when building a job for a new indicator. Every example is a function that takes
`(spark, input_dir)`, and the `sql` module provides the equivalent DuckDB query.
"""
