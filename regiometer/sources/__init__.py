"""Readers for tables, CSV files, workbooks and pages of a statistics table."""
