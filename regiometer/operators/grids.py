"""Select and reshape spreadsheet cells by `row_no` and `col_no`, both zero-based from A1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    inline,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from regiometer.functions.numbers import parse_number


def slice_grid(cells: DataFrame, rows: Sequence[int], cols: Sequence[int]) -> DataFrame:
    """Return the cells in the given rows and columns of every sheet."""
    return cells.filter(
        F.col("row_no").isin(list(rows)) & F.col("col_no").isin(list(cols))
    )


def first_rows(cells: DataFrame, n: int, skip_rows: int = 0) -> DataFrame:
    """Return the cells in the first `n` rows of every sheet, after `skip_rows` title rows."""
    return cells.filter(F.col("row_no").between(skip_rows, skip_rows + n - 1))


def extract_named_columns(
    cells: DataFrame, sheet_keys: Sequence[str], columns: Mapping[str, int]
) -> DataFrame:
    """Pivot the selected cells into named columns, one row per sheet row that has any of them."""
    selected = cells.filter(F.col("col_no").isin(list(columns.values())))
    fields = [
        F.max(when(F.col("col_no") == position, F.col("cell"))).alias(name)
        for name, position in columns.items()
    ]
    return selected.groupBy(*sheet_keys, "row_no").agg(*fields)


def promote_header_row(
    cells: DataFrame,
    sheet_keys: Sequence[str],
    header_row: int,
    rows: Sequence[int],
    cols: Sequence[int],
    label_col: int = 0,
) -> DataFrame:
    """Convert a cell range with years in `header_row` and labels in `label_col` to long format.

    Returns `row_no`, `sheet_name`, `label`, `col_no`, `year` and `cell` for every labelled row and
    every column with a numeric header; `cell` is null for missing cells. Each sheet's range is
    collected into a single row, bounded by `rows` and `cols`, so only one shuffle is needed.
    """
    row = F.col("row_no")
    col = F.col("col_no")
    cell = F.col("cell")
    year = parse_number(cell, "int")
    is_header = row == header_row
    is_label = col == label_col
    label = when(is_label & ~is_header, struct(row, "sheet_name", cell.alias("label")))
    header = when(
        is_header & ~is_label & year.isNotNull(), struct(col, year.alias("year"))
    )
    position = struct(row, col)
    blocks = (
        slice_grid(cells, [header_row, *rows], [label_col, *cols])
        .groupBy(*sheet_keys)
        .agg(
            collect_list(label).alias("labels"),
            collect_list(header).alias("headings"),
            map_from_entries(collect_list(struct(position, cell))).alias("cells"),
        )
    )
    return (
        blocks.select(*sheet_keys, "headings", "cells", inline("labels"))
        .select("*", inline("headings"))
        .withColumn("cell", try_element_at("cells", position))
        .drop("headings", "cells")
    )
