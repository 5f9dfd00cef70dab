"""Selecting, renaming, pivoting and unpivoting columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, min_by, size, split

from regiometer.functions.columns import named
from regiometer.functions.text import slugify
from regiometer.operators.quality import require_columns


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns in order (all columns by default), excluding those in `drop`."""
    names = df.columns if keep is None else keep
    return require_columns(df, names).select(
        [named(name) for name in names if name not in drop]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def add_constants(df: DataFrame, **values: object) -> DataFrame:
    """Add literal columns, such as the geographic level or period."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def slugify_dimensions(df: DataFrame, prefix: str = "dim_") -> DataFrame:
    """Convert values to portal slugs in every string column whose name starts with `prefix`."""
    names = [
        name
        for name, dtype in df.dtypes
        if name.startswith(prefix) and dtype == "string"
    ]
    return df.withColumns({name: slugify(named(name)) for name in names})


def split_header(df: DataFrame, column: str, names: Sequence[str | None]) -> DataFrame:
    """Replace a pipe-delimited label with one column per part, skipping parts named `None`.

    Rows with a different number of parts belong to another layout and are dropped.
    """
    parts = split(column, r"\|")
    dimensions = {name: get(parts, index) for index, name in enumerate(names) if name}
    return df.filter(size(parts) == len(names)).withColumns(dimensions).drop(column)


def unpivot_wide(
    df: DataFrame, id_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot all columns except `id_cols` to long format, keeping null values."""
    measure_cols = [named(column) for column in df.columns if column not in id_cols]
    return df.unpivot(
        [named(column) for column in id_cols], measure_cols, variable_col, value_col
    )


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    order_col: str,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per code, using the first value by `order_col`.

    Rows with a null key, code or value are dropped first. If `codes` is omitted, Spark infers them
    and fails if there are more than `spark.sql.pivotMaxValues`.
    """
    valid_rows = df.dropna(subset=[*keys, pivot_col, value_col])
    if codes is not None:
        codes = list(codes)
        valid_rows = valid_rows.filter(col(pivot_col).isin(codes))
    return (
        valid_rows.groupBy(*keys)
        .pivot(pivot_col, codes)
        .agg(min_by(value_col, order_col))
    )


def split_wide_indicators(
    df: DataFrame, keys: Sequence[str], codes: Sequence[str], drop_empty: bool = False
) -> dict[str, DataFrame]:
    """Split a wide table into one DataFrame of `keys` and value per measure column in `codes`.

    With `drop_empty`, rows containing nulls are dropped, and codes that are missing or have no
    remaining rows are omitted. A single aggregation identifies the empty codes.
    """
    if not drop_empty:
        return {code: project_columns(df, [*keys, code]) for code in codes}
    valid_rows = df.dropna(subset=list(keys))
    present_codes = [code for code in codes if code in df.columns]
    counts = valid_rows.agg(
        array(*(F.count(named(code)) for code in present_codes))
    ).first()[0]
    non_empty_codes = [code for code, count in zip(present_codes, counts) if count]
    return {
        code: project_columns(valid_rows, [*keys, code]).dropna()
        for code in non_empty_codes
    }


def split_long_indicators(
    df: DataFrame,
    code_col: str,
    codes: Sequence[str] | None = None,
    value_col: str = "value",
) -> dict[str, DataFrame]:
    """Split a long table into one DataFrame per code, renaming the value column to that code.

    If `codes` is omitted, Spark infers them and fails if there are more than
    `spark.sql.pivotMaxValues`.
    """
    if codes is None:
        codes = df.dropna(subset=code_col).groupBy().pivot(code_col).count().columns
    return {
        code: rename_columns(
            df.filter(col(code_col) == code).drop(code_col), {value_col: code}
        )
        for code in codes
    }
