"""Published indicators and their dataset layouts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from regiometer.functions.formatting import format_count, format_decimal_comma
from regiometer.operators.ordering import sort_series
from regiometer.operators.reshape import project_columns, rename_columns

SERIES_KEYS = ("geoitem", "geolevel", "period")


@dataclass(frozen=True)
class Layout:
    """A dataset's portal format. Without a `number` formatter, doubles keep full precision."""

    header: str
    number: Callable[[str], Column] | None = None
    is_sorted: bool = False

    @property
    def columns(self) -> list[str]:
        return self.header.split(";")


def one_decimal(value: str) -> Column:
    return format_decimal_comma(value, places=1)


# Column order and the case of the value column differ per indicator, and consumers rely on both.
LAYOUTS = {
    "MO_10a": Layout("geoitem;geolevel;period;MO_10a"),
    "D_39a": Layout("geoitem;geolevel;period;D_39a"),
    "D_39aa": Layout("geoitem;geolevel;period;D_39aa"),
    "MO_11b": Layout("geoitem;MO_11b;dim_tevredenheid_1;period;geolevel"),
    "MO_11a": Layout("geoitem;geolevel;mo_11a;period"),
    "MO_12d": Layout("geoitem;period;mo_12d;geolevel"),
    "D_40a": Layout("geoitem;geolevel;period;d_40a", format_count, is_sorted=True),
    "D_40b": Layout("geoitem;geolevel;period;d_40b", format_count, is_sorted=True),
    "D_41a": Layout("geoitem;geolevel;period;d_41a", one_decimal, is_sorted=True),
    "R_118a": Layout("geoitem;geolevel;period;R_118a"),
    "R_119a": Layout("geoitem;geolevel;period;R_119a"),
    "R_120a": Layout("geoitem;geolevel;period;R_120a"),
    "R_122a": Layout("geoitem;geolevel;period;R_122a"),
}


def get_layout(code: str) -> Layout:
    """Return an indicator's layout, defaulting to the series keys followed by its code."""
    return LAYOUTS.get(code) or Layout(";".join([*SERIES_KEYS, code]))


def apply_layouts(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply portal layouts to tables whose value column is their indicator code, ignoring case."""
    return {code: _apply_layout(code, df) for code, df in tables.items()}


def _apply_layout(code: str, df: DataFrame) -> DataFrame:
    layout = get_layout(code)
    (value_col,) = (name for name in layout.columns if name.lower() == code.lower())
    renamed = rename_columns(df, {code: value_col, code.lower(): value_col})
    table = project_columns(renamed, layout.columns)
    if layout.is_sorted:
        table = sort_series(table)
    return (
        table.withColumn(value_col, layout.number(value_col))
        if layout.number
        else table
    )
