"""MO_11a: the housing shortage as a percentage of the stock."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, least, lit, when

from regiometer.functions.codes import NATIONAL_CODE, classify_geolevel, recode_strict
from regiometer.functions.numbers import finite_or_null, parse_number
from regiometer.functions.ratios import (
    abs_ratio_percent,
    gap_percent,
    rate_cell_percent,
)
from regiometer.operators.filters import filter_in_list
from regiometer.operators.grids import extract_named_columns, slice_grid
from regiometer.operators.joins import join_measures, lookup
from regiometer.operators.quality import report, require_columns
from regiometer.operators.reshape import add_constants
from regiometer.operators.unions import union_sources
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.indicators import apply_layouts
from regiometer.plans.shortage.layouts import (
    LAYOUTS,
    NATIONAL_SHORTAGE,
    RATE_LAYOUTS,
    CountLayout,
    CountRow,
    GapLayout,
    Layout,
    RateLayout,
    workbooks_of,
)
from regiometer.session import run_in_parallel
from regiometer.sources.files import file_name
from regiometer.sources.literals import create_literal_table
from regiometer.sources.problems import filter_valid_rows
from regiometer.sources.tables import read_landed_files, read_table, read_tables
from regiometer.sources.workbooks import parse_workbook_cells
from regiometer.storage.publication import publish_indicators
from regiometer.storage.workspace import materialize, resolve_output_folder

# Keys for a value's position in a `CountRow`: province and region number (0 for the country).
POSITION_KEYS = ["province", "sort_no"]
_NATIONAL_SORT_NO = 0


def extract_rate_rows(
    cells: DataFrame, areas: DataFrame, layouts: Sequence[RateLayout]
) -> DataFrame:
    """Extract `region_name`, `geoitem`, the raw `rate` and `percent` per workbook, `year` and row.

    All layouts share a single scan. Rates for these years are published as absolute values.
    """
    year = coalesce(*(when(_matches_layout(layout), layout.year) for layout in layouts))
    matched_cells = (
        filter_in_list(cells, "workbook", [layout.workbook for layout in layouts])
        .withColumn("year", year)
        .dropna(subset="year")
        # Normalize the rate column index to 1 across all layouts.
        .withColumn("col_no", least("col_no", lit(1)))
    )
    source_cols = [name for name in ("province", "file_path") if name in cells.columns]
    rows = extract_named_columns(
        matched_cells, [*source_cols, "year", "sheet_no"], {"region_name": 0, "rate": 1}
    )
    with_codes = lookup(
        rows, build_area_code_lookup(areas, "cr", "region_name"), "region_name"
    )
    return with_codes.withColumn("percent", rate_cell_percent("rate"))


def extract_count_row(cells: DataFrame, layout: CountRow, output_col: str) -> DataFrame:
    """Parse the row's existing cells into `output_col` per `POSITION_KEYS`; null if not numeric."""
    sort_no_by_col = {
        col_no: sort_no for sort_no, col_no in enumerate(layout.region_cols, 1)
    }
    if layout.national_col is not None:
        sort_no_by_col[layout.national_col] = _NATIONAL_SORT_NO
    sheet = cells.filter((col("workbook") == layout.workbook) & (col("sheet_no") == 0))
    return slice_grid(sheet, [layout.row], list(sort_no_by_col)).select(
        "province",
        recode_strict("col_no", sort_no_by_col).alias("sort_no"),
        parse_number("cell").alias(output_col),
    )


def get_area_positions(areas: DataFrame) -> DataFrame:
    """Return the areas that have a position (`POSITION_KEYS`) in their parent's workbooks."""
    require_columns(areas, ["parent_geoitem", "sort_no", "housing_stock"], "geo_areas")
    return areas.filter(col("sort_no") > _NATIONAL_SORT_NO).withColumnRenamed(
        "parent_geoitem", "province"
    )


def housing_shortage(
    cells: DataFrame,
    areas: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    national: Mapping[int, float] = NATIONAL_SHORTAGE,
) -> DataFrame:
    """Compute the shortage for each value matched by `layouts`, plus the fixed `national` series.

    An invalid value, or a zero or unknown stock, produces a row with a null percentage.
    """
    required_cols = [
        "province",
        "workbook",
        "sheet_no",
        "sheet_name",
        "row_no",
        "col_no",
        "cell",
    ]
    require_columns(cells, required_cols, "sheet_cells")
    national_rows = [
        (None, NATIONAL_CODE, year, percent) for year, percent in national.items()
    ]
    schema = "province string, geoitem string, year int, percent double"
    dfs = [create_literal_table(cells.sparkSession, national_rows, schema)]
    if rate_layouts := [layout for layout in layouts if isinstance(layout, RateLayout)]:
        dfs.append(extract_rate_rows(cells, areas, rate_layouts).dropna(subset="rate"))
    dfs += [
        _compute_shortage_from_counts(cells, areas, layout)
        for layout in layouts
        if isinstance(layout, CountLayout)
    ]
    dfs += [
        _compute_shortage_from_gap(cells, areas, layout)
        for layout in layouts
        if isinstance(layout, GapLayout)
    ]
    return union_sources([df.select(dfs[0].columns) for df in dfs]).select(
        "province",
        "geoitem",
        classify_geolevel("geoitem").alias("geolevel"),
        col("year").cast("string").alias("period"),
        col("percent").alias("mo_11a"),
    )


def warn_about_absent_workbooks(
    cells: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> None:
    """Warn about workbooks that a layout requires but no province has delivered."""
    expected = [workbook.name for workbook in workbooks_of(layouts)]
    found = (
        filter_in_list(cells, "workbook", expected)
        .agg(collect_set("workbook"))
        .first()[0]
    )
    missing = [name for name in expected if name not in found]
    report(len(missing), f"shortage layout(s) match no workbook: {', '.join(missing)}")


def regional_shortage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute MO_11a for every province's regions and for the country, without publishing it."""
    cells, areas = read_tables(spark, input_dir, "sheet_cells", "geo_areas")
    build_plan = partial(housing_shortage, cells, areas)
    return run_in_parallel(
        spark, [build_plan, partial(warn_about_absent_workbooks, cells)]
    )[0]


def shortage_datasets(shortage: DataFrame) -> dict[str, DataFrame]:
    return apply_layouts({"MO_11a": shortage})


def housing_shortage_indicator(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the housing shortage, harmonised from six yearly layouts and a national series.

    The workbooks may also be `.xlsx` files (`deliveries.read_sheet_cells`).
    """
    shortage = materialize(regional_shortage(spark, input_dir))
    publish_indicators(
        spark, shortage_datasets(shortage), resolve_output_folder(spark, output_dir)
    )
    return shortage


def ingest_shortage_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load regional shortage rates directly from the landed workbooks, parsing one sheet of each.

    Workbooks that are corrupt or lack the expected sheet are listed in `quarantine`.
    """
    workbooks = {f"{layout.workbook}.xlsx": layout.workbook for layout in RATE_LAYOUTS}
    sheets = {
        layout.workbook: layout.sheet_name
        for layout in RATE_LAYOUTS
        if layout.sheet_name
    }
    files = (
        read_landed_files(spark, input_dir, "shortage")
        .withColumn("workbook", recode_strict(file_name(), workbooks))
        .dropna(subset="workbook")
    )
    sheet_name = recode_strict("workbook", sheets)
    default_sheet_no = when(sheet_name.isNull(), 0)
    parsed = parse_workbook_cells(
        files, default_sheet_no, sheet_name, carry=["file_path", "workbook"]
    )
    cells = filter_valid_rows(
        parsed, resolve_output_folder(spark, output_dir) / "quarantine"
    )
    areas = read_table(spark, input_dir, "geo_areas")
    return extract_rate_rows(cells, areas, RATE_LAYOUTS).select(
        "file_path",
        "row_no",
        "region_name",
        "geoitem",
        col("year").cast("string").alias("period"),
        col("percent").alias("shortage_pct"),
    )


def _matches_layout(layout: RateLayout) -> Column:
    matches_sheet_name = col("sheet_name") == layout.sheet_name
    return (
        (col("workbook") == layout.workbook)
        & (matches_sheet_name if layout.sheet_name else col("sheet_no") == 0)
        & col("row_no").isin(*layout.rows)
        & col("col_no").isin(0, layout.value_col)
    )


def _compute_shortage_from_counts(
    cells: DataFrame, areas: DataFrame, layout: CountLayout
) -> DataFrame:
    shortages = extract_count_row(cells, layout.shortage, "shortage")
    area_shortages = lookup(
        get_area_positions(areas), shortages, POSITION_KEYS, "inner"
    )
    rates = area_shortages.withColumn(
        "percent", finite_or_null(abs_ratio_percent("shortage", "housing_stock"))
    )
    return add_constants(rates, year=layout.year)


def _compute_shortage_from_gap(
    cells: DataFrame, areas: DataFrame, layout: GapLayout
) -> DataFrame:
    """Compute the shortage from demand and stock. Unlike in other layouts, a surplus is negative."""
    stock = extract_count_row(cells, layout.stock, "stock")
    demand = extract_count_row(cells, layout.demand, "demand")
    geoitem = when(col("sort_no") == _NATIONAL_SORT_NO, NATIONAL_CODE).otherwise(
        col("geoitem")
    )
    rates = (
        join_measures(stock, demand, POSITION_KEYS)
        .join(get_area_positions(areas), POSITION_KEYS, "left")
        .withColumns(
            {
                "geoitem": geoitem,
                "percent": finite_or_null(gap_percent("demand", "stock")),
            }
        )
        .dropna(subset="geoitem")
    )
    return add_constants(rates, year=layout.year)
