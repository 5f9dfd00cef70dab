"""Parse survey workbooks with one sheet per area, one row per answer and years in a data row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from regiometer.functions.codes import NATIONAL_CODE, NATIONAL_NAME, classify_geolevel
from regiometer.functions.numbers import parse_number
from regiometer.functions.ratios import fraction_to_percent
from regiometer.operators.filters import filter_labelled_rows
from regiometer.operators.grids import promote_header_row
from regiometer.operators.joins import lookup
from regiometer.operators.reshape import rename_columns, slugify_dimensions
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.indicators import SERIES_KEYS
from regiometer.sources.tables import read_table, read_tables

SHEET_KEYS = ("province", "workbook", "sheet_no")

YEAR_ROW = 1
YEAR_COLUMNS = range(1, 6)
ANSWER_ROWS = 5


def extract_grid_values(
    cells: DataFrame, n_rows: int = ANSWER_ROWS, as_percent: bool = True
) -> DataFrame:
    """Return `regio`, `jaartal`, `categorie` and `waarde` for each grid's first `n_rows` answers."""
    grids = cells.filter(col("workbook").startswith("grid_"))
    row_numbers = range(YEAR_ROW + 1, YEAR_ROW + 1 + n_rows)
    labelled_cells = promote_header_row(
        grids, SHEET_KEYS, YEAR_ROW, row_numbers, YEAR_COLUMNS
    )
    fractions = labelled_cells.withColumn("fraction", parse_number("cell"))
    value = (
        fraction_to_percent("fraction", absolute=False)
        if as_percent
        else col("fraction")
    )
    return filter_labelled_rows(fractions, "label", "fraction").select(
        *SHEET_KEYS,
        "row_no",
        "col_no",
        col("sheet_name").alias("regio"),
        col("year").alias("jaartal"),
        col("label").alias("categorie"),
        value.alias("waarde"),
    )


def standardize_indicator(
    df: DataFrame, areas: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Map `regio` to `geoitem` and `geolevel`, and `jaartal`, if present, to `period`.

    `renames` is applied next, then every column starting with `dim_` is slugified. Rows with an
    unknown region are kept with a null code.
    """
    is_national = col("regio") == NATIONAL_NAME
    standard_columns = {
        "geoitem": when(is_national, NATIONAL_CODE).otherwise(col("geoitem")),
        "geolevel": classify_geolevel("regio", NATIONAL_NAME),
    }
    if "jaartal" in df.columns:
        standard_columns["period"] = col("jaartal").cast("string")
    enriched_df = lookup(
        df, build_area_code_lookup(areas, "cr", "regio"), "regio"
    ).withColumns(standard_columns)
    return slugify_dimensions(
        rename_columns(enriched_df.drop("regio", "jaartal"), renames or {})
    )


def survey_year_grid(
    spark: SparkSession,
    input_dir: str,
    n_rows: int = ANSWER_ROWS,
    as_percent: bool = True,
) -> DataFrame:
    """Return all grids as a long-format table of percentages, with nulls for missing cells."""
    return extract_grid_values(
        read_table(spark, input_dir, "sheet_cells"), n_rows, as_percent
    )


def survey_grid_standardized(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all grids in the standard indicator schema, with values as fractions."""
    cells, areas = read_tables(spark, input_dir, "sheet_cells", "geo_areas")
    renames = {"categorie": "dim_categorie", "waarde": "value"}
    standardized_df = standardize_indicator(
        extract_grid_values(cells, as_percent=False), areas, renames
    )
    return standardized_df.select(
        "province", "workbook", *SERIES_KEYS, *renames.values()
    )
