"""Examples of column selection, renaming, pivots and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from regiometer.functions.columns import deduplicate_names
from regiometer.functions.csv_text import parse_csv_header
from regiometer.functions.numbers import finite_or_null
from regiometer.operators import grids, reshape, unions
from regiometer.operators.ordering import sort_series
from regiometer.plans.construction.history import normalize_history
from regiometer.plans.construction.indicators import CODES
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    FIRST_BATCH_YEAR,
    WITHDRAWALS_COLUMN,
    list_batch_numbers,
    compute_construction_metrics,
)
from regiometer.plans.liveability.scores import MEASURES
from regiometer.plans.satisfaction.grids import SHEET_KEYS, YEAR_COLUMNS, YEAR_ROW
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.workspace import materialize


def delivered_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """`project_columns`: select the region, batch and count columns of the building records."""
    records = read_table(spark, input_dir, "building_records")
    return reshape.project_columns(
        records, keep=["corop", "batch_no", ADDITIONS_COLUMN, WITHDRAWALS_COLUMN]
    )


def corrections_reversed(spark: SparkSession, input_dir: str) -> DataFrame:
    """`rename_columns`: swap two column names to map current codes back to previous codes."""
    column_mapping = {
        "buurt_code": "buurt_code_correctie",
        "buurt_code_correctie": "buurt_code",
    }
    return reshape.rename_columns(
        read_table(spark, input_dir, "code_corrections"), column_mapping
    )


def crosswalk_in_english(spark: SparkSession, input_dir: str) -> DataFrame:
    """`rename_positional`: assign English names to the crosswalk columns by position."""
    names = ["line", "neighbourhood", "name", "district", "municipality", "region"]
    return reshape.rename_positional(
        read_table(spark, input_dir, "neighbourhood_crosswalk"), names
    )


def entries_with_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """`add_constants`: add a constant geographic level column to the form entries."""
    entries = read_table(spark, input_dir, "form_entries").select(
        "source_file", "row_no", "province"
    )
    return reshape.add_constants(entries, geolevel="prov_id")


def labels_and_second_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """`slice_grid`: select columns A and C of the three rows below each sheet's header."""
    return grids.slice_grid(
        read_table(spark, input_dir, "sheet_cells"), range(1, 4), [0, 2]
    )


def sheet_headings(spark: SparkSession, input_dir: str) -> DataFrame:
    """`first_rows`: return the title and header rows of each sheet."""
    return grids.first_rows(read_table(spark, input_dir, "sheet_cells"), 2)


def grid_cells_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """`promote_header_row`: attach the row label and year header to each workbook grid cell."""
    cells = read_table(spark, input_dir, "sheet_cells").filter(
        col("workbook").startswith("grid_")
    )
    return grids.promote_header_row(
        cells, SHEET_KEYS, YEAR_ROW, range(2, 7), YEAR_COLUMNS
    )


def scores_in_long_form(spark: SparkSession, input_dir: str) -> DataFrame:
    """`unpivot_wide`: unpivot each score row to one row per measure, keeping null scores."""
    return reshape.unpivot_wide(
        _read_scores(spark, input_dir), ["bu_code", "jaar"], "measure", "score"
    )


def first_answers_per_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """`pivot_first`: pivot each export by indicator, taking the first value in row order."""
    entries = read_table(spark, input_dir, "form_entries").filter("indicator_nr != ''")
    wide = reshape.pivot_first(
        entries, ["source_file"], "indicator_nr", "invoerveld", "row_no"
    )
    return wide.toDF(*deduplicate_names(wide.columns))


def score_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """`split_wide_indicators`: split the scores into one table per measure, then union them."""
    scores = _read_scores(spark, input_dir)
    return _union_indicator_tables(
        reshape.split_wide_indicators(scores, ["bu_code", "jaar"], MEASURES)
    )


def history_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """`split_long_indicators`: split the history into one table per indicator, then union them."""
    history = normalize_history(read_table(spark, input_dir, "construction_history"))
    return _union_indicator_tables(reshape.split_long_indicators(history, "indicator"))


def dwelling_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """`slugify_dimensions`: convert tenure and dwelling type to the portal's slug format."""
    records = read_table(spark, input_dir, "building_records")
    selected = records.select("plan_id", "soort", "huur_koop", "woningtype")
    return reshape.slugify_dimensions(
        selected.toDF("plan_id", "soort", "dim_huur_koop", "dim_type")
    )


def crosstab_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """`split_header`: extract the answer and year from each three-part crosstab header."""
    exports = read_table(spark, input_dir, "survey_exports")
    headers = exports.select(
        "file_path", explode(parse_csv_header("csv_text", ";")).alias("header")
    )
    return reshape.split_header(headers, "header", [None, "answer", "period"])


def history_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """`sort_series`: sort the history by indicator, area and period."""
    history = normalize_history(read_table(spark, input_dir, "construction_history"))
    return sort_series(history, ["indicator", "geoitem"])


def all_sheet_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """`union_sources`: union the two lookup sheets, whose schemas only partly overlap."""
    corrections, crosswalk = read_tables(
        spark, input_dir, "code_corrections", "neighbourhood_crosswalk"
    )
    return unions.union_sources(
        [crosswalk, corrections.withColumnRenamed("buurt_code", "bu_code")]
    )


def construction_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """`append_yearly_batches`: append batches to the history, assigning years by batch order."""
    history, records, areas = read_tables(
        spark, input_dir, "construction_history", "building_records", "geo_areas"
    )
    year = col("period").cast("int").alias("year")
    yearly_history = normalize_history(history).select(
        "indicator", "geoitem", year, "value"
    )
    metrics = compute_construction_metrics(records, areas).select(
        "geoitem", "year", *(col(code).cast("double") for code in CODES)
    )
    long_metrics = materialize(
        reshape.unpivot_wide(metrics, ["geoitem", "year"], "indicator", "value")
    )
    years = range(
        FIRST_BATCH_YEAR, FIRST_BATCH_YEAR + max(list_batch_numbers(records), default=0)
    )
    batches = [
        long_metrics.filter(col("year") == batch_year).drop("year")
        for batch_year in years
    ]
    return unions.append_yearly_batches(yearly_history, batches, FIRST_BATCH_YEAR)


def _union_indicator_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, renaming each last column to `value` and adding its code as `indicator`."""
    renamed = {
        code: table.toDF(*table.columns[:-1], "value") for code, table in tables.items()
    }
    return unions.union_sources(
        [
            reshape.add_constants(table, indicator=code)
            for code, table in renamed.items()
        ]
    )


def _read_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    scores = read_table(spark, input_dir, "neighbourhood_scores")
    return scores.select(
        "bu_code", "jaar", *(finite_or_null(name).alias(name) for name in MEASURES)
    )
