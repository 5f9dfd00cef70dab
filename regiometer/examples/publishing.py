"""Examples of indicator transformations, data quality checks and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from regiometer.functions.columns import deduplicate_names
from regiometer.operators import quality
from regiometer.operators.reshape import split_long_indicators
from regiometer.plans.construction.history import normalize_history
from regiometer.plans.construction.records import compute_construction_metrics
from regiometer.plans.forms.entries import (
    STEWARD_COLUMN,
    form_entries,
    combine_form_entries,
)
from regiometer.plans.forms.indicators import materialize_form_values
from regiometer.plans.liveability.indicators import regional_liveability
from regiometer.plans.satisfaction.grids import (
    extract_grid_values,
    standardize_indicator,
)
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.publication import encode_dataset_name, publish_indicators
from regiometer.storage.workspace import materialize, resolve_output_folder


def regional_building_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """`compute_construction_metrics`: compute the three metrics from building records alone."""
    return compute_construction_metrics(
        *read_tables(spark, input_dir, "building_records", "geo_areas")
    )


def standardized_grid_percentages(spark: SparkSession, input_dir: str) -> DataFrame:
    """`standardize_indicator`: convert workbook grids to percentages by area code and answer."""
    cells, areas = read_tables(spark, input_dir, "sheet_cells", "geo_areas")
    shares = extract_grid_values(cells).select(
        "regio", "jaartal", "categorie", "waarde"
    )
    return standardize_indicator(
        shares, areas, {"categorie": "dim_answer", "waarde": "share"}
    )


def answers_per_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """`combine_form_entries`: pivot entries to one column per code, grouped by export and month."""
    wide = combine_form_entries(read_table(spark, input_dir, "form_entries"))
    return wide.toDF(*deduplicate_names(wide.columns))


def answers_per_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """`form_entries`: pivot entries per province and month, merging exports oldest first."""
    entries = read_table(spark, input_dir, "form_entries")
    sort_key = struct("exported_at", "source_file", "row_no")
    wide = form_entries(entries.withColumn("row_no", sort_key))
    return wide.toDF(*deduplicate_names(wide.columns))


def checked_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """`require_columns`: validate that the crosswalk has its code and region columns."""
    crosswalk = read_table(spark, input_dir, "neighbourhood_crosswalk")
    return quality.require_columns(
        crosswalk, ["bu_code", "corop_naam"], "the crosswalk"
    )


def checked_liveability(spark: SparkSession, input_dir: str) -> DataFrame:
    """`require_rows`: return the regional means, raising an error if the result is empty."""
    means = materialize(regional_liveability(spark, input_dir))
    return quality.require_rows(means, "no neighbourhood score matches the crosswalk")


def entries_without_steward(spark: SparkSession, input_dir: str) -> DataFrame:
    """`drop_sensitive`: drop the two form columns that may contain personal names."""
    entries = read_table(spark, input_dir, "form_entries")
    return quality.drop_sensitive(entries, [STEWARD_COLUMN, "toelichting"])


def history_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """`summarize_indicator_shapes`: report row and column counts for each historical series."""
    history = normalize_history(read_table(spark, input_dir, "construction_history"))
    tables = split_long_indicators(history, "indicator", ["d_40a", "d_40b", "d_41a"])
    return quality.summarize_indicator_shapes(tables)


def published_answers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """`publish_indicators`: publish one dataset per form indicator and report their shapes."""
    values = materialize_form_values(
        read_table(spark, input_dir, "form_entries"), codes=None
    )
    tables = split_long_indicators(values.drop("source_file"), "indicator")
    datasets = {encode_dataset_name(code): table for code, table in tables.items()}
    publication = publish_indicators(
        spark, datasets, resolve_output_folder(spark, output_dir)
    )
    return quality.summarize_indicator_shapes(
        {code: publication.read(encode_dataset_name(code)) for code in tables}
    )
