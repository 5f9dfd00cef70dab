"""Examples of row filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from regiometer.examples.reshaping import grid_cells_by_year
from regiometer.functions.numbers import finite_or_null, parse_number
from regiometer.functions.text import normalize_name
from regiometer.operators import filters
from regiometer.plans.liveability.scores import PUBLISHED_YEARS
from regiometer.plans.population.regions import is_national_record
from regiometer.sources.tables import read_table


def national_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_equals_ci`: keep national records using a case-insensitive name match."""
    return filters.filter_equals_ci(
        _read_populations(spark, input_dir), "regios", "Nederland"
    )


def scores_of_published_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_in_list`: keep the overall scores for the years published on the portal."""
    scores = read_table(spark, input_dir, "neighbourhood_scores")
    overall_scores = scores.select(
        "bu_code", "jaar", finite_or_null("lbm").alias("lbm")
    )
    return filters.filter_in_list(overall_scores, "jaar", PUBLISHED_YEARS)


def applicable_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_sentinel`: drop workbook cells marked as not applicable."""
    return filters.filter_sentinel(
        read_table(spark, input_dir, "sheet_cells"), "cell", "-"
    )


def complete_history_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_nulls`: drop history rows with a missing value in any column."""
    return filters.filter_nulls(read_table(spark, input_dir, "construction_history"))


def provincial_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_level_suffix`: keep province records and strip the suffix from normalized names."""
    normalized = _read_populations(spark, input_dir).withColumn(
        "regios", normalize_name("regios")
    )
    return filters.filter_level_suffix(normalized, "regios", "pv")


def northern_and_southern_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_contains_any`: keep records whose area name contains "Noord" or "Zuid"."""
    return filters.filter_contains_any(
        _read_populations(spark, input_dir), "regios", ["Noord", "Zuid"]
    )


def yearly_populations(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_whole_years`: keep annual records and drop monthly ones."""
    return filters.filter_whole_years(_read_populations(spark, input_dir), "perioden")


def labelled_grid_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """`filter_labelled_rows`: drop grid cells whose label equals their value."""
    cells = grid_cells_by_year(spark, input_dir).withColumn(
        "cell", parse_number("cell")
    )
    return filters.filter_labelled_rows(cells, "label", "cell")


def regional_and_national_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """`retain_national_rows`: keep regional records, plus national records for comparison."""
    is_regional = upper("regios").contains("(CR)")
    return filters.retain_national_rows(
        _read_populations(spark, input_dir), is_national_record(), is_regional
    )


def _read_populations(spark: SparkSession, input_dir: str) -> DataFrame:
    statistics = read_table(spark, input_dir, "population_stats")
    return statistics.select("record_id", "regios", "perioden", "bevolking_eind")
