"""Examples of column expressions, each shown alongside its source column."""

from pyspark.sql import DataFrame, SparkSession

from regiometer.functions import codes, formatting, numbers, periods, ratios, text
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    AFFORDABLE_CLASSES,
    WITHDRAWALS_COLUMN,
)
from regiometer.sources.tables import read_table


def normalized_region_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """`normalize_name`: normalize the area names in the statistics table."""
    statistics = read_table(spark, input_dir, "population_stats")
    return statistics.select(
        "record_id", "regios", text.normalize_name("regios").alias("name")
    )


def tenure_in_english(spark: SparkSession, input_dir: str) -> DataFrame:
    """`recode_strict`: translate the two tenure values and map anything else to null."""
    tenure = codes.recode_strict("huur_koop", {"Huur": "rent", "Koop": "sale"})
    records = read_table(spark, input_dir, "building_records")
    return records.select("plan_id", "huur_koop", tenure.alias("tenure"))


def unified_level_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """`recode_or_keep`: map the regional level to the label that most indicators use."""
    level = codes.recode_or_keep("geolevelcode", {"corop_code": "corop_id"})
    history = read_table(spark, input_dir, "construction_history")
    return history.select("geoitemcode", "geolevelcode", level.alias("geolevel"))


def sheet_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """`classify_geolevel`: derive each cell's geographic level from its sheet name."""
    level = codes.classify_geolevel("sheet_name", national=codes.NATIONAL_NAME)
    return read_table(spark, input_dir, "sheet_cells").withColumn("geolevel", level)


def affordable_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """`flag_membership`: flag the records in an affordable price class."""
    is_affordable = codes.flag_membership("prijsklasse", AFFORDABLE_CLASSES)
    records = read_table(spark, input_dir, "building_records")
    return records.select(
        "plan_id", "prijsklasse", is_affordable.alias("is_affordable")
    )


def cell_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """`parse_number`: parse each cell as a number, returning null if it is not numeric."""
    cells = read_table(spark, input_dir, "sheet_cells")
    return cells.withColumn("number", numbers.parse_number("cell"))


def entered_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """`parse_int_or_default`: parse each form value as an integer, defaulting to 0."""
    count = numbers.parse_int_or_default("invoerveld")
    entries = read_table(spark, input_dir, "form_entries")
    return entries.select("source_file", "row_no", "invoerveld", count.alias("n"))


def cell_percentages(spark: SparkSession, input_dir: str) -> DataFrame:
    """`fraction_to_percent`: convert each cell from a fraction to an absolute percentage."""
    percent = ratios.fraction_to_percent(numbers.parse_number("cell"))
    return read_table(spark, input_dir, "sheet_cells").withColumn("percentage", percent)


def replacement_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """`abs_ratio_percent`: compute each record's withdrawals as a percentage of its additions."""
    rate = ratios.abs_ratio_percent(WITHDRAWALS_COLUMN, ADDITIONS_COLUMN)
    return read_table(spark, input_dir, "building_records").select(
        "plan_id", rate.alias("rate")
    )


def population_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """`gap_percent`: compute the percentage change in population from period start to end."""
    change = ratios.gap_percent("bevolking_eind", "bevolking_begin")
    statistics = read_table(spark, input_dir, "population_stats")
    return statistics.select("record_id", change.alias("change_pct"))


def birth_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """`per_thousand`: compute births per 1,000 residents."""
    rate = ratios.per_thousand("geboorten", "bevolking_eind")
    return read_table(spark, input_dir, "population_stats").select(
        "record_id", rate.alias("rate")
    )


def entry_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """`effective_date`: derive the effective date of each form entry."""
    entry_date = periods.effective_date("peildatum", "datum_van_invoer")
    entries = read_table(spark, input_dir, "form_entries")
    return entries.select("source_file", "row_no", entry_date.alias("entry_date"))


def completion_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """`month_period`: format each completion date as the portal's monthly period label."""
    records = read_table(spark, input_dir, "building_records")
    return records.select(
        "plan_id", periods.month_period("completed_on").alias("period")
    )


def formatted_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """`format_decimal_comma`: format history values at full precision and to one decimal place."""
    return read_table(spark, input_dir, "construction_history").select(
        numbers.finite_or_null("waarde").alias("value"),
        formatting.format_decimal_comma("waarde").alias("in_full"),
        formatting.format_decimal_comma("waarde", places=1).alias("one_place"),
    )
