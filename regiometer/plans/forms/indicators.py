"""R_118a, R_119a, R_120a and R_122a, and other tables derived from form entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    replace,
    trim,
    when,
)

from regiometer.operators.filters import filter_in_list
from regiometer.operators.quality import SensitiveDataWarning, drop_sensitive, report
from regiometer.operators.reshape import split_long_indicators
from regiometer.plans.forms.entries import (
    STEWARD_COLUMN,
    parse_entry_dates,
    combine_form_entries,
    get_monthly_values,
)
from regiometer.plans.indicators import apply_layouts
from regiometer.sources.tables import read_table
from regiometer.storage.publication import publish_indicators
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import materialize, resolve_output_folder

# The published count indicators, and two indicators with text values.
PUBLISHED_CODES = ("R_118a", "R_119a", "R_120a", "R_122a")
TEXT_CODES = ("R_131a", "R_134a")


def materialize_form_values(
    entries: DataFrame, codes: Sequence[str] | None = PUBLISHED_CODES
) -> DataFrame:
    """Materialize the output of `get_monthly_values` for `codes`, or for all codes if None.

    Warns about steward data and about entries without a valid date, which are counted in the
    same pass.
    """
    invalid_date_observation = Observation()
    parsed_entries = parse_entry_dates(drop_sensitive(entries, [STEWARD_COLUMN]))
    parsed_entries = parsed_entries.observe(
        invalid_date_observation, count_if(col("entry_date").isNull()).alias("count")
    )
    selected_entries = (
        parsed_entries
        if codes is None
        else filter_in_list(parsed_entries, "indicator_nr", codes)
    )
    values = materialize(get_monthly_values(selected_entries))
    report(
        invalid_date_observation.get.get("count", 0),
        "form entries have no valid date and are left out",
    )
    return values


def provincial_form_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the four form indicators per file, province and month without publishing them."""
    return materialize_form_values(read_table(spark, input_dir, "form_entries"))


def form_datasets(values: DataFrame) -> dict[str, DataFrame]:
    """Split the output of `materialize_form_values` into one dataset per indicator present."""
    codes = sorted(
        row.indicator for row in values.select("indicator").distinct().collect()
    )
    return apply_layouts(split_long_indicators(values, "indicator", codes))


def form_indicators(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four manually entered monthly indicators from all form exports."""
    values = provincial_form_values(spark, input_dir)
    publish_indicators(
        spark, form_datasets(values), resolve_output_folder(spark, output_dir)
    )
    return values


def form_entries_wide(
    spark: SparkSession,
    input_dir: str,
    codes: Sequence[str] | None = PUBLISHED_CODES + TEXT_CODES,
) -> DataFrame:
    """Pivot exports into a sparse table for review: a row per file and month, a column per code.

    With `codes=None`, every code in the data gets a column, with its original spelling and case.
    """
    pivoted = combine_form_entries(read_table(spark, input_dir, "form_entries"), codes)
    return (
        pivoted
        if codes is None
        else pivoted.toDF(*(name.lower() for name in pivoted.columns))
    )


def form_entries_public(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a shareable copy of the raw entries with steward names redacted, including in notes.

    The copy is saved as `entries` with all other columns, and source files that contained a steward
    name are listed in `steward_files`. Returns the main columns of the redacted copy.
    """
    entries = read_table(spark, input_dir, "form_entries")
    output_folder = resolve_output_folder(spark, output_dir)
    steward_name = (
        trim(STEWARD_COLUMN) if STEWARD_COLUMN in entries.columns else lit("")
    )
    had_steward = coalesce(steward_name != "", lit(False))
    redacted_note = when(
        had_steward, replace("toelichting", steward_name, lit("[verwijderd]"))
    )
    column_updates = {
        "toelichting": redacted_note.otherwise(col("toelichting")),
        "had_steward": had_steward,
    }
    redacted_entries = save_table(
        entries.withColumns(column_updates).drop(STEWARD_COLUMN),
        output_folder / "entries",
    )

    file_counts = (
        redacted_entries.filter("had_steward")
        .groupBy("source_file")
        .agg(count("*").alias("n_entries"))
    )
    steward_files = save_table(file_counts, output_folder / "steward_files")
    report(
        steward_files.count(),
        "file(s) still carried the steward's name",
        SensitiveDataWarning,
    )
    return redacted_entries.select(
        "source_file",
        "row_no",
        "province",
        "indicator_nr",
        "invoerveld",
        "datum_van_invoer",
        "peildatum",
        *column_updates,
    )
