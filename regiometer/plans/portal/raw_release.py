"""End-to-end pipeline from raw deliveries to one file per indicator, each at a fixed path."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from regiometer.functions.numbers import parse_decimal_comma
from regiometer.operators.filters import filter_in_list
from regiometer.operators.unions import union_sources
from regiometer.plans.construction import indicators as construction
from regiometer.plans.construction.records import FIRST_BATCH_YEAR
from regiometer.plans.forms import indicators as forms
from regiometer.plans.forms.files import form_files_to_indicators
from regiometer.plans.indicators import SERIES_KEYS
from regiometer.plans.landing.scans import ingest_statistics_pages
from regiometer.plans.liveability import indicators as liveability
from regiometer.plans.population import indicators as population
from regiometer.plans.satisfaction import indicators as satisfaction
from regiometer.plans.shortage import indicators as shortage
from regiometer.plans.shortage.deliveries import check_deliveries, landed_cells
from regiometer.session import run_in_parallel
from regiometer.sources.tables import read_table
from regiometer.storage.locations import Location
from regiometer.storage.portal_csv import publish_files, read_portal_csv
from regiometer.storage.workspace import materialize, resolve_output_folder


def release_from_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_BATCH_YEAR,
) -> DataFrame:
    """Publish each indicator as a single `<code>.csv` file and return the published records.

    Forms, shortage workbooks and statistics pages are read from the landing folder. Invalid ones
    are skipped and listed in `_reports/`, along with missing workbooks and exports that contain
    the steward column. An error in any other delivery fails the run and leaves the published files
    unchanged. Every run is a full refresh, so corrected deliveries are always picked up.
    """
    output = resolve_output_folder(spark, output_dir)
    reports = output / "_reports"
    areas = read_table(spark, input_dir, "geo_areas")
    jobs = {
        liveability.liveability_datasets: liveability.regional_liveability,
        satisfaction.satisfaction_datasets: satisfaction.provincial_satisfaction,
        construction.construction_datasets: partial(
            construction.regional_construction, first_year=first_year
        ),
        shortage.shortage_datasets: partial(
            _load_housing_shortage, areas=areas, reports=reports / "shortage"
        ),
        population.area_per_resident_datasets: partial(
            _load_area_per_resident, areas=areas, reports=reports / "statistics"
        ),
        forms.form_datasets: partial(_load_form_values, reports=reports / "forms"),
    }

    def compute_datasets(split_datasets, job) -> dict[str, DataFrame]:
        return split_datasets(materialize(job(spark, input_dir)))

    results = run_in_parallel(
        spark, [partial(compute_datasets, *job) for job in jobs.items()]
    )
    tables = {code: table for datasets in results for code, table in datasets.items()}
    publish_files(tables, output)
    records = union_sources(
        [_records(output, code, df.columns) for code, df in tables.items()]
    )
    return records.select(
        "indicator", *SERIES_KEYS, "dim_tevredenheid_1", "value", "value_text"
    )


def _load_housing_shortage(
    spark: SparkSession, input_dir: str, areas: DataFrame, reports: Location
) -> DataFrame:
    cells = landed_cells(spark, input_dir, reports / "quarantine")
    check_deliveries(cells, areas, reports / "report")
    return shortage.housing_shortage(cells, areas)


def _load_area_per_resident(
    spark: SparkSession, input_dir: str, areas: DataFrame, reports: Location
) -> DataFrame:
    return population.compute_area_per_resident(
        ingest_statistics_pages(spark, input_dir, reports), areas
    )


def _load_form_values(
    spark: SparkSession, input_dir: str, reports: Location
) -> DataFrame:
    values = form_files_to_indicators(spark, input_dir, reports)
    return filter_in_list(values, "indicator", forms.PUBLISHED_CODES)


def _records(output: Location, code: str, columns: list[str]) -> DataFrame:
    """Read a published file into a numeric `value`, or a raw `value_text` for form indicators."""
    (value_col,) = (name for name in columns if name.lower() == code.lower())
    is_text = lit(code in forms.PUBLISHED_CODES)
    derived_columns = {
        "indicator": lit(code),
        "value": when(~is_text, parse_decimal_comma(value_col)),
        "value_text": when(is_text, col(value_col)),
    }
    published_df = read_portal_csv(output.spark, output / f"{code}.csv", columns)
    return published_df.withColumns(derived_columns).drop(value_col)
