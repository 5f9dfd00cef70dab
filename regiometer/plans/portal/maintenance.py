"""Publication maintenance: resume an interrupted release or republish a single indicator."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, count, lit, monotonically_increasing_id

from regiometer.functions.numbers import parse_decimal_comma
from regiometer.operators.aggregates import total
from regiometer.operators.reshape import split_long_indicators
from regiometer.operators.unions import union_sources
from regiometer.plans.construction.history import normalize_history
from regiometer.plans.construction.indicators import CODES, regional_construction
from regiometer.plans.indicators import SERIES_KEYS
from regiometer.plans.portal.release import build_release_name
from regiometer.sources.tables import read_table
from regiometer.storage.publication import Publication, Release, publish_indicators
from regiometer.storage.workspace import resolve_output_folder

_SIMULATED_FAILURE_MESSAGE = "stopped to rehearse a restart"


def publish_resume_after_stop(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the historical construction series in two runs and read them back.

    The first run stages one dataset and fails while writing the next, before anything is visible.
    The second resumes from the release name alone, reuses the completed dataset and writes the
    rest. This exercises failure recovery on the storage in `output_dir`. The release name is
    derived from the input, so the job also resumes after a real failure.
    """
    tables = _load_history_datasets(spark, input_dir)
    output = resolve_output_folder(spark, output_dir)
    release_name = build_release_name(spark, input_dir, series="history")
    _simulate_staging_failure(Release(spark, output, release_name), tables)
    return _read_published_series(
        publish_indicators(spark, tables, output, release_name)
    )


def republish_one_indicator(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    code: str = "d_40a",
) -> DataFrame:
    """Publish the historical series, then replace one with its history plus the yearly batches.

    The other indicators' files are unchanged. The superseded dataset, written earlier in this run,
    is deleted. Returns the published row count and total for each indicator and period.
    """
    output = resolve_output_folder(spark, output_dir)
    history_release = Release(spark, output)
    history_release.stage(_load_history_datasets(spark, input_dir))
    history_release.commit()
    updated_datasets = split_long_indicators(
        regional_construction(spark, input_dir), "indicator", [code]
    )
    published_df = _read_published_series(
        publish_indicators(spark, updated_datasets, output)
    )
    history_release.discard_replaced()
    return published_df.groupBy("indicator", "period").agg(
        count("*").alias("n_rows"), total("value").alias("total")
    )


def _simulate_staging_failure(release: Release, tables: dict[str, DataFrame]) -> None:
    completed_code, failing_code = sorted(tables)[:2]
    release.stage({completed_code: tables[completed_code]})
    # Each task writes its first row, and fails on the next.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    try:
        failing_predicate = assert_true(
            is_first_row, _SIMULATED_FAILURE_MESSAGE
        ).isNull()
        release.stage({failing_code: tables[failing_code].filter(failing_predicate)})
    except (PySparkException, Py4JJavaError) as error:
        if _SIMULATED_FAILURE_MESSAGE not in str(error):
            raise


def _load_history_datasets(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    history_df = normalize_history(read_table(spark, input_dir, "construction_history"))
    return split_long_indicators(history_df, "indicator", list(CODES))


def _read_published_series(publication: Publication) -> DataFrame:
    def read_series(code: str) -> DataFrame:
        value = parse_decimal_comma(code).alias("value")
        return publication.read(code).select(
            lit(code).alias("indicator"), *SERIES_KEYS, value
        )

    return union_sources([read_series(code) for code in CODES])
