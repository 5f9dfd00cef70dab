"""Streaming ingestion of survey cross-tabs into a single long-format table of cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiometer.functions.numbers import parse_number
from regiometer.operators.filters import filter_sentinel
from regiometer.plans.satisfaction.crosstabs import (
    NOT_APPLICABLE,
    SUPPRESSED,
    explode_crosstab_cells,
    parse_crosstab_rows,
    find_exports_without_id,
)
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import materialize, resolve_output_folder
from regiometer.streaming.arrivals import read_source_stream, drain


def stream_survey_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot each new cross-tab, regardless of topic or layout, and append it to `cells`.

    Suppressed cells are flagged and have a null value, so they cannot be mistaken for zeros. The
    streaming state tracks file paths to deduplicate redelivered exports. Exports without an id
    column are listed in `quarantine`.
    """
    output = resolve_output_folder(spark, output_dir)
    cells, quarantine = (
        StoredTable(spark, output / name) for name in ("cells", "quarantine")
    )

    def append_exports(batch: DataFrame, batch_label: str) -> None:
        # Spark only commits streaming state if the batch is consumed, so read it even on a replay.
        new_exports = materialize(batch)
        cells.add(_unpivot_exports(new_exports), batch_label)
        quarantine.add(find_exports_without_id(new_exports), batch_label)

    exports = read_source_stream(spark, input_dir, "survey_exports").dropDuplicates(
        ["file_path"]
    )
    drain(exports, output / "checkpoint", append_exports)
    return cells.read()


def _unpivot_exports(exports: DataFrame) -> DataFrame:
    return filter_sentinel(
        explode_crosstab_cells(parse_crosstab_rows(exports)), "cell", NOT_APPLICABLE
    ).select(
        "file_path",
        "record_no",
        "col_no",
        "area_label",
        "topic",
        "period",
        "tenure",
        "answer",
        parse_number("cell").alias("value"),
        col("cell").eqNullSafe(SUPPRESSED).alias("suppressed"),
    )
