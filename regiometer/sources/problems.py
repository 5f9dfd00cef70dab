"""Quarantine or reject files that a reader has flagged with a `problem`."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from regiometer.operators.quality import InputError, format_name_preview, report
from regiometer.storage.locations import Path
from regiometer.storage.stored_table import StoredTable, save_table
from regiometer.storage.workspace import materialize


class BadFilesError(InputError):
    """Raised when a job's required input files are invalid."""


def filter_valid_rows(
    df: DataFrame, quarantine: Path | None = None, table: Path | None = None
) -> DataFrame:
    """Return the rows without a `problem`, materialized so that files are decoded only once.

    Invalid files are recorded with their `reason` in the stored table `quarantine`. Without a
    quarantine, they raise a `BadFilesError` that names them. Rows are written to a working table,
    or directly to the stored `table` if given.
    """
    problem = col("problem")
    observation = Observation()
    observed_df = df.observe(observation, count(problem).alias("n_problems"))
    if table:
        materialized_df = StoredTable(df.sparkSession, table).replace(
            observed_df, hidden_by="problem"
        )
    else:
        materialized_df = materialize(observed_df)
    invalid_df = materialized_df.filter(problem.isNotNull()).select(
        "file_path", problem.alias("reason")
    )
    if quarantine:
        save_table(invalid_df, quarantine)
        report(
            observation.get["n_problems"],
            f"unusable file(s) are listed in {quarantine}",
        )
    elif observation.get["n_problems"]:
        invalid_files = invalid_df.groupBy("file_path").agg(F.min("reason"))
        raise BadFilesError(
            f"{invalid_files.count()} unusable file(s): {format_name_preview(invalid_files)}"
        )
    return materialized_df.filter(problem.isNull()).drop("problem")


def require_valid_rows(df: DataFrame) -> DataFrame:
    """Validate like `filter_valid_rows` with no quarantine, for rows that are cheap to reread."""
    invalid_df = df.filter(col("problem").isNotNull()).select("file_path", "problem")
    if not invalid_df.isEmpty():
        filter_valid_rows(invalid_df)
    return df.drop("problem")
