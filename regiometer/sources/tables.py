"""Read source tables from the input directory, as Parquet or as raw supplier files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiometer.session import run_in_parallel
from regiometer.sources import deliveries
from regiometer.sources.files import read_files
from regiometer.storage.locations import Location

_FOLDER_READERS = {
    "geo_areas": deliveries.read_areas,
    "neighbourhood_scores": deliveries.read_scores,
    "code_corrections": deliveries.read_corrections,
    "neighbourhood_crosswalk": deliveries.read_crosswalk,
    "population_stats": deliveries.read_population,
    "form_entries": deliveries.read_form_entries,
    "survey_exports": deliveries.read_survey_exports,
    "sheet_cells": deliveries.read_sheet_cells,
}

# These readers take a list of files, sorted by name, instead of a folder.
_FILE_READERS = {
    "construction_history": deliveries.read_history,
    "building_records": deliveries.read_batches,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `input_dir`, falling back to the raw files in `<name>/`."""
    parquet_path, folder = (
        Location(spark, input_dir) / entry for entry in (f"{name}.parquet", name)
    )
    if parquet_path.exists():
        return spark.read.parquet(str(parquet_path))
    if name in _FOLDER_READERS and folder.exists():
        return _FOLDER_READERS[name](spark, folder)
    if name in _FILE_READERS and folder.exists():
        files = [
            folder / file for file in folder.names() if not file.startswith(("_", "."))
        ]
        return _FILE_READERS[name](spark, files)
    raise FileNotFoundError(f"{input_dir} has no table {name}")


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from `input_dir` in parallel and return them in the order of `names`."""
    return run_in_parallel(
        spark, [partial(read_table, spark, input_dir, name) for name in names]
    )


def read_landed_files(
    spark: SparkSession, input_dir: str, folder: str = ""
) -> DataFrame:
    """Read the files under `folder` from `landed_files.parquet`, or else from `landed_files/`."""
    if Location(spark, f"{input_dir}/landed_files.parquet").exists():
        files_df = read_table(spark, input_dir, "landed_files")
        return (
            files_df.filter(col("file_path").startswith(f"{folder}/"))
            if folder
            else files_df
        )
    return read_files(spark, f"{input_dir}/landed_files/{folder}")
