"""Read folders that contain both CSV files and workbooks, each with its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    when,
    zip_with,
)

from regiometer.functions.columns import deduplicate_names, prevent_pushdown
from regiometer.functions.csv_text import get_fields_by_name
from regiometer.functions.text import empty_to_null
from regiometer.operators.quality import InputError
from regiometer.sources.delimited import parse_csv_files
from regiometer.sources.files import has_extension, read_files
from regiometer.sources.problems import filter_valid_rows
from regiometer.sources.workbooks import parse_workbook_records
from regiometer.storage.locations import Path, Paths

UNSUPPORTED_FILE_TYPE = "unsupported file type"


def parse_file_records(
    files: DataFrame, passthrough_columns: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse files by extension into rows of `record_no`, `header`, `fields` and `problem`.

    Every file, readable or not, has exactly one row with `record_no` 0.
    """
    is_csv = has_extension(".csv")
    is_workbook = has_extension(".xlsx")
    non_workbook_files = files.filter(~is_workbook).withColumn(
        "file_bytes", when(is_csv, col("file_bytes"))
    )
    problem = when(is_csv, col("problem")).otherwise(UNSUPPORTED_FILE_TYPE)
    csv_records = parse_csv_files(
        non_workbook_files, carry=passthrough_columns
    ).withColumn("problem", problem)
    workbook_records = parse_workbook_records(
        files.filter(is_workbook), passthrough_columns
    )
    # Tasks start in union order, so put the slower workbook tasks first.
    return workbook_records.unionByName(csv_records, allowMissingColumns=True).select(
        csv_records.columns
    )


def collect_header_names(files: DataFrame) -> list[str]:
    """Collect the distinct `header` names across files, ordered by earliest position, then name."""
    limit = int(files.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    names_df = files.select(posexplode("header").alias("place", "name")).filter(
        "name != ''"
    )
    rows = names_df.groupBy("name").agg(F.min("place")).orderBy(2, 1).take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"the files have more than {limit} different columns")
    return [row.name for row in rows]


def missing_headers(required: Sequence[Sequence[str]]) -> Column:
    """Return a file's missing required headers joined by `;`, or null if none are missing.

    Each entry in `required` lists a header followed by its accepted aliases.
    """
    missing = [
        when(~arrays_overlap("header", lit(list(names))), names[0])
        for names in required
    ]
    return empty_to_null(concat_ws(";", *missing))


def require_headers(records: DataFrame, required: Sequence[Sequence[str]]) -> DataFrame:
    """Flag missing headers as a `problem` in `parse_file_records` output.

    A file with missing headers keeps only its row with `record_no` 0.
    """
    missing_message = concat(lit("missing columns "), missing_headers(required))
    checked_df = records.withColumn("problem", coalesce("problem", missing_message))
    return checked_df.filter((col("record_no") == 0) | col("problem").isNull())


def scan_mixed_files(
    spark: SparkSession,
    paths: Paths,
    required: Sequence[str] = (),
    optional: Sequence[str] | None = None,
    quarantine: Path | None = None,
    sensitive: Sequence[str] = (),
) -> DataFrame:
    """Read `.csv` and `.xlsx` records as strings, with `file_path` and `record_no`.

    The `required` columns are followed by the `optional` ones, which default to all other columns
    found in any file. Values of `sensitive` columns never leave the task that reads them.

    A missing path raises an error. So does a file that has an unsupported type, is unreadable or
    lacks a `required` column, unless a `quarantine` table is given to record it in.
    """
    parsed_df = parse_file_records(read_files(spark, paths))
    masked_fields = zip_with(
        "header", "fields", lambda name, value: when(~name.isin(*sensitive), value)
    )
    checked_df = require_headers(parsed_df, [[name] for name in required])
    columns = [
        "file_path",
        "record_no",
        "header",
        masked_fields.alias("fields"),
        "problem",
    ]
    records = filter_valid_rows(checked_df.select(columns), quarantine)
    if optional is None:
        header_names = collect_header_names(records.filter("record_no = 0"))
        optional = [
            name for name in header_names if name not in [*required, *sensitive]
        ]
    field_names = [*required, *optional]
    fields = prevent_pushdown(get_fields_by_name(field_names, "header", "fields"))
    aligned_df = records.filter("record_no > 0").withColumn("fields", fields)
    values = (empty_to_null(get("fields", i)) for i in range(len(field_names)))
    result_df = aligned_df.select("file_path", "record_no", *values)
    return result_df.toDF(*deduplicate_names(["file_path", "record_no", *field_names]))
