"""Stream CSV files of any size without loading them into memory, using each file's own header."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    lag,
    last,
    left,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from regiometer.functions.columns import deduplicate_names, prevent_pushdown
from regiometer.functions.csv_text import (
    parse_csv_fields,
    has_unclosed_quote,
    has_malformed_quotes,
)
from regiometer.functions.text import empty_to_null
from regiometer.operators.joins import lookup
from regiometer.operators.quality import MissingColumnsError
from regiometer.operators.unions import union_sources
from regiometer.session import scan_with_defaults
from regiometer.sources.csv_splits import (
    SPLIT_TRACE_SCHEMA,
    build_record_schema,
    split_records,
    trace_splits,
)
from regiometer.sources.delimited import apply_schema
from regiometer.sources.files import (
    require_existing_paths,
    list_file_ids,
    source_file_id,
)
from regiometer.sources.mixed import collect_header_names, missing_headers
from regiometer.sources.problems import require_valid_rows, filter_valid_rows
from regiometer.storage.locations import Paths
from regiometer.storage.workspace import materialize, materialize_with_count


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    sep: str = ";",
    schema: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with headers, returning all columns as strings or the typed `schema` columns.

    Every file must have the `required` and `schema` columns, in any order. Quoted fields may
    contain line breaks. An unclosed quote, or a record with more or fewer fields than its header,
    raises an error that names the file.
    """
    schema_columns = StructType.fromDDL(schema).names if schema else None
    records, field_names = read_csv_records(
        spark, paths, sep, [*required, *(schema_columns or [])], schema_columns
    )
    raw_df = require_valid_rows(records).select(
        *(col("fields")[i] for i in range(len(field_names)))
    )
    raw_df = raw_df.toDF(*deduplicate_names(field_names))
    return apply_schema(raw_df, schema, decimal_comma=sep != ",") if schema else raw_df


def read_csv_records(
    spark: SparkSession,
    paths: Paths,
    sep: str,
    required: Sequence[str],
    field_names: Sequence[str] | None = None,
    checks: Sequence[Column] = (),
) -> tuple[DataFrame, Sequence[str]]:
    """Return the parsed records (`file_path`, `fields`, `problem`) and their field names.

    `problem` is set if a record is malformed or its `fields` fail one of the `checks`. `file_path`
    is populated only if at least one record has a problem.

    The first pass over the lines finds the headers and the splits that start inside a quoted field.
    The second parses and validates each split in the task that reads it, and writes a working table
    with one column per field.
    """
    input_paths = require_existing_paths(spark, paths)
    lines, splits, is_multiline = _scan_lines_and_splits(spark, input_paths, sep)
    files, widths = _validate_headers(splits, sep, required)
    field_names = collect_header_names(files) if field_names is None else field_names
    field_indices = array(
        *(array_position("header", name) - 1 for name in field_names)
    ).cast("array<int>")
    layouts = files.select(
        "file", size("header").alias("width"), field_indices.alias("places")
    )
    columns = [f"field_{i}" for i in range(len(field_names))]
    fields = array(*columns).cast("array<string>").alias("fields")

    def read_files_with_width(width: int) -> DataFrame:
        matching_layouts = layouts.where(col("width") == width)
        return _select_fields(
            lookup(
                _read_positional_records(spark, input_paths, sep, width),
                matching_layouts,
                "file",
                "inner",
            ),
            columns,
        )

    def validate_and_materialize(parsed_df: DataFrame) -> tuple[DataFrame, int]:
        checked_df = parsed_df.select("*", fields).withColumn(
            "problem", coalesce("problem", *checks)
        )
        return materialize_with_count(checked_df.drop("fields"), count("problem"))

    if is_multiline:
        start_states = _compute_split_start_states(splits)
        records, n_problems = _parse_multiline_records(
            lines, start_states, layouts, sep, columns, validate_and_materialize
        )
    else:
        records, n_problems = validate_and_materialize(
            union_sources([read_files_with_width(width) for width in widths or [1]])
        )
    if n_problems:
        result_df = lookup(records, files.select("file", "file_path"), "file")
    else:
        # Null literals let Spark resolve a filter on `problem` without scanning any data.
        result_df = records.withColumns(
            {"file_path": _null_string(), "problem": _null_string()}
        )
    return result_df.select("file_path", fields, "problem"), field_names


def _scan_lines_and_splits(
    spark: SparkSession, paths: list[str], sep: str
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the lines, the materialized `trace_splits` output, and whether any field is multiline.

    Multiline fields must keep their line endings, so they need an explicit line separator. They
    usually appear in the first partition; any in other partitions are detected while tracing.
    """

    def materialize_split_traces(lines: DataFrame) -> DataFrame:
        traces = lines.mapInArrow(
            partial(trace_splits, sep=sep), from_arrow_schema(SPLIT_TRACE_SCHEMA)
        )
        return materialize(
            traces.distinct().join(list_file_ids(spark, paths), "file", "full")
        )

    lines, is_unclosed = _lines(spark, paths), _has_unclosed_quote("value", sep)
    probe_row = (
        lines.where(is_unclosed | (spark_partition_id() > 0))
        .select(is_unclosed.alias("opens"))
        .first()
    )
    if not (probe_row and probe_row.opens):
        observation = Observation()
        splits = materialize_split_traces(
            lines.observe(observation, count_if(is_unclosed).alias("n_open"))
        )
        if not (probe_row and observation.get["n_open"]):
            return lines, splits, False
    lines = _lines(spark, paths, "\n")
    return lines, materialize_split_traces(lines), True


def _lines(
    spark: SparkSession, paths: list[str], line_sep: str | None = None
) -> DataFrame:
    """Read each line as `file`, `split` and `value`. Splits stay stable when executors scale."""

    def scan(session: SparkSession) -> DataFrame:
        return session.read.text(
            paths, lineSep=line_sep, recursiveFileLookup=True
        ).select(
            source_file_id().alias("file"),
            col("_metadata.file_block_start").alias("split"),
            make_valid_utf8("value").alias("value"),
        )

    parallelism = spark.sparkContext.defaultParallelism
    return scan_with_defaults(
        spark, {"spark.sql.files.minPartitionNum": parallelism}, scan
    )


def _has_unclosed_quote(line: str, sep: str) -> Column:
    return col(line).contains('"') & has_unclosed_quote(line, sep)


def _extract_headers(splits: DataFrame, sep: str) -> DataFrame:
    """Return each file's parsed `header`, with a `problem` if it is missing or malformed."""
    first_line = col("first_line")
    files = splits.groupBy("file", "file_path").agg(
        min_by(first_line, when(first_line.isNotNull(), col("split"))).alias(
            "first_line"
        )
    )
    problem = when(first_line.isNull(), "no header row").when(
        _has_unclosed_quote("first_line", sep),
        "a quote that is not closed within the header row",
    )
    return files.withColumns(
        {"header": parse_csv_fields(first_line, sep), "problem": problem}
    ).drop(first_line)


def _validate_headers(
    splits: DataFrame, sep: str, required: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Check each header for the `required` names; return the headers and their distinct widths."""
    missing = replace(
        missing_headers([[name] for name in required]), lit(";"), lit(", ")
    )
    missing_message = F.min(concat("file_path", lit(": "), missing)).alias("lacking")
    widths = collect_set(size("header")).alias("widths")
    observation = Observation()
    files = filter_valid_rows(
        _extract_headers(splits, sep).observe(observation, missing_message, widths)
    )
    if observation.get["lacking"]:
        raise MissingColumnsError(f"missing from {observation.get['lacking']}")
    return files, observation.get["widths"]


def _compute_split_start_states(splits: DataFrame) -> DataFrame:
    """Flag whether each split `starts_inside` a quoted field and starts `below_header`."""
    file_window = Window.partitionBy("file")
    cumulative_window = file_window.orderBy("split")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    is_unclosed = max_by("open_outside", "split").over(file_window)
    start_states = _accumulate_quote_state(splits, cumulative_window).select(
        "file",
        "file_path",
        "split",
        lag("open_outside", default=False)
        .over(cumulative_window)
        .alias("starts_inside"),
        (count("first_line").over(preceding_window) > 0).alias("below_header"),
        when(is_unclosed, "a quote that is never closed").alias("problem"),
    )
    return filter_valid_rows(start_states).drop("file_path")


def _parse_multiline_records(
    lines: DataFrame,
    starts: DataFrame,
    layouts: DataFrame,
    sep: str,
    columns: list[str],
    validate_and_materialize: Callable[[DataFrame], tuple[DataFrame, int]],
) -> tuple[DataFrame, int]:
    """Parse data records that may span multiple lines; return them with the problem count.

    Each split's start state is sent to the tasks, at the cost of one small row per split. Only the
    fragments of records that cross a split boundary are shuffled.
    """
    state_by_split = {
        (row.file, row.split): row for row in starts.join(layouts, "file").collect()
    }
    parse = partial(split_records, sep=sep, columns=columns, starts=state_by_split)
    decoded_df = lines.mapInArrow(
        parse, from_arrow_schema(build_record_schema(columns))
    )
    records, n_problems = validate_and_materialize(
        decoded_df.withColumn("problem", _null_string())
    )
    raw_df = records.where(col("text").isNotNull()).select(
        "file", "split", "begins", "text"
    )
    complete_df = raw_df.where(col("split").isNull()).select("file", "text")
    unparsed_df = (
        complete_df.union(_reassemble_records(raw_df.where(col("split").isNotNull())))
        .withColumn("text", regexp_replace("text", r"(?:\r\n|[\r\n])\z", ""))
        .where(col("text") != "")
    )
    fallback_df, n_fallback_problems = validate_and_materialize(
        _select_fields(
            _parse_records(lookup(unparsed_df, layouts, "file"), sep), columns
        )
    )
    parsed_df = records.where(col("text").isNull()).select(fallback_df.columns)
    return parsed_df.union(fallback_df), n_problems + n_fallback_problems


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble the `text` of records that span splits, once per time their `file` is listed."""
    record_id = count_if("begins").over(
        Window.partitionBy("file").orderBy("split", "begins")
    )
    text = array_join(sort_array(collect_list(struct("split", "text")))["text"], "")
    numbered_df = (
        fragments.groupBy(fragments.columns).count().withColumn("record", record_id)
    )
    copies = array_repeat(text, F.min("count").cast("int")).alias("copies")
    records = numbered_df.groupBy("file", "record").agg(copies)
    return records.select("file", explode("copies").alias("text"))


def _accumulate_quote_state(
    segments: DataFrame, cumulative_window: WindowSpec
) -> DataFrame:
    """Combine per-segment quote states into a running state over `cumulative_window`.

    Each text segment preserves, toggles or resets the open-quote state, so the result depends only
    on the last reset and the toggles after it.
    """
    open_outside = col("open_outside")
    open_inside = col("open_inside")
    is_toggled = col("flipped")
    base_state = last(
        when(open_outside == open_inside, open_outside != is_toggled), ignorenulls=True
    )
    return (
        segments.withColumn(
            "flipped",
            count_if(open_outside & ~open_inside).over(cumulative_window) % 2 == 1,
        )
        .withColumn("settled", base_state.over(cumulative_window))
        .withColumn("open_outside", coalesce("settled", lit(False)) != is_toggled)
        .withColumn("open_inside", coalesce("settled", lit(True)) != is_toggled)
        .drop("flipped", "settled")
    )


def _select_fields(records: DataFrame, columns: list[str]) -> DataFrame:
    """Select the `fields` indexed by `places` as `columns`; missing or empty values become null."""
    fields = {
        name: empty_to_null(get("fields", col("places")[i]))
        for i, name in enumerate(columns)
    }
    return records.withColumns(fields).select("file", *columns, "problem")


def _parse_records(records: DataFrame, sep: str) -> DataFrame:
    """Parse `text` into `fields`, setting `problem` on a `width` mismatch or malformed quotes."""
    is_malformed = (size("fields") != col("width")) | has_malformed_quotes("text", sep)
    parsed_df = records.withColumn(
        "fields", prevent_pushdown(parse_csv_fields("text", sep))
    )
    return parsed_df.withColumn(
        "problem", when(is_malformed, _malformed_record_message("text"))
    )


def _malformed_record_message(record: str) -> Column:
    return concat(lit("malformed record "), left(record, lit(80)))


def _null_string() -> Column:
    return lit(None).cast("string")


def _read_positional_records(
    spark: SparkSession, paths: list[str], sep: str, width: int
) -> DataFrame:
    """Read records as `width` positional fields, setting `problem` if the field count differs."""
    columns = [f"field_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in [*columns, "rejected"])
    reader = spark.read.schema(schema).options(
        sep=sep,
        header=True,
        escape='"',
        columnNameOfCorruptRecord="rejected",
        unescapedQuoteHandling="RAISE_ERROR",
        recursiveFileLookup=True,
    )
    problem = _malformed_record_message("rejected")
    return reader.csv(paths).select(
        source_file_id().alias("file"),
        array(columns).alias("fields"),
        problem.alias("problem"),
    )
