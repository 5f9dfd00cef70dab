"""Read the JSON pages of a national statistics table, landed by a separate download process."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)

from regiometer.functions.columns import evaluate_once
from regiometer.functions.numbers import finite_or_null
from regiometer.operators.balance import spread
from regiometer.sources.files import has_extension, read_files, utf8_text
from regiometer.sources.problems import filter_valid_rows
from regiometer.storage.locations import Path

# Code of the table of population by region and month.
POPULATION_TABLE = "37230NED"

# Maps our column names to that table's JSON field names and types.
POPULATION_FIELDS = {
    "source_id": ("ID", "bigint"),
    "regios": ("RegioS", "string"),
    "perioden": ("Perioden", "string"),
    "bevolking_eind": ("BevolkingAanHetEindeVanDePeriode_15", "bigint"),
}

# The same mapping for opening population, births, deaths and migration, which some downloads omit.
FLOW_FIELDS = {
    "bevolking_begin": ("BevolkingAanHetBeginVanDePeriode_1", "bigint"),
    "geboorten": ("LevendGeborenKinderen_2", "bigint"),
    "sterfte": ("Overledenen_3", "bigint"),
    "vestiging": ("TotaleVestiging_4", "bigint"),
    "vertrek": ("TotaalVertrekInclAdmCorrecties_7", "bigint"),
}

_JSON_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_page_records(
    pages: DataFrame,
    fields: Mapping[str, tuple[str, str]] = POPULATION_FIELDS,
    carry: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Explode each page's `value` array into rows with `record_no` and the declared `fields`.

    A field that is missing or has the wrong type is null. A page that is malformed, or contains an
    error message and no records, yields a single row with a `problem` instead.
    """
    records = _explode_json_array(pages, utf8_text(), "value", carry)
    schema = ", ".join(
        f"`{source}` {data_type}" for source, data_type in fields.values()
    )
    return records.withColumn("record", from_json("element", schema)).select(
        *carry,
        "record_no",
        *(col("record")[source].alias(name) for name, (source, _) in fields.items()),
        "problem",
    )


def parse_page_fields(
    pages: DataFrame, carry: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse pages like `parse_page_records`, but return all of each object's `fields` as an array.

    Each entry has its name in `field`, its `kind`, a `number_value` or `text_value`, and its raw
    value in `written`. For duplicate keys, the last value is kept.
    """
    # Spark reads every value as a string, so prefix JSON strings to distinguish 1 from "1".
    prefixed_json = regexp_replace(
        utf8_text(), f'"{_JSON_STRING_CONTENT_PATTERN}"', '"s$1"'
    )
    elements = _explode_json_array(pages, prefixed_json, "svalue", carry)
    objects = elements.filter(
        col("element").startswith("{") | col("problem").isNotNull()
    )

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1,
        )

    reversed_entries = reverse(map_entries(from_json("element", "map<string, string>")))
    fields = transform(
        reverse(evaluate_once(reversed_entries, deduplicate_by_key)), _parse_json_field
    )
    return objects.select(*carry, "record_no", fields.alias("fields"), "problem")


def scan_statistics_table(
    spark: SparkSession,
    root: Path,
    table_code: str = POPULATION_TABLE,
    fields: Mapping[str, tuple[str, str]] = POPULATION_FIELDS,
    quarantine: Path | None = None,
) -> DataFrame:
    """Read the records from the `.json` pages in `root/<table_code>/`.

    An invalid page raises an error, unless a `quarantine` table is given to record it in.
    """
    pages = read_files(spark, f"{root}/{table_code}").filter(has_extension(".json"))
    return filter_valid_rows(
        parse_page_records(pages, fields, carry=["file_path", "landed_at"]), quarantine
    )


def _explode_json_array(
    pages: DataFrame, json_text: Column, key: str, carry: Sequence[str]
) -> DataFrame:
    """Explode each page's `key` array into JSON `element` strings, or one row with a `problem`."""
    # Spark stops after the first JSON value, so append a sentinel to detect trailing content.
    wrapped_json = concat(
        lit("["), ltrim(json_text, lit("\ufeff")), lit(',{"_end":true}]')
    )
    parsed = from_json(
        wrapped_json,
        f"array<struct<{key}:array<string>,_end:boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_json = (size("parsed") == 2) & get("parsed", 1)["_end"]
    elements = when(is_valid_json, get("parsed", 0)[key])
    problem = when(
        elements.isNull(), when(is_valid_json, "no records").otherwise("not valid JSON")
    )
    return (
        spread(pages)
        .select(*carry, parsed.alias("parsed"))
        .select(*carry, problem.alias("problem"), elements.alias("elements"))
        .select(
            *carry, "problem", posexplode_outer("elements").alias("place", "element")
        )
        .filter(col("place").isNotNull() | col("problem").isNotNull())
        .withColumn("record_no", col("place") + 1)
    )


def _parse_json_field(entry: Column) -> Column:
    """Parse a map entry whose key and string values, including nested ones, have the prefix `s`."""
    value = entry["value"]
    kind = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "text")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{") | value.startswith("["), "nested")
        .otherwise("number")
    )
    number = when(kind == "number", finite_or_null(value.try_cast("double")))
    text = when(kind == "text", substr(value, lit(2))).when(kind == "boolean", value)
    nested = when(
        kind == "nested",
        regexp_replace(value, f'"s{_JSON_STRING_CONTENT_PATTERN}"', '"$1"'),
    )
    return struct(
        substr(entry["key"], lit(2)).alias("field"),
        kind.alias("kind"),
        number.alias("number_value"),
        text.alias("text_value"),
        coalesce(text, nested, when(number.isNotNull(), value)).alias("written"),
    )
