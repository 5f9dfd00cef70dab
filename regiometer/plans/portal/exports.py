"""Portal exports outside the full indicator release. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, lit

from regiometer.functions.numbers import parse_decimal_comma
from regiometer.operators.ordering import add_row_numbers_in_file_order
from regiometer.plans.construction.history import normalize_history
from regiometer.plans.construction.records import (
    affordable_percent,
    batch_year,
    aggregate_construction_totals,
)
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.plans.indicators import LAYOUTS
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.portal_csv import SEPARATOR, export_single_files
from regiometer.storage.publication import publish_indicators
from regiometer.storage.workspace import resolve_output_folder


def export_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full construction `history` in the portal's CSV dialect and read it back.

    `value_text` holds the serialized number, and `value` shows that the round trip is lossless.
    """
    history_df = normalize_history(read_table(spark, input_dir, "construction_history"))
    publication = publish_indicators(
        spark, {"history": history_df}, resolve_output_folder(spark, output_dir)
    )
    published_df = publication.read("history").withColumnRenamed("value", "value_text")
    return published_df.withColumn("value", parse_decimal_comma("value_text"))


def affordable_share_portal_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the affordable share sorted by municipality and year, and return the numbered lines.

    The `D_41a` dataset is written in parallel, then merged into a single `D_41a.csv` file.
    """
    records, areas = read_tables(spark, input_dir, "building_records", "geo_areas")
    output = resolve_output_folder(spark, output_dir)
    layout = LAYOUTS["D_41a"]
    shares = (
        aggregate_construction_totals(records, ["gemeente", batch_year()])
        .join(build_area_code_lookup(areas, "gm", "gemeente"), "gemeente")
        .withColumn("share", affordable_percent())
        .select("geoitem", lit("gemeente_code"), "year", layout.number("share"))
        .toDF(*layout.columns)
    )
    publication = publish_indicators(
        spark, {"D_41a": shares.orderBy("geoitem", "period")}, output
    )
    export_single_files(
        {"D_41a": (publication.location("D_41a"), layout.columns)}, output
    )
    line = array_join(array(*layout.columns), SEPARATOR, null_replacement="")
    return add_row_numbers_in_file_order(publication.read("D_41a"), "line_no").select(
        "line_no", line.alias("line")
    )
