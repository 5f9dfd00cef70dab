"""MO_11b: the share of respondents per level of satisfaction with their dwelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    try_sum,
    when,
)

from regiometer.functions.codes import recode_strict
from regiometer.functions.numbers import parse_int_or_default, parse_number
from regiometer.functions.text import slugify
from regiometer.operators.balance import fits_broadcast
from regiometer.operators.filters import filter_sentinel
from regiometer.operators.joins import lookup
from regiometer.operators.quality import report
from regiometer.plans.geography.areas import filter_areas_by_level
from regiometer.plans.indicators import SERIES_KEYS, apply_layouts
from regiometer.plans.satisfaction.crosstabs import (
    ANSWER_LAYOUT,
    TENURE_LAYOUT,
    NOT_APPLICABLE,
    SUPPRESSED,
    explode_crosstab_cells,
    parse_crosstab_rows,
    find_exports_without_id,
    is_national_export,
)
from regiometer.session import run_in_parallel
from regiometer.sources.tables import read_table, read_tables
from regiometer.storage.publication import publish_indicators
from regiometer.storage.stored_table import save_table
from regiometer.storage.workspace import materialize, resolve_output_folder

DWELLING_TOPIC = "Oordeel woning"

# The portal's item code for each tenure type.
TENURE_CODES = {"Eigenaar-bewoner": "2", "Corporatiehuur": "11", "Private huur": "12"}


def parse_survey_crosstab(
    exports: DataFrame,
    areas: DataFrame,
    topic: str | None = DWELLING_TOPIC,
    layout: Sequence[str] = ANSWER_LAYOUT,
    level: str = "pv",
    area_name: Column | None = None,
    default: int | None = 0,
) -> DataFrame:
    """Return one row per cell, with its header parts, `geoitem`, answer slug and `mo_11b`.

    `area_name` defaults to the full `area_label` and is looked up at `level`, or at country level
    for national exports. Cells marked not applicable are dropped. Other non-numeric cells, such as
    suppressed values, are set to `default`.
    """
    rows = parse_crosstab_rows(exports, [layout], topic).withColumns(
        {
            "area_level": when(is_national_export(), "nl").otherwise(level),
            "area_name": col("area_label") if area_name is None else area_name,
        }
    )
    join_keys = ["area_level", "area_name"]
    area_codes = (
        filter_areas_by_level(areas, "nl", level)
        .groupBy(join_keys)
        .agg(F.min("geoitem").alias("geoitem"))
    )
    # A non-broadcast lookup scans the rows twice, so materialize them to avoid parsing twice.
    parsed_df = rows if fits_broadcast(area_codes) else materialize(rows)
    cells = explode_crosstab_cells(
        lookup(parsed_df, area_codes, join_keys).drop(*join_keys)
    )
    return filter_sentinel(cells, "cell", NOT_APPLICABLE).withColumns(
        {
            "dim_tevredenheid_1": slugify("answer"),
            "mo_11b": parse_int_or_default("cell", default),
        }
    )


def provincial_satisfaction(
    spark: SparkSession, input_dir: str, topic: str = DWELLING_TOPIC
) -> DataFrame:
    """Compute MO_11b per export, area, year and answer, without publishing it."""
    cells = parse_survey_crosstab(
        *read_tables(spark, input_dir, "survey_exports", "geo_areas"), topic
    )
    return cells.select("file_path", *SERIES_KEYS, "dim_tevredenheid_1", "mo_11b")


def satisfaction_datasets(shares: DataFrame) -> dict[str, DataFrame]:
    return apply_layouts({"MO_11b": shares})


def housing_satisfaction_indicator(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    topic: str = DWELLING_TOPIC,
) -> DataFrame:
    """Publish dwelling satisfaction and list exports without an id column in `quarantine`."""
    output = resolve_output_folder(spark, output_dir)
    invalid_exports = find_exports_without_id(
        read_table(spark, input_dir, "survey_exports")
    )

    def publish() -> DataFrame:
        shares = materialize(provincial_satisfaction(spark, input_dir, topic))
        publish_indicators(spark, satisfaction_datasets(shares), output)
        return shares

    def quarantine_exports() -> int:
        return save_table(invalid_exports, output / "quarantine").count()

    shares, n_quarantined = run_in_parallel(spark, [publish, quarantine_exports])
    report(
        n_quarantined,
        f"export(s) without an id column are listed in {output}/quarantine",
    )
    return shares


def survey_tenure_indicator(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute dwelling satisfaction by tenure at regional and national level.

    Row labels in these exports have the format `province: region`.
    """
    exports, areas = read_tables(spark, input_dir, "survey_exports", "geo_areas")
    region = substring_index("area_label", ": ", -1)
    cells = parse_survey_crosstab(
        exports, areas, layout=TENURE_LAYOUT, level="cr", area_name=region
    )
    tenure = recode_strict("tenure", TENURE_CODES).alias("dim_eigendom_1")
    return cells.select(
        "file_path", *SERIES_KEYS, tenure, "dim_tevredenheid_1", "mo_11b"
    )


def survey_share_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each distribution sums to about 100, and count its suppressed cells.

    Shares are truncated as in the published output, so the tolerance is 1 per cell.
    """
    rows = parse_crosstab_rows(
        read_table(spark, input_dir, "survey_exports"), need_id=False
    )
    total = col("total")
    tolerance = col("n_cells")
    return (
        explode_crosstab_cells(rows)
        .withColumn("share", parse_number("cell", "bigint"))
        .groupBy("file_path", "record_no", "topic", "period")
        .agg(
            count("*").alias("n_cells"),
            count_if(col("cell") == SUPPRESSED).alias("n_suppressed"),
            count("share").alias("n_numbers"),
            try_sum(coalesce("share", lit(0))).alias("total"),
        )
        .withColumn(
            "plausible",
            coalesce(total.between(100 - tolerance, 100 + tolerance), lit(False)),
        )
    )
