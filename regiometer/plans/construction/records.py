"""Construction metrics aggregated from building records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from regiometer.functions.codes import flag_membership
from regiometer.functions.columns import ColumnOrName
from regiometer.functions.ratios import percent_of
from regiometer.operators.aggregates import net_total, total
from regiometer.operators.quality import require_columns
from regiometer.plans.geography.areas import build_area_code_lookup

FIRST_BATCH_YEAR = 2024

# The price classes that count as affordable.
AFFORDABLE_CLASSES = (
    "Goedkope sociale huur",
    "Betaalbare sociale huur",
    "Dure sociale huur",
    "Middeldure huur",
    "Betaalbaar laag koop",
    "Betaalbaar midden koop",
    "Betaalbaar hoog koop",
)

ADDITIONS_COLUMN = "aantal_toevoegingen"
WITHDRAWALS_COLUMN = "aantal_onttrekkingen"


def batch_year(first_year: int = FIRST_BATCH_YEAR) -> Column:
    """Derive `year` from `batch_no`. Batches are yearly and numbered from 1."""
    return (col("batch_no") + (first_year - 1)).alias("year")


def list_batch_numbers(records: DataFrame) -> list[int]:
    """Return the sorted distinct batch numbers. Safe to collect, as there is only one per year."""
    return sorted(
        row.batch_no for row in records.select("batch_no").distinct().collect()
    )


def aggregate_construction_totals(
    records: DataFrame,
    keys: Sequence[ColumnOrName],
    affordable_classes: Sequence[str] = AFFORDABLE_CLASSES,
) -> DataFrame:
    """Compute `n_records` and `gross`, `net` and `affordable` additions per group in one pass.

    Null counts are treated as 0. Negative counts reverse earlier records and are included.
    """
    require_columns(
        records,
        [ADDITIONS_COLUMN, WITHDRAWALS_COLUMN, "prijsklasse"],
        "building_records",
    )
    is_affordable = flag_membership("prijsklasse", affordable_classes)
    return records.groupBy(*keys).agg(
        count("*").alias("n_records"),
        total(ADDITIONS_COLUMN).alias("gross"),
        net_total(ADDITIONS_COLUMN, WITHDRAWALS_COLUMN).alias("net"),
        total(when(is_affordable, col(ADDITIONS_COLUMN))).alias("affordable"),
    )


def affordable_percent() -> Column:
    """Return `affordable` as a percentage of `gross`. Adding 0.0 normalizes negative zero."""
    return percent_of("affordable", "gross") + 0.0


def aggregate_yearly_totals(
    records: DataFrame,
    first_year: int = FIRST_BATCH_YEAR,
    affordable_classes: Sequence[str] = AFFORDABLE_CLASSES,
) -> DataFrame:
    """Aggregate construction totals by region name and year."""
    require_columns(records, ["corop", "batch_no"], "building_records")
    return aggregate_construction_totals(
        records, ["corop", batch_year(first_year)], affordable_classes
    )


def by_region_code(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """Convert `aggregate_yearly_totals` output to `d_40a`, `d_40b` and `d_41a` per `geoitem`.

    Regions with no match in `areas` are dropped.
    """
    return totals.join(build_area_code_lookup(areas, "cr", "corop"), "corop").select(
        "geoitem",
        "year",
        "n_records",
        col("gross").alias("d_40a"),
        col("net").alias("d_40b"),
        affordable_percent().alias("d_41a"),
    )


def compute_construction_metrics(
    records: DataFrame,
    areas: DataFrame,
    first_year: int = FIRST_BATCH_YEAR,
    affordable_classes: Sequence[str] = AFFORDABLE_CLASSES,
) -> DataFrame:
    """Compute gross additions, net additions and the affordable share per known region and year.

    The region lookup is joined after aggregation to avoid shuffling the raw records.
    """
    return by_region_code(
        aggregate_yearly_totals(records, first_year, affordable_classes), areas
    )
