"""Streaming construction metrics, updated incrementally as building records arrive."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_format,
    datediff,
    to_date,
    trunc,
    when,
)

from regiometer.functions.periods import month_period
from regiometer.operators.aggregates import total
from regiometer.operators.balance import (
    COPIES,
    repartition_for_aggregation,
    count_with_hot_keys,
)
from regiometer.operators.joins import lookup
from regiometer.plans.construction.records import (
    ADDITIONS_COLUMN,
    by_region_code,
    aggregate_yearly_totals,
)
from regiometer.plans.geography.areas import build_area_code_lookup
from regiometer.session import run_in_parallel
from regiometer.sources.tables import read_table
from regiometer.storage.stored_table import StoredTable
from regiometer.storage.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)
from regiometer.streaming.arrivals import (
    add_to_totals,
    read_source_stream,
    drain,
    upsert_changes,
)

LATE_AFTER_DAYS = 60

_MONTH, _DAY = "reported_in", "reported_on"
_KEYS = ["gemeente", "period"]


def stream_construction_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert gross, net and affordable construction per region and year into `totals`.

    The state holds one row per region name and year, so late records are never dropped. A second
    stream writes records with an unknown region to `quarantine`.
    """
    output = resolve_output_folder(spark, output_dir)
    records = read_source_stream(spark, input_dir, "building_records")
    areas = read_table(spark, input_dir, "geo_areas")
    totals = StoredTable(spark, output / "totals", ["geoitem", "year"])
    quarantine = StoredTable(spark, output / "quarantine")

    def quarantine_unmatched(batch: DataFrame, batch_label: str) -> None:
        unmatched = lookup(
            batch, build_area_code_lookup(areas, "cr", "corop"), "corop", "left_anti"
        )
        quarantine.add(unmatched, batch_label)

    map_region_codes = partial(by_region_code, areas=areas)
    streams = [
        partial(
            upsert_changes,
            aggregate_yearly_totals(records),
            output / "checkpoint",
            totals,
            map_region_codes,
        ),
        partial(drain, records, output / "quarantine_checkpoint", quarantine_unmatched),
    ]
    run_in_parallel(spark, streams)
    return totals.read()


def stream_monthly_completions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of completed dwellings per municipality and completion month in `months`.

    Redelivered records are deduplicated, and late records update their month regardless of delay.
    Because lateness is unbounded, a watermark could never evict `dropDuplicates` state. Processed
    records are instead stored in the `seen` table, partitioned by reporting month and sorted by
    day. Each micro-batch reads only the partitions for its months and skips other days within them.
    """
    output = resolve_output_folder(spark, output_dir)
    records = read_source_stream(spark, input_dir, "building_records")
    seen = StoredTable(spark, output / "seen")
    months = StoredTable(spark, output / "months", _KEYS)

    def update_monthly_counts(batch: DataFrame, batch_label: str) -> None:
        if seen.has(batch_label):
            return
        n_rows, hot_months = count_with_hot_keys(_select_monthly_facts(batch), _KEYS)
        new_records, n_new = materialize_with_count(
            _deduplicate_batch(batch, seen, n_rows, hot_months), count("*")
        )
        add_to_totals(
            months,
            _aggregate_monthly_counts(new_records, n_new, hot_months),
            batch_label,
        )
        by_month = (
            _add_date_columns(new_records)
            .hint("rebalance", _MONTH)
            .sortWithinPartitions(_MONTH, _DAY)
        )
        seen.add(by_month, batch_label, partition_by=[_MONTH])

    drain(
        records.dropna(subset=["gemeente", "completed_on"]),
        output / "checkpoint",
        update_monthly_counts,
    )
    return months.read()


def _deduplicate_batch(
    batch: DataFrame, seen: StoredTable, n_rows: int, hot_months: Collection[int]
) -> DataFrame:
    """Return the distinct records of `batch` not in `seen`. Small batches do not shuffle `seen`."""
    # Duplicates share a municipality and month, so a record can only be a hot key if its month is.
    hot_records = None if hot_months else ()
    distinct = (
        repartition_for_aggregation(batch, batch.columns, n_rows, hot_records)
        .drop(COPIES)
        .distinct()
    )
    if not seen.exists():
        return distinct
    candidates = materialize(distinct)
    months, days = (
        _add_date_columns(candidates)
        .agg(collect_set(_MONTH), collect_set(_DAY))
        .first()
    )
    seen_records = (
        seen.read_partitions(_MONTH, months).filter(col(_DAY).isin(days)).drop(_DAY)
    )
    join_keys = ["gemeente", "completed_on", "reported_at"]
    return candidates.subtract(
        lookup(
            seen_records,
            candidates.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )


def _add_date_columns(records: DataFrame) -> DataFrame:
    reported_date = to_date("reported_at")
    return records.withColumns(
        {_MONTH: date_format(reported_date, "yyyy-MM"), _DAY: reported_date}
    )


def _select_monthly_facts(records: DataFrame) -> DataFrame:
    delay_days = datediff(to_date("reported_at"), "completed_on")
    month = trunc("completed_on", "month")
    is_late = delay_days > LATE_AFTER_DAYS
    return records.select(
        "gemeente", month.alias("period"), ADDITIONS_COLUMN, is_late.alias("is_late")
    )


def _aggregate_monthly_counts(
    records: DataFrame, n_rows: int, hot_months: Collection[int]
) -> DataFrame:
    copies = col(COPIES)
    grouped = repartition_for_aggregation(
        _select_monthly_facts(records), _KEYS, n_rows, hot_months
    ).groupBy(_KEYS)
    counts = grouped.agg(
        total(copies).alias("n_records"),
        total(col(ADDITIONS_COLUMN) * copies).alias("additions"),
        total(when(col("is_late"), copies)).alias("n_late"),
    )
    return counts.withColumn("period", month_period("period"))
