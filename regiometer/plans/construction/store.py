"""A persisted regional construction series, updated incrementally from yearly batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiometer.operators.reshape import add_constants, unpivot_wide
from regiometer.plans.construction.history import (
    DWELLING_COUNTS,
    build_regional_history,
)
from regiometer.plans.construction.records import (
    list_batch_numbers,
    compute_construction_metrics,
)
from regiometer.sources.tables import read_tables
from regiometer.storage.locations import Path
from regiometer.storage.stored_table import StoredTable, find_changed_rows
from regiometer.storage.workspace import materialize, resolve_output_folder

_KEYS = ["indicator", "geoitem", "year"]


class ConstructionStore:
    """A table with one `value` and its `origin` per indicator, region and year.

    Each batch is upserted, overwriting the values for its regions and year without double counting,
    whether they came from the history's provisional year or an earlier delivery of the same batch.
    Changes are detected by comparing values, so a corrected delivery is always applied and an
    unchanged one writes nothing.
    """

    def __init__(self, spark: SparkSession, folder: Path):
        self._table = StoredTable(spark, folder, _KEYS)

    def fill(self, history: DataFrame) -> None:
        """Backfill the previous supplier's history without overwriting values from batches."""
        history_metrics = build_regional_history(history, DWELLING_COUNTS)
        if self._table.exists():
            history_metrics = history_metrics.join(
                self.read().filter("origin = 'batch'"), _KEYS, "left_anti"
            )
        self._upsert(history_metrics, "history")

    def merge(self, batch: DataFrame, areas: DataFrame) -> None:
        """Aggregate a batch of building records and upsert the counts atomically."""
        counts = compute_construction_metrics(batch, areas).select(
            "geoitem", "year", *(col(code).cast("double") for code in DWELLING_COUNTS)
        )
        self._upsert(
            unpivot_wide(counts, ["geoitem", "year"], "indicator", "value"), "batch"
        )

    def catch_up(self, records: DataFrame, areas: DataFrame) -> list[int]:
        """Merge each batch in order and return the batch numbers."""
        batch_numbers = list_batch_numbers(records)
        for batch_no in batch_numbers:
            self.merge(records.filter(col("batch_no") == batch_no), areas)
        return batch_numbers

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, metrics: DataFrame, origin: str) -> None:
        incoming_rows = materialize(
            add_constants(metrics.select(*_KEYS, "value"), origin=origin)
        )
        changed_rows, n_changed = find_changed_rows(incoming_rows, self._table)
        if n_changed or not self._table.exists():
            self._table.add(changed_rows)


def construction_store_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the history and all batches into the stored series. Safe to rerun if interrupted.

    The latest batch is then merged again to simulate a redelivery, which is a no-op.
    """
    history, records, areas = read_tables(
        spark, input_dir, "construction_history", "building_records", "geo_areas"
    )
    store = ConstructionStore(
        spark, resolve_output_folder(spark, output_dir) / "series"
    )
    store.fill(history)
    for latest_batch_no in store.catch_up(records, areas)[-1:]:
        store.merge(records.filter(col("batch_no") == latest_batch_no), areas)
    return store.read()
