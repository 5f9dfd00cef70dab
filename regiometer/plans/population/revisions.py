"""SCD Type 2 history of population figures, so that past releases can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from regiometer.operators.joins import lookup
from regiometer.operators.series import build_scd2_versions
from regiometer.plans.population.figures import (
    FIGURE_KEYS,
    REVISION_ORDER,
    with_figure_keys,
)
from regiometer.sources.tables import read_table
from regiometer.storage.locations import Path
from regiometer.storage.stored_table import StoredTable, find_changed_rows
from regiometer.storage.workspace import materialize, resolve_output_folder

_VERSION_KEYS = [*FIGURE_KEYS, "version_no"]


class RevisionHistory:
    """A persisted SCD Type 2 history into which downloads can be merged in any order.

    Source records are stored alongside the versions, because a late-arriving download can split a
    version that spans several records. A merge upserts only new or corrected records, and
    recomputes versions only for the affected figures.
    """

    def __init__(self, spark: SparkSession, folder: Path):
        self._records = StoredTable(spark, f"{folder}/records", ["record_id"])
        self._versions = StoredTable(spark, f"{folder}/versions", _VERSION_KEYS)

    def merge(self, download: DataFrame) -> None:
        """Merge a download of `population_stats`. This operation is idempotent."""
        records = with_figure_keys(download).select(
            *FIGURE_KEYS, *REVISION_ORDER, "bevolking_eind"
        )
        changed, n_changed = find_changed_rows(records, self._records)
        if not self._records.exists():
            self._versions.replace(_build_versions(changed))
        elif n_changed:
            self._versions.add(self._revised_versions(changed))
        else:
            return
        # Write the records last, so a retry after an interruption still detects them as changed.
        self._records.add(changed)

    def read(self) -> DataFrame:
        """Return one row per version; `valid_to` is null for the current version."""
        return self._versions.read().dropna(subset="valid_from")

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return a point-in-time snapshot of the figures as of `timestamp`."""
        as_of_ts = lit(str(timestamp)).cast("timestamp_ntz")
        still_valid = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
        return self.read().filter((col("valid_from") <= as_of_ts) & still_valid)

    def _revised_versions(self, changed: DataFrame) -> DataFrame:
        superseded = self._records.read(within=changed.select("record_id"))
        affected_keys = materialize(
            changed.unionByName(superseded).select(*FIGURE_KEYS).distinct()
        )
        existing = lookup(self._records.read(), affected_keys, FIGURE_KEYS, "left_semi")
        rebuilt = _build_versions(
            existing.join(changed, "record_id", "left_anti").unionByName(changed)
        )
        stored_keys = self._versions.read(within=affected_keys).select(_VERSION_KEYS)
        # A stored version that no longer exists is overwritten by a tombstone (null `valid_from`).
        return rebuilt.join(stored_keys, _VERSION_KEYS, "full")


def population_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each population figure with its validity interval.

    Earlier downloads are backfilled in one batch, then the latest is merged incrementally.
    """
    statistics = read_table(spark, input_dir, "population_stats")
    history = RevisionHistory(spark, resolve_output_folder(spark, output_dir))
    max_fetched_at = statistics.agg(F.max("fetched_at").cast("string")).first()[0]
    is_latest = col("fetched_at") == lit(max_fetched_at).cast("timestamp_ntz")
    history.merge(statistics.filter(~is_latest))
    history.merge(statistics.filter(is_latest))
    return history.read()


def _build_versions(records: DataFrame) -> DataFrame:
    return build_scd2_versions(
        records, FIGURE_KEYS, "fetched_at", "bevolking_eind", "record_id"
    )
