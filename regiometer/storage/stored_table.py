"""Parquet tables with atomic commits.

Plain Parquet supports neither upserts nor atomic appends, and the incremental jobs need both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, struct
from pyspark.sql.types import StructType

from regiometer.operators.aggregates import get_latest_per_key
from regiometer.operators.balance import fits_broadcast
from regiometer.operators.joins import lookup
from regiometer.storage.locations import Location, Path
from regiometer.storage.manifest import Manifest
from regiometer.storage.workspace import materialize_with_count

VERSION = "_version"

# A keyed table is compacted into a single part once it reaches this many parts.
MOST_PARTS = 16


class StoredTable:
    """A table stored as immutable Parquet folders, one per commit.

    With `keys`, the table is merge-on-read: the latest row per key supersedes older ones, so an
    upsert writes only the changed rows, regardless of table size. Without keys, rows are appended.
    Readers only need to supply the path.
    """

    def __init__(self, spark: SparkSession, path: Path, keys: Sequence[str] = ()):
        self._spark = spark
        self._folder = Location(spark, path)
        self._manifest = Manifest(self._folder)
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self._manifest.current().content)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._manifest.current().content.get("labels", {})

    def read(
        self, label: str | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the rows written by the commit with this `label`.

        `within` holds some or all key columns and filters the rows by semi join before the merge.
        """
        metadata = self._manifest.current().content
        if not metadata:
            raise FileNotFoundError(f"nothing is stored in {self._folder}")
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]

        def read_parts(names: Sequence[str]) -> DataFrame:
            df = self._spark.read.schema(schema).parquet(
                *(str(self._folder / n) for n in names)
            )
            if hidden_by := metadata.get("hidden_by"):
                df = df.filter(col(hidden_by).isNull()).drop(hidden_by)
            return (
                df
                if within is None
                else lookup(df, within, within.columns, "left_semi")
            )

        parts = [metadata["labels"][label]] if label else metadata["parts"]
        if keys and len(parts) > 1:
            return _merge_changes(
                read_parts(parts[:1]), read_parts(parts[1:]), keys
            ).drop(VERSION)
        return read_parts(parts).drop(VERSION)

    def read_partitions(self, column: str, values: Sequence[str]) -> DataFrame:
        """Read appended rows from these partitions and drop `column`. No other files are listed."""
        metadata = self._manifest.current().content
        values_glob = "{" + ",".join(values) + "}"
        patterns = (
            self._folder / part / f"{column}={values_glob}"
            for part in metadata["parts"]
        )
        paths = [str(pattern) for pattern in patterns if values and pattern.matches()]
        reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*paths).drop(column, VERSION)

    def add(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df`, or upsert it if the table has keys. For upserts, keys must be unique in `df`.

        The write is skipped if `label` is already committed, which makes retries idempotent.
        """
        if label and self.has(label):
            return
        parts = self._write(df, label, keep_parts=True, partition_by=partition_by)
        if self.keys and len(parts) >= MOST_PARTS:
            self.replace(self.read())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        hidden_by: str | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `df` and return all rows as written.

        Table reads filter out rows where the `hidden_by` column is non-null and drop that column.
        """
        (part,) = self._write(df, partition_by=partition_by, hidden_by=hidden_by)
        return self._spark.read.schema(df.schema).parquet(str(self._folder / part))

    def unused_folders(self) -> list[Location]:
        """List folders that were replaced, compacted or abandoned. The table never deletes them."""
        active_parts = self._manifest.current().content.get("parts", [])
        all_parts = (
            name for name in self._folder.names() if name.startswith("change-")
        )
        return [self._folder / name for name in all_parts if name not in active_parts]

    def _write(
        self,
        df: DataFrame,
        label: str | None = None,
        keep_parts: bool = False,
        partition_by: Sequence[str] = (),
        hidden_by: str | None = None,
    ) -> list[str]:
        previous_version, metadata = self._manifest.current()
        version = previous_version + 1
        retained_parts = metadata.get("parts", []) if keep_parts else []
        versioned_df = df.withColumn(VERSION, lit(version))
        schema = versioned_df.schema.jsonValue()
        if retained_parts and _get_column_types(
            metadata["schema"]
        ) != _get_column_types(schema):
            raise ValueError(
                f"{self._folder} has other columns than {', '.join(df.columns)}"
            )

        with self._folder.attempt(f"change-{version}") as part:
            versioned_df.write.partitionBy(*partition_by).parquet(str(part))
        new_metadata = {
            "parts": [*retained_parts, part.name],
            "labels": metadata.get("labels", {})
            | ({label: part.name} if label else {}),
            "keys": self.keys or metadata.get("keys", []),
            "schema": schema,
            "hidden_by": hidden_by,
        }
        self._manifest.commit(version, new_metadata)
        return new_metadata["parts"]


def save_table(
    df: DataFrame, path: Path, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the stored table at `path` with `df` and return the rows as written."""
    return StoredTable(df.sparkSession, path).replace(df, partition_by)


def find_changed_rows(df: DataFrame, table: StoredTable) -> tuple[DataFrame, int]:
    """Return the rows of `df` that are new or differ from `table`, materialized, and their count."""
    if table.exists():
        existing_df = table.read(within=df.select(table.keys)).select(df.columns)
        df = df.subtract(existing_df)
    return materialize_with_count(df, count("*"))


def _merge_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, avoiding a base shuffle if the changed keys fit a broadcast."""
    changed_keys_df = changes_df.select(struct(*keys).alias("_key"))
    if not fits_broadcast(changed_keys_df):
        return get_latest_per_key(
            base_df.unionByName(changes_df), keys, [VERSION]
        ).select(base_df.columns)
    unchanged_df = base_df.join(
        broadcast(changed_keys_df), struct(*keys) == col("_key"), "left_anti"
    )
    return unchanged_df.unionByName(get_latest_per_key(changes_df, keys, [VERSION]))


def _get_column_types(schema: dict) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(schema)
    }
