"""Manage the publication folder from which the portal loads its indicators.

    <code>/*.csv                             current dataset of an indicator
    <code>/_dataset.json                     completion marker, written last
    _manifest/0000000002.json                maps each indicator to its current dataset
    _staging/<release>/<code>-<attempt>/     staged dataset awaiting release
    _replaced/<code>-<attempt>/              dataset superseded by a later release

Spark and Hadoop skip folders that start with an underscore, so a plain read finds each indicator
once. A release is committed to the manifest before its datasets are moved into place, so it is
atomic for readers that use `Publication`, even if the moves are interrupted.
"""

import re
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regiometer.session import run_in_parallel
from regiometer.storage.locations import Location, Path
from regiometer.storage.manifest import Manifest
from regiometer.storage.portal_csv import (
    REPLACED_DIR,
    export_single_files,
    read_portal_csv,
    write_portal_csv,
)

_MARKER_FILE = "_dataset.json"
_STAGING_DIR = "_staging"


class Publication:
    """The current datasets in a publication folder, as of when this object was created."""

    def __init__(self, spark: SparkSession, root: Path):
        self._spark = spark
        self._root = Location(spark, root)
        self._datasets = Manifest(self._root).current().content

    @property
    def codes(self) -> list[str]:
        return sorted(self._datasets)

    def columns(self, code: str) -> list[str]:
        return self._datasets[code]["columns"]

    def location(self, code: str) -> Location:
        staged_dir = self._root / self._datasets[code]["folder"]
        return staged_dir if staged_dir.exists() else self._root / code

    def read(self, code: str) -> DataFrame:
        """Read an indicator's dataset with all columns as strings."""
        return read_portal_csv(self._spark, self.location(code), self.columns(code))

    def export_files(self, folder: Path) -> None:
        """Export each dataset as a single `<code>.csv` in `folder`, replacing any existing file."""
        datasets = {
            code: (self.location(code), self.columns(code)) for code in self.codes
        }
        export_single_files(datasets, Location(self._spark, folder))

    def unused_folders(self) -> list[Location]:
        """List replaced and abandoned folders, plus the datasets of any release in progress.

        A run never deletes another run's output; cleanup is left to an external retention
        policy.
        """
        staging_dir = self._root / _STAGING_DIR
        replaced_dir = self._root / REPLACED_DIR
        parents = [
            replaced_dir,
            *(staging_dir / release for release in staging_dir.names()),
        ]
        active_paths = {str(self.location(code)) for code in self.codes}
        folders = (parent / name for parent in parents for name in parent.names())
        return [folder for folder in folders if str(folder) not in active_paths]


class Release:
    """A set of datasets that are staged individually and committed atomically.

    Reusing the name of an interrupted release resumes it: completed datasets are kept and partial
    ones are rewritten. Reusing the name after a commit starts a new release.
    """

    def __init__(self, spark: SparkSession, root: Path, name: str | None = None):
        self._spark = spark
        self._root = Location(spark, root)
        self.name = _validate_name(name or f"release-{uuid.uuid4().hex}")
        self._folder = self._root / _STAGING_DIR / self.name
        self._manifest = Manifest(self._root)
        self._written: list[str] = []
        self._move_into_place(self._manifest.current().content)

    def finished(self) -> set[str]:
        """Return the codes of the indicators that are fully staged and awaiting commit."""
        return set(self._markers())

    def stage(self, tables: Mapping[str, DataFrame]) -> None:
        """Write datasets to staging, hidden from readers, skipping those already complete."""
        pending = sorted(set(map(_validate_name, tables)) - self.finished())
        run_in_parallel(
            self._spark, [partial(self._write, code, tables[code]) for code in pending]
        )

    def commit(self) -> Publication:
        """Publish the staged datasets, leaving other indicators unchanged."""
        version, current = self._manifest.current()
        staged = {code: marker.read_json() for code, marker in self._markers().items()}
        for target_dir in (self._root / code for code in staged):
            if target_dir.exists() and not (target_dir / _MARKER_FILE).exists():
                raise FileExistsError(
                    f"{target_dir} exists already, and no release wrote it"
                )
        if staged:
            self._manifest.commit(version + 1, current | staged)
            self._move_into_place(staged)
        return Publication(self._spark, self._root)

    def discard_replaced(self) -> None:
        """Delete the datasets written by this instance that a later release has replaced."""
        for attempt in self._written:
            (self._root / REPLACED_DIR / attempt).discard()

    def _write(self, code: str, table: DataFrame) -> None:
        with self._folder.attempt(code) as attempt:
            write_portal_csv(table, attempt)
            entry = {
                "folder": f"{_STAGING_DIR}/{self.name}/{attempt.name}",
                "columns": table.columns,
            }
            (attempt / _MARKER_FILE).write_json(entry)
        self._written.append(attempt.name)

    def _move_into_place(self, committed: Mapping[str, dict]) -> None:
        for code, entry in committed.items():
            staged_dir = self._root / entry["folder"]
            target_dir = self._root / code
            if not staged_dir.exists():
                continue
            if target_dir.exists():
                attempt = (
                    (target_dir / _MARKER_FILE).read_json()["folder"].rpartition("/")[2]
                )
                target_dir.move_to(self._root / REPLACED_DIR / _validate_name(attempt))
            staged_dir.move_to(target_dir)

    def _markers(self) -> dict[str, Location]:
        markers = {
            attempt: self._folder / attempt / _MARKER_FILE
            for attempt in self._folder.names()
        }
        return {
            name.rpartition("-")[0]: path
            for name, path in markers.items()
            if path.exists()
        }


def publish_indicators(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: Path,
    name: str | None = None,
) -> Publication:
    """Publish one dataset per indicator code as one release, replacing only these indicators."""
    release = Release(spark, root, name)
    release.stage(tables)
    return release.commit()


def encode_dataset_name(code: str) -> str:
    """Convert a code to a folder name by percent-encoding unsafe characters."""
    return re.sub(
        r"^_|\W", lambda match: "%" + match[0].encode().hex("%"), code, flags=re.ASCII
    )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9%][\w.%-]*", name):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name
