"""Versioned manifest that tracks the current contents of a folder."""

from typing import NamedTuple

from regiometer.storage.locations import Location


class Version(NamedTuple):
    number: int
    content: dict


class Manifest:
    """Versioned JSON files in `_manifest/`, where the highest version is current.

    A commit publishes the next version with a single rename. Only one writer at a time is
    supported; a commit fails if its version already exists.
    """

    def __init__(self, folder: Location):
        self._folder = folder / "_manifest"
        versions = [
            int(name[:-5]) for name in self._folder.names() if name.endswith(".json")
        ]
        self._known = max(versions, default=0)

    def current(self) -> Version:
        """Return the latest version, or version 0 with empty content if there are no commits."""
        while self._file(self._known + 1).exists():
            self._known += 1
        return Version(
            self._known, self._file(self._known).read_json() if self._known else {}
        )

    def commit(self, version: int, content: dict) -> None:
        self._file(version).write_json(content)

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
