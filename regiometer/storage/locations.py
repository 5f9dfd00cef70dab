"""Path operations on the cluster's file system, using the session's Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from os import PathLike

from pyspark.sql import SparkSession

# Suffix of every generated name, so that this process can identify the files it created.
_RUN_ID = uuid.uuid4().hex[:16]


class Location:
    """A file or folder that is accessible to all executors."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        fs, path = self._open()
        return bool(fs.globStatus(path))

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        (fs, path), (_, target_path) = self._open(), target._open()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"{target} exists already")

    def discard(self) -> None:
        """Recursively delete this path, which must have been generated by `unused` in this run."""
        if not self.name.endswith(_RUN_ID):
            raise PermissionError(f"{self} was not made by this run")
        fs, path = self._open()
        fs.delete(path, True)

    def unused(self, prefix: str) -> Location:
        """Return a path in this folder that is unique across runs."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}{_RUN_ID}"

    @contextmanager
    def attempt(self, prefix: str) -> Iterator[Location]:
        """Yield a unique path in this folder to write to, and delete it if the write fails."""
        location = self.unused(prefix)
        try:
            yield location
        except Exception:
            location.discard()
            raise

    def temporary(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_dir = self.unused(prefix)
        fs, path = temp_dir._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def read_json(self) -> dict:
        fs, path = self._open()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: dict) -> None:
        """Atomically create this file with `content` as JSON."""
        with self._create() as stream:
            stream.write(json.dumps(content, indent=1).encode())

    def write_joined(self, header: bytes, parts: Iterable[Location]) -> None:
        """Merge `parts` into this new file. Each must start with `header`, which is written once."""
        with self._create() as stream:
            stream.write(header)
            for part in parts:
                fs, path = part._open()
                with closing(fs.open(path)) as source:
                    source.readNBytes(len(header))
                    source.transferTo(stream)

    def can_concat(self) -> bool:
        """Return whether this path supports native concat, as on HDFS outside encryption zones."""
        fs, path = self._open()
        if not fs.hasPathCapability(path, "fs.capability.paths.concat"):
            return False
        path = fs.makeQualified(path)
        while not fs.exists(path):
            path = path.getParent()
        return not fs.getFileStatus(path).isEncrypted()

    def write_concatenated(
        self, header: bytes, write_parts: Callable[[Location], None]
    ) -> None:
        """Create this file by native concat of `header` and the part files from `write_parts`.

        Concat consumes its source files, so the parts are written to a temporary folder.
        """
        fs, target = self._open()
        with Location(self.spark, target.getParent().toString()).attempt(
            "pieces"
        ) as temp_dir:
            write_parts(temp_dir)
            # Some file systems append to the target and others overwrite it, so it starts empty.
            merged_file = temp_dir / "joined"
            merged_file.write_joined(b"", [])
            (temp_dir / "start").write_joined(header, [])
            names = [
                "start",
                *(name for name in temp_dir.names() if name.startswith("part-")),
            ]
            parts = [(temp_dir / name)._open()[1] for name in names]
            # HDFS concat requires non-empty files in the same directory.
            non_empty_parts = [
                part for part in parts if fs.getFileStatus(part).getLen()
            ]
            if non_empty_parts:
                path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
                sources = self.spark.sparkContext._gateway.new_array(
                    path_class, len(non_empty_parts)
                )
                sources[:] = non_empty_parts
                fs.concat(merged_file._open()[1], sources)
            merged_file.move_to(self)
        temp_dir.discard()

    @contextmanager
    def _create(self) -> Iterator:
        fs, target = self._open()
        with Location(self.spark, target.getParent().toString()).attempt(
            ".draft"
        ) as temp_file:
            with closing(fs.create(temp_file._open()[1], False)) as stream:
                yield stream
            temp_file.move_to(self)

    def _open(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


Path = str | PathLike | Location
Paths = Path | Sequence[Path]
