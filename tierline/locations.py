"""File and directory operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob, matches any file or directory."""
        return len(self._store.globStatus(self._path) or []) > 0

    def names(self) -> list[str]:
        """List the directory's entries, excluding the hidden ones that Spark readers skip."""
        entries = self._store.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist. Its parent directory must exist."""
        fs = self._store
        name = self.uri.rpartition("/")[2]
        moved = not fs.exists(target._path) and fs.rename(self._path, target._path)
        # If a concurrent writer just created the target, the rename nests this directory inside it.
        if not moved or fs.exists((target / name)._path):
            raise FileExistsError(f"Could not move {self.uri} to {target.uri}")

    def merge_into(self, target: Location) -> None:
        """Move this directory's contents into ``target``, merging same-named subdirectories."""
        for name in self.names():
            source, destination = self / name, target / name
            if self._store.exists(destination._path):
                source.merge_into(destination)
            elif not self._store.rename(source._path, destination._path):
                raise OSError(f"Could not move {source.uri} to {destination.uri}")

    def discard(self) -> None:
        """Recursively delete this path. Use only on temporary directories the caller created."""
        self._store.delete(self._path, True)

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _store(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
