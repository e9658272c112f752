"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, with the same URI schemes and credentials as Spark."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(
            self._spark, self._file_system.makeQualified(self._path).toString()
        )

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def glob(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a Hadoop glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._file_system.globStatus((self / pattern)._path) or []
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def touch(self) -> None:
        self._file_system.create(self._path).close()

    def read_json(self, default: Any = None) -> Any:
        """Parse this file as JSON, or return ``default`` if it does not exist."""
        if not self.exists():
            return default
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically write ``value`` as JSON, so readers never see a partial write."""
        temp_file = SharedPath(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        rename_option = self._hadoop("Options$Rename")
        overwrite = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        overwrite[0] = rename_option.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._configuration
        )
        file_context.rename(temp_file._path, self._path, overwrite)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @property
    def _configuration(self) -> Any:
        return self._spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> Any:
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self._configuration)


class TempFolder(SharedPath):
    """A unique temporary directory. It is private to this run, so it is the only path type that can be deleted.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")
        self.make_folder()

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the Spark application exits."""
        self._file_system.deleteOnExit(self._path)
