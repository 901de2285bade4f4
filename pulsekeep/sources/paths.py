"""Metadata operations for paths on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the path is missing."""
        if not self.exists():
            return []
        # Fetch the whole listing at once; one Py4J call per entry would be slow for large directories.
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._fs.listStatus(self._path))
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def numbers(self) -> list[int]:
        """Return the integer partition values of the `column=value` subdirectories, ascending."""
        return sorted(int(name.partition("=")[2]) for name in self.names())

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def touch(self, modified_ms: int) -> None:
        """Set the file's modification time, creating an empty file if it is missing."""
        self._fs.createNewFile(self._path)
        self._fs.setTimes(self._path, modified_ms, -1)

    def move_to(self, target: SharedPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def write_json(self, value: Any) -> None:
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(json.dumps(value).encode())

    def read_json(self) -> Any:
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_once(self, write_fn: Callable[[SharedPath], bool | None]) -> bool:
        """Call `write_fn` on a hidden staging path, then commit by renaming it to this path.

        Readers never see partial output. If this path already exists or `write_fn` returns False,
        discard the staged output, leave this path unchanged and return False.
        """
        staging_path = SharedPath(
            self.spark, f"{self._path.getParent()}/_drafts/{uuid.uuid4().hex}"
        )
        try:
            if write_fn(staging_path) is False or self.exists():
                return False
            staging_path.move_to(self)
            return True
        finally:
            staging_path.remove()
