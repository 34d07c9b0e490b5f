"""Directory and metadata file utilities for any file system that Spark supports."""

from __future__ import annotations

import copy
import json
import os
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_LOCAL = "file:"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def plain_uri(reported: str) -> str:
    """Normalise a file URI reported by Spark to the format of `Folder.uri`."""
    return unquote(reported).replace(":///", ":/", 1)


def literal_glob(uri: str) -> str:
    """Escape glob characters in `uri`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


class Folder:
    """A directory path on a Hadoop file system. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(os.fspath(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def __fspath__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path(self.uri))

    def make(self) -> None:
        self._fs.mkdirs(self._path(self.uri))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(self.uri))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob. Only that name is fetched from the JVM."""
        matches = self._fs.globStatus(self._path(f"{literal_glob(self.uri)}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, according to the file system's clock."""
        return self._fs.getFileStatus(self._path(self.uri)).getModificationTime()

    def move_to(self, target: Folder) -> None:
        destination = self._path(target.uri)
        self._fs.mkdirs(destination.getParent())
        if target.exists() or not self._fs.rename(self._path(self.uri), destination):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path((self / name).uri))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, data: bytes) -> Folder:
        """Write a new file and return its path. Not atomic, so unsafe with concurrent readers."""
        stream = self._fs.create(self._path((self / name).uri), False)
        try:
            stream.write(data)
        finally:
            stream.close()
        return self / name

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        temp_uri = (self / temp_name).uri
        target_uri = (self / name).uri
        if self.uri.startswith(_LOCAL):
            return _create_by_link(
                temp_uri.removeprefix(_LOCAL), target_uri.removeprefix(_LOCAL), text
            )
        self.write_bytes(temp_name, text.encode())
        if not (self / name).exists() and self._fs.rename(
            self._path(temp_uri), self._path(target_uri)
        ):
            return True
        self._fs.delete(self._path(temp_uri), False)
        return False


def write_parquet(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> None:
    """Write Parquet to a new directory, omitting the `_SUCCESS` marker since no reader waits for it."""
    df.write.option(_SUCCESS_MARKER_KEY, False).parquet(
        folder.uri, partitionBy=partition_by
    )


class TemporaryFolder:
    """A new, uniquely named `folder` that is deleted by `remove()` or on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        self.folder = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._fs, self._made = parent._fs, parent._path(self.folder.uri)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


def _create_by_link(temp_path: str, target_path: str, text: str) -> bool:
    """Create a local file atomically via a hard link, since a rename would overwrite an existing target."""
    os.makedirs(os.path.dirname(temp_path), exist_ok=True)
    with open(temp_path, "x", encoding="utf-8") as file:
        file.write(text)
        file.flush()
        os.fsync(file.fileno())
    try:
        os.link(temp_path, target_path)
    except FileExistsError:
        return False
    finally:
        os.unlink(temp_path)
    return True


class Journal:
    """A log of JSON records numbered from 1. If writers race for the same number, only one succeeds."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _name(self, number: int) -> str:
        return f"{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest record's sequence number, or 0 if the journal is empty."""
        return int((self.folder.last_name("[0-9]*.json") or "0").removesuffix(".json"))

    def read(self, number: int) -> dict:
        return json.loads(self.folder.read_text(self._name(number)))

    def written_at(self, number: int) -> int:
        return (self.folder / self._name(number)).modified_at()

    def write(self, number: int, record: dict) -> bool:
        """Write a record. Return False if its sequence number is already in use."""
        return self.folder.create(self._name(number), json.dumps(record) + "\n")
