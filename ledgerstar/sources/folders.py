"""File operations needed to publish tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and qualified Path for ``path``, using the session's credentials."""
    parsed_path = _path_class(spark)(path)
    fs = parsed_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(parsed_path)


def _path_class(spark: SparkSession) -> type:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


class Folder:
    """A folder on HDFS, an object store or a local disk. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = _path_class(spark)
        self._files, qualified_path = hadoop_path(spark, path)
        self.uri = qualified_path.toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self.path(name)))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path(self.uri))

    def names(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(self.path(name)))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._files.mkdirs(self._path(self.path(name)))

    def move(self, name: str, new_name: str) -> None:
        """Rename a subfolder. Raise ``OSError`` if the target exists or the rename fails."""
        target = self._path(self.path(new_name))
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(self.path(name)), target
        ):
            raise OSError(f"can't move {self.path(name)} to {self.path(new_name)}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def ensure_text(self, name: str, text: str) -> None:
        """Create a text file idempotently. Raise ``FileExistsError`` if it exists with different content."""
        is_created = not self.exists(name) and self.create_text(name, text)
        if not is_created and self.read_text(name) != text:
            raise FileExistsError(
                f"{self.path(name)} exists with other content; move it away to have it written anew"
            )

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the target exists."""
        target = self._path(self.path(name))
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target) and self._files.rename(temp_path, target)
