"""Small-file I/O through the session's Hadoop FileSystem, supporting any URI that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names passed to its methods are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size_and_time(self, name: str = "") -> tuple[int, int] | None:
        """Return a file's size and modification time, or ``None`` for a directory."""
        status = self._fs.getFileStatus(self._at(name))
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Cannot rename {self.path}/{name} to {new_name}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._at(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"Another job has written {self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/rankfold-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
