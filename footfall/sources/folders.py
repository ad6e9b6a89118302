"""File and directory helpers built on the Hadoop FileSystem that Spark resolves for a path."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def take_in(self, source_path: str) -> None:
        """Move a scratch copy of some files into this directory under a unique name."""
        self._fs.mkdirs(self._path)
        if not self._fs.rename(
            self._hadoop_path(source_path), self._child(uuid.uuid4().hex)
        ):
            raise OSError(f"Could not move {source_path} into {self.path}.")

    def move_to(self, path: str) -> None:
        """Move the directory and its contents to ``path``, which must not already exist."""
        target_path = self._hadoop_path(path)
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise OSError(f"Could not move {self.path} to {path}.")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._path, name)


class TemporaryFolder(Folder):
    """A uniquely named directory, created on construction and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/footfall-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately rather than on exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
