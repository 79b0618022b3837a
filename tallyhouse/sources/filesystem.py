"""Small-file access on any file system that the Spark session can reach (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from tallyhouse.operators.scratch import scratch_location


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(name))
        )

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; raise FileExistsError if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self.path(name))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))


class StagingFolder(Folder):
    """A new, uniquely named directory in scratch space for temporary data."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, scratch_location(spark, "staging"))

    def close(self) -> None:
        """Delete the staging directory and its contents."""
        self._fs.delete(self._resolve(""), True)
