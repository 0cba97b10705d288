"""Read and write small text files on the cluster's file system through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._fs.isFile(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def remove(self, name: str) -> None:
        """Recursively delete a folder that the caller created."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
