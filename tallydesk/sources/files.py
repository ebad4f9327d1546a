"""Basic file operations on any file system accessible to Spark."""

import json
from uuid import uuid4

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def children(self, pattern: str) -> list[str]:
        """Return sorted child names matching a glob pattern, or an empty list if the folder does not exist."""
        entries = self._matching(pattern)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def last_child(self, pattern: str) -> str | None:
        """Return the last matching child name, if any, without fetching each entry from the JVM."""
        entries = self._matching(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self.qualified()} first")

    def _matching(self, pattern: str) -> JavaArray:
        return self._files.globStatus(self._path.suffix(f"/{pattern}"))


class ManagedFolder(SharedPath):
    """A new, uniquely named folder. It is the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent}/{purpose}-{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
