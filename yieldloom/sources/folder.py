"""Directory operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, child: str) -> str:
        return f"{self.path}/{child}"

    def qualified(self, child: str) -> str:
        """Return the fully qualified path of ``child``, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self / child)).toString()

    def exists(self, child: str = "") -> bool:
        """Return whether the directory, or the given child path, exists."""
        return self._files.exists(self._hadoop_path(self / child))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths matching a glob pattern relative to the directory."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def put(self, child: str, text: str) -> None:
        """Atomically write a small new file."""
        target = self._hadoop_path(self / child)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not (self._files.rename(temp_path, target) or self._files.exists(target)):
            raise OSError(f"could not write {self / child}")

    def discard(self, child: str) -> None:
        """Recursively delete a uniquely named subdirectory that the caller has just created."""
        self._files.delete(self._hadoop_path(self / child), True)

    def discard_at_exit(self, child: str) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._files.deleteOnExit(self._hadoop_path(self / child))
