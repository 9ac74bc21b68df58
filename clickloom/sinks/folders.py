"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system configured for the session, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, resolved against the file system and working directory."""
        return self._files.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a URI, for libraries other than Spark."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def subfolders(self, name: str) -> list[str]:
        """List the subdirectory names under `name`, or return an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._child(name)) if self.has(name) else ()
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._root).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{new_name} was already written to {self._root.toString()} by another run"
            )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f"_{uuid4().hex}")
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._new_path(self._root, name)


class ManagedFolder(Folder):
    """A uniquely named directory owned by this run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._files.delete(self._root, True)
