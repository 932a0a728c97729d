"""File utilities built on the session's Hadoop file systems (HDFS, object stores, local)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can read, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location outside this session."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._child(name)).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f"draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by :meth:`remove` or on application exit.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
