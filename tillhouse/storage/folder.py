"""File operations that the DataFrame API does not provide, implemented with the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(path)
        self._file_system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which resolves to the same directory in any session."""
        return self._file_system.makeQualified(self._folder).toString().rstrip("/")

    def names(self) -> list[str]:
        """List the entry names in sorted order, excluding the hidden entries that Spark also ignores."""
        if not self._file_system.exists(self._folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._file_system.getContentSummary(self._folder).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern. Only that name is fetched from the JVM."""
        sorted_matches = self._file_system.globStatus(self._child(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid4().hex}")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted when its ``with`` block ends or, otherwise, on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)
