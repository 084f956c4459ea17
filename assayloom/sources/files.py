"""File utilities built on the Hadoop FileSystem API, so they work on every file system Spark can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(""))
        )

    def has_folder(self, name: str) -> bool:
        """Return whether the entry exists and is a folder."""
        return (
            self.has(name)
            and self._file_system.getFileStatus(self._entry(name)).isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def modified(self, name: str) -> int:
        """Return the modification time of an entry in epoch milliseconds."""
        return self._file_system.getFileStatus(self._entry(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Returns ``False`` if the entry already exists."""
        temp_path = self._entry(f".{name}.{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._file_system.rename(
            temp_path, self._entry(name)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``OSError`` if the destination exists or the rename fails."""
        self._file_system.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"Cannot rename {self.child(name)} to {self.child(new_name)}")

    def make_temporary(self, prefix: str) -> str:
        """Create a new, uniquely named subfolder that is removed when the application ends."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._entry(name)
        self._file_system.mkdirs(temp_path)
        self._file_system.deleteOnExit(temp_path)
        return self.child(name)

    def _entry(self, name: str):
        return self._path_class(self.child(name))
