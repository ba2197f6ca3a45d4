"""File operations for any Hadoop-compatible file system."""

import time
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark reports a job failure immediately, while its cancelled tasks may still create directories.
CANCEL_SECONDS = 1


class Location:
    """A path on the local disk, HDFS or an object store, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._system.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, without fetching the rest."""
        entries = self._system.globStatus((self / pattern)._path)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            content = self._spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            return bytes(content).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raises FileExistsError if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class OwnedPath(Location):
    """A randomly named path owned by this run. These are the only paths that are ever deleted."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def abandon(*folders: OwnedPath) -> None:
    """Delete a failed job's output after a grace period for its tasks to stop."""
    time.sleep(CANCEL_SECONDS)
    for folder in folders:
        folder.discard()
