"""File system operations that Spark has no DataFrame API for.

They use Hadoop's ``FileSystem``, so they work on any location that Spark can write to. They handle
only directory names and small metadata files, never table data.
"""

from pyspark.sql import SparkSession

# Writer options for directories whose completion the library tracks itself, so no ``_SUCCESS`` marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Writer options for a load's large files. Ids and keys compress far better with zstd than with the default codec.
# Avoid for dimensions: Spark decides broadcasts by file size and would broadcast tables that are too large in memory.
ZSTD_OPTIONS = {"compression": "zstd"}


class FileSystem:
    """A thin wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )

    def change_times(self, folder: str) -> dict[str, float]:
        """Return the modification time of each entry in ``folder``, in seconds since the Unix epoch."""
        entries = self._hadoop.listStatus(self._path(folder))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file, creating any missing parent directories. Fails if the file exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        return self._hadoop.rename(self._path(source), self._path(target))

    def remove(self, folder: str) -> None:
        """Recursively delete ``folder``. Only use this on directories that the current run created."""
        self._hadoop.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._hadoop.deleteOnExit(self._path(folder))
