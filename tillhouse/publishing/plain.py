"""A single-version Parquet table that any Parquet reader can load directly by path."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import FileSystem

_MARKER_FILE = "_published"


class PlainParquetTable:
    """A Parquet table in ``folder``, partitioned by ``year`` and ``month``. Concurrent writers are not supported.

    Each version is staged in a hidden sibling directory that readers ignore, then swapped in with two renames.
    Between the renames, or after a crash at that point, the folder is missing but never partially written;
    publishing again restores it. Replaced versions stay in the sibling directory until the caller deletes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        parent, separator, name = self.folder.rpartition("/")
        self._aside = f"{parent}{separator}_{name}.versions"
        self._files = FileSystem(spark, self.folder)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may read from the table itself, and return the published data."""
        fs = self._files
        staging_path = f"{self._aside}/{uuid4().hex}"
        target_exists = fs.exists(self.folder)
        if (
            target_exists
            and (names := fs.names_in(self.folder))
            and _MARKER_FILE not in names
        ):
            raise FileExistsError(
                f"{self.folder} holds files that were not published there"
            )
        rebalanced_df = df.hint("rebalance", "year", "month").sortWithinPartitions(
            "year", "month", "order_id"
        )
        rebalanced_df.write.partitionBy("year", "month").parquet(staging_path)
        if not any(name.startswith("year=") for name in fs.names_in(staging_path)):
            # An empty DataFrame produces no partitions, so write an empty file for readers to infer the schema from.
            df.limit(0).write.parquet(staging_path, mode="append")
        fs.create_text(f"{staging_path}/{_MARKER_FILE}", "")
        if target_exists:
            self._move(self.folder, f"{staging_path}.replaced")
        self._move(staging_path, self.folder)
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.folder)
            .select(*df.columns)
        )

    def retired_paths(self) -> list[str]:
        """Return the paths of replaced versions and incomplete writes, safe to delete while no publish is running."""
        names = (
            self._files.names_in(self._aside) if self._files.exists(self._aside) else []
        )
        return [f"{self._aside}/{name}" for name in names]

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"{source} could not be renamed to {target}")
