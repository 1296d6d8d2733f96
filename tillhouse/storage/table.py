"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a plain Parquet folder atomically, nor while reading it. So every write
goes to a new folder, and a small commit record lists the folders that make up each version::

    fact_sales/_commits/0000000002/commit.json
    fact_sales/write_id=5f0c.../year=2026/month=1/part-....parquet

Data files are immutable. Partial writes are never visible, running readers get snapshot
isolation, and earlier versions can be read until they are expired.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.columns import quoted
from tillhouse.functions.paths import percent_decode
from tillhouse.schemas import TEXT, build_schema
from tillhouse.storage.commit_log import CommitLog
from tillhouse.storage.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem

# Partition column values, as strings.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ADDED_COLUMN_METADATA = {"added_later": True}


class ExpiredVersionError(LookupError):
    """Raised when reading a table version that has expired."""


@dataclass(frozen=True)
class Snapshot:
    """A set of data folders, relative to the table root, and their schema.

    ``version`` is 0 until the snapshot is committed. ``properties`` carry over to later versions.
    """

    schema: StructType | None
    folders: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    @property
    def partitions(self) -> set[Partition]:
        return {parse_partition(folder) for folder in self.folders}

    def within(self, partitions: Iterable[Sequence[Any]]) -> "Snapshot":
        """Filter the snapshot to the given partitions, whose values may be typed or strings."""
        targets = set(map(_stringify_values, partitions))
        return self.only(
            folder for folder in self.folders if parse_partition(folder) in targets
        )

    def at(self, locations: Iterable[Sequence[Any]]) -> "Snapshot":
        """Filter the snapshot to the given locations, each a ``write_id`` followed by partition values."""
        targets = set(map(_stringify_values, locations))
        return self.only(
            folder for folder in self.folders if _parse_path_values(folder) in targets
        )

    def only(self, folders: Iterable[str]) -> "Snapshot":
        return replace(self, folders=tuple(sorted(folders)))

    def minus(self, other: "Snapshot") -> "Snapshot":
        return self.only(set(self.folders) - set(other.folders))

    def plus(self, other: "Snapshot") -> "Snapshot":
        """Return a snapshot with the folders and any new columns of ``other`` added."""
        if not self.folders:
            return replace(self, schema=other.schema, folders=other.folders)
        new_fields = [
            column for column in other.schema if column.name not in self.schema.names
        ]
        schema = StructType([*self.schema, *new_fields])
        return replace(self, schema=schema, folders=self.folders + other.folders)

    def noting(self, **properties: Any) -> "Snapshot":
        return replace(self, properties={**self.properties, **properties})


def parse_partition(folder: str) -> Partition:
    """Parse the partition values from a data folder path."""
    return _parse_path_values(folder)[1:]


def get_write_folder(folder: str) -> str:
    """Return the top-level ``write_id`` folder that contains a data folder."""
    return folder.partition("/")[0]


def _parse_path_values(folder: str) -> tuple[str | None, ...]:
    values = (segment.split("=", 1)[1] for segment in folder.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _stringify_values(values: Sequence[Any]) -> tuple[str | None, ...]:
    return tuple(None if value is None else str(value) for value in values)


def extract_data_folder(file_uri: Column) -> Column:
    """Extract the data folder, as listed in a ``Snapshot``, from a file's ``_metadata.file_path``."""
    return percent_decode(regexp_extract(file_uri, r".*/(write_id=.*)/[^/]+", 1))


class Table:
    """A versioned Parquet table in ``folder``.

    Files are sorted by ``sort_by``, which lets filters on those columns skip row groups. With a
    ``schema``, a table that was never written reads as empty.

    Partition columns must be strings, integers or dates. Writes first rebalance rows by those columns;
    disable ``gather`` if every write targets a single partition. ``options`` go to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        schema: StructType | None = None,
        gather: bool = True,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._schema = schema
        self._gather = gather
        self._options = {**NO_SUCCESS_MARKER_OPTIONS, **(options or {})}
        self._log = CommitLog(spark, f"{folder}/_commits")
        self._expiries = CommitLog(spark, f"{folder}/_expiries")
        # Maps each write folder created by this instance to its remaining data folders.
        self._own_writes: dict[str, set[str]] = {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is the table before its first commit."""
        version = self._log.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self._schema)
        record = self._log.read(version)
        schema = StructType.fromJson(record["schema"])
        return Snapshot(schema, tuple(record["folders"]), record["properties"], version)

    def history(self) -> Iterator[Snapshot]:
        """Iterate over the committed snapshots, newest first."""
        return (
            self.snapshot(version)
            for version in range(self._log.latest_version(), 0, -1)
        )

    def read(
        self, snapshot: Snapshot | None = None, *, with_write_id: bool = False
    ) -> DataFrame:
        """Read ``snapshot`` (default: latest) without listing or opening any other data folder."""
        if (
            snapshot
            and snapshot.version
            and snapshot.version < self.oldest_open_version()
        ):
            raise ExpiredVersionError(
                f"version {snapshot.version} of {self.folder} has expired"
            )
        snapshot = snapshot or self.snapshot()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been committed in {self.folder}")
        schema = (
            build_schema(snapshot.schema, write_id=TEXT)
            if with_write_id
            else snapshot.schema
        )
        reader = self.spark.read.schema(schema)
        if snapshot.folders:
            reader = reader.option("basePath", self.folder)
        df = reader.parquet(*self.paths(snapshot))
        return df.selectExpr(*map(quoted, schema.names))

    def read_partition(self, *values: Any) -> DataFrame:
        """Read one partition of the latest snapshot."""
        return self.read(self.snapshot().within([values]))

    def paths(self, snapshot: Snapshot) -> list[str]:
        """Return the full paths of the snapshot's folders, for tools that read Parquet directly."""
        return [f"{self.folder}/{folder}" for folder in snapshot.folders]

    def oldest_open_version(self) -> int:
        """Return the oldest version that has not expired."""
        expiry_log_version = self._expiries.latest_version()
        return (
            self._expiries.read(expiry_log_version)["oldest_open"]
            if expiry_log_version
            else 1
        )

    def close_versions_before(self, version: int) -> None:
        """Permanently expire all versions before ``version``, so that reading them raises an error."""
        while True:
            expiry_log_version = self._expiries.latest_version()
            if version <= self.oldest_open_version() or self._expiries.claim(
                expiry_log_version + 1, {"oldest_open": version}
            ):
                return

    def remove_own(self, folders: Iterable[str]) -> set[str]:
        """Delete the given data or write ``folders`` if this instance wrote them, and return those deleted."""
        fs = FileSystem(self.spark, self.folder)
        targets = set(folders)
        removed = set()
        for write_folder, data_folders in list(self._own_writes.items()):
            to_remove = targets & {write_folder, *data_folders}
            if write_folder in to_remove or (to_remove and to_remove == data_folders):
                fs.remove(f"{self.folder}/{write_folder}")
                del self._own_writes[write_folder]
            else:
                for data_folder in to_remove:
                    fs.remove(f"{self.folder}/{data_folder}")
                    data_folders.remove(data_folder)
            removed |= to_remove
        return removed

    def overwrite(self, rows: DataFrame, **properties: Any) -> Snapshot:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        written = self.write_files(self._gathered(rows))
        return self.commit(
            lambda base: base.only([]).plus(written).noting(**properties)
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        return self.read(self.overwrite(rows))

    def append(self, rows: DataFrame, **properties: Any) -> Snapshot:
        """Append ``rows`` as new files."""
        written = self.prepare(rows)
        return self.commit(lambda base: base.plus(written).noting(**properties))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence[Any]] = (),
        **properties: Any,
    ) -> Snapshot:
        """Overwrite the partitions present in ``rows``, and clear any additional ``partitions``."""
        written = self.prepare(rows)
        replaced = [*written.partitions, *partitions]
        return self.commit(
            lambda base: base.minus(base.within(replaced))
            .plus(written)
            .noting(**properties)
        )

    def replace_folders(self, old_snapshot: Snapshot, rows: DataFrame) -> Snapshot:
        """Replace the folders of ``old_snapshot`` with ``rows``, preserving any data appended since."""
        written = self.prepare(rows)

        def swap_folders(base: Snapshot) -> Snapshot:
            if old_snapshot.minus(base).folders:
                raise RuntimeError(
                    f"another writer has already replaced these rows of {self.folder}"
                )
            return base.minus(old_snapshot).plus(written)

        return self.commit(swap_folders)

    def commit(self, update_fn: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Apply ``update_fn`` to the latest snapshot and commit the result, unless it is a no-op.

        Uses optimistic concurrency: if another writer commits first, ``update_fn`` is retried on
        that writer's version, so concurrent changes are serialized.
        """
        while True:
            base = self.snapshot()
            updated = update_fn(base)
            if base.version and updated == base:
                return base
            record = {
                "schema": updated.schema.jsonValue(),
                "folders": updated.folders,
                "properties": updated.properties,
            }
            if self._log.claim(base.version + 1, record):
                return replace(updated, version=base.version + 1)

    def prepare(
        self,
        rows: DataFrame,
        beside: Snapshot | None = None,
        watch: Callable[[DataFrame], DataFrame] | None = None,
        *,
        gather: bool = True,
    ) -> Snapshot:
        """Write ``rows`` as uncommitted files, conformed to the schema of ``beside`` (default: latest snapshot).

        Any schema is accepted if an empty snapshot is passed as ``beside``. ``watch`` is a hook applied
        just before the write. Disabling ``gather`` skips the rebalance, so each task writes its own rows.
        """
        table_schema = (
            None
            if beside and not beside.folders
            else (beside or self.snapshot()).schema
        )
        conformed_df = (
            rows if table_schema is None else self._conformed(rows, table_schema)
        )
        output_df = self._gathered(conformed_df) if gather else conformed_df
        return self.write_files(watch(output_df) if watch else output_df)

    def write_files(self, rows: DataFrame) -> Snapshot:
        """Write ``rows`` to a new folder, one file per task and partition, without committing."""
        write_folder = f"write_id={uuid4().hex}"
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        try:
            rows.write.options(**self._options).partitionBy(*self.partition_by).parquet(
                f"{self.folder}/{write_folder}"
            )
        finally:
            self._own_writes[write_folder] = set()
        fs = FileSystem(self.spark, self.folder)
        folders = [write_folder]
        for column in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in fs.names_in(f"{self.folder}/{parent}")
                if name.startswith(f"{column}=")
            ]
        self._own_writes[write_folder] = set(folders)
        if not folders:
            self.remove_own([write_folder])
        return Snapshot(rows.schema.toNullable(), tuple(folders))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Unlike ``repartition``, a rebalance splits a skewed partition across multiple tasks.
        return (
            rows.hint("rebalance", *self.partition_by)
            if self.partition_by and self._gather
            else rows
        )

    def _conformed(self, rows: DataFrame, table_schema: StructType) -> DataFrame:
        """Cast ``rows`` to the table schema. New columns are allowed, and read as null from files that lack them."""
        if rows.schema.toNullable() == table_schema:
            return rows
        input_cols = rows.columns
        required_cols = (
            column.name
            for column in table_schema
            if column.metadata != _ADDED_COLUMN_METADATA
        )
        if missing_cols := [name for name in required_cols if name not in input_cols]:
            raise ValueError(
                f"rows for {self.folder} lack the columns {', '.join(missing_cols)}"
            )

        def cast_column(column: StructField) -> Column:
            value = col(column.name) if column.name in input_cols else lit(None)
            return value.cast(column.dataType).alias(
                column.name, metadata=column.metadata
            )

        new_cols = (
            col(name).alias(name, metadata=_ADDED_COLUMN_METADATA)
            for name in input_cols
            if name not in table_schema.names
        )
        return rows.select(*map(cast_column, table_schema), *new_cols)


def monthly_table(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> Table:
    """Return an orders table partitioned by ``year`` and ``month``, with each file sorted by ``order_id``."""
    return Table(
        spark,
        folder,
        partition_by=["year", "month"],
        sort_by=["order_id"],
        schema=schema,
    )
