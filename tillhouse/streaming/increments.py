"""Read incoming files in micro-batches and process each micro-batch idempotently."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.storage.files import FileSystem
from tillhouse.storage.staging import staging_scope
from tillhouse.storage.table import Table

# A backlog is processed in micro-batches of at most this many files.
MAX_FILES_PER_TRIGGER = 10_000

# Every micro-batch adds files, so jobs run table maintenance once per this many micro-batches.
INCREMENTS_PER_TIDYING = 16


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_increment: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read the Parquet files that arrive under ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_increment
    )
    return reader.parquet(folder, recursiveFileLookup=True)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. Each stream with its own checkpoint numbers its batches from 0."""

    stream_id: str
    number: int

    def receipt(self) -> dict[str, int]:
        """Return the table properties that mark this micro-batch as processed, to commit with its rows."""
        return {f"increment of {self.stream_id}": self.number}

    def is_due(self, table: Table) -> bool:
        """Return whether this micro-batch has not yet been committed to ``table``."""
        (property_key,) = self.receipt()
        return table.snapshot().properties.get(property_key, -1) < self.number


@dataclass(frozen=True)
class StreamJob:
    """A stream with its micro-batch handler, checkpoint location and optional table maintenance hook (``tidy``).

    On restart, the job resumes from its checkpoint and reprocesses any unfinished micro-batch.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, MicroBatch], None]
    progress_dir: str
    tidy: Callable[[], object] | None = None

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            metadata_path = f"{self.progress_dir}/metadata"
            stream_id = json.loads(
                FileSystem(spark, metadata_path).read_text(metadata_path)
            )["id"]
            with staging_scope(spark):
                self.handle(batch_df, MicroBatch(stream_id, batch_id))
                if self.tidy and (batch_id + 1) % INCREMENTS_PER_TIDYING == 0:
                    self.tidy()

        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.progress_dir
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
