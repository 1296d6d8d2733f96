"""Ingest each CSV file from a landing folder exactly once."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance.compaction import compact
from tillhouse.sources.csv_files import MALFORMED_LINE, read_csv
from tillhouse.sources.line_archive import with_file_name
from tillhouse.storage.staging import stage
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import MAX_FILES_PER_TRIGGER, MicroBatch, StreamJob

# The SQL predicate for each per-file line count in the ingestion ledger.
_LINE_COUNT_CONDITIONS = {
    "data_lines": "true",
    "good_lines": "parse_error IS NULL",
    "bad_value_lines": f"parse_error != '{MALFORMED_LINE}'",
    "malformed_lines": f"parse_error = '{MALFORMED_LINE}'",
}


class CsvIngestion:
    """Ingests CSV files with a common ``schema`` into tables under ``folder``.

    Valid lines go to ``staging`` as typed rows, and invalid lines to ``quarantine`` with their raw text.
    For files restored from an archive, pass the result of ``archived_names`` as ``file_names_df``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_names_df: DataFrame | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._names = file_names_df
        self.staging = Table(spark, f"{folder}/staging")
        self.quarantine = Table(spark, f"{folder}/quarantine")
        ledger_schema = schemas.build_schema(
            file_name=schemas.TEXT,
            **dict.fromkeys(_LINE_COUNT_CONDITIONS, schemas.BIGINT),
        )
        self._receipts = Table(spark, f"{folder}/ledger", schema=ledger_schema)

    def watch(
        self, landing_dir: str, files_per_increment: int = MAX_FILES_PER_TRIGGER
    ) -> StreamJob:
        """Build a job that ingests the files arriving under ``landing_dir``.

        The stream contains only the paths of new files. They are then loaded with the batch CSV
        reader, and even files without data lines are recorded in the ledger.
        """
        file_stream = (
            self._spark.readStream.format("binaryFile")
            .schema(schemas.FILE_LISTING)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_increment)
            .load(landing_dir)
            .select("path", col("_metadata.file_path").alias("source_file"))
        )
        return StreamJob(
            file_stream, self._take_in, f"{self._folder}/_progress", self._tidy
        )

    def ledger(self) -> DataFrame:
        """Return one row per ingested file, with line counts by parse outcome."""
        return _sum_line_counts(self._receipts.read())

    def _take_in(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        escaped_paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in batch_df.collect()
        ]
        parsed_df = read_csv(self._spark, escaped_paths, self._schema)
        lines_df = stage(with_file_name(parsed_df, self._names))
        files_df = with_file_name(batch_df.select("source_file"), self._names)
        counts_df = lines_df.select(
            "file_name",
            *(
                expr(condition).cast("int").alias(name)
                for name, condition in _LINE_COUNT_CONDITIONS.items()
            ),
        )
        outputs = {
            self.staging: lines_df.filter(isnull("parse_error")).select(
                "file_name", *self._schema.names
            ),
            self.quarantine: lines_df.filter(isnotnull("parse_error")).select(
                "file_name", "parse_error", "line_text"
            ),
            self._receipts: _sum_line_counts(
                counts_df.unionByName(files_df, allowMissingColumns=True)
            ),
        }
        pending_tables = filter(batch.is_due, outputs)
        run_concurrently(
            self._spark,
            *(
                partial(table.append, outputs[table], **batch.receipt())
                for table in pending_tables
            ),
        )

    def _tidy(self) -> None:
        run_concurrently(
            self._spark,
            *(
                partial(compact, table)
                for table in (self.staging, self.quarantine, self._receipts)
            ),
        )


def _sum_line_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("file_name").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _LINE_COUNT_CONDITIONS)
    )
