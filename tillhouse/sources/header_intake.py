"""Ingest CSV files whose columns may appear in any order."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.figures import Figures
from tillhouse.sources.csv_files import STANDARD, UNUSABLE, read_csv_by_header
from tillhouse.sources.line_archive import archived_names, unpack_files, with_file_name
from tillhouse.storage.staging import new_staging_path, staging_scope
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)


class HeaderMappedIngestion:
    """Ingests CSV files into tables under ``folder``, mapping columns to ``schema`` by header name.

    The tables hold the latest run only: ``staging`` has a typed row for every line, ``quarantine`` the raw text
    of lines that failed to parse, and ``odd_headers`` every file with a non-standard header.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self.staging = Table(spark, f"{folder}/staging")
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self.odd_headers = Table(spark, f"{folder}/odd_headers")

    def take_in(self, input_dir: str, file_names: DataFrame | None = None) -> DataFrame:
        """Overwrite the tables from the files in ``input_dir`` and return the staged rows; see ``with_file_name``."""
        with staging_scope(self._spark):
            lines, files = read_csv_by_header(self._spark, input_dir, self._schema)
            lines, is_parsed = with_file_name(lines, file_names), isnull("parse_error")
            typed_df = lines.select(
                "file_name",
                "header_status",
                *self._schema.names,
                is_parsed.alias("parsed"),
            )
            malformed_df = lines.filter(~is_parsed).select(
                "file_name", "parse_error", "line_text"
            )
            run_concurrently(
                self._spark,
                partial(self.staging.overwrite, typed_df),
                partial(self.quarantine.overwrite, malformed_df),
                partial(
                    report_odd_headers,
                    with_file_name(files, file_names),
                    self.odd_headers,
                ),
            )
        return self.staging.read()

    def take_in_archive(self, lines: DataFrame) -> DataFrame:
        """Restore archived files with their original headers and ingest them."""
        restore_files = partial(
            unpack_files, lines, None, new_staging_path(self._spark, "csv-input")
        )
        return self.take_in(
            *run_concurrently(
                self._spark, restore_files, partial(archived_names, lines)
            )
        )


def report_odd_headers(files: DataFrame, report: Table) -> None:
    """Overwrite ``report`` with the ``files`` that have a non-standard header, and log a warning if there are any."""
    status = col("header_status")
    metrics = Figures(odd=count("*"), unusable=count_if(status == UNUSABLE))
    report.overwrite(metrics.watch(files.filter(status != STANDARD)))
    if metrics["odd"]:
        message = (
            "%d files have a reordered header and %d an unusable one; %s lists them"
        )
        log.warning(
            message,
            metrics["odd"] - metrics["unusable"],
            metrics["unusable"],
            report.folder,
        )
