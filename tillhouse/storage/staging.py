"""Working space in the folder that the cluster shares under ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem

log = logging.getLogger(__name__)

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unset and use a temporary one."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
    log.debug("%s is kept in %s", prefix, folder)
    return folder


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet files on shared storage and return a DataFrame that reads them.

    The staged copy survives executor loss, truncates the lineage, supports column pruning, and gives the
    optimizer accurate size statistics. It is deleted when the enclosing ``staging_scope`` exits, or at
    application exit if there is none. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = new_staging_path(spark, "stage")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options).parquet(folder)
    if (staged_folders := _staged_in_scope.get()) is None:
        FileSystem(spark, folder).remove_at_exit(folder)
    else:
        staged_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``stage`` wrote inside the block, so they do not accumulate in long runs."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            FileSystem(spark, folder).remove(folder)
