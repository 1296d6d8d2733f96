"""Replay stored rows as incoming files, to backfill or test a streaming job.

All rows are delivered unchanged over several rounds. The job stops after each round and restarts
for the next, so a replay also exercises recovery from its checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.line_archive import unpack_files
from tillhouse.storage.files import FileSystem
from tillhouse.storage.staging import new_staging_path
from tillhouse.streaming.increments import StreamJob, read_parquet_stream

REPLAY_ROUNDS = 3


def replay_feed(
    feed_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Replay ``feed_df`` in ``feed_seq`` order through the job that ``job_factory`` builds from a stream."""
    spark = feed_df.sparkSession
    min_seq, max_seq = (
        value or 0
        for value in feed_df.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    )
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * round_id // num_rounds
        for round_id in range(num_rounds + 1)
    ]
    writers = [
        feed_df.filter(col("feed_seq").between(start, end - 1)).write.parquet
        for start, end in pairwise(bounds)
    ]
    _run_replay(
        spark,
        writers,
        lambda landing_dir: job_factory(
            read_parquet_stream(spark, landing_dir, feed_df.schema)
        ),
    )


def replay_files(
    lines_df: DataFrame,
    schema: StructType,
    job_factory: Callable[[str], StreamJob],
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Replay all archived CSV files through the job that ``job_factory`` builds from a landing folder."""
    file_bucket = pmod(F.hash("file_name"), lit(num_rounds))
    writers = [
        partial(unpack_files, lines_df.filter(file_bucket == round_id), schema)
        for round_id in range(num_rounds)
    ]
    _run_replay(lines_df.sparkSession, writers, job_factory)


def _run_replay(
    spark: SparkSession,
    writers: Sequence[Callable[[str], object]],
    job_factory: Callable[[str], StreamJob],
) -> None:
    """Write all rounds concurrently to hidden folders that Spark ignores, then rename and process each in turn."""
    landing_dir = new_staging_path(spark, "landing")
    run_concurrently(
        spark,
        *(
            partial(write, f"{landing_dir}/_wave-{round_id}")
            for round_id, write in enumerate(writers)
        ),
    )
    fs = FileSystem(spark, landing_dir)
    job = job_factory(landing_dir)
    for round_id in range(len(writers)):
        if not fs.rename(
            f"{landing_dir}/_wave-{round_id}", f"{landing_dir}/wave-{round_id}"
        ):
            raise OSError(f"wave {round_id} could not be delivered to {landing_dir}")
        job.catch_up()
