"""Maintain SCD Type 2 history from a stream of dimension rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, isnull, lit, when

from tillhouse.history.versions import Scd2Config
from tillhouse.maintenance.corrections import MergeOnReadTable
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.winners import get_latest_records
from tillhouse.streaming.increments import StreamJob


class StreamingHistoryTable:
    """An SCD Type 2 table in ``folder``, built from rows with a ``load_date``.

    It stores one row per business key and load date, whose ``state`` is ``current``, ``closed`` or
    ``repeat``. A ``repeat`` row starts no new version, but is kept because an out-of-order row can turn
    it into one. The result is therefore independent of micro-batch boundaries and arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, config: Scd2Config):
        self._tracking = config
        self._folder = folder
        self.table = MergeOnReadTable(
            spark, folder, [config.business_key, "effective_date"]
        )

    def follow(self, stream: DataFrame) -> StreamJob:
        """Build a job that merges each micro-batch of ``stream`` into the table."""
        return StreamJob(
            stream,
            lambda batch_df, _: self.merge(batch_df),
            f"{self._folder}/_progress",
            self.table.tidy,
        )

    def versions(self) -> DataFrame:
        """Return the dimension with one row per version."""
        key = self._tracking.business_key
        tracked_cols = self._tracking.tracked
        is_current = (col("state") == "current").alias("is_current")
        versions_df = self.table.read().filter(col("state") != "repeat")
        return versions_df.select(
            key, *tracked_cols, "effective_date", "expiry_date", is_current
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Recompute the history of the keys in ``updates_df`` and upsert the rows that changed."""
        config = self._tracking
        key = config.business_key
        records_df = updates_df.select(
            key,
            col("load_date").alias("effective_date"),
            *config.tracked,
            *config.precedence,
            lit(None).cast("date").alias("expiry_date"),
            lit(None).cast("string").alias("state"),
        )
        if (snapshot := self.table.snapshot()).folders:
            records_df = records_df.unionByName(
                null_safe_semi_join(self.table.read(snapshot), updates_df, [key])
            )

        newest_first_window = Window.partitionBy(key).orderBy(desc("effective_date"))
        later_dates_window = newest_first_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_new_version = col("_starts")
        next_effective_date = F.min(when(is_new_version, col("effective_date"))).over(
            later_dates_window
        )
        state = (
            when(~is_new_version, "repeat")
            .when(isnull("_expiry"), "current")
            .otherwise("closed")
        )
        changed_df = (
            get_latest_records(
                records_df, [key, "effective_date"], [*config.precedence, "state"]
            )
            .withColumn("_starts", config.starts_version())
            .withColumn("_expiry", when(is_new_version, next_effective_date))
            .filter(
                ~(equal_null("state", state) & equal_null("expiry_date", "_expiry"))
            )
            .withColumns({"state": state, "expiry_date": col("_expiry")})
        )
        self.table.upsert(changed_df.select(*records_df.columns))
