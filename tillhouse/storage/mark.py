"""The high-water mark: the highest order id that incremental loads have processed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.storage.commit_log import CommitLog


class HighWaterMark:
    """A high-water mark persisted in ``folder``. Saves are atomic, and earlier values remain in the commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._log = CommitLog(spark, folder)

    def exists(self) -> bool:
        """Return whether a mark has ever been saved."""
        return self._log.latest_version() > 0

    def read(self) -> int:
        """Return the saved mark, or 0 if there is none."""
        version = self._log.latest_version()
        return self._log.read(version)["order_id"] if version else 0

    def save(self, order_id: int) -> None:
        """Set the mark. Lowering it makes the next load reprocess the orders above the new value."""
        committed = False
        while not committed:
            committed = self._log.claim(
                self._log.latest_version() + 1, {"order_id": order_id}
            )


def is_above_mark(mark: int, *, or_unnumbered: bool = False) -> Column:
    """Return a predicate for ``order_id > mark``; ``or_unnumbered`` also matches null and non-positive ids."""
    order_id = col("order_id")
    is_new = order_id > mark
    return is_new | order_id.isNull() | (order_id <= 0) if or_unnumbered else is_new


def filter_above_mark(
    orders: DataFrame, mark: int, *, or_unnumbered: bool = False
) -> DataFrame:
    """Return the rows matching ``is_above_mark``; the predicate is pushed down to the file scan."""
    return orders.filter(is_above_mark(mark, or_unnumbered=or_unnumbered))
