"""A merge-on-read fact table for frequent batches, where an upsert writes only the batch.

The table is stored as a base plus one partition per ``load_date``. Reads deduplicate each order to the
row with the greatest ``(load_date, feed_seq)``, with the base ranking lowest. Upserts are therefore
idempotent, order-independent and safe to run concurrently, and a batch can be rolled back. ``fold``
compacts old batches into the base once they have grown large enough to slow down reads.
"""

from collections.abc import Callable, Iterator
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse import schemas
from tillhouse.functions.dates import DateLike, as_date
from tillhouse.maintenance.changes import (
    FACT_VALUE_COLUMNS,
    as_change_feed,
    change_type,
)
from tillhouse.operators.figures import Figures
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.upsert import merge_on_read
from tillhouse.operators.winners import get_latest_records
from tillhouse.storage.table import Snapshot, Table

BATCH_PRECEDENCE = ("load_date", "feed_seq")

_VERSION_LOG_SCHEMA = schemas.build_schema(
    version=schemas.BIGINT, load_date=schemas.TEXT, row_count=schemas.BIGINT
)


class MergeCounts(NamedTuple):
    """Inserted, updated and unchanged order counts for a batch, and the table's row count after the merge."""

    inserted: int
    updated: int
    unchanged: int
    table_rows: int


def iter_batches(batches_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``load_date`` with its rows, in date order."""
    for (load_date,) in sorted(batches_df.select("load_date").distinct().collect()):
        yield load_date, batches_df.filter(col("load_date") == load_date)


class FactJournal:
    """A fact table stored in ``folder``. Each change is committed atomically as a new version.

    Snapshot properties track the latest ``load_date`` and, when known, the ``row_count``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            folder,
            partition_by=["load_date"],
            sort_by=["order_id"],
            schema=schemas.FACT_FEED,
            gather=False,
        )

    def start_from(self, facts_df: DataFrame) -> None:
        """Overwrite the table with ``facts_df``, which must have one row per order."""
        metrics = Figures(rows=count("*"))
        staged = self._prepare_base(facts_df, metrics.watch)
        properties = {
            "load_date": None,
            "folded_through": None,
            "row_count": metrics["rows"],
        }
        self.table.commit(lambda base: base.only([]).plus(staged).noting(**properties))

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the latest row for each order, with its ``load_date`` and ``feed_seq`` (null for base rows)."""
        df = self.table.read(snapshot)
        base_df = df.filter(isnull("load_date"))
        batches_df = df.filter(isnotnull("load_date"))
        return merge_on_read(base_df, batches_df, ["order_id"], BATCH_PRECEDENCE)

    def read_as_of(self, as_of_date: DateLike) -> DataFrame:
        """Read the latest committed version that contains no batch after ``as_of_date``."""
        cutoff = as_date(as_of_date).isoformat()
        eligible_snapshots = (
            snapshot
            for snapshot in self.table.history()
            if (snapshot.properties.get("load_date") or cutoff) <= cutoff
        )
        return self.read(next(eligible_snapshots, self.table.snapshot(0)))

    def version_log(self) -> DataFrame:
        """Return each committed ``version`` with its latest ``load_date`` and, if recorded, its ``row_count``."""
        entries = [
            (
                snapshot.version,
                snapshot.properties.get("load_date"),
                snapshot.properties.get("row_count"),
            )
            for snapshot in self.table.history()
        ]
        return literal_rows(self.table.spark, entries, _VERSION_LOG_SCHEMA).withColumn(
            "load_date", to_date("load_date")
        )

    def upsert(
        self, batch_df: DataFrame, *, fold: bool = False, **properties: Any
    ) -> None:
        """Upsert the batch's orders without reading the table, creating the table if it does not exist.

        With ``fold``, the same commit also compacts this and all earlier batches into the base.
        """
        staged = self._prepare_batch(batch_df)

        def merge_into(base: Snapshot) -> Snapshot:
            merged = _add_batch_to_snapshot(base, staged).noting(
                row_count=None, **properties
            )
            return self._folded(merged, date.max) if fold else merged

        self.table.commit(merge_into)

    def upsert_counted(self, batch_df: DataFrame) -> MergeCounts:
        """Compare the batch with existing rows, upsert it and return the counts. Skip the write if already applied."""
        counts, staged = None, None

        def merge_into(base: Snapshot) -> Snapshot:
            nonlocal counts, staged
            count_exprs = (
                count_if(change_type() == kind)
                for kind in ("insert", "update", "unchanged")
            )
            *change_counts, unseen_count = (
                self._compared(batch_df, base)
                .agg(*count_exprs, count_if("unseen"))
                .first()
            )
            counts = MergeCounts(
                *change_counts, table_rows=self.row_count(base) + change_counts[0]
            )
            if not unseen_count:
                return base
            staged = staged or self._prepare_batch(batch_df)
            return _add_batch_to_snapshot(base, staged).noting(
                row_count=counts.table_rows
            )

        self.table.commit(merge_into)
        return counts

    def changes_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the change feed that upserting ``batch_df`` into the current version would produce."""
        return as_change_feed(self._compared(batch_df, self.table.snapshot()))

    def row_count(self, snapshot: Snapshot) -> int:
        """Return the number of orders in ``snapshot``, using the count in its properties when available."""
        if (recorded_count := snapshot.properties.get("row_count")) is not None:
            return recorded_count
        return self.read(snapshot).count() if snapshot.folders else 0

    def withdraw(self, load_date: DateLike) -> DataFrame:
        """Roll back one batch, preserving changes from later batches. No files are rewritten.

        Returns the batch's orders with their current values and an ``outcome``: ``kept`` by a later batch,
        ``restored`` to an earlier row, or ``removed``.
        """
        batch_date = as_date(load_date)

        def remove_batch(base: Snapshot) -> Snapshot:
            _require_not_compacted(base, batch_date.isoformat())
            batch_snapshot = base.within([[batch_date]])
            return (
                base.minus(batch_snapshot).noting(row_count=None)
                if batch_snapshot.folders
                else base
            )

        order_ids_df = (
            self.table.read(self.table.snapshot().within([[batch_date]]))
            .select("order_id")
            .distinct()
        )
        remaining_df = self.table.read(self.table.commit(remove_batch)).join(
            order_ids_df, "order_id", "left_semi"
        )
        outcome = (
            when(col("load_date") > batch_date, "kept")
            .otherwise("restored")
            .alias("outcome")
        )
        latest_df = get_latest_records(
            remaining_df, ["order_id"], BATCH_PRECEDENCE
        ).select("order_id", outcome, *FACT_VALUE_COLUMNS)
        return order_ids_df.join(latest_df, "order_id", "left").fillna(
            {"outcome": "removed"}
        )

    def fold(self, through: DateLike) -> None:
        """Compact batches up to and including ``through`` into the base. Compacted batches are immutable."""
        self.table.commit(lambda base: self._folded(base, through))

    def _folded(self, base: Snapshot, through: DateLike) -> Snapshot:
        load_dates = [
            load_date
            for (load_date,) in base.partitions
            if load_date and load_date <= as_date(through).isoformat()
        ]
        if not load_dates:
            return base
        to_compact = base.within([[load_date] for load_date in (None, *load_dates)])
        return (
            base.minus(to_compact)
            .plus(self._prepare_base(self.read(to_compact)))
            .noting(folded_through=max(load_dates))
        )

    def _prepare_base(
        self, facts_df: DataFrame, watch: Callable[[DataFrame], DataFrame] | None = None
    ) -> Snapshot:
        null_precedence_cols = dict.fromkeys(BATCH_PRECEDENCE, lit(None))
        return self.table.prepare(
            facts_df.select(*schemas.FACT.names).withColumns(null_precedence_cols),
            watch=watch,
        )

    def _prepare_batch(self, batch_df: DataFrame) -> Snapshot:
        return self.table.prepare(
            get_latest_records(
                batch_df.select(*schemas.FACT_FEED.names), ["order_id", "load_date"]
            )
        )

    def _compared(self, batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the ``old`` and ``new`` row per batch order; ``unseen`` flags batch rows that differ from ``old``."""
        row_struct = struct(*BATCH_PRECEDENCE, *FACT_VALUE_COLUMNS)
        existing_df = self.table.read(snapshot).join(
            batch_df.select("order_id").distinct(), "order_id", "left_semi"
        )
        return (
            existing_df.select("order_id", row_struct.alias("old"))
            .unionByName(
                batch_df.select("order_id", row_struct.alias("offered")),
                allowMissingColumns=True,
            )
            .groupBy("order_id")
            .agg(F.max("old").alias("old"), F.max("offered").alias("offered"))
            .withColumns(
                {
                    "new": greatest("old", "offered"),
                    "unseen": ~equal_null("old", "offered"),
                }
            )
            .withColumn("load_date", col("new.load_date"))
        )


def _add_batch_to_snapshot(base: Snapshot, staged: Snapshot) -> Snapshot:
    load_dates = [load_date for (load_date,) in staged.partitions]
    if not load_dates:
        return base
    if None in load_dates:
        raise ValueError("every row of a batch needs a load_date")
    _require_not_compacted(base, min(load_dates))
    return base.plus(staged).noting(
        load_date=max(*load_dates, base.properties.get("load_date") or "")
    )


def _require_not_compacted(snapshot: Snapshot, load_date: str) -> None:
    if load_date <= (
        compacted_through := snapshot.properties.get("folded_through") or ""
    ):
        raise ValueError(
            f"the batch of {load_date} cannot change: batches up to {compacted_through} were folded into the base"
        )
