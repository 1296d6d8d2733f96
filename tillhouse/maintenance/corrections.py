"""Merge-on-read tables that append inserts directly and keep updates in a delta layer until compaction pays off.

The delta layer is read like that of ``FactJournal`` and compacted with a regular upsert. It is a subfolder of each
partition, ``layer=corrections`` next to ``layer=base``, so both change in one commit and small-file compaction
keeps them separate.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from tillhouse import schemas
from tillhouse.functions.compare import all_null_safe_equal
from tillhouse.maintenance.compaction import compact
from tillhouse.operators.figures import Figures
from tillhouse.operators.joins import (
    null_safe_semi_join,
    null_safe_left_join,
    fits_broadcast,
    prefilter_by_batch_keys,
)
from tillhouse.operators.pruning import build_range_filter
from tillhouse.operators.skew import is_hashable
from tillhouse.operators.upsert import merge_copy_on_write, merge_on_read
from tillhouse.operators.winners import get_latest_records
from tillhouse.storage.table import Snapshot, Table, parse_partition

# Deltas are merged into the base once they exceed this fraction of the rows. This bounds the amortized number of
# rows rewritten per update, regardless of table size.
COMPACTION_THRESHOLD_RATIO = 0.1

_BASE, _CORRECTIONS = "base", "corrections"
_METADATA_SCHEMA = schemas.build_schema(revision=schemas.BIGINT, layer=schemas.TEXT)


class MergeOnReadTable:
    """A merge-on-read table stored in ``folder``, with ``keys`` as its primary key.

    If ``priority`` is set to a SQL expression, an existing row with strictly higher priority than the incoming row
    is retained, so batches may arrive out of order. Snapshot properties track the ``row_count``, the ``highest_key``
    if the first key is an integer, and the version in which the data last ``changed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        priority: str = "0",
        options: Mapping[str, str] | None = None,
    ):
        self._keys = keys
        self._priority = priority
        self.table = Table(
            spark,
            folder,
            partition_by=[*partition_by, "layer"],
            sort_by=keys,
            schema=schema and schemas.build_schema(schema, _METADATA_SCHEMA),
            gather=bool(partition_by),
            options=options,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version`` (default: latest)."""
        return self.table.snapshot(version)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read ``snapshot`` (default: latest). This is a plain scan when there are no pending deltas."""
        base, delta = _split_base_and_delta(snapshot or self.snapshot())
        df = self.table.read(base)
        if delta.folders:
            df = merge_on_read(df, self.table.read(delta), self._keys, ["revision"])
        return df.drop(*_METADATA_SCHEMA.names)

    def read_partition(self, *values: Any) -> DataFrame:
        """Read the current rows of one partition. Only pending delta files are opened for other partitions."""
        base, delta = _split_base_and_delta(self.snapshot())
        predicate = all_null_safe_equal(
            (col(name), lit(value))
            for name, value in zip(self.table.partition_by, values)
        )
        return self.read(base.within([(*values, _BASE)]).plus(delta)).filter(predicate)

    def changes(
        self, from_snapshot: Snapshot, to_snapshot: Snapshot
    ) -> DataFrame | None:
        """Return rows added (``sign`` 1) and removed (-1) between two snapshots, or None if files were rewritten."""
        if from_snapshot.minus(to_snapshot).folders:
            return None
        inserts, delta = _split_base_and_delta(to_snapshot.minus(from_snapshot))
        inserted_df = self.read(inserts).withColumn("sign", lit(1))
        if not delta.folders:
            return inserted_df
        delta_df = self.table.read(delta)
        preimage_df = null_safe_semi_join(
            self._read_near(delta_df, to_snapshot.minus(delta)), delta_df, self._keys
        )
        postimage_df = (
            get_latest_records(delta_df, self._keys, ["revision"])
            .drop(*_METADATA_SCHEMA.names)
            .withColumn("sign", lit(1))
        )
        return inserted_df.unionByName(postimage_df).unionByName(
            preimage_df.withColumn("sign", lit(-1))
        )

    def overwrite(
        self, rows: DataFrame, *, repeats_keys: bool = False, **properties: Any
    ) -> Snapshot:
        """Overwrite the table with ``rows``.

        Set ``repeats_keys`` if they contain duplicate keys; an upsert then replaces all rows for a key with one row.
        """
        properties["repeats_keys"] = repeats_keys
        return self.table.commit(
            lambda base: self.with_only(rows, base).noting(**properties)
        )

    def upsert(self, rows: DataFrame, *, gather: bool = True) -> Snapshot:
        """Upsert ``rows``, which must have unique keys.

        Each incoming row is written at most twice, and existing rows are never rewritten. With ``gather=False``,
        new rows are written without repartitioning, which avoids a shuffle but produces more files.
        """
        return self.table.commit(partial(self._with_upserts, rows, gather))

    def with_only(self, rows: DataFrame, base: Snapshot) -> Snapshot:
        """Build an uncommitted snapshot that replaces all data in ``base`` with ``rows``, whose schema may differ."""
        truncated = base.only([]).noting(
            row_count=0, pending=0, highest_key=None, changed=base.version + 1
        )
        return self.with_rows(rows, lit(False), truncated)

    def with_rows(
        self, rows: DataFrame, key_exists: Column, base: Snapshot
    ) -> Snapshot:
        """Build an uncommitted snapshot with ``rows`` upserted; ``key_exists`` flags the keys already in ``base``."""
        return self._extended(base, *self._write(rows, key_exists, base))

    def tidy(self, fold_share: float = COMPACTION_THRESHOLD_RATIO) -> Snapshot:
        """Merge deltas into the base if they exceed ``fold_share`` of the rows, then compact small files."""

        def merge_deltas(current: Snapshot) -> Snapshot:
            if (
                current.properties["pending"]
                <= fold_share * current.properties["row_count"]
            ):
                return current
            base, delta = _split_base_and_delta(current)
            latest_df = get_latest_records(
                self.table.read(delta), self._keys, ["revision"]
            ).withColumn("layer", lit(_BASE))
            return merge_copy_on_write(
                self.table, base, self.table.prepare(latest_df), self._keys
            ).noting(pending=0)

        if not (snapshot := self.snapshot()).folders:
            return snapshot
        self.table.commit(merge_deltas)
        return compact(self.table)

    def _with_upserts(self, rows: DataFrame, gather: bool, base: Snapshot) -> Snapshot:
        # Keys above the stored maximum must be inserts. The rest are staged for comparison with existing rows.
        is_above_max_key = coalesce(
            self._number(rows) > base.properties.get("highest_key"), lit(False)
        )
        staged, metrics = self._write(
            rows, ~is_above_max_key if base.folders else lit(False), base, gather=gather
        )
        inserts, candidates = _split_base_and_delta(staged)
        if not candidates.folders:
            return self._extended(base, staged, metrics)
        if fits_broadcast(self.table.read(staged)):
            # Rewriting a small batch in full is cheap and produces fewer small files.
            inserts, candidates = staged.only([]), staged
        incoming_df = self.table.read(candidates).drop(*_METADATA_SCHEMA.names)
        write_result = self._write(
            self._accepted(incoming_df, base),
            isnotnull("_stored"),
            base,
            incoming_df.columns,
        )
        self.table.remove_own(candidates.folders)
        insert_metrics = {
            "rows": metrics["inserts"],
            "inserts": metrics["inserts"],
            "highest": metrics["highest"],
        }
        merged = self._extended(
            self._extended(base, inserts, insert_metrics), *write_result
        )
        return (
            merged.noting(row_count=self.read(merged).count())
            if base.properties.get("repeats_keys")
            else merged
        )

    def _accepted(self, incoming_df: DataFrame, base: Snapshot) -> DataFrame:
        """Return the incoming rows that change ``base``; ``_stored`` is null for new keys.

        Rows identical to the existing row are dropped, since every later read would otherwise have to merge them.
        """
        existing_df = self._read_near(incoming_df, base)
        priority = expr(self._priority)
        row_struct = struct(*incoming_df.columns)
        comparison_cols = {"_stored": lit(True), "_rank": priority}
        is_noop = col("_rank") > priority
        target_df = existing_df.withColumns(comparison_cols)
        if (
            existing_df.dtypes == incoming_df.dtypes
            and is_hashable(existing_df.schema)
            and not base.properties.get("repeats_keys")
        ):
            # Identical rows have equal priority, so rows outside the batch's priority range need not shuffle values.
            priorities_df = incoming_df.select(priority.alias("_rank"))
            comparison_cols["_values"] = (
                row_struct
                if fits_broadcast(incoming_df)
                else when(build_range_filter(priorities_df, "_rank"), row_struct)
            )
            target_df = target_df.withColumn("_values", comparison_cols["_values"])
            is_noop |= col("_values") == row_struct
        joined_df = null_safe_left_join(
            incoming_df,
            prefilter_by_batch_keys(
                target_df.select(*self._keys, *comparison_cols), incoming_df, self._keys
            ),
            self._keys,
        )
        return joined_df.filter(~coalesce(is_noop, lit(False)))

    def _read_near(self, batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        max_key = snapshot.properties.get("highest_key")
        return self.read(snapshot).filter(
            build_range_filter(batch_df, self._keys[0], near=max_key)
        )

    def _number(self, rows: DataFrame) -> Column:
        """Return the first key column if it has an integer type, otherwise a null literal."""
        is_integral = isinstance(rows.schema[self._keys[0]].dataType, IntegralType)
        return col(self._keys[0]) if is_integral else lit(None).cast("bigint")

    def _write(
        self,
        rows: DataFrame,
        key_exists: Column,
        base: Snapshot,
        columns: Sequence[str] = ("*",),
        gather: bool = True,
    ) -> tuple[Snapshot, Figures]:
        insert_count = count_if(col("layer") == _BASE)
        metrics = Figures(
            rows=count("*"), inserts=insert_count, highest=F.max(self._number(rows))
        )
        layer = when(key_exists, _CORRECTIONS).otherwise(_BASE).alias("layer")
        output_df = rows.select(
            *columns, lit(base.version + 1).cast("bigint").alias("revision"), layer
        )
        return (
            self.table.prepare(
                output_df, beside=base, watch=metrics.watch, gather=gather
            ),
            metrics,
        )

    def _extended(
        self, base: Snapshot, staged: Snapshot, metrics: Figures | Mapping[str, Any]
    ) -> Snapshot:
        if not staged.folders:
            return base.plus(staged)
        properties = base.properties
        return base.plus(staged).noting(
            row_count=properties.get("row_count", 0) + metrics["inserts"],
            pending=properties.get("pending", 0) + metrics["rows"] - metrics["inserts"],
            highest_key=max(
                {properties.get("highest_key"), metrics["highest"]} - {None},
                default=None,
            ),
            changed=base.version + 1,
        )


def _split_base_and_delta(snapshot: Snapshot) -> tuple[Snapshot, Snapshot]:
    base = snapshot.only(
        folder for folder in snapshot.folders if parse_partition(folder)[-1] == _BASE
    )
    return base, snapshot.minus(base)
