"""Compact the small files created by frequent appends."""

from collections import defaultdict
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance.partitions import get_folder_sizes
from tillhouse.operators.skew import row_hash
from tillhouse.storage.table import Snapshot, Table, parse_partition

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each partition compacted into a single file needs its own scan. Limit the scans per job to keep the query plan small.
_PARTITIONS_PER_JOB = 64


class _CompactionGroup(NamedTuple):
    folders: list[str]
    file_count: int


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Rewrite small files into files of about ``target_bytes`` without changing the data.

    A partition below the target size becomes one file. A larger one is range-partitioned by the table's sort
    order, so its new files do not overlap. Folders of well-sized files are skipped, so daily compaction does
    not rewrite the whole month each time. The new files replace the old ones in a single commit.
    """

    def rewrite_files(base: Snapshot) -> Snapshot:
        groups = _plan_compaction(table, base, target_bytes)
        output_dfs = []
        single_file_groups = [group for group in groups if group.file_count == 1]
        for start in range(0, len(single_file_groups), _PARTITIONS_PER_JOB):
            output_dfs.append(
                _read_one_task_per_group(
                    table, base, single_file_groups[start : start + _PARTITIONS_PER_JOB]
                )
            )
        for group in groups:
            if group.file_count > 1:
                df = table.read(base.only(group.folders))
                output_dfs.append(
                    df.repartitionByRange(
                        group.file_count, *table.sort_by, row_hash(df)
                    )
                )
        written = run_concurrently(
            table.spark, *(partial(table.write_files, df) for df in output_dfs)
        )
        return (
            reduce(
                Snapshot.plus, written, base.minus(_snapshot_for_groups(base, groups))
            )
            if written
            else base
        )

    latest = table.snapshot()
    return table.commit(rewrite_files) if latest.folders else latest


def _read_one_task_per_group(
    table: Table, snapshot: Snapshot, groups: list[_CompactionGroup]
) -> DataFrame:
    """Read each group in its own task without a shuffle, so no task sorts more than one output file's rows."""
    scans = (table.read(snapshot.only(group.folders)).coalesce(1) for group in groups)
    # Spark would run a union of only single-partition inputs as one task, so start with an empty scan.
    return reduce(
        lambda acc, scan: acc.union(scan), scans, table.read(snapshot.only([]))
    )


def _plan_compaction(
    table: Table, snapshot: Snapshot, target_bytes: int
) -> list[_CompactionGroup]:
    stats_by_partition = defaultdict(list)
    for stats in get_folder_sizes(table, snapshot).collect():
        stats_by_partition[parse_partition(stats.folder)].append(stats)
    groups = []
    for folder_stats in stats_by_partition.values():
        fits_one_file = sum(stats.total_bytes for stats in folder_stats) <= target_bytes
        candidates = [
            stats
            for stats in folder_stats
            if fits_one_file or stats.total_bytes / stats.file_count < target_bytes / 2
        ]
        file_count = ceil(sum(stats.total_bytes for stats in candidates) / target_bytes)
        if file_count < sum(stats.file_count for stats in candidates):
            groups.append(
                _CompactionGroup([stats.folder for stats in candidates], file_count)
            )
    return groups


def _snapshot_for_groups(
    snapshot: Snapshot, groups: list[_CompactionGroup]
) -> Snapshot:
    return snapshot.only(folder for group in groups for folder in group.folders)
