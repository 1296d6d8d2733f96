"""Incrementally maintain the category report from a stream of fact inserts and corrections."""

from pyspark.sql import DataFrame

from tillhouse.maintenance.changes import category_summary, refresh_summary
from tillhouse.maintenance.compaction import compact
from tillhouse.maintenance.journal import FactJournal
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import MicroBatch, StreamJob


def keep_category_report(
    stream: DataFrame, journal: FactJournal, products: DataFrame, report: Table
) -> StreamJob:
    """Upsert each micro-batch into ``journal`` and apply the resulting deltas to ``report``.

    The facts are fully aggregated only if there is no report yet. The report is committed before the
    facts, so a retried micro-batch still sees the rows that its deltas were computed against.
    """
    if not report.snapshot().version:
        report.overwrite(category_summary(journal.read(), products))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_due(report):
            report.overwrite(
                refresh_summary(report.read(), journal.changes_by(batch_df), products),
                **batch.receipt(),
            )
        if batch.is_due(journal.table):
            journal.upsert(batch_df, **batch.receipt())

    return StreamJob(
        stream,
        process_batch,
        f"{report.folder}/_progress",
        lambda: compact(journal.table),
    )
