"""Publish the star schema to an external warehouse through a Spark catalog.

The target only needs to support appends and views. Each upload tags its rows with an id and is committed
once that id is in the ``uploads`` ledger. Retries skip committed uploads, and rows from an interrupted
upload never appear in the views.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, when, xxhash64

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance.journal import BATCH_PRECEDENCE
from tillhouse.modelling.star import TABLE_NAMES, Star
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.winners import get_latest_records

_LEDGER_SCHEMA = schemas.build_schema(
    upload_no=schemas.BIGINT,
    **dict.fromkeys(("upload_id", "label", "table_name", "fingerprint"), schemas.TEXT),
)
_FACTS, *_DIMENSIONS = TABLE_NAMES


class RemoteWarehouse:
    """The warehouse tables in ``namespace``, such as ``lake.retail``. Concurrent writers are not supported.

    A ``label`` identifies a source. Each of its tables is re-uploaded only if it changed since its last upload.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        self._spark = spark
        self._namespace = namespace

    def publish_star(self, label: str, star: Star) -> bool:
        """Replace the dimensions and upsert the facts at lower precedence than any batch. Return False if unchanged."""
        null_precedence_cols = (
            lit(None).cast(schemas.FACT_FEED[name].dataType).alias(name)
            for name in BATCH_PRECEDENCE
        )
        tables = (
            star.facts.select(*schemas.FACT.names, *null_precedence_cols),
            star.products,
            star.customers,
            star.dates,
        )
        return self._upload(label, dict(zip(TABLE_NAMES, tables, strict=True)))

    def publish_batch(self, label: str, batch: DataFrame) -> bool:
        """Upsert a batch of facts by order id. Return False if unchanged. Batches may be published in any order."""
        latest_records = get_latest_records(batch, ["order_id"], BATCH_PRECEDENCE)
        return self._upload(
            label, {_FACTS: latest_records.select(*schemas.FACT_FEED.names)}
        )

    def view_sql(self, table: str) -> str:
        """Return the standard SQL query that merges a table's committed uploads."""
        uploads_table = f"{self._namespace}.{table}_uploads"
        committed_uploads = (
            f"{uploads_table} JOIN {self._namespace}.uploads USING (upload_id)"
        )
        if table in _DIMENSIONS:
            columns = ", ".join(
                name
                for name in self._spark.table(uploads_table).columns
                if name != "upload_id"
            )
            latest_upload_sql = f"SELECT max(upload_no) FROM {self._namespace}.uploads WHERE table_name = '{table}'"
            return f"SELECT {columns} FROM {committed_uploads} WHERE upload_no = ({latest_upload_sql})"
        columns = ", ".join(schemas.FACT.names)
        order_by = ", ".join(
            f"{name} DESC NULLS LAST" for name in (*BATCH_PRECEDENCE, "upload_no")
        )
        row_number_sql = (
            f"row_number() OVER (PARTITION BY order_id ORDER BY {order_by})"
        )
        return f"SELECT {columns} FROM (SELECT {columns}, {row_number_sql} AS age FROM {committed_uploads}) AS ranked WHERE age = 1"

    def create_views(self) -> None:
        """Create the four tables as views. If the connector lacks view support, run ``view_sql`` in the target."""
        for table in TABLE_NAMES:
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self._namespace}.{table} AS {self.view_sql(table)}"
            )

    def star(self) -> Star:
        """Return the published star schema as readers of the target see it."""
        return Star(*(self._spark.sql(self.view_sql(table)) for table in TABLE_NAMES))

    def _upload(self, label: str, tables: dict[str, DataFrame]) -> bool:
        ledger_table, last_upload_no, last_fingerprints = (
            f"{self._namespace}.uploads",
            0,
            {},
        )
        if self._spark.catalog.tableExists(ledger_table):
            latest_label_fingerprint = max_by(
                "fingerprint", when(col("label") == label, col("upload_no"))
            )
            ledger_summary = (
                self._spark.table(ledger_table)
                .groupBy("table_name")
                .agg(latest_label_fingerprint, F.max("upload_no"))
            )
            for table, fingerprint, upload_no in ledger_summary.collect():
                last_upload_no, last_fingerprints[table] = (
                    max(last_upload_no, upload_no),
                    fingerprint,
                )

        def upload_if_changed(table: str, rows: DataFrame) -> tuple | None:
            if (fingerprint := _compute_fingerprint(rows)) == last_fingerprints.get(
                table
            ):
                return None
            upload_id = uuid4().hex
            upload_df = rows.withColumn("upload_id", lit(upload_id))
            upload_df.write.saveAsTable(
                f"{self._namespace}.{table}_uploads", mode="append"
            )
            return last_upload_no + 1, upload_id, label, table, fingerprint

        ledger_entries = list(
            filter(
                None,
                run_concurrently(
                    self._spark,
                    *(partial(upload_if_changed, *item) for item in tables.items()),
                ),
            )
        )
        if ledger_entries:
            literal_rows(self._spark, ledger_entries, _LEDGER_SCHEMA).coalesce(
                1
            ).write.saveAsTable(ledger_table, mode="append")
        return bool(ledger_entries)


def _compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return ":".join(
        map(str, rows.agg(count("*"), F.sum(row_hash.cast("decimal(38)"))).first())
    )
