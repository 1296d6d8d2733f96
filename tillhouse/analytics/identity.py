"""Identity resolution for customer ids that the source system renumbers or merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
)

from tillhouse.analytics.customers import sales_per_version
from tillhouse.modelling.star import Star
from tillhouse.operators.graph import resolve_chains, find_connected_components
from tillhouse.operators.winners import get_latest_records

_ID_COLUMNS = ["old_customer_id", "new_customer_id"]


def resolve_current_ids(changes: DataFrame) -> DataFrame:
    """Resolve each renumbered id to its current id, flagging chains that reach a cycle as ``in_cycle``.

    Only the latest change per id applies, so mapping an id to itself cancels its earlier changes.
    """
    latest_changes = get_latest_records(
        changes.dropna(subset=_ID_COLUMNS), ["old_customer_id"]
    )
    edges = (
        latest_changes.select(*_ID_COLUMNS)
        .toDF("node", "target")
        .filter("node != target")
    )
    return resolve_chains(edges).select(
        col("node").alias("customer_id"),
        col("target").alias("final_customer_id"),
        "hops",
        isnull("hops").alias("in_cycle"),
    )


def sales_by_identity(star: Star, changes: DataFrame) -> DataFrame:
    """Return the member id count, orders and revenue per identity.

    An identity is a connected component in the graph of all id changes, keyed by its smallest id.
    An unlinked id forms its own identity.
    """
    members = (
        star.customers.select("customer_key", "customer_id")
        .join(sales_per_version(star.facts), "customer_key", "left")
        .unionByName(
            changes.select(explode(array(*_ID_COLUMNS)).alias("customer_id")),
            allowMissingColumns=True,
        )
        .unionByName(
            find_connected_components(changes.select(*_ID_COLUMNS)).toDF(
                "customer_id", "root"
            ),
            allowMissingColumns=True,
        )
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.min("root").alias("root"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return members.groupBy(coalesce("root", "customer_id").alias("identity_id")).agg(
        count("*").alias("member_ids"),
        coalesce(F.sum("orders"), lit(0)).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
