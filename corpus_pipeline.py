"""Turn raw documents into shuffled training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. Its result is written to
Parquet and read back, so losing an executor recomputes at most part of one stage. Every stage returns empty
output for empty input and passes extra columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import stash_columns, workspace
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tillhouse.llm.quality_classifier import drop_low_quality
from tillhouse.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the input. Null and blank texts are also dropped."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of the word count matches its weight.

    Repeated documents keep their ids. Null is treated as a regular source, and documents with no words are dropped.
    """
    working_df, restore_columns = stash_columns(docs, "doc_id", "source", "text")
    return restore_columns(
        explode_copies(
            mix_sources(working_df, cyclic_weights(working_df, SOURCE_WEIGHTS))
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including repeated documents, and sort by it.

    Existing columns with these names are replaced.
    """
    return assign_shards(docs, NUM_SHARDS).orderBy("shard", "slot")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize_result:
        for stage in upstream_stages:
            with workspace(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
