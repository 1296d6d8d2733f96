"""Predefined jobs that run each operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.chat import format_chats
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.expressions import total, text_or_empty, split_words
from tillhouse.llm.jaccard_join import group_near_duplicates
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from tillhouse.llm.secret_scan import BASE_RULES, find_secrets
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.tables import read_table
from tillhouse.storage.staging import stage

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)

# Per-record overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML, applying the minimum-cost edits that make its roles alternate."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier and flag whether it is kept."""
    return score_quality(_read_documents(spark, data_dir)).drop("text")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize the removed and remaining text per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        _n_removed(),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and summarize the removed and remaining text per document."""
    deduplicated = remove_repeated_words(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", _n_removed(), sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of the base rule matches."""
    secrets = col("secrets")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), words=4, threshold=0.85
    ).drop("text")


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Shuffle documents into shards of equal row counts and return each one's size, checksum, shard and slot."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, num_shards).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on all documents, stage the results and apply the current policy."""
    return apply_policy(stage(evaluate_rules(_read_documents(spark, data_dir)))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", size(split_words(text_or_empty())).alias("words")
        )
    )
    return mix_sources(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size_column="words"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "rate",
        "copies",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap benchmark items and report the matching items."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_removed() -> Column:
    return total(
        transform("removed_spans", lambda span: span["end"] - span["start"])
    ).alias("n_removed")
