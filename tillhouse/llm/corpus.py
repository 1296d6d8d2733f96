"""Deduplicate the texts of a corpus and compute corpus-wide frequencies of the hashed keys extracted from them.

A corpus has about as many keys as words, and most occur once. Shuffling one row per key would cost several
times the size of the text. Keys are therefore shuffled in packed arrays, at five bytes each and without their
source position, and only repeated keys are returned to the block of texts they came from. As the block count
grows, each array holds fewer keys, degrading to the one row per key of a plain aggregation; larger blocks delay this.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    monotonically_increasing_id,
)

from tillhouse.llm.expressions import text_digest, text_or_empty
from tillhouse.llm.kernels import batch_ranges, run_starts
from tillhouse.storage.staging import stage

# A task processes one block of texts at a time and allocates about 20x the block size in arrays.
BLOCK_BYTES = 2 << 20

# A task counts one bucket of keys at a time. Counting needs less memory per key than extraction.
BLOCKS_PER_BUCKET = 2

_PACKET_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_LEVELS_PER_DOUBLING = 4


class HasKeys(Protocol):
    """The result of extracting keys from a block of texts."""

    keys: np.ndarray


Drawn = TypeVar("Drawn", bound=HasKeys)


def stage_distinct_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stage each distinct ``text`` as binary, with its ``text_id``, ``block``, ``digest`` and ``copies``.

    Duplicates are partially aggregated before the shuffle, so any number of them is safe. Null is treated as empty.
    A block holds about ``block_bytes`` of text and is identified by its first ``text_id``.
    """

    @arrow_udf("bigint")
    def assign_block_ids(text_ids: pa.Array, sizes: pa.Array) -> pa.Array:
        block_ids = text_ids.to_numpy().copy()
        for start, end in batch_ranges(sizes.to_numpy(), block_bytes):
            block_ids[start:end] = block_ids[start]
        return pa.array(block_ids)

    text_counts = docs.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies")
    )
    texts = text_counts.select(
        monotonically_increasing_id().alias("text_id"),
        text_digest().alias("digest"),
        "copies",
        col("text").cast("binary"),
    )
    write_options = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(32 << 20),
    }
    return stage(
        texts.withColumn("block", assign_block_ids("text_id", length("text"))),
        **write_options
    )


def map_with_frequencies(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Drawn],
    build_rows: Callable[[Drawn, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build_rows`` to each block's extracted keys and their corpus-wide frequency levels.

    ``extract_keys`` receives the ``text_id``, ``copies`` and ``text`` of one block from ``stage_distinct_texts``.
    A key's level grows with the logarithm of its count and is the same in every block. Level 0 guarantees that the
    key was extracted only once. Keys are truncated for the shuffle, so collisions inflate the level of about one
    key in several thousand.
    """
    num_buckets = texts.filter("text_id = block").count() // BLOCKS_PER_BUCKET + 1

    def truncate_keys(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) % np.uint64(num_buckets) << 32) | (
            keys & np.uint64(0xFFFFFFFF)
        )

    def emit_block_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(batch["block"].to_numpy())), len(batch)]
            ):
                codes, counts = np.unique(
                    truncate_keys(extract_keys(batch[start:end]).keys),
                    return_counts=True,
                )
                yield _pack(
                    np.full(len(codes), batch["block"][start].as_py()), codes, counts
                )

    def compute_levels(packets: pa.Table) -> pa.Table:
        block_ids, codes, counts = _unpack(packets)
        order = np.argsort(codes, kind="stable")
        group_ids = np.empty(len(codes), np.int64)
        group_ids[order] = np.cumsum(run_starts(codes[order]))
        totals = np.bincount(group_ids, counts)[group_ids]
        is_repeated = totals > 1
        levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(totals[is_repeated]))
        return pa.Table.from_batches(
            [_pack(block_ids[is_repeated], codes[is_repeated], levels)]
        )

    def process_block(block: pa.Table, level_packets: pa.Table) -> pa.Table:
        extracted = extract_keys(block.combine_chunks().to_batches()[0])
        _, codes, levels = _unpack(level_packets)
        # A block that spans batches or tasks is emitted in parts, so codes may be unsorted even within one bucket.
        order = np.argsort(codes, kind="stable")
        codes, levels = codes[order], levels[order]
        query_codes = truncate_keys(extracted.keys)
        indices = np.searchsorted(codes, query_codes)
        codes = np.append(codes, np.uint64(0))
        levels = np.append(levels, np.uint8(0))
        return build_rows(
            extracted, np.where(codes[indices] == query_codes, levels[indices], 0)
        )

    blocks = texts.select("block", "text_id", "copies", "text")
    level_packets = (
        blocks.mapInArrow(emit_block_counts, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(compute_levels, _PACKET_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(stage(level_packets).groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert frequency levels to approximate occurrence counts."""
    return np.exp2(levels / _LEVELS_PER_DOUBLING)


def _pack(
    block_ids: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of equal block and bucket into one row. The bucket is the upper 32 bits of a code."""
    buckets = (codes >> 32).astype(np.int64)
    starts = np.flatnonzero(run_starts(block_ids, buckets))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    columns = (
        block_ids[starts],
        buckets[starts],
        to_binary_array(codes.astype("<u4")),
        to_binary_array(np.minimum(counts, 255).astype(np.uint8)),
    )
    return pa.record_batch(list(columns), ["block", "bucket", "keys", "counts"])


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (packets[name].to_pylist() for name in ("keys", "counts"))
    sizes = np.fromiter(map(len, counts), np.int64)
    block_ids, buckets = (
        np.repeat(packets[name].to_numpy(), sizes) for name in ("block", "bucket")
    )
    codes = (buckets.astype(np.uint64) << 32) | np.frombuffer(b"".join(keys), "<u4")
    return block_ids, codes, np.frombuffer(b"".join(counts), np.uint8)
