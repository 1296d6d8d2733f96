"""Detect benchmark passages in training texts, including passages with substituted words.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions. The masks are
chosen so that, wherever the substitutions fall in a window, at least one placement of one mask avoids them all
(Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005). Joining on seeds therefore finds every
overlap, and each candidate is verified against the surrounding tokens. An item shorter than every mask has a
single seed, the hash of all its tokens.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.expressions import index_range, let, text_digest, text_or_empty
from tillhouse.llm.frames import stash_columns, join_on_digest, workspace
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

_WORD_CHARS = r"\p{L}\p{N}\p{M}"

# Scripts written without spaces, plus the Japanese length, voicing and repeat marks that Unicode assigns to no script.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsJavanese}\p{IsBalinese}"
    r"\u3006\u3031-\u3035\u30FC\uFF70\uFF9E\uFF9F"
)

# Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
# In unspaced scripts, each character with its marks is one token. None is below U+0E00, so that range is a fast path.
TOKEN = (
    rf"[[{_WORD_CHARS}]&&[\x00-\u0DFF[^{_UNSPACED_SCRIPTS}]]]+|[{_WORD_CHARS}]\p{{M}}*"
)

# About 64 MB once packed and broadcast. A benchmark with more seeds requires multiple scans of the corpus.
SEEDS_PER_SCAN = 10_000_000

# Also about 64 MB. Even a huge corpus has few contaminated texts; up to this many are dropped without shuffling it.
BROADCAST_DIGESTS = 500_000

_SEGMENT_TOKENS = 512
_BUCKET_BITS = 18


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Spaced-seed configuration. An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    An item that is shorter than every mask and whose tokens total fewer than ``telling_bytes`` UTF-8 bytes must match
    the entire text, since a "yes" or "42" inside a text is not evidence of contamination. Set ``telling_bytes`` to 0
    to match every item wherever it occurs.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")
    telling_bytes: int = 8

    def __post_init__(self) -> None:
        if not all(
            mask[:1] == mask[-1:] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with 1, and fit the window")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def span(self) -> int:
        """The length of the shortest mask, in tokens."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it, in tokens."""
        return self.window - self.span


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    seeds_per_scan: int = SEEDS_PER_SCAN,
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` that match, and ``n_windows``, the count of overlap start positions.

    An item shorter than the window must match exactly and in full; see ``SeedScheme`` for very short items. An item
    with no tokens matches nothing, and one with a null id flags the row but is omitted from ``item_ids``. Each row is
    evaluated on its own text, regardless of its id. Null and empty texts are clean, as is every row if the benchmark
    is empty. Empty input gives empty output. Other columns pass through unless an added column has the same name.
    """
    working_df, restore_columns = stash_columns(docs, "text")
    with workspace(docs.sparkSession) as stage_result:
        overlap_summary = stage_result(
            find_overlaps(working_df, benchmark, scheme, seeds_per_scan)
            .groupBy("digest")
            .agg(
                collect_set("item_id").alias("items"),
                size(collect_set("start")).alias("windows"),
            )
        )
    return restore_columns(
        join_on_digest(working_df, overlap_summary),
        contaminated=isnotnull("windows"),
        item_ids=coalesce(sort_array("items"), array()),
        n_windows=coalesce("windows", lit(0)).cast("bigint"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` would not flag, unchanged."""
    working_df, restore_columns = stash_columns(docs, "text")
    # Use a constant id so that a passage shared by any number of items is deduplicated and verified once.
    passages = benchmark.select(lit(0).alias("item_id"), "text")
    with workspace(docs.sparkSession) as stage_result:
        contaminated_digests = stage_result(
            find_overlaps(working_df, passages, scheme).select("digest").distinct()
        )
    keyed_df = working_df.withColumn("digest", text_digest())
    if contaminated_digests.count() <= BROADCAST_DIGESTS:
        return restore_columns(
            keyed_df.join(broadcast(contaminated_digests), "digest", "left_anti")
        )
    return restore_columns(
        lookup(keyed_df, contaminated_digests, ["digest"], "left_anti")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    seeds_per_scan: int = SEEDS_PER_SCAN,
) -> DataFrame:
    """Return one row per overlap: text ``digest``, ``item_id``, ``start`` token offset and ``substitutions`` count."""
    is_short_start = (col("n_tokens") < scheme.span) & (col("at") == 0)
    meets_min_bytes = octet_length(concat_ws("", "tokens")) >= scheme.telling_bytes
    full_text_seed = xxhash64("tokens")
    short_item_seed = when(
        meets_min_bytes, _contiguous_seed(col("n_tokens"))
    ).otherwise(full_text_seed)
    item_seeds = stage(
        _generate_seeds(
            benchmark.select("item_id", "text"),
            scheme,
            [when(is_short_start, short_item_seed)],
        )
        .select(
            "seed",
            "item_id",
            least("n_tokens", lit(scheme.window)).alias("width"),
            "context",
        )
        .withColumnRenamed("context", "item_context")
        .distinct()
    )
    short_widths = (
        item_seeds.select("width")
        .filter(col("width") < scheme.span)
        .distinct()
        .collect()
    )
    exact_seeds = (
        [
            when(is_short_start, full_text_seed),
            *(_contiguous_seed(lit(row.width)) for row in short_widths),
        ]
        if short_widths
        else []
    )
    candidates = _filter_candidate_seeds(
        _generate_seeds(
            docs.select(text_digest().alias("digest"), "text"), scheme, exact_seeds
        ),
        item_seeds,
        seeds_per_scan,
    )
    shift, width = col("shift"), col("width")
    # Null where either side has no token, which excludes every window that covers that position.
    mismatch_flags = zip_with(
        "context",
        "item_context",
        lambda doc_token, item_token: (doc_token != item_token).cast("int"),
    )
    mismatch_count = aggregate(
        F.slice("differs", shift + 1, width), lit(0), lambda acc, x: acc + x
    )
    return (
        lookup(candidates, item_seeds, ["seed"], "inner")
        .select("digest", "item_id", "place", "width", mismatch_flags.alias("differs"))
        .withColumn("shift", explode(sequence(lit(0), lit(scheme.lead))))
        .withColumn("differences", mismatch_count)
        .filter(
            col("differences")
            <= when(width == scheme.window, scheme.substitutions).otherwise(0)
        )
        .groupBy(
            "digest", "item_id", (col("place") - scheme.lead + shift).alias("start")
        )
        .agg(F.min("differences").alias("substitutions"))
    )


def _filter_candidate_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds_per_scan: int
) -> DataFrame:
    """Filter ``doc_seeds`` to those that may match an item, using broadcast joins to avoid shuffling text.

    Each scan broadcasts one size-limited partition of ``item_seeds`` as per-bucket arrays of four-byte fingerprints.
    The false positive rate is about one in a hundred million, and false positives drop out in the later join on seed.
    """
    bucket = shiftrightunsigned("seed", 64 - _BUCKET_BITS)
    fingerprint = F.hash("seed")
    join_condition = (bucket == col("bucket")) & array_contains("marks", fingerprint)
    pending_partitions, candidate_dfs = [(0, 1)], []
    while pending_partitions:
        remainder, modulus = pending_partitions.pop()
        partition = (
            item_seeds.select("seed")
            .filter(pmod("seed", lit(modulus)) == remainder)
            .distinct()
        )
        if partition.count() > max(1, seeds_per_scan):
            pending_partitions += [
                (remainder, 2 * modulus),
                (remainder + modulus, 2 * modulus),
            ]
        else:
            packed_df = partition.groupBy(bucket.alias("bucket")).agg(
                collect_list(fingerprint).alias("marks")
            )
            candidate_dfs.append(
                stage(
                    doc_seeds.join(broadcast(packed_df), join_condition).drop(
                        "n_tokens", *packed_df.columns
                    )
                )
            )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _contiguous_seed(length: Column) -> Column:
    """Hash ``length`` consecutive ``tokens`` starting at ``at``, or return null if too few remain."""
    tokens, position = col("tokens"), col("at")
    return when(
        position + length <= size(tokens),
        xxhash64(-length, F.slice(tokens, position + 1, length)),
    )


def _generate_seeds(
    texts: DataFrame, scheme: SeedScheme, exact_seeds: list[Column]
) -> DataFrame:
    """Generate a ``seed`` per mask and token position (``place``), with ``context`` spanning its possible windows.

    Texts are first split into segments that overlap by a window, so no row holds an entire long text. ``exact_seeds``
    are extra seed expressions over a segment's ``tokens``, the position ``at`` within it, and the text's ``n_tokens``.
    """
    key_columns = [name for name in texts.columns if name != "text"]
    tokens, position = col("tokens"), col("at")

    def split_segments(all_tokens: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            segment_tokens = F.slice(
                all_tokens, offset + 1, _SEGMENT_TOKENS + scheme.window - 1
            )
            return struct(
                size(all_tokens).alias("n_tokens"),
                offset.alias("offset"),
                segment_tokens.alias("tokens"),
            )

        return transform(index_range(size(all_tokens), _SEGMENT_TOKENS), build_segment)

    spaced_seeds = [
        when(
            position + len(mask) <= size(tokens),
            xxhash64(
                lit(mask_index),
                *(tokens[position + offset] for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(scheme.masks)
    ]
    context = array(
        *(
            get(tokens, position + offset)
            for offset in range(-scheme.lead, scheme.window)
        )
    )
    return (
        texts.select(
            *key_columns,
            inline(
                let(
                    regexp_extract_all(lower(text_or_empty()), lit(TOKEN), 0),
                    split_segments,
                )
            ),
        )
        .withColumn("at", explode(index_range(size(tokens))))
        .withColumn("seed", explode(array(*spaced_seeds, *exact_seeds)))
        .select(
            *key_columns,
            "n_tokens",
            (col("offset") + position).alias("place"),
            "seed",
            context.alias("context"),
        )
        .filter(isnotnull("seed"))
    )
