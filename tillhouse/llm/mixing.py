"""Mix sources to target weights using entropy balancing (based on Hainmueller, 2012).

Among all sampling rates that meet each source's token target, choose those with the lowest KL divergence from
sampling every token once, while preserving the token distribution across document lengths as far as possible.
The solution is an exponential tilt, ``rate = min(max_repeats, exp(source dual + length band dual))``, and the
duals are solved with Newton's method. Per-source data stays in DataFrames, so the number of sources is unbounded.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.expressions import total, text_or_empty, split_words
from tillhouse.llm.frames import stash_columns, workspace
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import add_row_numbers, running_total
from tillhouse.storage.staging import stage

# Length band boundaries grow by a factor of four; the last band has no upper bound.
NUM_LENGTH_BANDS = 8

# Relative deviation from a band's token share allowed per unit of its dual. This regularization keeps the duals
# finite when the source targets, which are hard constraints, make the band shares infeasible.
BAND_TOLERANCE = 0.05

NEWTON_STEPS, NEWTON_TOLERANCE = 20, 1e-6
_EPSILON = 1e-9


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size_column: str | None = None,
    budget_ratio: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    Size is the token count in ``size_column``, defaulting to the word count. The budget, ``budget_ratio`` times
    the total tokens, is split in proportion to each ``source``'s ``weight`` in ``weights``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed. A source's sampled tokens match its
    target to within half the size of its largest document. The result depends only on the rows and the seed.

    Null is treated as a regular source. Sources missing from ``weights`` and documents with no text or size get
    zero copies. Rows with the same source, id and size are all counted and are rounded together, like one larger
    document. Empty input returns no rows. Other columns pass through unless their names clash with an added one.
    """
    if budget_ratio < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    df, restore = stash_columns(docs, "doc_id", "source", size_column or "text")
    size = col(size_column) if size_column else F.size(split_words(text_or_empty()))
    sized_docs = df.withColumn("_size", greatest(size.cast("bigint"), lit(0)))
    with workspace(docs.sparkSession) as retain:
        doc_sizes = stage(sized_docs.select("doc_id", "source", "_size"))
        sources = _with_targets(
            _source_totals(doc_sizes, weights), budget_ratio, max_repeats
        )
        source_rates = stage(
            sources.select(
                "source",
                "_source_size",
                "_target",
                _solve_band_rates(sources, max_repeats),
            )
        )
        sampling_plan = retain(
            _lookup_by_source(
                source_rates,
                _compute_draw_cutoffs(
                    _with_pareto_draws(_lookup_by_source(doc_sizes, source_rates), seed)
                ),
            )
        )
    draws = _with_pareto_draws(_lookup_by_source(sized_docs, sampling_plan), seed)
    copies = col("_whole") + when(col("_draw") <= col("_cutoff"), 1).otherwise(0)
    output_columns = {
        name: col(f"_{name}") for name in ("size", "source_size", "target", "rate")
    }
    return restore(draws, **output_columns, copies=copies.cast("int"))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    df, restore = stash_columns(mixed_docs, "copies")
    return restore(df.withColumn("_copy", explode(array_repeat(lit(0), col("copies")))))


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with null last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", after=-1
    )
    weight = _double_array(weight_cycle)[(col("place") % len(weight_cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def _source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source, with its ``weight`` and its ``tokens`` per length band."""
    band_sums = [
        F.sum(when(col("band") == band, col("_size")).otherwise(0))
        for band in range(NUM_LENGTH_BANDS)
    ]
    totals = (
        doc_sizes.withColumn("band", _length_band())
        .groupBy("source")
        .agg(
            F.sum("_size").alias("_source_size"),
            array(*band_sums).cast("array<double>").alias("tokens"),
        )
    )
    with_weights = _lookup_by_source(
        totals,
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
    )
    return stage(with_weights.withColumn("weight", greatest("weight", lit(0.0))))


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Add ``_target`` by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    cap = col("_source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = budget_ratio * F.sum("_source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("_target", least(cap, weight * level))
        level = next_level


def _solve_band_rates(sources: DataFrame, max_repeats: int) -> Column:
    """Solve for the band duals with damped Newton steps and return each source's per-band ``_rates``.

    Given the band duals, each source's constraint is solved exactly. This eliminates the source duals from the
    system, so each step aggregates just one gradient and one small Hessian, regardless of the number of sources.
    """
    band_tokens, (budget,) = np.split(
        _sum_arrays(
            sources, array_append("tokens", col("_target")), NUM_LENGTH_BANDS + 1
        ),
        [NUM_LENGTH_BANDS],
    )
    duals = best_duals = np.zeros(NUM_LENGTH_BANDS)
    if budget == 0:
        return _rates(duals, max_repeats)
    band_targets = band_tokens * budget / band_tokens.sum()
    ridge = BAND_TOLERANCE * np.maximum(band_targets, 1)
    best_residual = np.inf
    for _ in range(NEWTON_STEPS):
        sampled_tokens, hessian = _band_moments(sources, duals, max_repeats)
        gradient = sampled_tokens - band_targets + ridge * duals
        residual = np.linalg.norm(gradient) / budget
        if residual >= best_residual:
            duals = (duals + best_duals) / 2
            continue
        best_duals, best_residual = duals, residual
        if residual < NEWTON_TOLERANCE:
            break
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        duals = duals - step / max(1, np.abs(step).max())
    # Round off floating-point noise in the sums, which depends on task completion order.
    return _rates(best_duals.round(6), max_repeats)


def _band_moments(
    sources: DataFrame, duals: np.ndarray, max_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected sampled tokens per band and their derivatives with respect to the band duals."""
    sampled, uncapped = col("taken"), col("free")

    def hessian_row(band_tokens: Column, band: Column) -> Column:
        fraction = coalesce(try_divide(band_tokens, col("all_free")), lit(0.0))
        return transform(
            uncapped,
            lambda other_tokens, i: when(i == band, band_tokens).otherwise(0.0)
            - fraction * other_tokens,
        )

    moments = (
        sources.select("tokens", _rates(duals, max_repeats))
        .withColumn(
            "taken", zip_with("tokens", "_rates", lambda tokens, rate: tokens * rate)
        )
        .withColumn(
            "free",
            zip_with(
                sampled,
                "_rates",
                lambda n, rate: when(rate < max_repeats, n).otherwise(0.0),
            ),
        )
        .withColumn("all_free", total(uncapped, "double"))
    )
    sums = _sum_arrays(
        moments,
        concat(sampled, flatten(transform(uncapped, hessian_row))),
        NUM_LENGTH_BANDS + NUM_LENGTH_BANDS**2,
    )
    return sums[:NUM_LENGTH_BANDS], sums[NUM_LENGTH_BANDS:].reshape(
        NUM_LENGTH_BANDS, NUM_LENGTH_BANDS
    )


def _rates(duals: np.ndarray, max_repeats: int) -> Column:
    """Return the per-band sampling rates that meet a source's target for the given band duals.

    The sampled token count is concave and piecewise linear in ``scale``, the exponential of the source's dual.
    Starting from zero, each Newton step therefore either crosses a breakpoint or reaches the root.
    """
    tilts = _double_array(np.exp(duals))
    max_rate = float(max_repeats)

    def newton_step(scale: Column, _: Column) -> Column:
        capped_tokens = zip_with(
            "tokens",
            tilts,
            lambda n, tilt: when(scale * tilt >= max_rate, n * max_rate).otherwise(0.0),
        )
        slope = zip_with(
            "tokens",
            tilts,
            lambda n, tilt: when(scale * tilt < max_rate, n * tilt).otherwise(0.0),
        )
        return greatest(
            scale,
            try_divide(
                col("_target") - total(capped_tokens, "double"), total(slope, "double")
            ),
        )

    def to_capped_rates(scale: Column) -> Column:
        return transform(tilts, lambda tilt: least(lit(max_rate), scale * tilt))

    return aggregate(tilts, lit(0.0), newton_step, to_capped_rates).alias("_rates")


def _with_pareto_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_rate``, its integer part ``_whole``, and ``_draw``, which ranks documents for one extra copy.

    Uses Pareto sampling (Rosén, 1997): taking documents in draw order until the target is met selects each
    one with a probability close to the fractional part of its rate.
    """
    rate = col("_rate")
    integer_part = col("_whole")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "_size"), 12) + 0.5
    ) / float(2**52)
    fraction = rate - integer_part
    return (
        df.withColumn(
            "_rate",
            when(col("_size") > 0, col("_rates")[_length_band()]).otherwise(0.0),
        )
        .withColumn("_whole", floor(rate + _EPSILON))
        .withColumn(
            "_draw",
            when(
                fraction > _EPSILON, uniform / (1 - uniform) * (1 - fraction) / fraction
            ),
        )
    )


def _compute_draw_cutoffs(draws: DataFrame) -> DataFrame:
    """Return the largest draw that gets an extra copy for each source. Running totals are computed blockwise."""
    fractional_tokens = F.sum((col("_rate") - col("_whole")) * col("_size")).alias(
        "owed"
    )
    candidates = (
        draws.filter(isnotnull("_draw"))
        .groupBy("source", "_draw")
        .agg(F.sum("_size").alias("tokens"), fractional_tokens)
    )
    cumulative = running_total(candidates, ["source", "_draw"], "tokens")
    preceding_tokens = col("running_total") - col("tokens")
    source_bounds = stage(
        cumulative.groupBy("source").agg(
            F.min(preceding_tokens).alias("start"),
            F.round(F.sum("owed"), 3).alias("room"),
        )
    )
    selected = _lookup_by_source(cumulative, source_bounds).filter(
        preceding_tokens - col("start") + col("tokens") / 2 <= col("room")
    )
    return stage(selected.groupBy("source").agg(F.max("_draw").alias("_cutoff")))


def _length_band() -> Column:
    return least(shiftright(F.length(F.bin("_size")) - 1, 1), lit(NUM_LENGTH_BANDS - 1))


def _lookup_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup(df, lookup_df, ["source"], nulls_match=True)


def _double_array(values: Sequence[float]) -> Column:
    return array(*(lit(float(value)) for value in values))


def _sum_arrays(df: DataFrame, array_col: Column, length: int) -> np.ndarray:
    """Return the element-wise sum of ``array_col`` over all rows."""
    sums = dict(df.select(posexplode(array_col)).groupBy("pos").sum("col").collect())
    return np.array([sums.get(i, 0.0) for i in range(length)])
