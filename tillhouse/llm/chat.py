"""Render conversations for training after applying a minimum-cost repair to their role sequence."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    udf,
    when,
    zip_with,
)

from tillhouse.llm.expressions import int_divide, prefix_sums, text_or_empty
from tillhouse.llm.frames import workspace
from tillhouse.llm.turn_repair import (
    ALTERNATING_GRAMMAR,
    START_STATE,
    RepairAutomaton,
    EditCosts,
    RoleGrammar,
    cheapest_states,
    product,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.storage.staging import stage

TURNS_PER_PART = 1024

_MATRIX_TYPE = "array<array<double>>"
_REPAIR_SCHEMA = "cost double, steps array<struct<turn: int, role: string, relabelled: boolean, merged: boolean>>"


class ChatTemplate(NamedTuple):
    """Renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    merged_with: str = "\n\n"


def format_chats(
    turns: DataFrame,
    grammar: RoleGrammar = ALTERNATING_GRAMMAR,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (conv_id, turn, role, text), preserving every turn's text.

    Returns ``conv_id``, ``part``, ``text``, ``roles`` (of the turns opened in that part), ``n_turns`` (input turns),
    ``n_merged``, ``n_relabelled``, ``n_inserted``, ``repair_cost`` and ``answer_spans``. The spans are code point
    offsets of the original text from roles in ``grammar.closes``, so a loss mask can exclude inserted turns.

    A conversation normally yields one row with part 0. One with more than ``part_turns`` turns is still repaired as
    a whole, but is split into parts so that no task holds all of it; concatenate their texts in order to render it.

    Turns are sorted by number, nulls last, with ties broken by the grammar's role order and then by text. Duplicate
    rows are removed. Roles are trimmed and matched case-insensitively, and null or unknown roles are inferred. Null
    text is treated as empty. Template delimiters within a text are escaped by inserting a space, to prevent turn
    injection. Rows with a null ``conv_id`` form one conversation. Empty input gives empty output, and other columns
    are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part must have room for two turns")
    automaton = RepairAutomaton(grammar, costs)
    normalized = turns.select(
        "conv_id", _sortable_turn(automaton, grammar).alias("turn")
    )
    long_conv_sizes = stage(
        normalized.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    (max_turns,) = long_conv_sizes.agg(F.max("count")).first()
    if max_turns is None:
        parts = _group_whole_conversations(normalized, automaton)
    else:
        short_convs, long_convs = (
            lookup(normalized, long_conv_sizes, ["conv_id"], how, nulls_match=True)
            for how in ("left_anti", "left_semi")
        )
        parts = _group_whole_conversations(short_convs, automaton).unionByName(
            _split_long_conversations(long_convs, automaton, part_turns, max_turns)
        )

    repair_udf = udf(automaton.repair, _REPAIR_SCHEMA, useArrow=True)
    steps = col("repair.steps")
    segments = col("pieces")
    repaired = parts.withColumn(
        "repair", repair_udf(_input_symbols(automaton), "entry", "goal")
    )
    return repaired.withColumn(
        "pieces", _render_steps(steps, grammar, template)
    ).select(
        "conv_id",
        "part",
        concat_ws(
            "", segments["text"], when(col("is_last"), template.closing + "\n")
        ).alias("text"),
        F.filter(steps, lambda step: ~step["merged"])["role"].alias("roles"),
        size("turns").alias("n_turns"),
        size(F.filter(steps, lambda step: step["merged"])).alias("n_merged"),
        size(F.filter(steps, lambda step: step["relabelled"])).alias("n_relabelled"),
        size(F.filter(steps, lambda step: step["turn"].isNull())).alias("n_inserted"),
        col("repair.cost").alias("repair_cost"),
        _answer_spans(segments).alias("answer_spans"),
    )


def _sortable_turn(automaton: RepairAutomaton, grammar: RoleGrammar) -> Column:
    role_mapping = {role: role for role in automaton.roles} | dict(grammar.aliases)
    role = lower(trim(col("role").cast("string")))
    symbol_cases = (
        when(role == name, automaton.roles.index(canonical) + 1)
        for name, canonical in role_mapping.items()
    )
    return struct(
        isnull("turn").alias("unnumbered"),
        col("turn").alias("number"),
        coalesce(*symbol_cases, lit(0)).alias("symbol"),
        text_or_empty().alias("text"),
    )


def _input_symbols(automaton: RepairAutomaton) -> Column:
    symbols = col("turns.symbol")
    return when(col("is_last"), array_append(symbols, automaton.end)).otherwise(symbols)


def _group_whole_conversations(
    turns: DataFrame, automaton: RepairAutomaton
) -> DataFrame:
    grouped = turns.groupBy("conv_id").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    single_part_cols = {"part": lit(0).cast("bigint"), "is_last": lit(True)}
    return _with_start_and_end_states(grouped.withColumns(single_part_cols), automaton)


def _split_long_conversations(
    turns: DataFrame, automaton: RepairAutomaton, part_turns: int, max_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its start and end states on the overall minimum-cost repair path."""
    with workspace(turns.sparkSession) as stage_result:
        numbered = add_row_numbers(turns.distinct(), ["conv_id", "turn"], "place")
        bounds = stage(
            numbered.groupBy("conv_id").agg(
                F.min("place").alias("first"), F.max("place").alias("last")
            )
        )
        parts = stage(
            lookup(numbered, bounds, ["conv_id"], nulls_match=True)
            .groupBy(
                "conv_id",
                int_divide(col("place") - col("first"), part_turns).alias("part"),
            )
            .agg(
                sort_array(collect_list("turn")).alias("turns"),
                bool_or(col("place") == col("last")).alias("is_last"),
            )
        )
        cost_matrix_udf = udf(
            lambda symbols: product(automaton.matrices(symbols)),
            _MATRIX_TYPE,
            useArrow=True,
        )
        matrices = parts.select(
            "conv_id",
            "part",
            cost_matrix_udf(_input_symbols(automaton)).alias("matrix"),
        )
        states = _compute_boundary_states(
            matrices, automaton, part_turns, -(-max_turns // part_turns)
        )
        return stage_result(
            lookup(parts, states, ["conv_id", "part"], nulls_match=True)
        )


def _compute_boundary_states(
    parts: DataFrame, automaton: RepairAutomaton, fan_in: int, max_parts: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``goal`` states from its cost ``matrix``.

    Matrices are multiplied in a tree reduction, then the optimal states are propagated back down the tree.
    """
    groups = stage(
        parts.groupBy("conv_id", int_divide(col("part"), fan_in).alias("group"))
        .agg(
            sort_array(collect_list(struct("part", "matrix")))["matrix"].alias(
                "matrices"
            )
        )
        .withColumnRenamed("group", "part")
    )
    if max_parts <= fan_in:
        groups_with_states = _with_start_and_end_states(groups, automaton)
    else:
        parents = groups.select(
            "conv_id",
            "part",
            udf(product, _MATRIX_TYPE, useArrow=True)("matrices").alias("matrix"),
        )
        states = _compute_boundary_states(
            parents, automaton, fan_in, -(-max_parts // fan_in)
        )
        groups_with_states = lookup(
            groups, states, ["conv_id", "part"], nulls_match=True
        )
    position, state_path = col("pos"), col("way")
    return stage(
        groups_with_states.withColumn(
            "way",
            udf(cheapest_states, "array<int>", useArrow=True)(
                "matrices", "entry", "goal"
            ),
        )
        .select(
            "conv_id",
            "part",
            posexplode(
                arrays_zip(state_path, F.slice(state_path, 2, fan_in).alias("next"))
            ),
        )
        .select("conv_id", col("part") * fan_in + position, "col.way", "col.next")
        .toDF("conv_id", "part", "entry", "goal")
        .filter(isnotnull("goal"))
    )


def _with_start_and_end_states(
    parts: DataFrame, automaton: RepairAutomaton
) -> DataFrame:
    return parts.withColumns({"entry": lit(START_STATE), "goal": lit(automaton.end)})


def _render_steps(
    steps: Column, grammar: RoleGrammar, template: ChatTemplate
) -> Column:
    """Render each step as a struct of its ``text`` and the length of its trailing ``answer``, if any.

    A turn's closing delimiter is emitted by whatever follows it, because the first turn of the next part
    may be merged into it.
    """
    closing = lit(template.closing + "\n")

    def render_step(step: Column, index: Column) -> Column:
        text = get(col("turns"), step["turn"])["text"]
        for delimiter in filter(None, (template.opening, template.closing)):
            text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
        previous_closing = when((index > 0) | (col("part") > 0), closing)
        header = concat_ws(
            "", previous_closing, lit(template.opening), step["role"], lit("\n")
        )
        rendered = concat_ws(
            "", when(step["merged"], template.merged_with).otherwise(header), text
        )
        return struct(
            rendered.alias("text"),
            when(step["role"].isin(*grammar.closes), F.length(text)).alias("answer"),
        )

    return transform(steps, render_step)


def _answer_spans(segments: Column) -> Column:
    def build_span(length: Column, end: Column) -> Column:
        return struct((end - length).alias("start"), end.alias("end"))

    end_offsets = prefix_sums(transform(segments["text"], lambda text: F.length(text)))
    return F.filter(
        zip_with(segments["answer"], end_offsets, build_span),
        lambda span: span["start"] < span["end"],
    )
