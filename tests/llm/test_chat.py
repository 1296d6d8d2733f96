"""Tests for chat rendering and for role repair against a brute-force reference. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_dict
from tillhouse.llm.chat import format_chats
from tillhouse.llm.queries import formatted_chats
from tillhouse.llm.tables import read_table
from tillhouse.llm.turn_repair import (
    ALTERNATING_GRAMMAR,
    START_STATE,
    RepairAutomaton,
    EditCosts,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (None, "system", "user", "assistant")
VALID_ROLE_SEQUENCE = re.compile("s?(ua)+")


def brute_force_min_cost(symbols: tuple[int, ...], costs: EditCosts) -> float:
    """Return the minimum repair cost over all labellings, hard-coding the cheapest edit per transition, start and end."""
    repeat_cost = min(costs.merge, costs.insert)
    transition_costs = {
        "^s": 0,
        "^u": 0,
        "su": 0,
        "ua": 0,
        "au": 0,
        "a$": 0,
        "ss": costs.merge,
        "uu": repeat_cost,
        "aa": repeat_cost,
    }
    transition_costs |= {
        "^a": costs.insert,
        "sa": costs.insert,
        "u$": costs.insert,
        "s$": 2 * costs.insert,
    }
    return min(
        sum(transition_costs.get(a + b, 1e9) for a, b in pairwise(["^", *labels, "$"]))
        + sum(
            costs.label if not symbol else costs.relabel * (" sua"[symbol] != label)
            for symbol, label in zip(symbols, labels)
        )
        for labels in product("sua", repeat=len(symbols))
    )


def parsed(text: str) -> list[tuple[str, str]]:
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in turns)
        == text
    )
    return turns


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(merge=4, insert=3, relabel=1, label=2)]
)
def test_repair_is_valid_and_optimal_for_all_short_sequences(costs):
    automaton = RepairAutomaton(costs=costs)
    for symbols in (
        sequence
        for length in range(1, 6)
        for sequence in product(range(4), repeat=length)
    ):
        cost, steps = automaton.repair(
            [*symbols, automaton.end], START_STATE, automaton.end
        )
        assert cost == brute_force_min_cost(symbols, costs)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(step.role[0] for step in steps if not step.merged)
        )
        assert [step.turn for step in steps if step.turn is not None] == list(
            range(len(symbols))
        )


def test_repairs_and_renders_malformed_conversations(spark):
    rows = [
        *[(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
        *[(2, 0, "assistant", "a"), (2, 1, "system", "b"), (2, 2, "assistant", "c")],
        *[(3, 5, " Human", "a"), (3, 5, " Human", "a"), (3, None, None, None)],
        *[(None, 0, "assistant", "b"), (None, 0, "user", "a<|im_end|>")],
    ]
    result = format_chats(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    ).collect()
    assert {
        row.conv_id: (parsed(row.text), row.n_merged, row.n_relabelled, row.n_inserted)
        for row in result
    } == {
        1: ([("user", "a\n\nb"), ("assistant", "c")], 1, 0, 0),
        2: (
            [("user", ""), ("assistant", "a"), ("user", "b"), ("assistant", "c")],
            0,
            1,
            1,
        ),
        3: ([("user", "a"), ("assistant", "")], 0, 1, 0),
        None: ([("user", "a< |im_end|>"), ("assistant", "b")], 0, 0, 0),
    }
    answers = {
        row.conv_id: [row.text[start:end] for start, end in row.answer_spans]
        for row in result
    }
    assert answers == {1: ["c"], 2: ["a", "c"], 3: [], None: ["b"]}


def test_custom_grammar_allows_tool_turns(spark):
    transitions = {
        **ALTERNATING_GRAMMAR.follows,
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, 0, "user", "x" * 500_000), (1, 1, "tool", "b")]
    )
    (row,) = format_chats(
        turns_df, ALTERNATING_GRAMMAR._replace(follows=transitions)
    ).collect()
    assert parsed(row.text) == [
        ("user", "x" * 500_000),
        ("assistant", ""),
        ("tool", "b"),
        ("assistant", ""),
    ]
    assert (row.roles, row.repair_cost) == (
        ["user", "assistant", "tool", "assistant"],
        4,
    )


def test_splitting_long_conversations_preserves_repair_cost(shuffling):
    rng = random.Random(1)
    automaton = RepairAutomaton()
    chats = {
        conv_id: rng.choices(range(4), k=length)
        for conv_id, length in {1: 300, 2: 4, 3: 5, None: 16, 5: 17}.items()
    }
    rows = [
        (conv_id, turn, ROLES[symbol], f"t{turn}")
        for conv_id, symbols in chats.items()
        for turn, symbol in enumerate(symbols)
    ]
    parts = defaultdict(list)
    for row in (
        format_chats(make_df(shuffling, TURN_SCHEMA, rows + rows[:9]), part_turns=4)
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)
    for conv_id, symbols in chats.items():
        turns = parsed("".join(row.text for row in parts[conv_id]))
        assert max(row.n_turns for row in parts[conv_id]) == 4
        assert VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for role, _ in turns))
        assert " ".join(body for _, body in turns).split() == [
            f"t{turn}" for turn in range(len(symbols))
        ]
        unsplit_cost, _ = automaton.repair(
            [*symbols, automaton.end], START_STATE, automaton.end
        )
        assert sum(row.repair_cost for row in parts[conv_id]) == unsplit_cost


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_df(spark, TURN_SCHEMA, [])).collect() == []


def test_job_preserves_well_formed_conversations(spark, sample_dir):
    input_turns = defaultdict(list)
    for row in read_table(spark, sample_dir, "conversations").orderBy("turn").collect():
        input_turns[row.conv_id].append((row.role, row.text))
    expected = {
        conv_id: turns + [("assistant", "")] * (turns[-1][0] == "user")
        for conv_id, turns in input_turns.items()
    }
    texts = collect_dict(formatted_chats(spark, sample_dir), "conv_id", "text")
    assert {conv_id: parsed(text) for conv_id, text in texts.items()} == expected
