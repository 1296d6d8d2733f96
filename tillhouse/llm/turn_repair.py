"""Find the minimum-cost edits that make a sequence of chat roles valid.

The automaton's state is the role of the previous turn. Each turn is represented by a matrix of state transition
costs, and a sequence of turns by the min-plus product of their matrices. This lets the same dynamic programming
algorithm repair a short conversation and combine the chunks of a long one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from math import inf
from typing import NamedTuple

Matrix = Sequence[Sequence[float]]

START_STATE = 0


class RoleGrammar(NamedTuple):
    """The valid opening roles, role transitions and closing roles of a conversation, plus role aliases."""

    opens: Sequence[str]
    follows: Mapping[str, Sequence[str]]
    closes: Sequence[str]
    aliases: Mapping[str, str]


ALTERNATING_GRAMMAR = RoleGrammar(
    opens=("system", "user"),
    follows={"system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    closes=("assistant",),
    aliases={
        "human": "user",
        "prompter": "user",
        "bot": "assistant",
        "model": "assistant",
    },
)


class EditCosts(NamedTuple):
    """The cost of each edit. ``label`` is the cost of assigning a role to a turn whose role is missing or unknown."""

    merge: float = 1
    insert: float = 2
    relabel: float = 5
    label: float = 1


class RepairStep(NamedTuple):
    """One turn of the repaired sequence. ``turn`` is its index in the input, or None if it was inserted."""

    turn: int | None
    role: str
    relabelled: bool = False
    merged: bool = False


class RepairAutomaton:
    """A weighted automaton that repairs role sequences.

    States and input symbols are integers: roles are numbered from 1, followed by ``end``. State 0 is the start
    state, and symbol 0 is a turn with a missing or unknown role.
    """

    def __init__(
        self, grammar: RoleGrammar = ALTERNATING_GRAMMAR, costs: EditCosts = EditCosts()
    ):
        self.roles = list(grammar.follows)
        self.end = len(self.roles) + 1
        self._costs = costs
        state_by_role = {role: state for state, role in enumerate(self.roles, 1)}
        successors = [
            [state_by_role[role] for role in roles]
            for roles in (grammar.opens, *grammar.follows.values(), ())
        ]
        for role in grammar.closes:
            successors[state_by_role[role]].append(self.end)
        states = range(self.end + 1)
        self._bridges = [_shortest_paths_from(source, successors) for source in states]
        if self.end not in self._bridges[START_STATE]:
            raise ValueError("the grammar allows no conversation")
        self._moves = [
            [[self._move(symbol, src, dst) for dst in states] for src in states]
            for symbol in states
        ]
        self._matrices = [
            [[cost for cost, _ in row] for row in transitions]
            for transitions in self._moves
        ]

    def matrices(self, symbols: Sequence[int]) -> list[Matrix]:
        """Return the transition cost matrix for each symbol."""
        return [self._matrices[symbol] for symbol in symbols]

    def repair(
        self, symbols: Sequence[int], entry: int, goal: int
    ) -> tuple[float, list[RepairStep]]:
        """Return the minimum cost of consuming ``symbols`` from state ``entry`` to ``goal``, and the repaired turns."""
        states = cheapest_states(self.matrices(symbols), entry, goal)
        transitions = [
            self._moves[symbol][src][dst]
            for symbol, (src, dst) in zip(symbols, pairwise(states), strict=True)
        ]
        steps = [
            step if step.turn is None else step._replace(turn=turn_idx)
            for turn_idx, (_, turn_steps) in enumerate(transitions)
            for step in turn_steps
        ]
        return sum(cost for cost, _ in transitions), steps

    def _move(
        self, symbol: int, source: int, goal: int
    ) -> tuple[float, list[RepairStep]]:
        """Return the cheaper edit: append the turn after any required empty turns, or merge it into the previous one."""
        if goal == START_STATE or (symbol == self.end) != (goal == self.end):
            return inf, []
        label_cost = (
            0.0
            if symbol == goal
            else float(self._costs.relabel if symbol else self._costs.label)
        )
        turn_steps = (
            []
            if goal == self.end
            else [RepairStep(0, self.roles[goal - 1], relabelled=symbol != goal)]
        )
        options = [(inf, [])]
        if (path := self._bridges[source].get(goal)) is not None:
            inserted_steps = [RepairStep(None, self.roles[state - 1]) for state in path]
            options.append(
                (
                    label_cost + self._costs.insert * len(path),
                    inserted_steps + turn_steps,
                )
            )
        if turn_steps and source == goal:
            options.append(
                (label_cost + self._costs.merge, [turn_steps[0]._replace(merged=True)])
            )
        return min(options, key=lambda option: option[0])


def cheapest_states(matrices: Sequence[Matrix], entry: int, goal: int) -> list[int]:
    """Return the minimum-cost state sequence through ``matrices`` from ``entry`` to ``goal``, inclusive (Viterbi).

    Ties are broken in favour of the path whose later states have lower numbers.
    """
    forward_costs = [
        [0.0 if state == entry else inf for state in range(len(matrices[0]))]
    ]
    for matrix in matrices[:-1]:
        forward_costs.append(_min_plus_step(forward_costs[-1], matrix))
    states = [int(goal)]
    for costs, matrix in zip(reversed(forward_costs), reversed(matrices), strict=True):
        path_costs = [
            cost + row[states[-1]] for cost, row in zip(costs, matrix, strict=True)
        ]
        states.append(path_costs.index(min(path_costs)))
    return states[::-1]


def product(matrices: Sequence[Matrix]) -> Matrix:
    """Return the min-plus product of ``matrices``, which is the cost matrix of applying them in order."""
    return [reduce(_min_plus_step, matrices[1:], list(row)) for row in matrices[0]]


def _min_plus_step(costs: Sequence[float], matrix: Matrix) -> list[float]:
    return [
        min(cost + row[goal] for cost, row in zip(costs, matrix, strict=True))
        for goal in range(len(costs))
    ]


def _shortest_paths_from(
    source: int, successors: Sequence[Sequence[int]]
) -> dict[int, list[int]]:
    """Map each state reachable from ``source`` to the intermediate states on its shortest path, using BFS."""
    paths: dict[int, list[int]] = {state: [] for state in successors[source]}
    queue = list(paths)
    for state in queue:
        for next_state in successors[state]:
            if next_state not in paths:
                paths[next_state] = [*paths[state], state]
                queue.append(next_state)
    return paths
