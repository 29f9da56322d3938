"""Minimum-cost edits that repair a conversation's turn order, using dynamic programming over a grammar.

Valid order is defined by a four-state automaton: an optional system turn, followed by user/assistant pairs.
Each symbol has a transfer matrix holding the minimum edit cost between any two states, and the matrix for a
pair of symbols is the min-plus product of their matrices. Conversations are compressed together with Re-Pair,
so a shared run of roles and defects is solved only once, bottom-up.

Each matrix entry's edit script (its audit string) is stored as a rope: the intermediate state identifies the
two child entries to concatenate. Insertions are attached to the following turn, so no script of a symbol is a
prefix of another. Tie-breaking therefore needs only each script's rank within its matrix row, and no strings
are materialized until the selected ropes are unrolled.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysift.llm.batches import sizes_to_offsets, positions_within_groups
from paysift.llm.grammar import compress

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# A turn is encoded as the 1-based index of its role's initial in this string, or 0 for any other role.
INITIALS = "sua"
TRUNCATED, UNUSABLE, END = 4, 8, 9
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)

STEPS_TYPE = "array<struct<edit: string, role: string, place: int>>"

_N_STATES = len(_STATES)
_INFEASIBLE_COST = 2**56


class Transfers(NamedTuple):
    """Minimum ``cost`` and within-row edit script ``rank``, indexed by symbol, start state and end state."""

    cost: np.ndarray
    rank: np.ndarray

    def take(self, symbols: np.ndarray) -> "Transfers":
        return Transfers(self.cost[symbols], self.rank[symbols])


class Solution:
    """Transfer matrices for all rules of a grammar that reduces each input sequence to a single root symbol."""

    def __init__(
        self,
        leaves: Transfers,
        rules: np.ndarray,
        sequence: np.ndarray,
        sizes: np.ndarray,
    ):
        self._n_leaves = len(leaves.cost)
        self._tops, extra_rules = _merge_remaining_pairs(
            sequence, sizes, self._n_leaves + len(rules)
        )
        self.rules = np.concatenate([rules, extra_rules]).astype(np.int64)
        zeros = np.zeros((len(self.rules), _N_STATES, _N_STATES), np.int8)
        self._all = Transfers(*(np.concatenate([field, zeros]) for field in leaves))
        self._between = zeros
        max_dependency = np.maximum.accumulate(self.rules.max(axis=1, initial=0))
        n_solved = 0
        while n_solved < len(self.rules):
            ready = np.arange(
                n_solved,
                n_solved := np.searchsorted(max_dependency, self._n_leaves + n_solved),
            )
            combined, self._between[ready] = _min_plus_product(
                *map(self._all.take, self.rules[ready].T)
            )
            (
                self._all.cost[self._n_leaves + ready],
                self._all.rank[self._n_leaves + ready],
            ) = combined

    def transfers(self) -> Transfers:
        """Return the transfer matrix of each sequence."""
        return self._all.take(self._tops)

    def unroll(
        self, start_states: np.ndarray, end_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states before and after each leaf on each sequence's optimal path between the given states."""
        symbols = self._tops
        while (is_rule := symbols >= self._n_leaves).any():
            rules = symbols[is_rule] - self._n_leaves
            mid_states = self._between[
                rules, start_states[is_rule], end_states[is_rule]
            ]
            left = sizes_to_offsets(1 + is_rule)[:-1][is_rule]
            symbols, start_states, end_states = (
                np.repeat(values, 1 + is_rule)
                for values in (symbols, start_states, end_states)
            )
            symbols[left], symbols[left + 1] = self.rules[rules].T
            end_states[left] = start_states[left + 1] = mid_states
        return start_states, end_states


def solve(sequences: pa.ListArray) -> Solution:
    """Compute transfer matrices for non-empty symbol sequences using one shared grammar."""
    symbols = sequences.flatten().to_numpy()
    ends = sizes_to_offsets(pc.list_value_length(sequences).to_numpy())[1:]
    # Unique separators prevent a rule from spanning two sequences.
    grammar = compress(
        np.insert(symbols.astype(np.int64), ends, END + 1 + np.arange(len(ends)))
    )
    is_separator = np.append(
        grammar.terminals > END, np.zeros(len(grammar.rules), bool)
    )[grammar.sequence]
    sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    leaves = _build_base_transfers()[0].take(np.minimum(grammar.terminals, END))
    return Solution(leaves, grammar.rules, grammar.sequence[~is_separator], sizes)


def get_min_cost_edits(
    sequences: pa.ListArray, start_states: pa.Array, end_states: pa.Array
) -> pa.ListArray:
    """Return each sequence's optimal edits in order, with the assigned ``role`` and source turn index (``place``)."""
    sizes = pc.list_value_length(sequences).to_numpy()
    before, after = solve(sequences).unroll(
        start_states.to_numpy(), end_states.to_numpy()
    )
    turn_steps = _build_base_transfers()[1].take(
        (sequences.flatten().to_numpy() * _N_STATES + before) * _N_STATES + after
    )
    edits, roles = turn_steps.flatten().flatten()
    turn_indices = pa.array(positions_within_groups(sizes), pa.int32()).take(
        pc.list_parent_indices(turn_steps)
    )
    steps = pc.make_struct(
        edits,
        roles,
        pc.if_else(pc.equal(edits, INSERT), None, turn_indices),
        field_names=["edit", "role", "place"],
    )
    return pa.ListArray.from_arrays(
        turn_steps.offsets.take(sizes_to_offsets(sizes)), steps
    )


def combine_blocks(blocks: Transfers) -> Solution:
    """Combine consecutive blocks of one conversation as the leaves of a single root symbol."""
    n_blocks = len(blocks.cost)
    return Solution(
        blocks, np.empty((0, 2), int), np.arange(n_blocks), np.array([n_blocks])
    )


def _build_base_transfers() -> tuple[Transfers, pa.ListArray]:
    """Build the transfer matrices of the terminal symbols and the edit steps for each entry."""
    best = {
        key: (_INFEASIBLE_COST, []) for key in product(range(END + 1), _STATES, _STATES)
    }
    for symbol, start_state in product(range(END + 1), _STATES):
        for steps, end_state, penalty in _enumerate_transitions(symbol, start_state):
            cost = penalty + sum(EDIT_COSTS[edit] for edit, _ in steps)
            best[symbol, start_state, end_state] = min(
                best[symbol, start_state, end_state], (cost, steps)
            )
    costs, steps = zip(*best.values())
    scripts = np.array(["".join(edit for edit, _ in entry) for entry in steps]).reshape(
        -1, _N_STATES, _N_STATES
    )
    step_type = pa.struct([("edit", pa.string()), ("role", pa.string())])
    return Transfers(np.reshape(costs, scripts.shape), _ranks(scripts)), pa.array(
        steps, pa.list_(step_type)
    )


def _enumerate_transitions(
    symbol: int, state: int
) -> Iterator[tuple[list[tuple[str, str | None]], int, int]]:
    """Yield (edits, next state, penalty) for a symbol. Try at most two insertions, since a third forms a cycle."""
    insertions = []
    penalty = TRUNCATION_COST * (TRUNCATED <= symbol < UNUSABLE)
    initial = f"?{INITIALS}"[symbol % TRUNCATED]
    for _ in range(3):
        expected_role, next_state = (
            ("assistant", AFTER_ASSISTANT)
            if state == AFTER_USER
            else ("user", AFTER_USER)
        )
        if symbol == END and state in (START, AFTER_ASSISTANT):
            yield insertions, START, 0
        if symbol != END:
            yield [*insertions, (DELETE, None)], state, 0
        if symbol < UNUSABLE:
            yield [
                *insertions,
                (
                    (KEEP, None)
                    if initial == expected_role[0]
                    else (REROLE, expected_role)
                ),
            ], next_state, penalty
            if initial == "s" and state == START:
                yield [(KEEP, None)], AFTER_SYSTEM, penalty
        insertions = [*insertions, (INSERT, expected_role)]
        state = next_state


def _min_plus_product(
    left: Transfers, right: Transfers
) -> tuple[Transfers, np.ndarray]:
    """Return the transfer matrices of symbol pairs and the optimal intermediate state for each entry."""
    path_costs = np.minimum(
        left.cost[:, :, :, None] + right.cost[:, None], _INFEASIBLE_COST
    )
    mid_states = (path_costs * _N_STATES + left.rank[:, :, :, None]).argmin(axis=2)
    sort_keys = np.take_along_axis(
        left.rank, mid_states, 2
    ) * _N_STATES + np.take_along_axis(right.rank, mid_states, 1)
    return Transfers(path_costs.min(axis=2), _ranks(sort_keys)), mid_states


def _ranks(values: np.ndarray) -> np.ndarray:
    return (
        values.argsort(axis=2, kind="stable")
        .argsort(axis=2, kind="stable")
        .astype(np.int8)
    )


def _merge_remaining_pairs(
    sequence: np.ndarray, sizes: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent pairs that were too infrequent for Re-Pair until each sequence is a single symbol."""
    sequence = sequence.astype(np.int64)
    rules = [np.empty((0, 2), np.int64)]
    while len(sequence) > len(sizes):
        is_right = positions_within_groups(sizes) % 2 == 1
        right = np.flatnonzero(is_right)
        pairs, rule_indices = np.unique(
            sequence[right - 1] * next_symbol + sequence[right], return_inverse=True
        )
        rules.append(np.column_stack(np.divmod(pairs, next_symbol)))
        sequence[right - 1] = next_symbol + rule_indices
        sequence = sequence[~is_right]
        sizes = (sizes + 1) // 2
        next_symbol = next_symbol + len(pairs)
    return sequence, np.concatenate(rules)
