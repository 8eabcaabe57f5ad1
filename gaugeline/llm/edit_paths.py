"""Find the minimum-cost edits that make turns alternate, breaking ties lexicographically by prefix doubling.

A *shape* is a string with one symbol per turn. A node pairs a position in a shape with a state of the grammar
``(s?(ua)+)?``, and an arc is one edit. A backward dynamic programming pass computes each node's cost-to-go, which
identifies the optimal arcs. These are ranked by the first 1, 2, 4, ... letters of their lexicographically smallest
audits: each round pairs an arc's rank with that of the lowest-ranked arc leaving the node its jump pointer reaches.
The lowest-ranked path is then reconstructed from the jump pointers.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from gaugeline.llm import arrays

# Symbols other than the role initials s, u and a. A truncated turn's symbol is uppercase.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NUM_STATES = 4
INFINITE_COST = 1 << 50

# Edit codes in alphabetical order of their audit letters. Consuming END emits no letter, so it sorts first.
_SILENT, _DELETE, _INSERT, _KEEP, _REROLE = range(5)
_EDIT_LETTERS = np.frombuffer(b" DIKR", np.uint8)
_EDIT_COSTS = {_SILENT: 0, _DELETE: 3, _INSERT: 2, _KEEP: 0, _REROLE: 2}
_TRUNCATION_COST = 1


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tabulate, by symbol and state, each edit's cost and next state and the minimum cost to advance to each state."""
    costs = np.full((128, NUM_STATES, len(_EDIT_COSTS)), INFINITE_COST)
    targets = np.zeros((128, NUM_STATES, len(_EDIT_COSTS)), np.int64)
    advance_costs = np.full((128, NUM_STATES, NUM_STATES), INFINITE_COST)
    for symbol, state in product(
        f"sua{OTHER_ROLE}SUA{OTHER_ROLE.upper()}{UNUSABLE}{END}", range(NUM_STATES)
    ):
        expected_role, next_state = (
            ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
        )
        transitions = {_INSERT: next_state}
        if symbol != END:
            transitions[_DELETE] = state
        elif state in (START, AFTER_ASSISTANT):
            transitions[_SILENT] = START
        if symbol not in (END, UNUSABLE):
            transitions[_KEEP if symbol.lower() == expected_role else _REROLE] = (
                next_state
            )
        if symbol.lower() == "s" and state == START:
            transitions[_KEEP] = AFTER_SYSTEM
        for edit, target in transitions.items():
            cost = _EDIT_COSTS[edit] + _TRUNCATION_COST * (
                symbol.isupper() and edit in (_KEEP, _REROLE)
            )
            costs[ord(symbol), state, edit], targets[ord(symbol), state, edit] = (
                cost,
                target,
            )
            if edit != _INSERT:
                advance_costs[ord(symbol), state, target] = cost
    for _ in range(NUM_STATES):
        advance_costs = np.minimum(
            advance_costs,
            _EDIT_COSTS[_INSERT] + advance_costs[:, targets[ord(END), :, _INSERT]],
        )
    return costs, targets, advance_costs


_COSTS, _TARGETS, _PASSING = _build_transition_tables()


class _RankedArcs:
    """Ranked optimal arcs for a batch of non-empty shapes, each of which must end in its state in ``exit_states``."""

    def __init__(self, shapes: pa.Array, exit_states: np.ndarray):
        data, offsets = arrays.flatten_bytes(shapes)
        # Append a sentinel position after the last symbol of each shape.
        symbols = np.insert(data, offsets[1:], 0)
        lengths = np.diff(offsets)
        self.firsts = offsets[:-1] + np.arange(len(shapes))
        ends = self.firsts + lengths
        cost_to_go = np.full((len(symbols) + 1, NUM_STATES), INFINITE_COST)
        cost_to_go[ends, exit_states] = 0
        for distance in range(1, lengths.max() + 1):
            positions = ends[lengths >= distance] - distance
            cost_to_go[positions] = (
                (_PASSING[symbols[positions]] + cost_to_go[positions + 1, None])
                .min(axis=2)
                .clip(max=INFINITE_COST)
            )
        self.to_go = cost_to_go.ravel()

        consumes_symbol = np.arange(len(_EDIT_COSTS)) != _INSERT
        heads = (
            np.arange(len(symbols))[:, None, None] + consumes_symbol
        ) * NUM_STATES + _TARGETS[symbols]
        total_costs = _COSTS[symbols] + self.to_go[heads]
        is_optimal = (total_costs == cost_to_go[:-1, :, None]) & (
            total_costs < INFINITE_COST
        )
        # Give terminal nodes a silent self-loop, which pads finished audits with the edit that sorts first.
        is_optimal[ends, exit_states, _SILENT], heads[ends, exit_states, _SILENT] = (
            True,
            ends * NUM_STATES + exit_states,
        )
        self.tails, self.edits = np.divmod(np.flatnonzero(is_optimal), len(_EDIT_COSTS))
        self.is_idle = heads[is_optimal] == self.tails
        self._double(heads[is_optimal])

    def _double(self, jump_targets: np.ndarray) -> None:
        """Compute ``ranks`` by full audit, each node's ``least`` arc, and jump ``pointers`` 1, 2, 4, ... arcs ahead."""
        num_arcs = len(self.tails)
        first_arcs = np.flatnonzero(arrays.mark_run_starts(self.tails))
        self.ranks, self.pointers, self.least = (
            self.edits,
            [],
            np.zeros(len(self.to_go), np.int32),
        )
        while True:
            min_sort_keys = np.minimum.reduceat(
                self.ranks * num_arcs + np.arange(num_arcs), first_arcs
            )
            self.least[self.tails[first_arcs]] = min_sort_keys % num_arcs
            next_arcs = self.least[jump_targets]
            if self.is_idle[next_arcs].all():
                return
            self.pointers.append(next_arcs)
            rank_pairs = self.ranks * (self.ranks.max() + 1) + self.ranks[next_arcs]
            self.ranks, jump_targets = (
                np.unique(rank_pairs, return_inverse=True)[1],
                jump_targets[next_arcs],
            )

    def paths(self, start_nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated arcs of the lowest-ranked path from each start node. Nodes must be ascending."""
        arcs = self.least[start_nodes]
        for pointer in reversed(self.pointers):
            arcs = np.column_stack([arcs, pointer[arcs]]).ravel()
            arcs = arcs[~self.is_idle[arcs]]
        return arcs[self.edits[arcs] != _SILENT]


def find_min_edits(
    shapes: pa.Array, entry_states: np.ndarray, exit_states: np.ndarray
) -> pa.Array:
    """Return the ``cost``, ``audit`` and ``steps`` of each shape's optimal path from its entry to its exit state.

    There is one step per output turn. It holds the zero-based ``source`` turn (null for an insertion) and the ``role``
    to assign (null if unchanged).
    """
    ranked = _RankedArcs(shapes, exit_states)
    start_nodes = ranked.firsts * NUM_STATES + entry_states
    arcs = ranked.paths(start_nodes)
    edits, (positions, states) = ranked.edits[arcs], np.divmod(
        ranked.tails[arcs], NUM_STATES
    )
    shape_indices = np.searchsorted(ranked.firsts, positions, side="right") - 1
    audits = arrays.to_binary_array(
        _EDIT_LETTERS[edits],
        arrays.lengths_to_offsets(np.bincount(shape_indices, minlength=len(shapes))),
    )
    sources = pa.array(
        (positions - ranked.firsts[shape_indices]).astype(np.int32),
        mask=edits == _INSERT,
    )
    roles = pa.array(["user", "assistant"]).take(
        pa.array((states == AFTER_USER).astype(np.int8), mask=edits == _KEEP)
    )
    steps = pa.StructArray.from_arrays([sources, roles], ["source", "role"]).filter(
        pa.array(edits != _DELETE)
    )
    steps = arrays.to_list_array(
        steps, np.bincount(shape_indices[edits != _DELETE], minlength=len(shapes))
    )
    fields = {
        "cost": ranked.to_go[start_nodes],
        "audit": audits.cast(pa.string()),
        "steps": steps,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def crossings(shapes: pa.Array) -> pa.Array:
    """Return the cost and rank of each shape's optimal path between every pair of states, packed as bytes."""
    shape_indices, exit_states = np.divmod(
        np.arange(len(shapes) * NUM_STATES), NUM_STATES
    )
    ranked = _RankedArcs(shapes.take(shape_indices), exit_states)
    start_nodes = (
        ranked.firsts.reshape(-1, 1, NUM_STATES) * NUM_STATES
        + np.arange(NUM_STATES)[:, None]
    )
    tables = np.stack(
        [ranked.to_go[start_nodes], ranked.ranks[ranked.least[start_nodes]]], axis=1
    )
    return arrays.matrix_to_binary(tables.reshape(len(shapes), -1))


def find_boundary_states(packed_crossings: pa.Array) -> np.ndarray:
    """Return the optimal path's states between consecutive shapes and at both ends, given their ``crossings``.

    Two paths through the same shape always diverge before either ends, so breaking cost ties by the lower rank
    yields the lexicographically smallest audit.
    """
    costs, ranks = (
        arrays.binary_to_matrix(packed_crossings, np.int64)
        .reshape(-1, 2, NUM_STATES, NUM_STATES)
        .swapaxes(0, 1)
    )
    cost_to_go = np.full((len(costs) + 1, NUM_STATES), INFINITE_COST)
    cost_to_go[-1, START] = 0
    for i in reversed(range(len(costs))):
        cost_to_go[i] = (
            (costs[i] + cost_to_go[i + 1]).min(axis=1).clip(max=INFINITE_COST)
        )
    states = np.full(len(costs) + 1, START, np.int32)
    for i in range(len(costs)):
        states[i + 1] = np.lexsort(
            (ranks[i, states[i]], costs[i, states[i]] + cost_to_go[i + 1])
        )[0]
    return states
